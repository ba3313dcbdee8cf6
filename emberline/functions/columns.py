"""Scalar column expressions shared by the jobs. All run in the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def finite_or_null(col: Column | str) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities become NULL).

    Spark orders NaN above every number, so one comparison rejects NaN, +inf,
    -inf and NULL together.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) < F.lit(_INF), c)


def is_number_outside(col: Column | str, low: float, high: float) -> Column:
    """True when the value is a number (not NULL, not NaN) outside [low, high]."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & ((c < F.lit(low)) | (c > F.lit(high)))


def pad_geoid(col: Column | str) -> Column:
    """County id of at least five characters, left-padded with zeros (``1001`` -> ``01001``).
    A longer id is no county's and stays as it is."""
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


def file_path() -> Column:
    """The path of the file a row was read from, with spaces and the like as they are
    in the name, not as in a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def first_element(arr: Column) -> Column:
    """First element of an array; NULL when the array is NULL or empty."""
    return F.get(arr, 0)


def feature_id(properties: Column | str) -> Column:
    """County id of a boundary feature: ``GEOID``, else ``geoid``; an empty string counts as missing."""
    p = F.col(properties) if isinstance(properties, str) else properties
    upper = p.getItem("GEOID")
    lower = p.getItem("geoid")
    return F.coalesce(
        F.when(upper != F.lit(""), upper), F.when(lower != F.lit(""), lower)
    )


def is_loadable_object(name: Column | str) -> Column:
    """True for a landed object that holds data.

    The name ends in ``.csv`` (case-sensitive) and no ``/``-separated part of it
    starts with ``.`` or ``_``.
    """
    n = F.col(name) if isinstance(name, str) else name
    return n.endswith(".csv") & ~n.rlike(r"(^|/)[._]")


def is_loadable_name(name: str) -> bool:
    """Python form of :func:`is_loadable_object`, for listing files on the driver."""
    return name.endswith(".csv") and not any(
        part.startswith((".", "_")) for part in name.split("/")
    )


def yesterday_utc() -> dt.date:
    """The default run day: yesterday in UTC."""
    return (dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=1)).date()


def resolve_run_date(run_date: str | dt.date | None) -> dt.date:
    """A run day parameter: a date, an ISO string, or absent/empty for yesterday in UTC."""
    if run_date is None or run_date == "":
        return yesterday_utc()
    if isinstance(run_date, dt.date):
        return run_date
    return dt.date.fromisoformat(str(run_date))


def week_start(date_col: Column | str) -> Column:
    """The Monday on or before the date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    # dayofweek: Sunday = 1 ... Saturday = 7; Monday offset is (dow + 5) % 7.
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))
