"""Sums and means of doubles that come out the same, bit for bit, in whatever order the
rows are added.

Floating-point addition depends on its order, and Spark adds rows in the order in which
they arrive. Here values are added as exact decimals, one sum for each range of magnitude,
and only those few sums are added as doubles, smallest magnitude first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits that one range of magnitudes spans. Range 0 holds everything from a millionth up
#: to a billion, so nearly all groups have a single sum.
RANGE_DIGITS = 9
_SMALLEST, _LARGEST = 1e-6, 1e9
_EXACT = "decimal(38,18)"


def magnitude_range(value: Column) -> Column:
    """Number of the range that holds a finite value."""
    size = F.abs(value)
    number = F.greatest(F.floor(F.log10(size) / RANGE_DIGITS).cast("int"), F.lit(-33))
    return F.when((size == 0) | ((size >= _SMALLEST) & (size < _LARGEST)), F.lit(0)).otherwise(number)


def order_free_sums(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per group of ``keys`` the number of rows ``n`` and the sum of each of ``values``, under
    its own name. Values are finite doubles of any size; NULLs count as 0."""
    ranges = {v: f"_range_{v}" for v in values}
    ranged = rows.select(*keys, *[F.coalesce(v, F.lit(0.0)).alias(v) for v in values]).withColumns(
        {ranges[v]: magnitude_range(F.col(v)) for v in values}
    )

    def scaled(v: str) -> Column:
        down = F.pow(F.lit(10.0), -RANGE_DIGITS * F.col(ranges[v]))
        return F.when(F.col(ranges[v]) == 0, F.col(v)).otherwise(F.col(v) * down).cast(_EXACT)

    partial = ranged.groupBy(*keys, *ranges.values()).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(scaled(v)).alias(v) for v in values]
    )

    def total(v: str) -> Column:
        # one entry for each combination of ranges that occurs: one, as a rule
        parts = F.sort_array(F.collect_list(F.struct(F.col(ranges[v]).alias("range"), F.col(v).alias("part"))))
        up = lambda p: F.when(p["range"] == 0, 1.0).otherwise(F.pow(F.lit(10.0), RANGE_DIGITS * p["range"]))
        return F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + p["part"].cast("double") * up(p))

    return partial.groupBy(*keys).agg(F.sum("_n").alias("n"), *[total(v).alias(v) for v in values])
