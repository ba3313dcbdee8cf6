"""How likely each county is to burn the next day, learned from past weather and fires."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline import config

HELD_OUT_DAYS = 60
#: Probabilities stay this far from 0 and 1, so that one surprise never costs an infinite loss.
MARGIN = 1e-6

WEATHER_FEATURES = [column for column, _, _, fire in config.RISK_FEATURES if not fire]
FIRE_FEATURES = [column for column, _, _, fire in config.RISK_FEATURES if fire]


def next_day_rows(joined: DataFrame, fires: DataFrame, last_run_day, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Weather rows joined to fire summaries, with what is to be learned: ``burned`` (a fire in
    the county on the next day; NULL when detections of that day may still be missing) and
    ``held_out`` (one of the last days, kept from learning). Rows without date are left out."""
    dated = joined.where(F.col("date").isNotNull())
    tomorrow = F.date_add("date", 1)
    next_fires = fires.where("geoid is not null").select("geoid", F.date_sub("date", 1).alias("date"), F.lit(True).alias("_fire")).distinct()
    last = dated.agg(F.max("date").alias("_last"))
    known = tomorrow <= F.lit(str(last_run_day) if last_run_day else None).cast("date")
    return (
        dated.join(next_fires, ["geoid", "date"], "left")
        .crossJoin(F.broadcast(last))  # a single row
        .withColumn("held_out", F.col("date") > F.date_sub("_last", held_out_days))
        .withColumn("burned", F.when(known, F.coalesce("_fire", F.lit(False))))
        .withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FIRE_FEATURES})
        .select("geoid", "date", "held_out", "burned", *WEATHER_FEATURES, *FIRE_FEATURES)
    )


def complete() -> F.Column:
    """Whether a row has all weather features."""
    present = F.lit(True)
    for c in WEATHER_FEATURES:
        present = present & F.col(c).isNotNull()
    return present


def with_scales(rows: DataFrame) -> DataFrame:
    """Fire features span orders of magnitude; the model sees their logarithms too."""
    return rows.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in FIRE_FEATURES})


def learn(rows: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the rows that are not held out; None when there are none."""
    known = with_scales(rows.where(~F.col("held_out") & F.col("burned").isNotNull() & complete())).withColumn(
        "label", F.col("burned").cast("double")
    )
    if known.isEmpty():
        return None
    columns = WEATHER_FEATURES + FIRE_FEATURES + [f"log_{c}" for c in FIRE_FEATURES]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="features"),
            LogisticRegression(regParam=1e-4, maxIter=100, probabilityCol="chances"),
        ]
    ).fit(known)


def predicted(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``probability``, strictly between 0 and 1; NULL where a weather feature is missing.
    Without a model every chance is even."""
    if model is None:
        return rows.withColumn("probability", F.when(complete(), 0.5))
    # incomplete rows pass through the model with zeros and lose the result
    filled = with_scales(rows).withColumns({f"_{c}": F.col(c) for c in WEATHER_FEATURES}).fillna(0.0, WEATHER_FEATURES)
    chance = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), vector_to_array("chances")[1]))
    whole = F.lit(True)
    for c in WEATHER_FEATURES:
        whole = whole & F.col(f"_{c}").isNotNull()
    return model.transform(filled).select(
        *[F.col(f"_{c}").alias(c) if c in WEATHER_FEATURES else F.col(c) for c in rows.columns],
        F.when(whole, chance).alias("probability"),
    )


def model_quality(scored: DataFrame) -> DataFrame:
    """One row: ``rows`` held out with a known outcome, the ``log_loss`` of their probabilities,
    and the ``base_log_loss`` of giving each the share of burned rows among those learned from."""
    judged = scored.where(F.col("burned").isNotNull() & F.col("probability").isNotNull())
    hit = F.col("burned").cast("double")
    base = judged.where(~F.col("held_out")).agg(F.avg(hit).alias("_share"))
    share = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), F.col("_share")))

    def loss(p):
        return F.avg(-F.log(F.when(F.col("burned"), p).otherwise(1 - p)))

    return judged.where("held_out").crossJoin(F.broadcast(base)).agg(
        F.count(F.lit(1)).alias("rows"), loss(F.col("probability")).alias("log_loss"), loss(share).alias("base_log_loss")
    )
