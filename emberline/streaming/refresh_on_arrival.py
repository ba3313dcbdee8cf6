"""Refresh the risk report whenever new weather files land.

Each micro-batch of landed weather rows is stored under ``batch=N`` of the
weather table (a replay overwrites the same folder, so nothing loads twice),
then the whole report is recomputed over everything loaded so far and the
published snapshot is replaced. The score of any day can change with any new
row, so the report is recomputed, not appended; the only streaming state is
the file source's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline import schemas
from emberline.operators import risk as R
from emberline.operators import weather as W
from emberline.session import materialize
from emberline.streaming.weather_load import arrivals_stream, loadable_rows


def start_refresh_on_arrival(
    spark: SparkSession,
    landing: str,
    weather_table: str,
    fires: DataFrame,
    snapshot: str,
    checkpoint: str,
    work: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream. ``fires`` is the county-day fire summary (a table)."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(weather_table)
        )
        # declared, for a batch of files with headers alone leaves no file to infer it from
        loaded = spark.read.schema(batch.schema).parquet(weather_table).select(schemas.WEATHER_TABLE_NAMES)
        combined = materialize(
            R.weather_fire_join(W.weather_distinct(loaded), fires), f"{work}/combined-{batch_id}"
        )
        R.risk_report(combined).write.mode("overwrite").parquet(snapshot)

    return (
        loadable_rows(arrivals_stream(spark, landing, max_files_per_trigger))
        .writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
