"""Enrich detection feed files continuously as they land.

Reads the raw landing folder (``run_date=D/source=FEED/*.csv``) as a file
stream and, per micro-batch, assigns counties against the county index of the
current boundary release (a static table) and writes the rows under
``run_date=D/batch=N``. A replayed micro-batch overwrites exactly its own
folders, so a restart never adds a row twice; each landed file is read once.
No watermark: late files for an older run day join that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emberline import schemas
from emberline.operators import spatial as S
from emberline.sources.files import CSV_READ_OPTIONS
from emberline.sources.tables import clean_detections

# The file source ignores files older than this, measured from the newest file
# it has seen; late files must never be ignored, so the window is a century.
LATE_FILE_AGE = "36500d"


def landed_detection_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (
        spark.readStream.schema(schemas.DETECTION_FILE_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", LATE_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(landing)
    path = F.col("_metadata.file_path")
    return rows.select(
        *[n for n in schemas.DETECTION_NAMES if n not in ("source", "run_date")],
        F.regexp_extract(path, r"/source=([^/]+)/", 1).alias("source"),
        F.to_date(F.regexp_extract(path, r"/run_date=(\d{4}-\d{2}-\d{2})/", 1)).alias("run_date"),
    ).select(schemas.DETECTION_NAMES)


def start_detection_enrichment(
    spark: SparkSession,
    landing: str,
    index: S.CountyIndex,
    enriched: str,
    checkpoint: str,
    work: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start enriching landed detection files into ``enriched`` until no file is left."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = S.assign_county(clean_detections(batch), index, f"{work}/far-{batch_id}")
        (
            out.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date", "batch")
            .parquet(enriched)
        )

    return (
        landed_detection_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_enriched(spark: SparkSession, enriched: str) -> DataFrame:
    """Enriched rows written by the stream, one folder per run day (and micro-batch)."""
    schema = T.StructType(
        [f for f in schemas.ENRICHED_DETECTION_SCHEMA.fields if f.name != "run_date"]
        + [T.StructField("run_date", T.DateType()), T.StructField("batch", T.LongType())]
    )
    return spark.read.schema(schema).parquet(enriched).select(schemas.ENRICHED_DETECTION_NAMES)
