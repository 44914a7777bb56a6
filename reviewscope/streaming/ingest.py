"""Ingesting export files as they arrive in a landing folder.

Each landed file is a Parquet line table (file_name, line_no, line) holding whole export files;
files are moved into the landing folder complete (an atomic rename), so a file is never read
half. Every micro-batch parses its files with the regular export parser and writes the records
to ``<table>/batch_id=<n>``, replacing that folder if the batch is replayed; the stream's
checkpoint records which files each batch took, so a restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewscope.schema import LINES_SCHEMA, REVIEW_COLUMNS, REVIEW_SCHEMA
from reviewscope.session import path_exists
from reviewscope.sources.export_lines import parse_review_csv

# Bytes of landed files that one micro-batch parses.
MAX_BATCH_BYTES = 1 << 30


def start_export_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch ``landing_dir`` and append the parsed records of each new file to ``table_dir``.

    A micro-batch takes whole files up to ``MAX_BATCH_BYTES``, so many small files cost no more than
    a few large ones. ``max_files_per_trigger`` limits their number instead.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    lines = reader.parquet(landing_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        parse_review_csv(batch).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def review_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The review table the ingest stream has built so far (empty before the first batch)."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], REVIEW_SCHEMA)
    return spark.read.parquet(table_dir).select(*[F.col(c) for c in REVIEW_COLUMNS])
