"""Running aggregates over reviews arriving as a stream, safe across stops and restarts.

Each stream keeps its per-key running totals in Spark's state store (checkpointed with the
stream's progress) and emits, per micro-batch, the keys whose totals changed. Those updates are
written to ``<output>/batch_id=<n>``, replacing that folder if the batch is replayed after a
failure, so every batch lands exactly once. The current totals are the latest update of each
key; :func:`compact_updates` writes a snapshot of them from time to time, so readers skip the
batches it covers. No watermark is set: rows that arrive years late still update their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewscope.functions.numbers import utility
from reviewscope.functions.time import review_year
from reviewscope.schema import REVIEW_SCHEMA
from reviewscope.session import path_exists

# Rows each stream writes per batch.
APPRECIATION_UPDATES = "user_id STRING, utility_sum DOUBLE, utility_rows BIGINT, rows BIGINT"
COUNT_UPDATES = "year INT, product_id STRING, review_count BIGINT"


def _batch_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def _run(updates: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_batch_writer(output_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def review_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review files (Parquet, review schema) arriving in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_appreciation_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each user's utility sum, utility count and row count up to date as reviews arrive."""
    reviews = review_stream(spark, source_dir, max_files_per_trigger)
    totals = (reviews.select("user_id", utility("helpful_num", "helpful_den").alias("utility"))
              .groupBy("user_id")
              .agg(F.sum("utility").alias("utility_sum"), F.count("utility").alias("utility_rows"),
                   F.count(F.lit(1)).alias("rows")))
    return _run(totals, output_dir, checkpoint_dir, available_now)


def start_product_year_count_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                                    available_now: bool = True,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep review counts per (UTC year, product) up to date as reviews arrive, late ones too."""
    reviews = review_stream(spark, source_dir, max_files_per_trigger)
    counts = (reviews.where(F.col("product_id").isNotNull() & F.col("time").isNotNull())
              .select(review_year("time").alias("year"), "product_id")
              .groupBy("year", "product_id").agg(F.count(F.lit(1)).alias("review_count")))
    return _run(counts, output_dir, checkpoint_dir, available_now)


def _snapshots(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/_snapshots"


def _latest_with_batch(spark: SparkSession, output_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Latest update per key with the batch it came from, reading the newest snapshot (if any)
    and only the batches written after it."""
    empty = spark.createDataFrame([], f"{schema}, batch_id INT")
    if not path_exists(spark, output_dir):
        return empty
    base = output_dir.rstrip("/")
    updates = (spark.read.schema(f"{schema}, batch_id INT").option("basePath", base)
               .parquet(f"{base}/batch_id=*"))
    updates = updates.select(*[F.col(c) for c in empty.columns])
    snapshots = _snapshots(output_dir)
    through = _newest_finished(spark, snapshots)
    if through is not None:
        newest = spark.read.schema(empty.schema).parquet(f"{snapshots}/through={through}")
        updates = newest.unionByName(updates.where(F.col("batch_id") > through))
    values = [c for c in empty.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("__latest"))
    return latest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values + ["batch_id"]])


def _newest_finished(spark: SparkSession, snapshots: str) -> int | None:
    """The last batch of the newest snapshot that was written to its end."""
    if not path_exists(spark, snapshots):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(snapshots)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [e.getPath().getName() for e in entries]
    finished = [int(n.split("=")[1]) for n in names if n.startswith("through=") and path_exists(spark, f"{snapshots}/{n}/_SUCCESS")]
    return max(finished, default=None)


def latest_updates(spark: SparkSession, output_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The most recent update of every key (``schema`` describes the update rows, so a stream
    that has not written any batch yet gives an empty result)."""
    return _latest_with_batch(spark, output_dir, keys, schema).drop("batch_id")


def compact_updates(spark: SparkSession, output_dir: str, keys: list[str], schema: str) -> None:
    """Write the latest update of every key as a new snapshot below ``<output>/_snapshots``, so
    later reads take the snapshot and only the batches written after it. Earlier batches and
    snapshots are left in place; a new snapshot never changes what a reader sees."""
    latest = _latest_with_batch(spark, output_dir, keys, schema)
    through = latest.agg(F.max("batch_id")).first()[0]
    if through is None:
        return
    path = f"{_snapshots(output_dir)}/through={through}"
    if not path_exists(spark, f"{path}/_SUCCESS"):  # absent, or left unfinished by a stopped run
        latest.write.mode("overwrite").parquet(path)


def compact_appreciation(spark: SparkSession, output_dir: str) -> None:
    compact_updates(spark, output_dir, ["user_id"], APPRECIATION_UPDATES)


def compact_product_year_counts(spark: SparkSession, output_dir: str) -> None:
    compact_updates(spark, output_dir, ["year", "product_id"], COUNT_UPDATES)


def current_appreciation(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each user's appreciation from the stream's latest totals: the utility sum over the row
    count, NULL when every utility was NULL."""
    totals = latest_updates(spark, output_dir, ["user_id"], APPRECIATION_UPDATES)
    appreciation = F.when(F.col("utility_rows") > 0, F.col("utility_sum") / F.col("rows"))
    return totals.select("user_id", appreciation.alias("appreciation"))


def current_product_year_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_updates(spark, output_dir, ["year", "product_id"], COUNT_UPDATES).select(
        F.col("year").cast("int"), "product_id", F.col("review_count").cast("bigint"))
