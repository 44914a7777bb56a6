"""Raw export and extract files, read in parallel as numbered lines.

A large file is read by many tasks. Each knows only its own part, so its lines get their numbers
afterwards: the lines of all earlier parts of the file are counted and added. From there on the
files are line tables (file_name, line_no, line), which :mod:`reviewscope.sources.export_lines`
and :mod:`reviewscope.sources.extracts` parse without ever needing a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.operators.ordering import broadcast_if_small
from reviewscope.session import new_work_path
from reviewscope.sources.tables import line_columns

# Above this many file parts (128 MB each, by default) their offsets are joined by shuffle.
MAX_BROADCAST_PARTS = 100_000


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def holds_parquet(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a Parquet table rather than raw text, told by the name of its first data file."""
    fs, hadoop_path = _file_system(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name.endswith(".parquet")
    return False


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every text file in ``folder`` and the folders below it.

    ``file_name`` is the path below ``folder``. Only a line feed ends a line. Names that begin with
    a dot or an underscore are skipped, as Spark does with all files.

    How Spark parts the files depends on the executors it has at that moment, so the lines are
    written to the shared work folder once, together with the part they came from.
    """
    fs, hadoop_path = _file_system(spark, folder)
    root = fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/")
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    read = text.select("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("tag"), "value")
    path = new_work_path(spark, "raw-lines")
    read.write.parquet(path)
    lines = spark.read.schema(read.schema).parquet(path)

    part = ["file_path", "file_block_start"]
    earlier = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy(*part).agg(F.min("tag").alias("first"), F.count(F.lit(1)).alias("n"))
             .select(*part, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    # Paths come as URLs, in which a plus sign stands for itself.
    whole = F.regexp_replace("file_path", r"\A[^:/]+:(//[^/]*)?", "")
    below = F.when(whole == root, F.substring_index(whole, "/", -1)).otherwise(F.substring(whole, len(root) + 2, 1 << 30))
    name = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    return (lines.join(broadcast_if_small(parts, MAX_BROADCAST_PARTS), part)
            .select(name.alias("file_name"), (F.col("tag") - F.col("first") + F.col("before") + 1).alias("line_no"),
                    F.col("value").alias("line")))


def read_any_lines(spark: SparkSession, path: str) -> DataFrame:
    """A landed line table (Parquet), or a folder of raw files, as (file_name, line_no, line)."""
    return spark.read.parquet(path).select(*line_columns()) if holds_parquet(spark, path) else read_raw_lines(spark, path)
