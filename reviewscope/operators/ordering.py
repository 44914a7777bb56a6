"""Global numbering of sorted results and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.session import shared_work_dir

# monotonically_increasing_id() puts the partition index in the upper 31 bits and the row's
# index inside its partition in the lower 33 bits.
_ROW_BITS = 33


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Cuts lineage, so a lost executor never forces a recomputation from the start, and pins
    results whose recomputation could differ. The rows are cached while the checkpoint is
    written: without that, Spark computes them once for the action and once more for the write.
    """
    shared_work_dir(df.sparkSession)
    df = df.persist()
    written = df.checkpoint(eager=True)
    df.unpersist()
    return written


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    A window without PARTITION BY would pull every row into one task. Instead the rows are
    range-partitioned and sorted, each row is tagged with its (partition, index) pair, the tagged
    rows are checkpointed to the shared folder so a recomputation cannot move them, and a
    one-row-per-partition table of offsets (bounded by the partition count) is broadcast back.
    Partitions keep their rank order, so writing the result keeps rows in position order.
    """
    tag = "__row_tag"
    tagged = materialize(df.orderBy(*order).withColumn(tag, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(tag), _ROW_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    local_index = F.col(tag).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = tagged.join(F.broadcast(offsets), part == F.col("__part"), "left")
    position = (F.col("__offset") + local_index + F.lit(1)).cast("bigint").alias(name)
    return joined.select(position, *[F.col(c) for c in df.columns])


def broadcast_if_small(df: DataFrame, max_rows: int, reuse: bool = False) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave the join to a shuffle.

    Used for sides whose size is bounded by a parameter (for example ``n`` products per year), so
    the broadcast stays small however large the data grows. With ``reuse`` the frame is first
    checkpointed, because it is both counted and joined and recomputing it would repeat its
    whole plan; cheap frames (a filter over a scan) are simply counted.
    """
    if reuse:
        df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df
