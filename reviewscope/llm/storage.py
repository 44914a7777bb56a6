"""Intermediate tables kept below the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewscope.session import new_work_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and continue from the written copy.

    Cuts lineage like a checkpoint does, and later steps read only the columns they use. Every
    executor can read the files, so losing one never loses them.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
