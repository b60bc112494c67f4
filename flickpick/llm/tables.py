"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flickpick.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df to a fresh folder under the checkpoint folder and read it back.

    The copy survives lost executors, and everything built on it sees the same rows.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
