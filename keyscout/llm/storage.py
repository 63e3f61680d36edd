"""Intermediate tables in the session's shared folder, so that a lost executor loses no work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyscout.sources import fs


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet under the session's shared folder and reads it back.

    What is planned on the result starts from the files: the work before it runs once, and its
    shuffle files can go.
    """
    path = fs.fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
