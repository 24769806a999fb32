"""Intermediate results kept as Parquet in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomsense.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back, so that later uses and lost executors never redo it."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` already has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
