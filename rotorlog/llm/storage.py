"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rotorlog.plans.warehouse import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table under ``spark.checkpoint.dir``."""
    return f"{work_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written under ``spark.checkpoint.dir`` and read again.

    Later stages start from the files, so a lost executor costs no more than the
    stage that was running, and two readers see exactly the same rows.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
