"""Writing tables to the cluster's shared file system, and adding rows to stored ones.

Spark moves a job's files into the table only once all its tasks have ended, so a failed write
leaves a table as it was.  Nothing is ever overwritten: changed tables go to new folders.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fileintake.session import fresh_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a new path (never over an existing one)."""
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and return the written table."""
    path = fresh_dir(spark, name)
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def stored_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` the table at ``path`` does not hold yet; returns the whole table.

    Adding the same rows again adds nothing, also after a write that failed half-way.  NULL is a key
    like any other.  Writers of one table must take turns.
    """
    spark = df.sparkSession
    held = stored_rows(spark, path, df.schema).select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    same = reduce(and_, (df[k].eqNullSafe(held[f"_held_{k}"]) for k in keys))
    new = df.join(held, same, "left_anti")
    if partition_by:
        # Spark cuts large partitions in pieces and packs small ones together.
        new = new.hint("rebalance", *partition_by)
    new.write.mode("append").parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
