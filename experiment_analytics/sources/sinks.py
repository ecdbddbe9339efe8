"""Writing results: partitioned tables, single partitions of them, and small CSV files.

A full load replaces the whole table, and a run for one date, day or experiment replaces that
partition, also where the new result is empty. Spark puts the files of a write in place only
when the job commits, so a failed or stopped run leaves no partial partition behind.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that Spark writes as %XX in the folder names of partitions.
ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_partitions(df: DataFrame, path: str, partition_by: list[str], gathered: bool = False) -> None:
    """Replace the table at ``path`` with ``df``, partitioned by ``partition_by``.

    The rows are clustered by partition value first; adaptive execution splits large values
    over several tasks and files. Rows that are ``gathered`` by value already are written as they lie.
    """
    rows = df if gathered else df.hint("rebalance", *partition_by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace the partition ``column = value`` of the table at ``path`` with the rows of ``df``
    that have this value, and leave the other partitions."""
    rows = df.where(F.col(column).cast("string") == F.lit(value)).drop(column)
    name = ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", value)
    rows.write.mode("overwrite").parquet(f"{path}/{column}={name}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small result as one headed CSV file in the folder ``path`` (replacing it).

    Only for results of bounded size (a scorecard has one row per metric): all rows
    go through one task.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)
