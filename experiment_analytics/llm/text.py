"""Definitions of white space, words and lines that all text operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from experiment_analytics.session import checkpoint_root

# White space is the ASCII set: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def text_or_empty(text: str | Column) -> Column:
    """The text, or an empty string where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """How many runs of characters other than white space ``text`` has."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared checkpoint folder, and read back.

    It cuts the lineage at a result that later steps read more than once; the files outlive
    the executors that wrote them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
