"""Exact duplicates: documents whose texts are equal once white space is deleted.

Documents are grouped by a 128-bit hash of the normalised text, and inside a hash the texts
themselves are compared, so two texts that only share a hash stay apart. Copies are combined
before the shuffle, and what is joined back to the documents is one short row per text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.llm.text import SPACE, text_or_empty


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``keep_id`` (of its group, the document with the most code
    points, then the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.

    A null text counts as empty, and all empty texts are one group. If a row is repeated with
    its id, each repeat counts in ``group_size`` and gets the same answer. A null id comes after
    all others; documents without one count as repeats of each other.
    """
    text = text_or_empty(text_col)
    plain = F.regexp_replace(text, f"[{SPACE}]+", "")
    hashed = (docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("size"), plain.alias("plain"))
              .withColumns({"content_hash": F.unhex(F.md5("plain")), "sha": F.sha2("plain", 256)}))

    # One row per distinct text: equality of the group key compares the bytes.
    texts = (hashed.groupBy("content_hash", "plain")
             .agg(F.min(F.struct(-F.col("size"), F.col("id").isNull(), "id")).getField("id").alias("keep_id"),
                  F.count("*").alias("group_size"), F.first("sha").alias("sha"))
             .drop("plain"))
    # A document finds its text by both hashes together: texts that share one differ in the other.
    return (hashed.select("id", "content_hash", "sha")
            .join(texts, ["content_hash", "sha"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")))
