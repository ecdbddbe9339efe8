"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

The anchors are the code words of the perfect Hamming code over the low 63 bits: every word
lies within one bit of exactly one of them. Two fingerprints at most two bits apart have a word
midway, one bit from each, so they share an anchor within two bits of both. Each fingerprint
goes to its (at most 32) anchors at that distance and is compared with what meets it there. Few
words lie so near an anchor (2,017, times two for the bit the code leaves out), so no group can
grow with the corpus, however many copies it holds.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from experiment_analytics.llm.components import connected_components
from experiment_analytics.llm.text import stored, text_or_empty

MAX_DISTANCE = 2
HASH_SEED = 42
CODE_LENGTH = 63
# Bits of the fingerprints unpacked at once, to bound the memory of very long texts.
BLOCK = 1 << 16


def simhash(text: str, shingle: int = 3) -> int:
    """The fingerprint of a text: bit by bit the majority of the hashes of its word shingles.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle; one without
    words gives 0.
    """
    words = text.encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)], strict=False))
    hashes = np.fromiter(map(functools.partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64,
                         len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start:start + BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`simhash` of a text column, as a signed long with the same bits."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))
    return F.pandas_udf(of, "long")(text)


def anchors(bits: Column) -> Column:
    """The code words within two bits of a fingerprint's low 63 bits.

    With positions numbered from 1, the exclusive or of the positions of all set bits is 0 for a
    code word; else it is ``s``, and flipping bit ``s``, or two bits whose positions combine to
    ``s``, gives a code word.
    """
    word = bits.bitwiseAND(F.lit((1 << CODE_LENGTH) - 1))
    syndrome = functools.reduce(Column.bitwiseOR, [
        F.shiftleft(F.bit_count(word.bitwiseAND(F.lit(sum(1 << (p - 1) for p in range(1, 64) if p >> k & 1)))).bitwiseAND(F.lit(1)), k)
        for k in range(6)])

    def flip(position: Column) -> Column:  # position 0 is no bit
        return F.when(position > 0, F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)).otherwise(F.lit(0).cast("long"))

    pairs = F.filter(F.sequence(F.lit(0), F.lit(CODE_LENGTH)), lambda p: p < p.bitwiseXOR(syndrome))
    return (F.when(syndrome == 0, F.array(word))
            .otherwise(F.transform(pairs, lambda p: word.bitwiseXOR(flip(p)).bitwiseXOR(flip(p.bitwiseXOR(syndrome))))))


def _links_within(groups: pd.Series) -> pd.Series:
    """For each group of fingerprints, links that join all those connected by steps of at most
    ``MAX_DISTANCE`` bits: one fewer than each connected part has members."""
    def of(members: np.ndarray) -> list[dict]:
        bits = members.view(np.uint64)  # of signed numbers, the bits of the absolute value would count
        near = np.bitwise_count(bits[:, None] ^ bits) <= MAX_DISTANCE
        waiting, links = np.ones(len(members), bool), []
        for root in range(len(members)):
            stack = [root] if waiting[root] else []
            waiting[root] = False
            while stack:
                one = stack.pop()
                found = np.flatnonzero(near[one] & waiting)
                waiting[found] = False
                links += [{"a": int(members[one]), "b": int(members[x])} for x in found]
                stack += found.tolist()
        return links
    return pd.Series([of(np.asarray(g, np.int64)) for g in groups])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (long) and ``component_id``, the smallest id
    reachable over documents whose fingerprints differ in at most two bits.

    Null texts count as empty; texts without words have fingerprint 0 and link like any other.
    Copies meet as one fingerprint before anything is compared. ``component_id`` is null if no
    document of the group has an id. An empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(text_or_empty(text_col), shingle).alias("bits")),
                    "simhash-fingerprints")
    owners = prints.groupBy("bits").agg(F.min("id").alias("first_id"))
    # Fingerprints are short but become 32 rows each, so adaptive execution may not merge their parts.
    spread = owners.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = (spread.select("bits", F.explode(anchors(F.col("bits"))).alias("anchor"))
              .groupBy("anchor").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1))
    links_within = F.pandas_udf(_links_within, "array<struct<a: long, b: long>>")
    links = groups.select(F.inline(links_within("members"))).distinct()

    parts = connected_components(links)
    owned = (owners.join(parts, owners.bits == parts.node, "left")
             .select("bits", "first_id", F.coalesce("component", "bits").alias("part")))
    smallest = owned.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = owned.join(smallest, "part").select("bits", "component_id")
    return prints.join(named, "bits").select(F.col("id").alias(id_col), F.col("bits").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates.
    Rows that repeat this id all stay, and so do rows without an id."""
    groups = near_duplicates(docs, id_col, text_col, shingle)
    kept = (groups.where((F.col(id_col) == F.col("component_id")) | F.col(id_col).isNull())
            .select(F.col(id_col).alias("_kept_id")).distinct())
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
