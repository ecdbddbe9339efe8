"""How far the vocabulary of each source is from the others of its language.

A term's share of a source is its smoothed relative frequency, in billionths. It depends on the
term's count alone, so all terms with one count in a source share one value. The terms of a
language are numbered, and for each source and count a bitmap holds the numbers of the terms that
have it. Of two sources, the bits that two bitmaps have in common count the terms with one count
here and another there: that many terms add the same amount to the divergence. Terms that one of
them lacks are the rest of the other's bitmaps.

Bitmaps come in words of 64 terms, so they stay short where a source has few terms, and every
word is compared by itself. All sums are of whole numbers, and exact.
"""

from __future__ import annotations

import collections
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.llm.text import stored, text_or_empty

SHARES = 1_000_000_000
# Terms are runs of ASCII letters and of all characters beyond ASCII; byte by byte that holds in UTF-8 too.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
COUNTS = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "count": pa.int64(), "docs": pa.int64()})
# Sources are compared in bunches of so many, for about so many terms at a time.
BUNCH = 32
BLOCK_TERMS = 4096
# A table of sources up to this many rows is sent to every task, a larger one is shuffled.
BROADCAST_SOURCES = 100_000


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per source and term of a batch of texts: how often it comes, and in how many texts."""
    for batch in batches:
        groups: dict[tuple[str, str], int] = {}
        terms, counts, sizes, owners = [], [], [], []
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            own = collections.Counter(text.encode().translate(TERM_BYTES).split())
            terms += own
            counts += own.values()
            sizes.append(len(own))
            owners.append(groups.setdefault((lang, source), len(groups)))
        if not terms:
            continue
        coded = pa.array(terms, pa.binary()).dictionary_encode()
        cells = np.repeat(np.array(owners, np.int64), sizes) * len(coded.dictionary) + coded.indices.to_numpy()
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        owner, code = np.divmod(cells[starts], len(coded.dictionary))
        langs, sources = (pa.array(names, pa.string()).take(pa.array(owner)) for names in zip(*groups, strict=True))
        yield pa.RecordBatch.from_arrays([
            langs, sources, coded.dictionary.take(pa.array(code)).cast(pa.string()),
            pa.array(np.add.reduceat(np.array(counts, np.int64)[order], starts)),
            pa.array(np.diff(starts, append=len(cells)))], schema=COUNTS)


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term; the product may exceed a long, so it is a decimal."""
    return F.expr(f"1 + (cast({SHARES} as decimal(38,0)) * ({count} + 1)) div {total}")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same of arrays: a long division by thousands, in which nothing exceeds a long."""
    rest, found = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + digits
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _joint_sums(table: pa.Table) -> pa.Table:
    """What the terms of one block add to the divergence of each pair of sources, beyond what they
    would add if no source had them.

    Rows without bits name the sources of the two bunches that are compared.
    """
    bunches = {table["low"][0].as_py(), table["high"][0].as_py()}
    number, total, word, count, bunch = (table[name].to_numpy() for name in ("number", "total", "word", "count", "bunch"))
    bits = table["bits"].to_numpy().view(np.uint64)
    heads = np.flatnonzero(count == 0)
    heads = heads[np.argsort(number[heads])]
    none = shares(count[heads] * 0, total[heads])  # the share of a term that a source lacks
    lacking = divergence(none[:, None], none)
    held = np.flatnonzero(count)
    held = held[np.lexsort((number[held], word[held]))]
    source, p, bits, word = np.searchsorted(number[heads], number[held]), shares(count[held], total[held]), bits[held], word[held]
    sums = np.zeros(lacking.shape, np.int64)
    starts = np.flatnonzero(np.diff(word, prepend=-1) | np.diff(source, prepend=-1))
    ends = np.append(starts[1:], len(word))
    of_word = {}
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        of_word.setdefault(word[a], []).append((a, b))
    for runs in of_word.values():
        first, last = runs[0][0], runs[-1][1]
        theirs, others = source[first:last], p[first:last]
        bounds = np.array([a - first for a, _ in runs])
        for a, b in runs:
            one, mine = source[a], p[a:b, None]
            # Terms that only this source has, against every other source; and the other way round.
            size = np.bitwise_count(bits[a:b]).astype(np.int64)
            sums[one] += size @ (divergence(mine, none) - lacking[one])
            sums[:, one] += size @ (divergence(none, mine) - lacking[:, one])
            # Terms that both have: their own cell instead of the two that were counted above.
            both = np.bitwise_count(bits[a:b, None] & bits[first:last]).astype(np.int64)
            change = divergence(mine, others) - divergence(mine, none[theirs]) - divergence(none[one], others) + lacking[one, theirs]
            sums[one, theirs[bounds]] += np.add.reduceat((both * change).sum(0), bounds)
    place = bunch[heads]
    wanted = (place[:, None] != place) if len(bunches) > 1 else np.ones(sums.shape, bool)
    a, b = np.nonzero(wanted & ~np.eye(len(heads), dtype=bool))
    return pa.table({"lang": pa.repeat(table["lang"][0], len(a)), "number": number[heads][a], "other": number[heads][b], "sum": sums[a, b]})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    ``part`` is ``pair`` for the divergence from each other source of the language, and ``term``
    for the ``top_terms`` terms that the source uses most beyond the language as a whole. With
    the shares p here and q there, a term adds ``(p - q)**2 / q``, rounded down. Only terms in
    ``least_docs`` documents of the language count; letters A-Z are lower-cased.

    Null texts, languages and sources count as empty strings. A source without terms has pairs
    but no terms, and a language without terms has a divergence of 0. Repeated rows count as
    often as they come. An empty table gives no rows.
    """
    rows = docs.select(text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source"), text_or_empty(text_col).alias("text"))
    schema = "lang string, source string, term string, count long, docs long"
    counts = rows.mapInArrow(_term_counts, schema).groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    # A term has at most one entry per source. Terms that are equally common get numbers in a row,
    # so that few bitmaps have bits in each word.
    terms = stored(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"),
                                                      F.collect_list(F.struct("source", "count")).alias("sources"))
                   .where(F.col("docs") >= least_docs).sortWithinPartitions("lang", F.desc("total"), "term")
                   .select("lang", "term", "total", "sources", F.monotonically_increasing_id().alias("id")), "term-counts")
    cells = terms.select("lang", "term", "total", "id", F.inline("sources"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_count"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("count").alias("own_count"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = stored(rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0).select(
        "lang", "source", number.alias("number"), "terms", (F.col("own_count") + F.col("terms")).alias("total"),
        (F.col("lang_count") + F.col("terms")).alias("lang_total")), "sources")
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)

    p, q = _share("count", "total"), _share("lang_term_count", "lang_total")
    above = (cells.withColumnRenamed("total", "lang_term_count").join(sources, ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = (above.select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))
           .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))

    joint = _pair_sums(cells, sources).groupBy("lang", "number", "other").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    others = sources.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("total").alias("other_total"))
    pairs = sources.join(others, "lang").where("number != other").join(joint, ["lang", "number", "other"], "left")
    none = pairs.where("terms > 0").select("lang", "source", "item", "terms", "sum", _share("0", "total").alias("p"), _share("0", "other_total").alias("q"))
    values = none.select("lang", "source", "item", (F.coalesce("sum", F.lit(0)) + F.expr("terms * ((p - q) * (p - q) div q)")).cast("long").alias("value"))
    values = values.unionByName(pairs.where("terms = 0").select("lang", "source", "item", F.lit(0).cast("long").alias("value")))
    ranked = values.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_value))
    return ranked.unionByName(top)


def _pair_sums(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """The bitmaps of all sources and counts, and from them the sums of :func:`_joint_sums`."""
    word, bit = F.shiftright("id", 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(F.lit(63)).cast("int"))
    bitmaps = cells.groupBy("lang", word.alias("word"), "source", "count").agg(F.bit_or(bit).alias("bits"))
    numbered = sources.select("lang", "source", "number", "total", F.floor(F.col("number") / BUNCH).alias("bunch"),
                              F.ceil(F.col("terms") / BLOCK_TERMS).alias("blocks"))
    place = ["lang", "block", "number", "total", "bunch"]
    held = bitmaps.join(numbered, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("word"), "blocks")).select(*place, "word", "count", "bits")
    none = F.lit(0).cast("long")
    heads = (numbered.where("blocks > 0").withColumn("block", F.explode(F.sequence(none, F.col("blocks") - 1)))
             .select(*place, none.alias("word"), none.alias("count"), none.alias("bits")))
    # Each bunch of sources meets itself and every other one, in a group of its own.
    bunches = sources.groupBy("lang").agg(F.floor(F.max("number") / BUNCH).alias("last"))
    met = held.unionByName(heads).join(bunches, "lang").select("*", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("partner"))
    met = met.select(*held.columns, F.least("bunch", "partner").alias("low"), F.greatest("bunch", "partner").alias("high"))
    return met.groupBy("lang", "block", "low", "high").applyInArrow(_joint_sums, "lang string, number int, other int, sum long")
