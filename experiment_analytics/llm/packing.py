"""Packing documents into sequences of a fixed number of tokens, by patterns of lengths.

Only the histogram of lengths decides. Patterns of a few lengths that fill a sequence are
listed on a coarse grid, and non-negative least squares finds how often to repeat each so that
together they use up the histogram. The repeats are rounded down, and what is left is packed by
best fit, longest first. The result is a short list of exact patterns with repeat counts,
whatever the number of documents; each document then finds its place by its rank among those
of its length.
"""

from __future__ import annotations

import bisect
import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.llm.text import stored, text_or_empty
from experiment_analytics.llm.tokens import in_portions, text_encoder

GRID = 64
MOST_IN_PATTERN = 4
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 0) -> DataFrame:
    """The token sequence of every text (null: empty) with its end id, cut into pieces of
    ``capacity`` tokens if it is longer; the first piece takes what is left over. Null ids stay null."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, end_id)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for some in in_portions(texts):
                ids, ends = encoder.encode(texts[some])
                raw, sizes = ids.astype("<u4"), np.diff(ends)
                count = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                stop = sizes[owner] - (count[owner] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["id"].take(pa.array(some.start + owner)), "piece": piece.astype(np.int32),
                    "start": start, "length": stop - start,
                    "ids_crc32": [zlib.crc32(raw[a:b]) for a, b in zip(ends[owner] + start, ends[owner] + stop, strict=True)]})

    return docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).mapInArrow(pieces, PIECE_SCHEMA)


@functools.cache
def _grid_patterns(total: int, parts: int, most: int) -> list[tuple[int, ...]]:
    """All falling tuples of up to ``parts`` numbers from 1 to ``most`` that sum to ``total``."""
    if total == 0:
        return [()]
    if parts == 0:
        return []
    return [(first, *rest) for first in range(min(total, most), 0, -1) if first * parts >= total
            for rest in _grid_patterns(total - first, parts - 1, first)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises ``|a x - b|``, by growing the set of positive entries one by one."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        if gain.max(initial=0) <= 1e-9 * max(1.0, np.abs(b).max(initial=0)):
            break
        used[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
        x = trial
    return x


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences to fill with each; uses up the histogram."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    grid = min(GRID, capacity)
    edges = [-(-capacity * i // grid) for i in range(grid + 1)]
    cell = np.searchsorted(edges, np.arange(capacity + 1), side="left")  # lengths are rounded up
    patterns = _grid_patterns(grid, MOST_IN_PATTERN, grid)
    uses = np.zeros((grid + 1, len(patterns)))
    for i, pattern in enumerate(patterns):
        np.add.at(uses[:, i], list(pattern), 1)
    repeats = non_negative_least_squares(uses[1:], np.bincount(cell, left, grid + 1)[1:])

    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free space

    def largest(low: int, high: int, taken: list[int]) -> int:
        """The longest length over ``low`` and up to ``high`` of which some are left, else 0."""
        for length in range(high, low, -1):
            if left[length] > taken.count(length):
                return length
        return 0

    for i in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[i])
        while wanted > 0:
            chosen: list[int] = []
            for part in patterns[i][:-1]:
                chosen.append(largest(edges[part - 1], edges[part], chosen))
            free = capacity - sum(chosen)
            chosen.append(largest(max(0, free - 2 * capacity // grid), free, chosen))  # the last one fills up
            if 0 in chosen:
                break
            times = min(wanted, *(int(left[n]) // chosen.count(n) for n in chosen))
            for n in chosen:
                left[n] -= times
            groups.setdefault(capacity - sum(chosen), []).append((tuple(chosen), times))
            wanted -= times

    spaces = sorted(groups)
    def keep(pattern: tuple[int, ...], times: int) -> None:
        if times:
            space = capacity - sum(pattern)
            if space not in groups:
                bisect.insort(spaces, space)
            groups.setdefault(space, []).append((pattern, times))

    for length in range(capacity, 0, -1):
        while left[length]:
            if (at := bisect.bisect_left(spaces, length)) == len(spaces):
                each = capacity // length
                keep((length,) * each, int(left[length]) // each)
                keep((length,) * (int(left[length]) % each), int(left[length] % each > 0))
                left[length] = 0
                break
            pattern, times = groups[space := spaces[at]].pop()
            if not groups[space]:
                del groups[space], spaces[at]
            here = min(times, int(left[length]))
            left[length] -= here
            keep((*pattern, length), here)
            keep(pattern, times - here)
    return [item for _, found in sorted(groups.items()) for item in found]


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of ``capacity`` as the
    patterns allow, each filled from 0 without gaps.

    Lengths must lie between 1 and ``capacity``. ``order`` settles which piece of a length goes
    where. The driver sees the histogram, at most one row per length.
    """
    ranked = stored(pieces.withColumn("_part", F.spark_partition_id()), "packing-pieces")
    counts = ranked.groupBy("_part", F.col(length_col).alias("_length")).agg(F.count("*").alias("_count"))
    histogram = {row[0]: row[1] for row in counts.groupBy("_length").agg(F.sum("_count")).collect()}

    slots, ranks, sequence = [], dict.fromkeys(histogram, 0), 0
    for pattern, times in plan_patterns(histogram, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, ranks[length], ranks[length] + times, sequence - ranks[length], offset))
            ranks[length] += times
            offset += length
        sequence += times
    places = ranked.sparkSession.createDataFrame(slots, "_length long, _from long, _to long, _shift long, offset long")

    # The rank among all pieces of a length: within the part that holds it, plus the parts before.
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "_length", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part", "_length").orderBy(*order)) - 1
    return (ranked.withColumn("_length", F.col(length_col).cast("long")).withColumn("_within", within)
            .join(before, ["_part", "_length"]).withColumn("_rank", F.col("_before") + F.col("_within"))
            .join(F.broadcast(places), "_length").where("_rank >= _from and _rank < _to")
            .select(*pieces.columns, (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, **columns) -> DataFrame:
    """Every document of ``docs`` as pieces packed into sequences of ``capacity`` tokens; see
    :func:`token_pieces` for the columns and :func:`pack` for the places. Repeated rows are
    packed as often as they come; an empty table gives an empty result."""
    return pack(token_pieces(docs, tokenizer_path, capacity, **columns), capacity)
