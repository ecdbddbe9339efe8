"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue in a shuffled order. A document's virtual finish time is the
amount of text its source has sent up to and with it, divided by the source's target. All
documents are then put in order of that time, and the mixture is the part up to the total
budget: at every point of it, each source has sent its share.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.llm.text import stored, text_or_empty, word_count

# Running sums are taken per slice of a source's shuffled order and then over the slices, so a
# source of any size is spread over this many tasks.
SLICES = 4096


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                   max_repeats: float) -> dict[str | None, float]:
    """The amount to take of each source.

    Sources in code-point order, null last, get ``weights`` in turn. Together they get ``share``
    times all sizes. No target exceeds ``max_repeats`` times the source's size; what is over goes
    to the other sources by weight, until all fit.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    free = list(names)
    while free:
        unit = left / sum(weight[name] for name in free)
        full = [name for name in free if weight[name] * unit > max_repeats * sizes[name]]
        for name in full or free:
            targets[name] = max_repeats * float(sizes[name]) if full else weight[name] * unit
        if not full:
            break
        left -= sum(targets[name] for name in full)
        free = [name for name in free if name not in full]
    return targets


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                seed: int = 0) -> DataFrame:
    """One row per document: the id, ``size`` in words, ``source_size``, ``target`` (both of its
    source), ``turns`` (the virtual time of each copy that the mixture takes) and ``taken``
    (size times copies).

    The targets sum to the total budget of ``share`` times all words, see
    :func:`source_targets`. All copies are put in order of their finish times, and the mixture
    ends where the next one would exceed the budget: near time 1, when all sources have sent
    their targets. A source that sends more than it has starts over, at most ``max_repeats`` times.
    The order depends on ids and ``seed`` alone, so reruns agree. Null texts and texts without
    words have size 0 and are never taken. A null source is a source. An empty table gives an
    empty result. The driver sees one row per source.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col(id_col))
    queue = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))  # null is a source of its own
    sized = stored(docs.select(F.col(id_col).alias("id"), queue.alias("queue"),
                               word_count(text_or_empty(text_col)).alias("size"), shuffled.alias("place"),
                               F.pmod(shuffled, F.lit(SLICES)).alias("slice")), "mixing-sizes")

    slices = sized.groupBy("queue", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = {row.queue[1:] if row.queue else None: row.size
             for row in slices.groupBy("queue").agg(F.sum("slice_size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, max_repeats)
    by_source = sized.sparkSession.createDataFrame(
        [("" if name is None else f"={name}", sizes[name], targets[name]) for name in sizes],
        "queue string, source_size long, target double")

    earlier = Window.partitionBy("queue").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("queue", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    within = (Window.partitionBy("queue", "slice").orderBy("place", "id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = (sized.join(slices, ["queue", "slice"]).join(F.broadcast(by_source), "queue")
              .withColumn("sent", F.col("before") + F.sum("size").over(within)))

    times = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: (F.col("sent") + n * F.col("source_size")) / F.col("target"))
    turns = F.when(F.col("size") > 0, times).otherwise(F.array().cast("array<double>"))
    queued = stored(queued.select("id", "place", "size", "source_size", "target", turns.alias("turns")), "mixing-turns")
    fits = _within_budget(queued, sum(targets.values()))
    return (queued.withColumn("turns", F.filter("turns", lambda turn: fits(turn, F.col("place"))))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "turns",
                    (F.col("size") * F.size("turns")).alias("taken")))


def _time_slice(turn: Column) -> Column:
    """The part of the global order that a time lies in; all that comes long after the budget is one part."""
    return F.least(F.floor(turn * SLICES), F.lit(4 * SLICES)).cast("long")


def _within_budget(queued: DataFrame, budget: float) -> Callable[[Column, Column], Column]:
    """Whether a turn comes before the point of the global order at which ``budget`` words are full.

    Whole slices of time are summed first. Only the slice in which the budget ends is sorted.
    """
    sent = queued.select(F.explode("turns").alias("turn"), "place", "size")
    slices = sent.groupBy(_time_slice(F.col("turn")).alias("slice")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    over = slices.withColumn("upto", upto).where(F.col("upto") > budget).orderBy("slice").first()
    if over is None:
        return lambda turn, place: F.lit(True)
    order = Window.orderBy("turn", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (sent.where(_time_slice(F.col("turn")) == over.slice).withColumn("upto", F.sum("size").over(order) + (over.upto - over.words))
            .where(F.col("upto") <= budget).agg(F.max(F.struct("turn", "place")).alias("last")).first().last)

    def fits(turn: Column, place: Column) -> Column:
        earlier = _time_slice(turn) < over.slice
        if last is None:
            return earlier
        return earlier | ((_time_slice(turn) == over.slice) & ((turn < last.turn) | ((turn == last.turn) & (place <= last.place))))
    return fits


def mixture(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as :func:`mix_sources` takes it, in
    global order of virtual time. The columns are those of ``docs``.

    If an id is repeated, each of its rows comes as often as the one that comes last. Rows
    without an id count as repeats of each other."""
    turns = (mix_sources(docs, id_col=id_col, **options)
             .groupBy(F.col(id_col).alias("_taken_id")).agg(F.max("turns").alias("turns"))
             .select("_taken_id", F.explode("turns").alias("_turn")))
    rows = docs.select(F.struct("*").alias("_row"))  # as one value, no column of it can clash
    return (rows.join(turns, F.col("_row")[id_col].eqNullSafe(F.col("_taken_id")))
            .repartitionByRange("_turn", "_taken_id").sortWithinPartitions("_turn", "_taken_id")
            .select("_row.*"))
