"""Repairs conversations so that user and assistant take turns, at the least cost.

A repaired conversation may open with a system message; then user and assistant alternate, from a
user to an assistant. Each message is kept, given the role whose turn it is, or deleted, and
messages may be inserted. A cost table, filled from the last message back, tells from every
message and role on what the rest costs at least.

Several repairs may cost the same. They are told apart by their audits, the letters of their
edits in order: the least audit counts. The edits that some cheapest repair makes are arcs of a
graph. Arcs that leave one node have different letters, so a node's least letter ranks them, and
each node points along that arc. Pointers over one, two, four and more edits then lay out the
audits of all conversations at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.llm.text import text_or_empty

BLANKS = " \t\n\x0b\x0c\r"
ROLES = ("", "system", "user", "assistant")
# What came last: nothing, a system, a user or an assistant message; and whose turn it then is.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
TURN = np.array([USER, USER, ASSISTANT, USER])
LETTERS = "DIKR"
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
AT_END = [0, 2 * INSERT, INSERT, 0]
NEVER = 1 << 40

PLAN_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURN_SCHEMA = "place long, role string, text string, edit string, turn long, sha256 string"


def _messages(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Messages with the keys that put them in order. Ties of ``turn`` are broken by role and hash."""
    role, text = text_or_empty(role_col), text_or_empty(text_col)
    return rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                       F.xxhash64(role, text).alias("hash"), F.xxhash64(F.lit(1), role, text).alias("hash2"))


def cheapest_edits(role: np.ndarray, cost: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The least cost and least audit of conversations that follow each other in the arrays.

    ``role`` tells each message's role as one of the constants above (0: another one), and
    ``cost`` what it costs to keep it.
    """
    convs = np.arange(len(lengths))
    last = np.cumsum(lengths) + convs  # a conversation has one place more than messages
    ends = np.zeros(last[-1] + 1, bool)
    ends[last] = True
    own, keep = np.zeros(len(ends), np.int64), np.full(len(ends), NEVER)
    own[~ends], keep[~ends] = role, cost
    in_turn = own[:, None] == TURN
    opens = own == SYSTEM

    left = np.zeros((len(ends) + 1, 4), np.int64)
    left[last] = AT_END
    by_length = last[np.argsort(-lengths, kind="stable")]
    for step, active in enumerate(np.cumsum(np.bincount(lengths)[::-1])[-2::-1], 1):
        at = by_length[:active] - step
        after, kept = left[at + 1], keep[at, None]
        best = np.minimum(after + DELETE, after[:, TURN] + kept + np.where(in_turn[at], 0, REROLE))
        best[:, NOTHING] = np.where(opens[at], np.minimum(best[:, NOTHING], after[:, SYSTEM] + keep[at]), best[:, NOTHING])
        for _ in range(2):
            best = np.minimum(best, best[:, TURN] + INSERT)
        left[at] = best

    here, after = left[:-1], left[1:]
    node = np.arange(here.size).reshape(here.shape)
    on, on_turn = node + 4, node - np.arange(4) + 4 + TURN
    kept = keep[:, None]
    opening = opens[:, None] & (np.arange(4) == NOTHING)
    arcs = [  # in the order of their letters
        (~ends[:, None] & (after + DELETE == here), on),
        (here[:, TURN] + INSERT == here, on_turn - 4),
        ((in_turn & (after[:, TURN] + kept == here)) | (opening & (after[:, [SYSTEM]] + kept == here)), np.where(opening, on + SYSTEM, on_turn)),
        (after[:, TURN] + kept + REROLE == here, on_turn)]
    letter = np.select([optimal for optimal, _ in arcs], range(4), 4).ravel()
    jump = np.select([optimal for optimal, _ in arcs], [to for _, to in arcs], node).ravel()

    starts = 4 * (last - lengths)
    path, conv, edits, reach = starts[letter[starts] < 4], convs[letter[starts] < 4], np.zeros((letter[starts] < 4).sum(), np.int64), 1
    while len(path):
        ahead = jump[path]
        more = letter[ahead] < 4
        if not more.any():
            break
        path, conv, edits = (np.concatenate(pair) for pair in ((path, ahead[more]), (conv, conv[more]), (edits, edits[more] + reach)))
        jump, reach = jump[jump], 2 * reach
    order = np.lexsort((edits, conv))
    written = np.frombuffer(LETTERS.encode(), np.uint8)[letter[path[order]]].tobytes().decode()
    bounds = np.cumsum([0, *np.bincount(conv, minlength=len(lengths))]).tolist()
    return left.ravel()[starts], [written[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def _plan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    lengths = batch["messages"].value_lengths().to_numpy().astype(np.int64)
    conv = np.repeat(np.arange(len(lengths)), lengths)
    flat = batch["messages"].flatten()
    role, blank, cut_off, hash1, hash2 = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("role", "blank", "cut_off", "hash", "hash2"))
    same = np.lexsort((np.arange(len(conv)), hash2, hash1, conv))  # equal messages in a row, the first one first
    again = (np.diff(conv[same]) == 0) & (np.diff(hash1[same]) == 0) & (np.diff(hash2[same]) == 0)
    repeated = np.zeros(len(conv), bool)
    repeated[same[1:][again]] = True
    repeated &= ~blank
    cut_off = cut_off & ~blank & ~repeated
    role = role.astype(np.int64)
    legal = (TURN[role[:-1]] == role[1:]) & (role[:-1] > 0)
    illegal = np.bincount(conv[1:][~legal & (np.diff(conv) == 0)], minlength=len(lengths))
    cost, audits = cheapest_edits(role, np.where(blank | repeated, NEVER, np.where(cut_off, CUT_OFF, 0)), lengths)
    faults = [np.bincount(conv[fault], minlength=len(lengths)) for fault in (blank, repeated, cut_off)]
    return pa.RecordBatch.from_arrays(
        [batch["conv"], batch["gaps"], *[pa.array(x, pa.int64()) for x in (*faults, illegal, cost)], pa.array(audits, pa.string())],
        ["conv", *[field.split()[0] for field in PLAN_SCHEMA.split(", ")]])


def repair_plans(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """For every conversation its faults and its cheapest repair.

    Messages are taken by ``turn_col``, nulls first. ``gaps`` counts the missing turns between the
    first and the last. ``blank`` messages have no text, ``duplicate`` ones came before with the
    same role, and ``truncated`` ones do not end with a full stop, exclamation or question mark;
    the first of these faults counts. ``illegal`` counts neighbours that may not follow each other.

    ``audit`` has a letter for each edit: D deletes a message (cost 2; blank and repeated ones
    have to go), I inserts an empty one (5), K keeps one, and R gives one the role whose turn it
    is (1). Keeping a truncated message costs 5 more.

    Null roles and texts count as empty strings, and rows with a null ``conv_col`` as one
    conversation. An empty table gives no rows. A task holds some 50 bytes for each message of a
    conversation, but never the texts.
    """
    text = F.rtrim("text", F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    message = F.struct("turn", F.col("role").alias("name"), "hash", "hash2", role.cast("int").alias("role"), (text == "").alias("blank"),
                       (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))
    held = _messages(rows, conv_col, turn_col, role_col, text_col).groupBy("conv").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    turns = F.array_compact(F.array_distinct("messages.turn"))
    gaps = F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns), F.lit(0)).cast("long")
    plans = held.select("conv", gaps.alias("gaps"), F.transform("messages", lambda m: m.dropFields("turn", "name")).alias("messages")).mapInArrow(
        lambda batches: (_plan_batch(batch) for batch in batches if batch.num_rows), f"conv {rows.schema[conv_col].dataType.simpleString()}, {PLAN_SCHEMA}")
    return plans.withColumnRenamed("conv", conv_col)


def _apply_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired messages of conversations that come in order, each after a row with its audit."""
    names = ["conv", *[field.split()[0] for field in TURN_SCHEMA.split(", ")]]
    conv, edits, came, place, seen = None, iter(""), NOTHING, 0, hashlib.sha256()
    out: list[tuple] = []

    def put(role: str, text: str, edit: str, turn: int | None) -> None:
        nonlocal place
        seen.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        out.append((conv, place, role, text, edit, turn, seen.hexdigest()))
        place += 1

    def insert() -> str | None:
        """Makes the insertions that are due and returns the next edit."""
        nonlocal came
        while (edit := next(edits, None)) == "I":
            came = int(TURN[came])
            put(ROLES[came], "", "I", None)
        return edit

    def written(kinds: pa.Schema) -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)
        out.clear()
        return batch

    kinds = None
    for batch in batches:
        kinds = [batch.schema.field("conv").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for one, audit, turn, role, text in zip(*(batch[name].to_pylist() for name in ("conv", "audit", "turn", "role", "text")), strict=True):
            if audit is not None:
                insert()
                conv, edits, came, place, seen = one, iter(audit), NOTHING, 0, hashlib.sha256()
                continue
            edit = insert()
            if edit == "R":
                role = ROLES[TURN[came]]
            if edit != "D":
                came = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                put(role, text, edit, turn)
        yield written(kinds)
    if kinds:
        insert()
        yield written(kinds)


def repaired_messages(rows: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """The messages of all conversations after the repairs that :func:`repair_plans` found for the same rows.

    ``place`` counts them from 0, ``edit`` tells what was done to each and ``turn`` where it came
    from (null if inserted). ``sha256`` is of all ``role:text`` lines up to the message, so the last
    one's stands for the conversation. A conversation that loses all messages has no rows.

    Every text is shuffled once. Conversations pass through their tasks message by message, so
    even a very long one is never held whole.
    """
    messages = _messages(rows, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    audits = plans.select(F.col(conv_col).alias("conv"), "audit")
    order = ["conv", F.col("audit").isNull(), "turn", "role", "hash", "hash2"]
    kind = rows.schema[conv_col].dataType.simpleString()
    return (messages.unionByName(audits, allowMissingColumns=True).repartition("conv").sortWithinPartitions(*order)
            .select("conv", "audit", "turn", "role", "text").mapInArrow(_apply_plans, f"conv {kind}, {TURN_SCHEMA}").withColumnRenamed("conv", conv_col))
