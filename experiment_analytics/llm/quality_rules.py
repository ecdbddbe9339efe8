"""Quality rules: a learned decision list over plain statistics of a text.

The list holds the rules by which documents are turned away: conjunctions of thresholds such as
``symbols_per_word >= 0.3 and mean_word_length < 9``. Each is grown on labelled statistics one
threshold at a time, pruned on others held back for that, and kept only if it is nearly always
right there; documents it covers are then set aside and the next rule is grown. The list runs as
one conditional expression over columns that Spark computes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from experiment_analytics.llm.text import SPACE, WORD, text_or_empty

WINDOW = 5
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations")


def with_statistics(docs: DataFrame, text_col: str = "text", prefix: str = "_q_") -> DataFrame:
    """``docs`` with one long column per name in :data:`COUNTS`, named ``prefix`` + name.

    Words are runs of characters other than ASCII white space, and a null text has none.
    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words``
    counts words in five-word windows that occur twice or more in the text, the first included;
    windows are compared by 64-bit hash within their text.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    def only(characters: str) -> Column:
        return F.char_length(F.regexp_replace(c("text"), f"[^{characters}]+", "")).cast("long")

    def window_hash(i: Column) -> Column:
        return F.xxhash64(*[F.get(c("words"), i + k) for k in range(WINDOW)])

    none = F.array().cast("array<struct<hash: long, place: int>>")
    last = F.size(c("words")) - WINDOW
    text = docs.withColumn(prefix + "text", text_or_empty(text_col)).withColumns({
        prefix + "words": F.regexp_extract_all(c("text"), F.lit(WORD), F.lit(0)),
        prefix + "lines": F.filter(F.split(c("text"), "\n"), lambda line: line.rlike(WORD))})
    counted = text.withColumns({
        prefix + "n_words": F.size(c("words")).cast("long"),
        prefix + "word_chars": F.char_length(F.regexp_replace(c("text"), f"[{SPACE}]+", "")).cast("long"),
        prefix + "n_symbols": only(SYMBOLS), prefix + "n_capitals": only("A-Z"), prefix + "n_exclamations": only("!?"),
        prefix + "n_lines": F.size(c("lines")).cast("long"),
        prefix + "n_dup_lines": (F.size(c("lines")) - F.size(F.array_distinct(c("lines")))).cast("long"),
        prefix + "windows": F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window_hash))
        .otherwise(F.array().cast("array<long>"))})
    # Only texts in which some window comes twice are sorted: equal windows then lie side by side.
    repeated = F.size(F.array_distinct(c("windows"))) < F.size(c("windows"))
    ordered = counted.withColumn(prefix + "sorted", F.when(repeated, F.sort_array(F.transform(
        c("windows"), lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))).otherwise(none))
    twice = F.filter(c("sorted"), lambda w, i: (w.hash == F.get(c("sorted"), i - 1).hash) | (w.hash == F.get(c("sorted"), i + 1).hash))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda w: w.place)),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda so_far, at: F.struct((at + WINDOW).alias("end"), (so_far.words + at + WINDOW - F.greatest(at, so_far.end)).alias("words")),
        lambda so_far: so_far.words)
    # The one-row array keeps the optimiser from copying these expressions into later filters.
    counts = ordered.withColumn(prefix + "n_repeat_words", covered).withColumn(
        prefix + "counts", F.array(F.struct(*[c(name) for name in COUNTS])))
    return counts.select(*docs.columns, F.inline_outer(prefix + "counts"))


def base_failed(prefix: str = "_q_") -> Column:
    """Too short to judge, or more than a fifth of it repeats."""
    return (F.col(prefix + "n_words") < 10) | (100 * F.col(prefix + "n_repeat_words") > 20 * F.col(prefix + "n_words"))


def measures(prefix: str = "_q_") -> dict[str, Column]:
    """What the rules may set thresholds on."""
    words, lines = F.greatest(F.col(prefix + "n_words"), F.lit(1)), F.greatest(F.col(prefix + "n_lines"), F.lit(1))
    return {
        "words": F.col(prefix + "n_words").cast("double"), "mean_word_length": F.col(prefix + "word_chars") / words,
        "symbols_per_word": F.col(prefix + "n_symbols") / words, "exclamations_per_word": F.col(prefix + "n_exclamations") / words,
        "capitals_per_character": F.col(prefix + "n_capitals") / F.greatest(F.col(prefix + "word_chars"), F.lit(1)),
        "repeated_line_share": F.col(prefix + "n_dup_lines") / lines, "repeated_word_share": F.col(prefix + "n_repeat_words") / words}


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.measure] >= self.threshold) == self.at_least

    def column(self, of: dict[str, Column]) -> Column:
        return of[self.measure] >= self.threshold if self.at_least else of[self.measure] < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, row: dict) -> bool:
    return all(condition.holds(row) for condition in rule)


def _counts(rule: Rule, rows: list[dict]) -> tuple[int, int]:
    """Bad and good rows that the rule covers."""
    covered = [row["bad"] for row in rows if _covers(rule, row)]
    return sum(covered), len(covered) - sum(covered)


def _grow(rows: list[dict], names: list[str], most_conditions: int, cuts: int) -> Rule:
    """Add the condition that gains most information about bad rows until no good row is covered."""
    rule: Rule = ()
    while len(rule) < most_conditions and 0 < sum(row["bad"] for row in rows) < len(rows):
        bad = sum(row["bad"] for row in rows)
        before, best = math.log2(bad / len(rows)), (0.0, None)
        for name in names:
            values = sorted((row[name], row["bad"]) for row in rows)
            bad_below, total = 0, len(values)
            step = max(1, total // cuts)
            next_cut = step
            for i in range(1, total):
                bad_below += values[i - 1][1]
                if values[i][0] == values[i - 1][0] or (i < next_cut and values[i][1] == values[i - 1][1]):
                    continue
                next_cut = i + step
                for at_least, hits, size in ((True, bad - bad_below, total - i), (False, bad_below, i)):
                    if hits and (gain := hits * (math.log2(hits / size) - before)) > best[0]:
                        best = (gain, Condition(name, at_least, (values[i][0] + values[i - 1][0]) / 2))
        if best[1] is None:
            break
        rule += (best[1],)
        rows = [row for row in rows if best[1].holds(row)]
    return rule


def learn_rules(rows: list[dict], precision: float = 0.95, most_rules: int = 8, most_conditions: int = 3, cuts: int = 64) -> list[Rule]:
    """Rules that cover bad rows, in order; ``rows`` hold the measures and ``bad`` (0 or 1).

    Every third row is held back to prune a rule: of its beginnings the one with the best balance
    there stays. Learning ends when a rule is right less often than ``precision``, or when there
    are too few bad rows to tell.
    """
    names = sorted(set().union(*rows) - {"bad"}) if rows else []
    rules: list[Rule] = []
    while len(rules) < most_rules:
        growing, pruning = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule = _grow(growing, names, most_conditions, cuts)
        if not rule:
            break
        def worth(part: Rule) -> float:
            bad, good = _counts(part, pruning)
            return (bad - good) / (bad + good) if bad + good else -1.0
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)
        (bad, good), (held_bad, held_good) = _counts(rule, rows), _counts(rule, pruning)
        if held_bad < 2 or bad < precision * (bad + good) or held_bad < precision * (held_bad + held_good):
            break
        rules.append(rule)
        rows = [row for row in rows if not _covers(rule, row)]
    return rules


def deciding_rule(rules: list[Rule], prefix: str = "_q_") -> Column:
    """The number (from 1) of the first rule that a row with statistics meets, else null."""
    of, chosen = measures(prefix), None
    for number, rule in enumerate(rules, 1):
        meets = rule[0].column(of)
        for condition in rule[1:]:
            meets = meets & condition.column(of)
        chosen = F.when(meets, number) if chosen is None else chosen.when(meets, number)
    return F.lit(None).cast("int") if chosen is None else chosen


def rules_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", fitted_docs: int = 4000, **options) -> list[Rule]:
    """Rules learned from at most ``fitted_docs`` labelled documents that pass :func:`base_failed`,
    drawn by the hash of their ids. Label 0 is bad; null labels are left out. Without labels there
    are no rules. Of rows that repeat an id and its label, the smallest text counts."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), (F.col(label_col) == 0).cast("int").alias("bad"))
    drawn = known.orderBy(F.xxhash64("_id"), "_id").limit(fitted_docs)
    some = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(drawn), F.col("id") == F.col("_id")).groupBy("id", "bad").agg(F.min("text").alias("text")))
    rows = (with_statistics(some).where(~base_failed())
            .select("id", "bad", *[column.alias(name) for name, column in measures().items()]).collect())
    ordered = [row.asDict() for row in sorted(rows)]
    return learn_rules([{name: value for name, value in row.items() if name != "id"} for row in ordered], **options)


def judge_documents(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the statistics of the base check, ``base_failed``, ``kept``, the other statistics of
    :data:`COUNTS` and ``rule``, the number of the rule that turned the document away, else null.

    A null text has no words, so it fails the base check. Repeated rows are judged alike, and an
    empty table gives no rows.
    """
    judged = with_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    counts = {name: F.col("_q_" + name).alias(name) for name in COUNTS}
    base = [counts.pop(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    found = judged.select(F.col("id").alias(id_col), *base, base_failed().alias("base_failed"), deciding_rule(rules).alias("rule"), *counts.values())
    kept = (~F.col("base_failed") & F.col("rule").isNull()).alias("kept")
    return found.select(id_col, *found.columns[1:6], "base_failed", kept, *counts, "rule")


def keep_good_documents(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that neither the base check nor a rule turns away."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return with_statistics(rows).where(~base_failed() & deciding_rule(rules).isNull()).select("row.*")
