"""Which licences a text names, and how far they restrict its reuse.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a single pass over the
words of a text. A tag is followed by a licence expression such as ``(MIT OR GPL-2.0) AND CC-BY-4.0``,
which is evaluated with two stacks, by the shunting-yard algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.llm.text import text_or_empty

# Words are runs of ASCII letters, digits and all characters beyond ASCII; byte by byte that holds in UTF-8 too.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Phrases that are always counted, and the licence each stands for.
COUNTED = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# More phrases that tell a licence.
NOTICES = {
    "mit license": "mit", "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc by nc": "cc-by-nc",
    "cc0": "cc0", "creative commons zero": "cc0", "public domain": "public-domain", "unlicense": "unlicense",
}
# Words that come before a licence expression.
TAGS = ("spdx license identifier", "license expression")
_EXPRESSIONS = re.compile(r"(?:SPDX-License-Identifier|License-Expression)\s*:([^\n]*)", re.I)
_TOKENS = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*|\S")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# How far each licence restricts reuse, from 0 (not at all) to 1 (not allowed).
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0,
    "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.1,
    "cc-by": 0.2, "mpl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.8, "cc-by-nd": 0.9, "reserved": 1.0}
UNKNOWN_RESTRICTION = 0.5

SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def licence_label(name: str) -> str:
    """The licence of an identifier such as ``GPL-2.0-only``: the longest known name it starts with, else itself."""
    name = name.lower()
    known = [label for label in RESTRICTION if name == label or name.startswith((f"{label}-", f"{label}+"))]
    return max(known, key=len, default=name)


def evaluate_expression(text: str) -> tuple[set[str], float] | None:
    """The licences of the expression that ``text`` starts with, and its restriction; None if there is none.

    Of licences joined by OR a user may choose the least restrictive one; of those joined by AND
    all hold. An exception after WITH halves what its licence restricts. Text after the
    expression is left alone, and a bracket that is never closed ends with it.
    """
    labels: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": left / 2}[operator])

    operand_next = True
    for token in _TOKENS.findall(text):
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token[0].isalnum() and word not in PRECEDENCE:
                if waiting[-1:] != ["with"]:  # else it names an exception
                    labels.add(licence_label(token.rstrip(".:")))
                values.append(RESTRICTION.get(licence_label(token.rstrip(".:")), UNKNOWN_RESTRICTION))
                operand_next = False
            else:
                break
        elif word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand_next:  # an operator or bracket at the end has nothing to act on
        while waiting and (waiting[-1] == "(" or len(values) <= sum(w != "(" for w in waiting)):
            waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return (labels, values[0]) if values else None


def phrase_automaton(counted: dict[str, str], notices: dict[str, str]):
    """Finds every phrase and tag in text whose words have one blank before and after each."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in {*counted, *notices, *TAGS}:
        automaton.add_word(f" {phrase} ", (phrase, counted.get(phrase), counted.get(phrase) or notices.get(phrase)))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton) -> tuple[int, int, int | None, int | None, str, str, float]:
    """One text's row of :data:`SCHEMA`."""
    words = text.encode().translate(WORD_BYTES).split()
    plain = f" {b' '.join(words).decode()} "
    places, base, labels, tagged = [], set(), set(), False
    for end, (phrase, counted, label) in automaton.iter(plain):
        if counted:
            places.append(end - len(phrase) - 1)
            base.add(counted)
        if label:
            labels.add(label)
        else:
            tagged = True
    restrictions = [RESTRICTION.get(label, UNKNOWN_RESTRICTION) for label in labels]
    if tagged:
        for found in filter(None, map(evaluate_expression, _EXPRESSIONS.findall(text))):
            labels |= found[0]
            restrictions.append(found[1])
    first, last = (plain.count(" ", 0, pick(places)) if places else None for pick in (min, max))
    return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), max(restrictions, default=0.0))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counted: dict[str, str] = COUNTED,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """``id_col`` and what each whole text says about its licence.

    ``n_base`` counts the places of the ``counted`` phrases, and ``first_word`` and ``last_word``
    are the first and last word at which one starts, from 0, or null. ``base_labels`` names their
    licences; ``labels`` adds those of other notices and of licence expressions. ``score`` is the
    strongest restriction of all that was found, 0 if nothing was. Letters A-Z are lower-cased.

    A null text counts as empty and names nothing. Repeated rows give equal results, and an empty
    table gives no rows.
    """
    names = [id_col, *[field.split()[0] for field in SCHEMA.split(", ")]]
    kinds = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[field.split()[1]] for field in SCHEMA.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton(counted, notices)
        for batch in batches:
            rows = [scan_text(text, automaton) for text in batch.column(1).to_pylist()]
            if rows:
                found = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *found], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), text_or_empty(text_col).alias("text")).mapInArrow(scan, f"`{id_col}` {id_type}, {SCHEMA}")
