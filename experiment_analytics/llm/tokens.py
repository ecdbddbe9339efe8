"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
import re
import sys
import types
from collections.abc import Iterator, Sequence

import numpy as np

# Characters that byte-level tokenizers split at as white space.
_BLANKS = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,!?;:#$%&*|"
# Pieces that a byte-level tokenizer never merges across: letters up to a mark or a blank, else
# all up to a blank, each with the single blank before it; and runs of blanks.
_PIECES = re.compile(f" ?[{_LETTERS}]+(?=[{_MARKS}{_BLANKS}])| ?[^{_BLANKS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]")
_WORD = re.compile(f" ?[{_LETTERS}]+")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[int, str]:
    """How a byte-level vocabulary spells the blank and each letter of ``_LETTERS``: one character
    per UTF-8 byte, itself where that is visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    spelled = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return {ord(c): "".join(spelled[b] for b in c.encode()) for c in map(chr, range(256)) if re.match(f"[ {_LETTERS}]", c)}


def text_encoder(path: str, end_id: int = 0) -> TextEncoder:
    """The encoder of this process for a tokenizer file.

    Tasks that follow each other in a Python worker share it and what it remembers. It is kept
    among the loaded modules, as functions that travel with tasks come anew with each of them.
    """
    kept = sys.modules.setdefault("_text_encoders", types.ModuleType("_text_encoders")).__dict__
    key = f"{path}:{end_id}"
    if key not in kept:
        kept[key] = TextEncoder(path, end_id)
    return kept[key]


class TextEncoder:
    """Encodes texts and appends ``end_id`` to each.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)`` for byte-level
    tokenizers. A text is cut where such a tokenizer always cuts, and each distinct piece is
    encoded once and remembered. Once there are ``memory`` pieces, the half of them that came
    most often stays. Texts with an added token, such as
    ``<|endoftext|>``, are encoded whole: the tokenizer cuts them at these tokens first.
    """

    def __init__(self, path: str, end_id: int = 0, memory: int = 800_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._end_id, self._memory, self._spelling = end_id, memory, _byte_characters()
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values() if t.content]
        self._added = re.compile("|".join(added) or "(?!)")
        self._place = {"": 0}  # the empty piece stands for the end of a text
        self._ids = np.array([self._end_id], np.uint32)
        self._starts = np.array([0, 1], np.int64)
        self._uses = np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep the end of a text and of the others the half that came most often."""
        kept = np.sort(np.append(np.argsort(-self._uses[1:], kind="stable")[:self._memory // 2] + 1, 0))
        sizes = np.diff(self._starts)[kept]
        stops = np.cumsum(sizes)
        self._ids = self._ids[np.repeat(self._starts[kept] - stops + sizes, sizes) + np.arange(stops[-1])]
        self._starts, self._uses = np.append(0, stops), self._uses[kept] // 2
        pieces = list(self._place)
        self._place = {pieces[i]: n for n, i in enumerate(kept.tolist())}

    def _learn(self, pieces: set[str]) -> None:
        if len(self._place) + len(pieces) > self._memory:
            self._forget()
        word_ids = self._tokenizer.model.tokenize
        plain = list(filter(_WORD.fullmatch, pieces))  # one word needs no further cutting
        rest = list(pieces.difference(plain))
        found = [[t.id for t in word_ids(p.translate(self._spelling))] for p in plain]
        found += [e.ids for e in self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        for piece in (*plain, *rest):
            self._place[piece] = len(self._place)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, flat])
        self._uses = np.append(self._uses, np.zeros(len(found), np.int64))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (and the last ones end)."""
        pieces: list[str] = []
        ends = []
        whole = [i for i, text in enumerate(texts) if self._added.search(text)]
        apart = set(whole)
        for i, text in enumerate(texts):
            if i not in apart:
                pieces += _PIECES.findall(text)
            pieces.append("")
            ends.append(len(pieces))
        # Most pieces are known, so each is looked up once and only the others are gathered.
        place = np.fromiter(map(self._place.get, pieces, itertools.repeat(-1)), np.int64, len(pieces))
        if len(unknown := np.flatnonzero(place < 0)):
            new, kept = {pieces[i] for i in unknown.tolist()}, len(self._place)
            self._learn(new)
            if len(self._place) < kept + len(new):  # some were forgotten to make room, and all others moved
                self._learn(set(pieces).difference(self._place))
                unknown = np.arange(len(pieces))
            place[unknown] = [self._place[pieces[i]] for i in unknown.tolist()]
        self._uses += np.bincount(place, minlength=len(self._uses))
        starts = self._starts[place]
        sizes = self._starts[place + 1] - starts
        stops = np.cumsum(sizes)
        ids = self._ids[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]
        bounds = np.concatenate([[0], stops[np.array(ends, np.int64) - 1]]).astype(np.int64)
        if whole:
            parts = np.split(ids, bounds[1:-1])
            for i in whole:
                own = self._tokenizer.encode(texts[i], add_special_tokens=False).ids
                parts[i] = np.array([*own, self._end_id], np.uint32)
            ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, bounds


def in_portions(texts: Sequence[str], characters: int = 1_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of about so many characters each, at least one text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))
