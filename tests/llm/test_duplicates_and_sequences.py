"""Near duplicates, line dedup, mixing, token files and packing on small made-up rows, against
plain Python or as round trips."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from experiment_analytics.llm import components, line_dedup, mixing, packing, simhash, token_files, tokens

ODD_TEXTS = ["", None, " \n\t", "one", "Two words", "a  b\n\n c ", "don't I'll 'x", "x\x85y\xa0z\u2003q", "É ß\x1c!\x1c", "1 2,3 a1b2",
             "日本語 text", "<|x|> ### a.b", "end.\n\n<|endoftext|>Next", "word " * 3000, "word " * 3000]
DOCS = "doc_id long, text string, length string, piece string, source string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "", "", None if i % 4 == 3 else f"s{i % 4}") for i, t in enumerate(texts)], DOCS)


def smallest_reachable(nodes, near):
    found = {}
    for start in sorted(nodes):
        waiting = [start] if start not in found else []
        while waiting:
            one = waiting.pop()
            if one not in found:
                found[one] = start
                waiting += [other for other in nodes if other not in found and near(one, other)]
    return found


def test_components_match_a_search(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)] + [(7, 7)]
    linked = {x for a, b in edges if a != b for x in (a, b)}
    expected = smallest_reachable(linked, lambda a, b: (a, b) in edges or (b, a) in edges)
    frame = spark.createDataFrame(edges, "a long, b long")
    assert {r.node: r.component for r in components.connected_components(frame).collect()} == expected
    assert components.connected_components(frame.limit(0)).count() == 0


def test_fingerprint_bits_are_majorities():
    text = "The quick\tBROWN fox É jumps over the quick brown fox"
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(len(words) - 2)]
    assert simhash.simhash(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.simhash(" \n") == 0 and simhash.simhash("One") == xxhash.xxh64_intdigest("one", seed=42)


def test_fingerprints_two_bits_apart_share_an_anchor(spark):
    rng = random.Random(6)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        pairs.append((a, a ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(3)))))
    signed = [tuple(x - (1 << 64) if x >> 63 else x for x in pair) for pair in pairs]
    both = spark.createDataFrame(signed, "a long, b long").select(simhash.anchors(F.col("a")).alias("x"), simhash.anchors(F.col("b")).alias("y"))
    assert both.where(~F.arrays_overlap("x", "y") | (F.size("x") > 32)).count() == 0


def test_links_count_the_top_bit_like_any_other():
    top = -(1 << 63)
    for low in range(63):
        assert len(simhash._links_within(pd.Series([[5, 5 ^ top ^ 1 << low]]))[0]) == 1
        assert simhash._links_within(pd.Series([[5, 5 ^ top ^ 1 << low ^ 1 << (low + 1) % 63]]))[0] == []


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(8)
    base = [rng.choice("abcdefgh") * rng.randrange(1, 4) + str(rng.randrange(40)) for _ in range(400)]
    texts = [*ODD_TEXTS, *[" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 400, 10)], " ".join(base)]
    bits = {i: simhash.simhash(t or "") for i, t in enumerate(texts)}
    expected = smallest_reachable(bits, lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    docs = documents(spark, texts)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == expected and len(set(got.values())) < len(texts) - 5
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(expected.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [2, 64])
def test_line_classes_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(line_dedup, "GROUP_LIMIT", limit)  # a small one makes groups split further
    rng = random.Random(9)
    line = "the quick brown fox jumps over it"
    lines = [line]
    for _ in range(40):
        old, at = rng.choice(lines), rng.randrange(30)
        lines.append(rng.choice([old[:at] + rng.choice("xyzé😀") + old[at:], old[:at] + old[at + 1:], old[:at] + "q" + old[at + 1:]]))
    lines += ["short", "shorx", "short", " ", ""]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 5]) for i in range(0, len(lines), 5)] + [None, ""]

    def one_edit(a, b):
        if a == b:
            return True
        a, b = sorted((a, b), key=len)
        if len(a) < 20 or len(b) - len(a) > 1:
            return False
        at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a[at + (len(a) == len(b)):] == b[at + 1:]

    places = {(i, n): x for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if x.strip()}
    first = smallest_reachable(places, lambda a, b: one_edit(places[a], places[b]))
    docs = documents(spark, texts)
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    for i, text in enumerate(texts):
        gone = [n for n in range(len((text or "").split("\n"))) if first.get((i, n), (i, n)) != (i, n)]
        left = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
        assert got[i] == (left, gone)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [1, 64])
def test_lines_with_few_other_words_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(line_dedup, "GROUP_LIMIT", limit)  # a small one makes groups split by their rarest words
    rng = random.Random(3)
    lines = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (8, 9, 19, 39, 40, 65, 120)]
    passage = [f"p{i}" for i in range(12)]
    lines += [[*passage, *[f"w{rng.randrange(300)}" for _ in range(12)]] for _ in range(12)]
    for _ in range(60):
        new = list(rng.choice(lines))
        for _ in range(rng.randrange(1, 2 + len(new) // 20)):
            at = rng.randrange(len(new))
            new[at:at + rng.randrange(2)] = [f"new{rng.randrange(99)}"] * rng.randrange(2)
        lines.append(new)

    def near(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        short = min(len(a), len(b))
        return a == b or short >= 8 and row[-1] <= max(1, short // 20)

    first = smallest_reachable(range(len(lines)), lambda a, b: near(lines[a], lines[b]))
    got = line_dedup.drop_repeated_lines(documents(spark, [" ".join(line) for line in lines])).collect()
    assert {r.doc_id for r in got if r.dropped_lines} == {i for i, one in first.items() if one != i}


def test_lines_of_one_template_are_not_compared_pair_by_pair(spark):
    # Notices made up for the test: each has three words of its own, so none is near another.
    start, rest = "this notice tells you that the parcel with number", "was handed over to our partner in the town of"
    docs = documents(spark, [f"{start} a{i} {rest} b{i} and will be with you by c{i} at the latest" for i in range(20_000)] + [f"{start} a5 {rest} b5 and will be with you by d at the latest"])
    assert [r.place.id for r in line_dedup.repeated_lines(docs).collect()] == [20_000]


def test_rare_words_are_counted_without_a_join(spark, monkeypatch):
    plans, stored = [], line_dedup.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)
    monkeypatch.setattr(line_dedup, "stored", noted)
    monkeypatch.setattr(line_dedup, "GROUP_LIMIT", 1)
    # Notices made up for the test.
    docs = documents(spark, [f"this notice tells you that parcel a{i} and parcel b{i} and parcel c{i} will be with you" for i in range(9)])
    assert line_dedup.repeated_lines(docs).count() == 0
    joins = [line for plan in plans for line in plan.split("\n") if "Join" in line]
    assert joins and not [line for line in joins if "word#" in line]


def test_texts_are_fetched_only_for_lines_whose_words_may_be_near(spark, monkeypatch):
    fetched, near_words = [], line_dedup._near_words

    def noted(pairs, *rest):
        fetched.append(pairs.distinct().count())
        return near_words(pairs, *rest)
    monkeypatch.setattr(line_dedup, "_near_words", noted)
    # Notices made up for the test: all begin alike, and only the last repeats another but for a word.
    notices = [" ".join([f"p{i}" for i in range(10)] + [f"own{n}of{i}" for i in range(12)]) for n in range(9)]
    docs = documents(spark, [*notices, notices[4].replace("own4of3", "new")])
    assert [r.place.id for r in line_dedup.repeated_lines(docs).collect()] == [9]
    assert fetched and max(fetched) <= 1


def test_targets_are_capped_and_reshared():
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}, (5, 2, 1), 1.5, 2) == pytest.approx({"a": 200, "b": 500 / 3, None: 250 / 3})
    assert mixing.source_targets({"a": 0, "b": 10}, (5, 2), 1.5, 2) == pytest.approx({"a": 0, "b": 15})


def test_each_source_reaches_its_target(spark):
    rng = random.Random(2)
    docs = documents(spark, ["w " * rng.randrange(40) for _ in range(2000)] + [None, ""])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect()) and len(rows) == 2002
    taken, target = {}, {}
    for row in rows:
        assert row.taken in (0, row["size"], 2 * row["size"])
        taken[row.target] = taken.get(row.target, 0) + row.taken
    assert all(abs(total - target) <= 80 for target, total in taken.items())
    assert mixing.mixture(docs).count() == sum(len(r.turns) for r in rows) and mixing.mixture(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixture_is_that_of_a_plain_queue(spark):
    rng = random.Random(12)
    texts = ["w " * rng.randrange(60) for _ in range(500)] + ["w " * 900, None]
    rows = mixing.mix_sources(documents(spark, texts)).collect()
    source = {i: None if i % 4 == 3 else f"s{i % 4}" for i in range(len(texts))}
    sizes = {i: (text or "").count("w") for i, text in enumerate(texts)}
    totals = {name: sum(size for i, size in sizes.items() if source[i] == name) for name in set(source.values())}
    targets = mixing.source_targets(totals, (5, 2, 1), 1.5, 2)
    signed = {i: xxhash.xxh64_intdigest(i.to_bytes(8, "little"), seed=xxhash.xxh64_intdigest((0).to_bytes(4, "little"), seed=42)) for i in sizes}
    place = {i: h - (1 << 64) if h >> 63 else h for i, h in signed.items()}
    turns = []
    for name in totals:
        sent = 0
        for n in range(2):
            for i in sorted((i for i in sizes if source[i] == name), key=lambda i: (place[i] % mixing.SLICES, place[i])):
                sent += sizes[i]
                if sizes[i]:
                    turns.append((sent / targets[name], place[i], i))
    taken, left = dict.fromkeys(sizes, 0), sum(targets.values())
    for _, _, i in sorted(turns):
        if sizes[i] > left:
            break
        left -= sizes[i]
        taken[i] += sizes[i]
    assert {row.doc_id: row.taken for row in rows} == taken


def test_repeated_rows_come_at_most_twice_each(spark):
    docs = documents(spark, ["a b c", "d e", "f"] * 20)
    counts = mixing.mixture(docs.unionByName(docs)).groupBy("doc_id").count().collect()
    assert counts and all(row["count"] in (2, 4) for row in counts)


def encoded(texts):
    plain = Tokenizer.from_file(tokens.tokenizer_file())
    return {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(texts)}


def test_token_files_round_trip(spark):
    ids, start = encoded(ODD_TEXTS), 0
    docs = documents(spark, ODD_TEXTS).repartition(3)
    path = token_files.write_token_files(docs, tokens.tokenizer_file())
    for row in sorted(token_files.token_file_documents(spark, path).collect()):
        own = ids[row.doc_id]
        assert tuple(row) == (row.doc_id, start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert start == sum(map(len, ids.values()))
    empty = token_files.write_token_files(docs.limit(0), tokens.tokenizer_file())
    assert token_files.token_file_documents(spark, empty).count() == 0


def test_any_range_of_packed_ids_can_be_read():
    rng = np.random.default_rng(1)
    ids = np.where(rng.random(10_000) < 0.02, rng.integers(0, 1 << 32, 10_000), rng.integers(50, 900, 10_000)).astype(np.uint32)
    data, starts = token_files.pack_ids(ids)
    assert len(data) < 2 * len(ids)
    for first, last in ((0, 10_000), (0, 0), (4095, 4097), (5000, 5001), (8192, 10_000)):
        assert (token_files.unpack_ids(data, starts, first, last) == ids[first:last]).all()
    for odd in ([0], [7] * 4096, [0, (1 << 32) - 1]):
        assert token_files.unpack_block(token_files.pack_block(np.array(odd, np.uint32))).tolist() == odd


def test_packed_bits_lie_in_a_row_and_take_little_memory():
    values = np.random.default_rng(5).integers(0, 1 << 32, 4096, np.uint32)
    for width in range(33):
        for count in (1, 8, 13):
            low = [int(x) % (1 << width) for x in values[:count]]
            packed = token_files._pack_bits(values[:count], width)
            assert packed == sum(x << i * width for i, x in enumerate(low)).to_bytes((count * width + 7) // 8, "little")
            assert token_files._unpack_bits(memoryview(packed), count, width).tolist() == low
    tracemalloc.start()
    token_files.pack_block(values % 50_000)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 32 * len(values)  # less than a byte for each bit


def test_ids_stay_the_same_when_pieces_are_forgotten():
    encoder = tokens.TextEncoder(tokens.tokenizer_file(), memory=40)
    plain = Tokenizer.from_file(tokens.tokenizer_file())
    for i in range(0, 60, 3):
        texts = [f"word{i} of{i}, the end", f"the end of{i + 1} word{i % 7}"]
        ids, bounds = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [
            [*plain.encode(text, add_special_tokens=False).ids, 0] for text in texts]
    assert len(encoder._place) <= 40


def test_packed_sequences_hold_every_token_once(spark):
    ids = encoded(ODD_TEXTS)
    sequences, seen = {}, {i: [] for i in ids}
    for row in packing.pack_documents(documents(spark, ODD_TEXTS), tokens.tokenizer_file()).collect():
        part = ids[row.doc_id][row.start:row.start + row.length]
        assert zlib.crc32(part.tobytes()) == row.ids_crc32
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        seen[row.doc_id].append((row.piece, row.start, row.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    for i, pieces in seen.items():
        lengths = [length for _, _, length in sorted(pieces)]
        assert sum(lengths) == len(ids[i]) and all(length == 2048 for length in lengths[1:])
    assert packing.pack_documents(documents(spark, ODD_TEXTS).limit(0), tokens.tokenizer_file()).count() == 0


@pytest.mark.parametrize("most", [300, 2048])
def test_patterns_use_up_the_histogram_and_waste_little(most):
    rng = np.random.default_rng(most)
    lengths = np.minimum(rng.lognormal(5.5, 1, 20_000).astype(int) + 1, most)
    plan = packing.plan_patterns(dict(zip(*[x.tolist() for x in np.unique(lengths, return_counts=True)], strict=True)), 2048)
    used = np.zeros(2049, int)
    for pattern, times in plan:
        assert sum(pattern) <= 2048 and times > 0
        np.add.at(used, list(pattern), times)
    assert (used == np.bincount(lengths, minlength=2049)).all()
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 2048 + 2


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).collect()
    assert packed and max(row.offset + row.length for row in packed) <= 2048
    assert len({row.doc_id for row in packed}) < spark.read.parquet(f"{sf0001}/documents.parquet").count()
