"""Rows without ids, ids that different texts share, repeated rows and clashing column names, all made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from experiment_analytics.llm import exact_dedup, line_dedup, mixing, packing, simhash, token_files, tokens

# Ids beyond 2^53 would change if a null beside them turned them into floats.
LARGE = (1 << 60) + 7
SHARED = "the quick brown fox jumps over the lazy dog and runs far away from home"
ROWS = [
    (LARGE, f"{SHARED}\nthis line is nowhere else, so it has to stay", "web"),
    (None, SHARED, None),
    (None, "a text that nobody else has, with more than ten words in its only line", "web"),
    (4, None, "web"),
    (4, "one text of an id that comes more than once, and not with the same text", "web"),
    (4, f"{SHARED}\nsecond line", "a"),
    (5, "", "a"),
    (5, "", "a"),
]
CLASHING = ("id", "row", "gone", "lines", "_row", "_turn", "place", "size", "bits", "keep_id", "version", "rule", "dropped_lines")


@pytest.fixture
def odd(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string").coalesce(1)
    return docs.withColumns({name: F.lit("own") for name in CLASHING}).withColumn("n_chars", F.char_length("text").cast("long"))


def by_text(found):
    return sorted(((row.doc_id, row.text) for row in found.collect()), key=str)


def test_lines_go_only_from_the_text_that_repeats_them(odd):
    got = line_dedup.drop_repeated_lines(odd)
    texts = [text for _, text, _ in ROWS]
    texts[0], texts[5] = "this line is nowhere else, so it has to stay", "second line"
    assert by_text(got) == sorted(((row[0], text) for row, text in zip(ROWS, texts, strict=True)), key=str)
    assert set(got.columns) == set(odd.columns) and got.where("gone = 'own'").count() == len(ROWS)
    assert by_text(line_dedup.drop_repeated_lines(got)) == by_text(got)


def test_rows_without_an_id_are_never_lost(odd):
    unnamed = sorted(text for doc_id, text, _ in ROWS if doc_id is None)
    assert sorted(r.text for r in simhash.drop_near_duplicates(odd).where("doc_id is null").collect()) == unnamed
    assert {r.text for r in mixing.mixture(odd).where("doc_id is null").collect()} == set(unnamed)
    copies = exact_dedup.exact_duplicates(odd.unionByName(odd.where("doc_id is null").withColumn("doc_id", F.lit(9))))
    assert {(r.doc_id, r.keep_id, r.kept) for r in copies.where("doc_id is null or doc_id = 9").collect()} == {(None, 9, False), (9, 9, True)}
    assert exact_dedup.exact_duplicates(odd).where("kept is null").count() == 0


def test_ids_beside_nulls_keep_their_value(spark, odd):
    ids = sorted((row[0] for row in ROWS), key=str)
    packed = packing.pack_documents(odd, tokens.tokenizer_file())
    path = token_files.write_token_files(odd, tokens.tokenizer_file())
    for found in (packed, token_files.token_file_documents(spark, path)):
        assert sorted((row.doc_id for row in found.collect()), key=str) == ids


def test_every_stage_takes_odd_rows_and_returns_their_columns(spark, odd, tmp_path):
    labels = [(LARGE, 1), (None, 0), (4, None), (4, 0), (4, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, str(tmp_path))
            assert found.columns == docs.columns and (found.count() > 0) == (docs is odd)
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0) == (docs is odd)
