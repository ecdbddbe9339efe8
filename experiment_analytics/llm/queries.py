"""The corpus operators with production settings, each applied to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from experiment_analytics.llm import (
    exact_dedup,
    html_content,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality_crf,
    quality_rules,
    simhash,
    source_divergence,
    token_files,
    url_filters,
)
from experiment_analytics.llm.tokens import tokenizer_file

# Sites judged by hand, as host and path prefix; the longest that fits a URL decides.
SITE_RULES = [url_filters.site_rule("block", "net/"), url_filters.site_rule("allow", "example.net/en/"),
              url_filters.site_rule("block", "example.com/de/"), url_filters.site_rule("allow", "org/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page by its URL: site rules first, then unwanted words in the host name.

    ``rule`` is the site rule that decided, ``pattern`` the word rule.
    """
    judged = url_filters.judge_urls(_table(spark, data_dir, "pages"), [*SITE_RULES, *url_filters.DEFAULT_RULES])
    site = F.col("rule_rank") == 1
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict",
                         F.when(~site, F.col("rule")).alias("pattern"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which copy of each stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a training mixture takes of every document when sources weigh 5, 2, 1 in turn and
    the whole is half as large again as the corpus."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.size("turns").alias("copies"))


def simhash_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most two bits."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in order of id, read them back, and tell where each
    document lies in them."""
    path = token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer_file())
    return token_files.token_file_documents(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    return html_content.extract_main_text(_table(spark, data_dir, "pages"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents by their lines. A fifth of the ids is held out: their
    labels are never learned from, so they can measure the score."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = quality_crf.fit_on_labels(docs, labels.where(~held_out))
    return quality_crf.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of all documents, and which of them the learned quality rules keep."""
    docs = _table(spark, data_dir, "documents")
    rules = quality_rules.rules_from_labels(docs, _table(spark, data_dir, "labels"))
    return quality_rules.judge_documents(docs, rules)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that came before, in them or in others."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "dropped_lines")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary is from the others of its language, and by which terms."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences every document names, where, and how far they restrict its reuse."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))
