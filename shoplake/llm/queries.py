"""Text-corpus jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    decontamination, fill_in_middle, page_text, personal_data, piece_lattice, quality_rules, secret_scan,
    simhash, site_quality, token_counts, token_files, web_archive)
from shoplake.session import new_run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document and whether the rule cascade keeps it."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many words of them."""
    return decontamination.contamination_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from token files."""
    path = new_run_folder(spark, "tokens")
    token_files.write_tokens(
        _table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    return token_counts.count_tokens(
        _table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the near-duplicate component it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials or random strings."""
    return secret_scan.scan_secrets(
        _table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds mail addresses, phone, card and account numbers and the like."""
    return personal_data.scan_personal_data(_table(spark, tables_dir, "documents"))


def site_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and its site, and whether to keep it."""
    return site_quality.judge_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the score of the best and next way to cut it."""
    return piece_lattice.segment_documents(
        _table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_texts(_table(spark, tables_dir, "pages"))


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the original restored from it."""
    return fill_in_middle.output_digests(
        fill_in_middle.output_pieces(_table(spark, tables_dir, "documents")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, digest and kind of every web page's record, read back from WARC archives."""
    pages, path = _table(spark, tables_dir, "pages"), new_run_folder(spark, "archives")
    web_archive.write_archives(pages, path)
    page_type = pages.schema["page_id"].dataType
    return web_archive.read_pages(spark, path).select(
        F.col("page_id").cast(page_type), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(page_type), "intact")
