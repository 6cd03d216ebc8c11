"""The training-data operators applied to the tables of a data folder.

Each function takes (spark, tables_dir), reads its whole table and returns the
operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm import collocations, decontamination, exact_dedup, jaccard_join, language_id, packing, quality, secret_scan, simhash, token_store, warc
from gapwatch.sources.parquet import read_table


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the equal document that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the group of near copies it belongs to: three-word shingles, similarity 0.9."""
    return jaccard_join.similar_texts(read_table(spark, tables_dir, "documents"), width=3, similarity=(90, 100))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its words inside benchmark passages of 13 words."""
    found = decontamination.benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def _held_out(folds: int, fold: int):
    """Whether a document is kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~_held_out(4, 2)).select("text", "lang"))
    return language_id.predict(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: counts of the known forms and all spans."""
    found = secret_scan.secrets(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda span: span["rank"])
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: k == F.lit(rank)), False)).cast("long").alias(f"n_{name}") for rank, (name, *_) in enumerate(secret_scan.KNOWN)]
    base, spans = secret_scan.listed(F.col("base")), secret_scan.listed(F.array_sort(F.concat("base", "random")))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.Model:
    """The quality model of a data folder, learned from the labels of four fifths of the documents."""
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(5, 0))
    return quality.fit(read_table(spark, tables_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, from 0 to 1, and whether it is good enough to keep."""
    found = quality.scored(read_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    pieces = packing.packed(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as read back from WARC archives."""
    return warc.archived(read_table(spark, tables_dir, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids as read back from binary files."""
    tokens = token_store.token_files(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its fingerprint and the group of close fingerprints it belongs to: three-word shingles."""
    found = simhash.close_texts(read_table(spark, tables_dir, "documents"), width=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
