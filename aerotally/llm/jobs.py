"""The corpus operators applied to the tables of a data folder, one job each.

Every job takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import (
    bpe, fill_in_middle, jaccard_join, knn, language_id, line_dedup, mixing, personal_data, quality_model,
    quality_rules, sharding, warc,
)
from aerotally.llm.common import fold
from aerotally.sources.tables import new_workspace

CORPUS_SHARDS = [f"corpus-{i:04d}" for i in range(256)]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file for the corpus, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on four-word n-grams."""
    return jaccard_join.jaccard_classes(table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fifth."""
    return quality_model.score_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, over fixed-point components."""
    x = F.col("embedding")
    vectors = table(spark, data_dir, "embeddings").where(knn.usable(x)).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * 1024).cast("long")).alias("vec"))
    return knn.top_k(vectors, vectors.where("id % 100 = 0"), k=10)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of both results."""
    return bpe.encode_and_decode(table(spark, data_dir, "documents"), tokenizer_path()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 256."""
    return sharding.place(table(spark, data_dir, "documents"), "doc_id", CORPUS_SHARDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC archives, reads these back and lists their records.

    Stretches that can't be read go to the table ``gaps`` beside the archives.
    """
    path = new_workspace(spark, "page-archives")
    warc.write_archives(warc.with_first_copies(table(spark, data_dir, "pages")), f"{path}/archives")
    return warc.salvage_archives(spark, f"{path}/archives", f"{path}/gaps").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return line_dedup.drop_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "text", "removed_lines", "removed_words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2, 1 in turn."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return quality_rules.quality_rules(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    known = language_id.learn_filter(docs.where(~fold(2, 4)))
    return language_id.identify(docs, known).withColumn("held_out", fold(2, 4)).select(
        "doc_id", "held_out", "lang_pred", "score")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its cuts, and digests of output and way back."""
    made = fill_in_middle.rearrange(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: identifiers counted by kind, and all spans with the terms that disclose them."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base, counts = F.filter("spans", lambda s: s.kind != personal_data.TERM), map(counted, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
