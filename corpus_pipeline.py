"""The corpus pipeline: from raw documents to encoded training text.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps, with the same columns; the last one returns
encoded texts. :func:`run` writes every result as Parquet before the next step
reads it, so a lost executor or a restart costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import bpe, jaccard_join, language_id, line_dedup, mixing
from aerotally.llm.common import small_batches, stored
from aerotally.llm.jobs import table, tokenizer_path

# Part of the known letter groups usual in its language that a text must have.
LEAST_LANGUAGE_SHARE = 0.5


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters or in no known language go.

    If no document names its language, none is learned and all documents stay.
    """
    small_batches(spark)
    known = language_id.learn_filter(docs)
    if not known.languages:
        return docs
    # Only ids and texts go through Python. An id may have several texts, so both name a row.
    language = language_id.language_column(spark, known)(F.col("text"))
    judged = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("copy"), "text", language.alias("found"))
    kept = language_id.in_language(known, F.col("text"), F.col("found"), LEAST_LANGUAGE_SHARE)
    rejected = stored(judged.where(~kept).select("id", "copy").distinct(), "texts-in-no-language")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("copy"))
    return docs.join(rejected, same, "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go."""
    small_batches(spark)
    cut = line_dedup.cut_documents(docs)
    emptied = (F.col("cut.removed_lines") > 0) & ~F.col("row.text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(~F.coalesce(emptied, F.lit(False))).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies."""
    small_batches(spark)
    classes = jaccard_join.jaccard_classes(docs, shingle_words=5, percent=80)
    copies = stored(classes.where("component_id != doc_id").select(F.col("doc_id").alias("copy")), "near-copies")
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as a mix of the sources by weight takes them; null and empty texts are not taken."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the text they ``decoded`` to; null and empty texts have no ids and an empty text."""
    small_batches(spark)
    return bpe.encode_and_decode(docs, tokenizer_path())


STAGES = [
    ("language_id", identified),
    ("line_dedup", without_repeats),
    ("ngram_jaccard_join", one_of_each),
    ("source_mixing", mixed),
    ("bpe", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
