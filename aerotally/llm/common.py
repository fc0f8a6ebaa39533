"""Pieces shared by the corpus operators: word rules, stored results, bounded text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.sources.tables import new_workspace

# A word is a run of characters other than the six ASCII white-space characters.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"

# Documents that go to Python at once.
BATCH_ROWS = 1000


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    parts = F.split(F.coalesce(text, F.lit("")), BLANK_RUN)
    return F.filter(parts, lambda w: w != "")


def word_count(text: Column) -> Column:
    """The number of words of a text as a long; 0 for null or blank text.

    Only the first and the last piece of a split can be empty, so the pieces
    are counted without looking at each of them.
    """
    parts = F.split(F.coalesce(text, F.lit("")), BLANK_RUN)
    ends = (F.element_at(parts, 1) == "").cast("int") + (
        (F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    return (F.size(parts) - ends).cast("long")


def _write(df: DataFrame, path: str) -> DataFrame:
    """Writes a result to ``path``, deletes what was shuffled for it, and reads it back."""
    spark, name = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    held = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(name, held)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes a result under ``spark.checkpoint.dir`` and reads it back.

    Later steps start from the files, so they neither repeat the work nor
    depend on the executors that did it. Shuffle files of the work go at once;
    Spark would keep them until the driver collects garbage.
    """
    return _write(df, new_workspace(df.sparkSession, job))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored` whose tables are deleted when the block ends.

    For large tables that only the block's own steps read. What leaves the block must
    be stored otherwise.
    """
    made = []

    def passing(df: DataFrame, job: str) -> DataFrame:
        made.append(new_workspace(spark, job))
        return _write(df, made[-1])

    try:
        yield passing
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Lets this session hand texts to Python in batches of ``rows`` rows at most.

    Spark's own limit suits narrow rows. With whole documents, each batch takes its size several
    times over, in the executor and in Python.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    held = int(spark.conf.get(name))
    if held <= 0 or held > rows:
        spark.conf.set(name, rows)


def fold(held_out: int, parts: int, key: str = "doc_id") -> Column:
    """True for rows whose crc32 of the key as text leaves ``held_out`` modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == held_out


def slices(batches: Iterator[pa.RecordBatch], column: str, budget: int) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of rows whose texts hold about ``budget`` bytes together.

    A row is never cut: a text above the budget forms a slice of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + (size or 0) > budget:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)
