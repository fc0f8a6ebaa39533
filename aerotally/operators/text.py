"""Word counts over text lines and keyed duration sums over JSON records.

Tokens come from built-in array expressions and ``explode``; counting is one
grouped aggregation, combined map-side, so a word holding a third of all
occurrences adds one partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.frequent import heavy_hitters
from aerotally.functions.parsing import TEXT_END
from aerotally.functions.ranking import ranked
from aerotally.functions.text import json_truncated_integer, json_type, split_on_spaces, whitespace_words


def _count_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def word_count_spaces(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, word_count``, splitting each line at every single space (empty words kept)."""
    words = lines.select(F.explode(split_on_spaces(F.col(column))).alias("word"))
    return _count_words(words)


def word_count_whitespace(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, word_count`` for maximal runs of non-whitespace; no empty words."""
    words = lines.select(F.explode(whitespace_words(F.col(column))).alias("word"))
    return _count_words(words)


def pair_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines, one per word."""
    return counts.select(F.format_string("(%s,%d)", "word", "word_count").alias("value"))


def write_pair_lines(counts: DataFrame, path: str) -> None:
    pair_lines(counts).write.mode("errorifexists").text(path)


def approx_word_frequencies(lines: DataFrame, column: str = "value", support: float = 1 / 200,
                            error: float = 1 / 2000) -> DataFrame:
    """Most common words without counting every word exactly.

    Every word occurring more than ``support`` of all words appears;
    ``approx_count`` is never below the true count and at most
    ``error`` of all words above it. Fewer than ``1/support`` rows.
    """
    words = lines.select(F.explode(whitespace_words(F.col(column))).alias("item"))
    return heavy_hitters(words, support, error).select(
        F.col("item").alias("word"), "approx_count")


# ---------------------------------------------------------------- JSON records

def _parsed_object(body: Column) -> tuple[Column, Column]:
    """A JSON text as VARIANT, and whether it is one object and nothing else."""
    # Parsed as the only element of an array, as text after an object is ignored otherwise.
    array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = F.try_variant_get(array, "$[1]", "variant").isNull()
    doc = F.when(alone, F.try_variant_get(array, "$[0]", "variant"))
    return doc, F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def parsed_time_records(records: DataFrame, column: str = "body") -> DataFrame:
    """Records with ``word`` (lower-cased id) and ``tempo`` (truncated), NULL when invalid.

    A record is valid when its body is a JSON object with a string ``id`` and
    a ``tempo`` that is a number or a string of an optional minus and digits.
    """
    doc, is_object = _parsed_object(F.col(column))
    id_is_text = F.schema_of_variant(F.try_variant_get(doc, "$.id", "variant")) == "STRING"
    word = F.lower(F.try_variant_get(doc, "$.id", "string"))
    tempo = json_truncated_integer(doc, "$.tempo")
    valid = F.coalesce(is_object & id_is_text & tempo.isNotNull(), F.lit(False))
    return records.select(
        "*", F.when(valid, word).alias("word"), F.when(valid, tempo).alias("tempo"),
        valid.alias("valid"))


def request_times(records: DataFrame, column: str = "body") -> DataFrame:
    """Every record typed without loss: ``id`` and ``tempo`` as delivered, and whether it is ``readable``.

    ``id`` is null unless it is a string. ``tempo`` is a JSON number with its fraction, or
    the number in a string of an optional minus and digits, else null. A record is readable
    when its body is one JSON object, whatever fields it has.
    """
    doc, is_object = _parsed_object(F.col(column))
    kind, text = json_type(doc, "$.tempo"), F.try_variant_get(doc, "$.tempo", "string")
    number = F.when((kind != "STRING") & (kind != "BOOLEAN"), F.try_variant_get(doc, "$.tempo", "double")).when(
        (kind == "STRING") & text.rlike(r"^-?[0-9]+" + TEXT_END), text.try_cast("double"))
    return records.select(
        "*", F.when(json_type(doc, "$.id") == "STRING", F.try_variant_get(doc, "$.id", "string")).alias("id"),
        number.alias("tempo"), is_object.alias("readable"))


def load_request_times(records: DataFrame, table: str, rejects: str) -> None:
    """Replaces the typed table and the table of unreadable records, whatever they held."""
    typed = request_times(records)
    typed.where("readable").select("export_file", "id", "tempo").write.mode("overwrite").parquet(table)
    typed.where("not readable").select("export_file", "body").write.mode("overwrite").parquet(rejects)


def keyed_sum(records: DataFrame, column: str = "body") -> DataFrame:
    """``word, word_count``: the sum of truncated tempos per lower-cased id, repeats included."""
    valid = parsed_time_records(records, column).where(F.col("valid"))
    return valid.groupBy("word").agg(F.sum("tempo").cast("long").alias("word_count"))


def keyed_sum_rejects(records: DataFrame, column: str = "body") -> DataFrame:
    """Records that are not valid JSON objects with a string id and an integer tempo."""
    return parsed_time_records(records, column).where(~F.col("valid")).drop(
        "word", "tempo", "valid")


def keyed_sum_preview(sums: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest sums, ties by word."""
    return ranked(sums, "word_count", "word", n)


def write_json_lines(sums: DataFrame, path: str) -> None:
    """Writes ``word, word_count`` as JSON lines; fails if ``path`` exists."""
    sums.select("word", "word_count").write.mode("errorifexists").json(path)


def replace_table(sums: DataFrame, path: str) -> None:
    """Replaces the result table at ``path`` with the two typed columns."""
    sums.select(F.col("word").cast("string"), F.col("word_count").cast("long")).write.mode(
        "overwrite").parquet(path)


# ---------------------------------------------------------------- DuckDB statements

WORD_COUNT_SPACES_SQL = """
SELECT word, COUNT(*) AS word_count FROM (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines)
GROUP BY word
"""

# Java whitespace spelled out for RE2: tab, line feed, vertical tab, form feed,
# carriage return, U+001C-U+001F, space and the Unicode space, line and
# paragraph separators other than U+00A0, U+2007 and U+202F.
_NOT_WHITESPACE = (
    r"[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]+"
)

WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, COUNT(*) AS word_count FROM (
  SELECT unnest(regexp_extract_all(value, '{_NOT_WHITESPACE}')) AS word FROM text_lines)
GROUP BY word
"""

KEYED_SUM_SQL = """
SELECT lower(json_extract_string(body, '$.id')) AS word, CAST(SUM(tempo) AS BIGINT) AS word_count
FROM (
  SELECT body,
    CASE WHEN json_type(body, '$.tempo') IN ('BIGINT', 'UBIGINT')
           THEN CAST(json_extract(body, '$.tempo') AS BIGINT)
         WHEN json_type(body, '$.tempo') = 'DOUBLE'
           THEN CAST(trunc(CAST(json_extract(body, '$.tempo') AS DOUBLE)) AS BIGINT)
         WHEN json_type(body, '$.tempo') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(body, '$.tempo'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(body, '$.tempo') AS BIGINT) END AS tempo
  FROM time_records
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') = 'VARCHAR')
WHERE tempo IS NOT NULL
GROUP BY 1
"""

REQUEST_TIMES_SQL = """
SELECT export_file, CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS id,
  CASE WHEN json_type(body, '$.tempo') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.tempo') AS DOUBLE)
       WHEN json_type(body, '$.tempo') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.tempo'), '-?[0-9]+')
         THEN CAST(json_extract_string(body, '$.tempo') AS DOUBLE) END AS tempo
FROM time_records WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""
