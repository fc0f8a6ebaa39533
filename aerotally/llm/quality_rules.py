"""Rule-based document filtering with thresholds that adapt to language and source.

Fixed cut-offs that suit one language or site misjudge another. Here a few
ratios are measured for every document, their quartiles are taken from one
mergeable quantile sketch per language and source, and a document is dropped
when a ratio lies far outside the usual range of its own group. Everything
runs in built-in expressions: the texts are read once and never shuffled, only
the sketches and the small measurements are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.common import BLANKS, stored, word_array

SYMBOLS = "#*$%&|<>"

# Ratio name -> (numerator, denominator, least distance from the quartile that counts as unusual).
# The least distance keeps a group whose documents are nearly alike from losing documents over
# differences that mean nothing.
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words", 1.0),
    "symbols_per_word": ("n_symbols", "n_words", 0.25),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.3),
    "repeat_word_share": ("n_repeat_words", "n_words", 0.2),
}
GROUP = ["lang", "source"]


def _windows(words: Column) -> Column:
    """A hash for every run of three words; one entry too for shorter texts, which nothing counts."""
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def _placed(windows: Column) -> Column:
    """(window, place) pairs with equal windows side by side; empty if all windows differ."""
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(all_differ, F.slice(pairs, 1, 0)).otherwise(F.sort_array(pairs))


def _repeated_words(placed: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in the text, first one included."""
    twice = F.filter(placed, lambda p, j: (F.get(placed, j - 1)["h"].eqNullSafe(p["h"]))
                     | (F.get(placed, j + 1)["h"].eqNullSafe(p["h"])))
    words = F.flatten(F.transform(twice, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2)))
    return F.size(F.array_distinct(words)).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """One row per document with its counts; null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines holding a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = docs.select("doc_id", *GROUP, text.alias("text"), word_array(text).alias("words"))
    with_windows = with_words.select("*", _windows(F.col("words")).alias("windows"))
    # Lambdas below look into this column at every element, so it is a column of its own step.
    with_places = with_windows.select("*", _placed(F.col("windows")).alias("placed"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.translate(x, BLANKS, "") != "")
    return with_places.select(
        "doc_id", *GROUP,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, "")))
        .cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("placed")).alias("n_repeat_words"))


def _ratio(name: str) -> Column:
    over, under, _ = RATIOS[name]
    return F.try_divide(F.col(over).cast("double"), F.col(under))


def usual_ranges(measured: DataFrame, fence: float, sketch_size: int = 4096) -> DataFrame:
    """The usual range of every ratio per language and source, from mergeable quantile sketches.

    With ``sketch_size`` values kept, a quartile is within about 0.1% of its rank, and exact
    in groups of fewer documents than that. A range reaches ``fence`` times the
    distance between the quartiles beyond them. Documents that fail the base
    rules take no part.
    """
    sketches = measured.where(~F.col("base_failed")).groupBy(*GROUP).agg(
        *[F.kll_sketch_agg_double(_ratio(r), sketch_size).alias(r) for r in RATIOS])
    cols = []
    for name, (_, _, least) in RATIOS.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(fence * (high - low), F.lit(least))
        cols += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return sketches.select(*GROUP, *cols)


def quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                  fence: float = 3.0) -> DataFrame:
    """Judges every document by base rules and by the usual ranges of its language and source.

    Returns ``doc_id``, the counts of :func:`measures`, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` of the words repeat) and
    ``kept``. Null languages and null sources form groups of their own; null and
    empty texts fail the base rules; other columns are ignored.
    """
    measured = stored(measures(docs).withColumn(
        "base_failed",
        (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))), "quality-rules")
    ranges = stored(usual_ranges(measured, fence), "usual-ranges")
    m, r = measured.alias("m"), ranges.alias("r")
    same_group = F.lit(True)
    for g in GROUP:
        same_group = same_group & F.col(f"m.{g}").eqNullSafe(F.col(f"r.{g}"))
    usual = F.lit(True)
    for name in RATIOS:
        usual = usual & F.coalesce(
            _ratio(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    return m.join(r, same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & usual).alias("kept"), "n_lines")
