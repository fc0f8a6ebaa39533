"""Tokenisers and JSON field readers, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerotally.functions.parsing import TEXT_END

# A maximal run of characters that are not Java whitespace: space, tab, line
# and page breaks, U+001C-U+001F and the Unicode space separators other than
# the no-break spaces U+00A0, U+2007 and U+202F.
WORD_PATTERN = r"\P{javaWhitespace}+"


def split_on_spaces(line: Column) -> Column:
    """Tokens of a line split at every single space, keeping empty tokens.

    Leading and inner empty tokens stay, trailing ones are dropped, an empty
    line is one empty token and a line of only spaces has none. Tabs and
    other characters stay inside tokens.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def whitespace_words(line: Column) -> Column:
    """Maximal runs of non-whitespace characters; never an empty word."""
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def json_type(doc: Column, path: str) -> Column:
    """The JSON type name at ``path`` of a parsed VARIANT (``STRING``, ``BIGINT``, ...)."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_truncated_integer(doc: Column, path: str) -> Column:
    """A JSON number, or a string of an optional minus and digits, truncated toward zero.

    NULL for any other value, for JSON null, for a missing field and for a
    number outside the 64-bit range.
    """
    kind = json_type(doc, path)
    as_text = F.try_variant_get(doc, path, "string")
    # A decimal is cut at its point as text, which keeps all digits of large numbers.
    of_decimal = F.substring_index(as_text, ".", 1).try_cast("long")
    of_double = F.try_variant_get(doc, path, "double").try_cast("long")
    return (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(doc, path, "bigint"))
        .when(kind.startswith("DECIMAL"), of_decimal)
        .when(kind.isin("DOUBLE", "FLOAT"), of_double)
        .when((kind == "STRING") & as_text.rlike(r"^-?\d+" + TEXT_END), as_text.try_cast("long"))
    )
