"""Tokenising expressions.

Every function here returns a native Column expression (``lower``,
``regexp_replace``, ``split``, ``filter``), so tokenising never leaves the
JVM and fuses with the surrounding projection.

Splitting follows the rule of Java's ``String.split``: leading and inner
empty strings are kept, trailing empty strings are dropped, an empty input
gives one empty token and an input made only of separators gives no tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinlens.functions.stopwords import ENGLISH_STOP_WORDS

# The six ASCII whitespace characters: space, tab, newline, vertical tab,
# form feed, carriage return.  U+00A0 and U+3000 are deliberately absent.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, separator_regex: str) -> Column:
    """Split ``text`` at each match of ``separator_regex`` like Java's split.

    ``separator_regex`` must match one separator occurrence (for example a
    single space, a comma, or two spaces).  Null input gives null.
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, rf"(?:{separator_regex})+\z", "")
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when((trimmed == "") & (t != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, separator_regex, -1))
    )


def tokenize(text: Column | str) -> Column:
    """Lower-case, then split at each ASCII whitespace character.

    'Ab  C?' -> ['ab', '', 'c?'];  ' a' -> ['', 'a'];  '' -> [''];
    '   ' -> [].  Punctuation stays attached to its word.
    """
    return java_split(F.lower(_col(text)), ASCII_WHITESPACE)


def split_on_space(text: Column | str) -> Column:
    """Split at every single U+0020 space, keeping case and other whitespace."""
    return java_split(_col(text), " ")


def remove_stop_words(
    tokens: Column | str, stop_words: Iterable[str] | None = None
) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; keep order and repeats."""
    words = [w.lower() for w in (ENGLISH_STOP_WORDS if stop_words is None else stop_words)]
    # A long IN list becomes a hash-set lookup (INSET) in the optimised plan.
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(*words))


# SQL forms of the same expressions, for pipeline stages that must be saved
# with a model (SQLTransformer statements).  Backslashes are doubled because
# Spark SQL string literals unescape them once before the regex sees them.
_WS_SQL = "[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]"


def tokenize_sql(column: str) -> str:
    """SQL text of ``tokenize(column)``."""
    c = f"`{column}`"
    trimmed = f"regexp_replace({c}, '{_WS_SQL}+\\\\z', '')"
    lowered = f"regexp_replace(lower({c}), '{_WS_SQL}+\\\\z', '')"
    return (
        f"CASE WHEN {c} IS NULL THEN CAST(NULL AS ARRAY<STRING>) "
        f"WHEN {trimmed} = '' AND {c} <> '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split({lowered}, '{_WS_SQL}', -1) END"
    )


def remove_stop_words_sql(column: str, stop_words: Iterable[str] | None = None) -> str:
    """SQL text of ``remove_stop_words(column)``."""
    words = [w.lower() for w in (ENGLISH_STOP_WORDS if stop_words is None else stop_words)]
    listed = ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in words)
    return f"filter(`{column}`, t -> NOT lower(t) IN ({listed}))"
