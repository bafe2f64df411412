"""Parsing vector fields written as decimal numbers separated by two spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinlens.functions.text import java_split

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Usual spellings of a non-finite number.
NON_FINITE_PATTERN = r"^[+-]?(?i:nan|inf|infinity)\z"
VECTOR_SEPARATOR = "  "


def vector_pieces(field: Column) -> Column:
    """The field's elements: split at two spaces after removing trailing runs of them."""
    return java_split(field, VECTOR_SEPARATOR)


def has_bad_number(pieces: Column) -> Column:
    """True if a piece is no number; a field of nothing but separators has only empty pieces."""
    return (F.size(pieces) == 0) | F.exists(pieces, lambda p: ~(p.rlike(DECIMAL_PATTERN) | p.rlike(NON_FINITE_PATTERN)))


def has_non_finite(pieces: Column) -> Column:
    inf = F.lit(float("inf"))
    return F.exists(
        pieces,
        lambda p: p.rlike(NON_FINITE_PATTERN) | (F.abs(p.try_cast("double")) == inf),
    )


def to_doubles(pieces: Column) -> Column:
    return F.transform(pieces, lambda p: p.try_cast("double"))
