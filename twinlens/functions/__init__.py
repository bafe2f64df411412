"""Column expressions used by every job."""

from twinlens.functions.text import (
    ASCII_WHITESPACE,
    java_split,
    remove_stop_words,
    split_on_space,
    tokenize,
)
from twinlens.functions.keys import key_hash, key_side

__all__ = [
    "ASCII_WHITESPACE",
    "java_split",
    "remove_stop_words",
    "split_on_space",
    "tokenize",
    "key_hash",
    "key_side",
]
