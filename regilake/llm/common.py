"""Words of texts, as all text operators split them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Byte tables for words of ASCII letters, digits and any byte of a longer
#: UTF-8 character; everything else separates.  Only A-Z are lower-cased.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORDS = bytes(
    _LOWER[c] if chr(c).isascii() and chr(c).isalnum() or c >= 128 else 32 for c in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits of a UTF-8 text."""
    return text.translate(_WORDS).split()


def split_tokens(text: bytes) -> list[bytes]:
    """Lower-cased runs between ASCII white space of a UTF-8 text."""
    return text.translate(_LOWER).split()


def text_bytes(text_col: str) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")
