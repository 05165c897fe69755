"""Business rules of the gold profile.

The constants are the register conventions the profile is built on:
qualification code 23 marks a foreign partner, size code "03" is the target
size, and a target needs more than one distinct partner.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Qualification code that marks a foreign partner.
FOREIGN_CODE = 23
# Size code ("porte") that makes a company a target, compared as exact text.
TARGET_SIZE_CODE = "03"
# A target has strictly more than this many distinct partners.
MIN_TARGET_PARTNERS = 1
# The four canonical size codes: not stated, micro, small, other.
CANONICAL_SIZE_CODES = ("00", "01", "03", "05")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_foreign(code: Column | str, foreign_code: int = FOREIGN_CODE) -> Column:
    """True when a qualification code is an integer equal to ``foreign_code``.

    Surrounding spaces are removed; the rest must be an optional ``+`` and
    digits whose value is the code, so ``023``, ``+23`` and `` 23`` qualify
    while ``2x``, ``22.0``, ``-23``, empty and null do not.  Never null.
    The test is a regular expression on the text, so no cast can fail or
    overflow, whatever the ANSI setting.
    """
    if foreign_code < 0:
        raise ValueError("foreign_code must be a non-negative integer")
    pattern = rf"^\+?0*{int(foreign_code)}\z" if foreign_code else r"^[+-]?0+\z"
    return F.coalesce(F.trim(_col(code)).rlike(pattern), F.lit(False))


def is_target(
    size_code: Column | str,
    partner_count: Column | str,
    target_size: str = TARGET_SIZE_CODE,
    min_partners: int = MIN_TARGET_PARTNERS,
) -> Column:
    """``doc_alvo``: size code exactly ``target_size`` and more than
    ``min_partners`` distinct partners.  Null inputs give false."""
    return F.coalesce(
        (_col(size_code) == F.lit(target_size))
        & (_col(partner_count) > F.lit(min_partners)),
        F.lit(False),
    )


def canonical_size_code(size_code: Column | str) -> Column:
    """A size code with spaces removed and short codes left-padded with zeros
    to two characters (``3`` and `` 03`` become ``03``; longer codes are kept)."""
    squeezed = F.replace(_col(size_code), F.lit(" "), F.lit(""))
    return F.when(F.length(squeezed) < 2, F.lpad(squeezed, 2, "0")).otherwise(squeezed)
