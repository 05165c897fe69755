"""Text normalization for name search.

Spark SQL has no Unicode normalization function, so ``normalize_text`` is a
vectorized Pandas UDF (Arrow batches, no per-row serialization).  It is a
small per-value helper; the search itself is a Spark filter.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normalize_value(text: str | None) -> str | None:
    """NFKD decomposition, combining marks removed, lower case, trimmed,
    runs of white space collapsed to one space.  U+FFFD is kept."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", stripped.lower()).strip()


@F.pandas_udf(T.StringType())
def _normalize_udf(values: pd.Series) -> pd.Series:
    return values.map(normalize_value, na_action="ignore")


def normalize_text(col: Column | str) -> Column:
    """``normalize_value`` of a column; only texts with non-ASCII characters go to Python."""
    text = F.col(col) if isinstance(col, str) else col
    plain = ~text.rlike(r"[^\x00-\x7F]")
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[\x09-\x0D\x1C-\x20]+", " "))
    return F.when(plain, spaced).otherwise(_normalize_udf(F.when(~plain, text)))
