"""Column expressions shared by the operators.

Everything here builds plain ``pyspark.sql.Column`` expressions, so it runs
inside the JVM under whole-stage code generation.  The one exception is
``normalize_text``, a vectorized Pandas UDF, because Spark SQL has no Unicode
normalization function.
"""

from regilake.functions.parsing import (
    capital_decimal,
    capital_float,
    csv_field,
    csv_fields,
    csv_record,
    decode_line,
    field_count,
    is_plain_decimal,
    is_signed_integer,
    parse_int,
)
from regilake.functions.rules import (
    CANONICAL_SIZE_CODES,
    FOREIGN_CODE,
    MIN_TARGET_PARTNERS,
    TARGET_SIZE_CODE,
    is_foreign,
    is_target,
)
from regilake.functions.dates import month_from_path, month_text, month_start

__all__ = [
    "CANONICAL_SIZE_CODES",
    "FOREIGN_CODE",
    "MIN_TARGET_PARTNERS",
    "TARGET_SIZE_CODE",
    "capital_decimal",
    "capital_float",
    "csv_field",
    "csv_fields",
    "csv_record",
    "decode_line",
    "field_count",
    "is_foreign",
    "is_plain_decimal",
    "is_signed_integer",
    "is_target",
    "month_from_path",
    "month_start",
    "month_text",
    "parse_int",
]
