"""Parsing of landed register lines, done with built-in JVM expressions.

A landed line is headerless ``;``-separated text in ISO-8859-1 where every
field may be wrapped in double quotes and a doubled quote inside quotes
stands for one quote.  A backslash is an ordinary character.

Records are parsed with Spark's CSV parser (``from_csv``) under a fixed
all-text schema.  Reports that need to know how many fields a line really
has use ``csv_fields``, which finds the fields with one regular expression
(``regexp_extract_all``) so every field stays addressable by position; both
give the same values.  No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: either a quoted value (doubled quotes allowed, closing quote
# optional, anything up to the next separator kept) or a bare run of
# non-separator characters.
FIELD = r'(?:"(?:[^"]|"")*+"?[^;]*+|[^;]*+)'
# Lines with this many characters may have more fields than Spark's CSV parser
# takes, so their surplus fields are cut off before parsing.
LONG_LINE = 20_000
# An optional sign and decimal digits.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# A plain decimal number with a point as decimal separator.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_line(raw: Column | str, encoding: str = "ISO-8859-1") -> Column:
    """Decode a line's bytes and drop one trailing carriage return."""
    return F.regexp_replace(F.decode(_col(raw), encoding), "\r\\z", "")


# Stands for "missing" in the CSV parser so that a quoted empty field can be
# told apart from an unquoted one; it is not a character, so no text has it.
_MISSING = "\uffff"


def csv_record(line: Column | str, names, keep_empty: bool = False) -> Column:
    """A struct of the line's first ``len(names)`` fields, as text.

    Extra fields are dropped and missing ones are null.  An empty field is
    null, unless ``keep_empty`` is set, in which case a quoted empty field is
    the empty string (an unquoted empty field is still null).
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    options = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    if keep_empty:
        options.update({"nullValue": _MISSING, "emptyValue": ""})
    first = rf"\A{FIELD}(?:;{FIELD}){{0,{len(names) - 1}}}"
    text = _col(line)
    short = F.when(F.length(text) < LONG_LINE, text).otherwise(F.regexp_extract(text, first, 0))
    return F.from_csv(short, schema, options)


def is_blank_line(raw: Column | str) -> Column:
    """True when a line's bytes are empty or a lone carriage return, so the
    line holds no record; decided on the bytes, without decoding."""
    r = _col(raw)
    return (F.length(r) == 0) | (r == F.lit(bytearray(b"\r")))


def csv_fields(line: Column | str) -> Column:
    """Raw fields of a decoded line, quotes still in place.

    The result is an array whose n-th element is the n-th field with its
    leading separator; use ``csv_field`` to get a clean value.  An empty
    line gives one empty field.
    """
    return F.regexp_extract_all(F.concat(F.lit(";"), _col(line)), F.lit(f";{FIELD}"), 0)


def field_count(fields: Column) -> Column:
    """Number of fields of a line split by ``csv_fields``."""
    return F.size(fields)


def csv_field(fields: Column, position: int, keep_empty: bool = False) -> Column:
    """Value of the field at 1-based ``position``.

    A quoted value loses its quotes and its doubled quotes become single; so does
    white space after the closing quote.  Other text there leaves the field as it
    was written.
    A missing field is null.  An empty field is null, unless ``keep_empty``
    is set, in which case a quoted empty field is the empty string (an
    unquoted empty field is still null).
    """
    raw = F.regexp_replace(F.try_element_at(fields, F.lit(position)), "^;", "")
    value = _unquoted(raw)
    if keep_empty:
        return F.when(_is_quoted(raw) | (raw != ""), value)
    return F.when(value != "", value)


def _is_quoted(raw: Column) -> Column:
    return raw.rlike(r'\A"(?:[^"]|"")*+(?:"[\x00-\x20]*+)?\z')


def _unquoted(raw: Column) -> Column:
    inner = F.replace(
        F.regexp_extract(raw, r'^"((?:[^"]|"")*+)', 1), F.lit('""'), F.lit('"')
    )
    return F.when(_is_quoted(raw), inner).otherwise(raw)


def csv_values(line: Column | str) -> Column:
    """Every field's value as an array of texts; an empty field is the empty string."""
    return F.transform(csv_fields(line), lambda f: _unquoted(F.regexp_replace(f, "^;", "")))


def is_signed_integer(text: Column | str) -> Column:
    return _col(text).rlike(SIGNED_INTEGER)


def parse_int(text: Column | str) -> Column:
    """32-bit integer of an optional sign and digits; anything else is null.

    ``0049`` is 49, while `` 49`` and ``abc`` are null; out-of-range values
    are null too.
    """
    t = _col(text)
    return F.when(is_signed_integer(t), t.try_cast("int"))


def _capital_text(text: Column | str) -> Column:
    return F.replace(_col(text), F.lit(","), F.lit("."))


def is_plain_decimal(text: Column | str) -> Column:
    """True when the text, with commas turned into points, is a plain number."""
    return _capital_text(text).rlike(PLAIN_DECIMAL)


def capital_float(text: Column | str) -> Column:
    """Share capital as the nearest 32-bit float (legacy silver type).

    Every comma becomes a point; the result must be a plain decimal number,
    so a thousands separator (``1.234,56``) or text gives null.
    """
    t = _capital_text(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("float"))


def capital_decimal(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Share capital as an exact decimal, null where ``capital_float`` is."""
    t = _capital_text(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))
