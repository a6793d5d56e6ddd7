"""Trimming, splitting and number checks with the rules the log and line jobs share.

Line-oriented inputs are split the way classic JVM jobs split them: control
characters and spaces (U+0000-U+0020) are trimmed from both ends, and trailing
empty fields are dropped, so ``"a|b||"`` has two fields and an empty line has
none. Spark's own ``split`` keeps trailing empties, hence these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020: what a JVM String.trim() removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# The characters Java's \s matches: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove U+0000-U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def split_drop_trailing(c: Column | str, sep: str) -> Column:
    """Split on one literal separator character, dropping trailing empty fields.

    An input that is empty, or made only of separators, gives an empty array.
    """
    stripped = F.rtrim(_col(c), F.lit(sep))
    pattern = "\\" + sep if not sep.isalnum() else sep
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, pattern))


def split_whitespace(c: Column | str) -> Column:
    """Split an already trimmed string on runs of whitespace."""
    return F.split(_col(c), WHITESPACE_CLASS + "+")


def whitespace_words(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; never yields empty tokens."""
    return F.regexp_extract_all(_col(c), F.lit("[^ \\t\\n\\x0B\\f\\r]+"), 0)


def int_or_null(c: Column | str, type_: str = "int") -> Column:
    """An optionally signed run of ASCII digits as a number, null when not one
    or out of range for ``type_``."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast(type_))


def double_or_null(c: Column | str) -> Column:
    """A plain decimal number (optionally with exponent) as a finite double, else null."""
    c = _col(c)
    value = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def utf8_or_null(c: Column | str) -> Column:
    """Binary read as UTF-8 text, null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(c).cast("string"))


def utf8_lossy(c: Column | str) -> Column:
    """Binary read as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_bytes(c: Column | str) -> Column:
    """Text as its UTF-8 bytes."""
    return F.encode(_col(c), "UTF-8")


def is_json_object(c: Column) -> Column:
    """Whether a text is one complete JSON object with nothing after it.

    Spark's JSON functions stop at the end of the first value, so the text is
    also read as one of two elements of an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone, F.lit(False))


def json_int_text(v: Column) -> Column:
    """The text of a JSON value (VARIANT) that is an integer or a string of decimal
    digits; anything else is null."""
    kind = F.schema_of_variant(v)
    text = F.variant_get(v, "$", "string")
    return (F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), text)
            .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text))


# The next number outside of any string, behind all that comes before it.
_NUMBER = r'\G((?:[^"0-9\-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*)'


def json_text_at(c: Column, path: str) -> Column:
    """The value at a JSON path as text: strings unquoted, numbers just as written.

    Spark writes numbers anew (3.50 as 3.5), so where the value may be one, it is read
    from the text with all its numbers quoted.
    """
    found = F.get_json_object(c, path)
    quoted = F.get_json_object(F.regexp_replace(c, _NUMBER, '$1"$2"'), path)
    return F.when(found.rlike("^-?[0-9]"), quoted).otherwise(found)
