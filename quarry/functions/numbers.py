"""Number formatting and binary integer decoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: Column) -> Column:
    """A double as the shortest decimal text that reads back as the same value,
    always in plain notation with at least one digit after the point
    (``3319.98``, ``4000.0``, ``12345678.9``)."""
    s = c.cast("string")
    negative = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.split(s, "E")[0], r"\.0\z|[-.]", "")
    power = F.get(F.split(s, "E"), 1).cast("int")
    whole = F.concat(F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0")), F.lit("."),
                     F.substring(digits, power + 2, F.length(digits)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.when(power >= 0, whole).otherwise(small)
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(s.contains("E"), F.concat(negative, plain)).otherwise(s)


def int32_big_endian(b: Column) -> Column:
    """A 4-byte big-endian two's-complement integer; null unless exactly 4 bytes."""
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


def int32_to_bytes(c: Column) -> Column:
    """An INT as 4 big-endian two's-complement bytes."""
    unsigned = F.pmod(c.cast("bigint"), F.lit(2 ** 32))
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))
