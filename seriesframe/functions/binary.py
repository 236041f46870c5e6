"""Column expressions that read numbers out of big-endian byte strings.

Spark has no bit-cast from BINARY to a number, so every decoder here goes
through ``hex`` and ``conv`` and then plain integer and floating-point
arithmetic.  All of it is built-in, so it stays inside whole-stage code
generation; no Python runs per row.

Every function takes and returns a :class:`pyspark.sql.Column`.  Callers must
guard each decoder with its own length test (``F.when(F.length(c) == 4, ...)``):
Catalyst may evaluate expressions in any order, so an earlier ``where`` does not
shield a later conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**k as exact double literals, used to scale mantissas.
_TWO_23 = float(2**23)
_TWO_52 = float(2**52)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_upper(c: Column | str) -> Column:
    """Upper-case hex text of a byte string (Spark's ``hex`` is upper-case)."""
    return F.hex(col_of(c))


def unsigned_int(c: Column | str) -> Column:
    """Unsigned big-endian integer of a byte string of up to 7 bytes, as BIGINT."""
    return F.conv(F.hex(col_of(c)), 16, 10).cast("long")


def raw_long(c: Column | str) -> Column:
    """The bytes as a 64-bit two's complement pattern (up to 8 bytes).

    Inputs shorter than 8 bytes give their unsigned value; 8-byte inputs with
    the top bit set come out negative, as the full bit pattern of a long.
    """
    return F.conv(F.hex(col_of(c)), 16, -10).cast("long")


def signed_int(c: Column | str) -> Column:
    """Signed two's complement big-endian integer of 1, 2, 4 or 8 bytes, as BIGINT.

    Other lengths give null.
    """
    c = col_of(c)
    return signed_from_bits(raw_long(c), F.length(c))


def signed_from_bits(raw: Column, n: Column) -> Column:
    """Signed integer of the low ``n`` bytes held in a BIGINT, for 1, 2, 4 or 8 of them."""
    return (
        F.when(n == 1, F.when(raw >= 128, raw - 256).otherwise(raw))
        .when(n == 2, F.when(raw >= 32768, raw - 65536).otherwise(raw))
        .when(n == 4, F.when(raw >= 2147483648, raw - 4294967296).otherwise(raw))
        .when(n == 8, raw)
    )


def float32_from_bits(u: Column) -> Column:
    """IEEE-754 single precision value of a 32-bit pattern held in a BIGINT, widened to double.

    Exact: the mantissa and the power of two are both representable doubles and so
    is their product.  Signed zero, subnormals, infinities and NaN are kept.
    """
    sign = F.shiftright(u, 31).bitwiseAND(1)
    exponent = F.shiftright(u, 23).bitwiseAND(255)
    mantissa = u.bitwiseAND(8388607)
    magnitude = (
        F.when(
            exponent == 255,
            F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))),
        )
        .when(exponent == 0, mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-149)))
        .otherwise((mantissa.cast("double") + _TWO_23) * F.pow(F.lit(2.0), exponent - 150))
    )
    return F.when(sign == 1, -magnitude).otherwise(magnitude)


def float64_from_bits(u: Column) -> Column:
    """IEEE-754 double precision value of a 64-bit pattern held in a BIGINT."""
    sign = F.shiftrightunsigned(u, 63)
    exponent = F.shiftright(u, 52).bitwiseAND(2047)
    mantissa = u.bitwiseAND(4503599627370495)
    magnitude = (
        F.when(
            exponent == 2047,
            F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))),
        )
        .when(exponent == 0, mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-1074)))
        .otherwise((mantissa.cast("double") + _TWO_52) * F.pow(F.lit(2.0), exponent - 1075))
    )
    return F.when(sign == 1, -magnitude).otherwise(magnitude)


def float32_value(c: Column | str) -> Column:
    """A 4-byte value read as a big-endian single float; null for other lengths."""
    c = col_of(c)
    return F.when(F.length(c) == 4, float32_from_bits(unsigned_int(c)))


def float64_value(c: Column | str) -> Column:
    """An 8-byte value read as a big-endian double; null for other lengths."""
    c = col_of(c)
    return F.when(F.length(c) == 8, float64_from_bits(raw_long(c)))


def float32_bytes(c: Column | str) -> Column:
    """A number as a big-endian single float of 4 bytes; zero has no sign."""
    bits = F.reflect(F.lit("java.lang.Float"), F.lit("floatToIntBits"), (col_of(c) + F.lit(0.0)).cast("float"))
    return F.unhex(F.lpad(F.hex(bits.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))


def float64_bits(c: Column | str) -> Column:
    """The bit pattern of a double that isn't null, as a BIGINT.  Select it before using it in an aggregate."""
    return F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), col_of(c)).cast("long")


def flip_negative(bits: Column | str) -> Column:
    """Bit patterns of doubles as integers that sort as the doubles do, with -0.0 below 0.0.

    Among negative doubles the greater pattern is the smaller number.  Flipping twice gives the
    pattern again.
    """
    bits = col_of(bits)
    return F.when(bits < 0, bits.bitwiseXOR(F.lit(2**63 - 1))).otherwise(bits)


def java_trim(c: Column | str) -> Column:
    r"""Strip leading and trailing characters at or below U+0020 (spaces, tabs, controls).

    Other white space, such as the no-break space U+00A0, is kept.  Spark's own
    ``trim`` strips only the space character.  The end anchor is ``\z``: Java's ``$``
    would also match before a final line terminator such as U+0085.
    """
    return F.regexp_replace(col_of(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
