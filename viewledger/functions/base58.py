"""Convert between signed 64-bit photo ids and base58 short ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    instr,
    lit,
    ltrim,
    substring,
    try_add,
    try_multiply,
    when,
)

# Base58 digits in ascending order. Visually ambiguous characters (0, l, I and O) are excluded.
ALPHABET = "123456789abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"

_BASE = len(ALPHABET)
# Eleven digits hold any 64-bit value. These are their place values, most significant first.
_PLACE_VALUES = [_BASE**power for power in range(10, -1, -1)]


def parse_numeric_id(photo_id: Column) -> Column:
    """Parse an id of ASCII digits as a bigint; return null for other strings or on overflow."""
    return when(photo_id.rlike(r"\A[0-9]+\z"), photo_id.try_cast("long"))


def to_short_id(value: Column) -> Column:
    """Encode a non-negative bigint as an unpadded base58 string."""
    digits = (
        call_function("div", value, lit(place_value)) % _BASE
        for place_value in _PLACE_VALUES
    )
    padded = concat(
        *(substring(lit(ALPHABET), digit.cast("int") + 1, 1) for digit in digits)
    )
    return when(value == 0, ALPHABET[0]).otherwise(ltrim(padded, lit(ALPHABET[0])))


def from_short_id(short_id: Column) -> Column:
    """Decode a short id to a bigint; return null if it is empty, is not base58 or overflows."""
    value = lit(0)
    for pos_from_end, place_value in enumerate(reversed(_PLACE_VALUES), start=1):
        # A position before the start of the string gives an empty substring, which decodes to zero.
        digit = instr(lit(ALPHABET), substring(short_id, -pos_from_end, 1)) - 1
        value = try_add(value, try_multiply(digit.cast("long"), lit(place_value)))
    return when(
        short_id.rlike(rf"\A{ALPHABET[0]}*[{ALPHABET}]{{1,{len(_PLACE_VALUES)}}}\z"),
        value,
    )
