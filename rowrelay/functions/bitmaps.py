"""Integer sets stored as sparse bitmaps, with one 64-bit word per 64 consecutive integers.

Offsets and identity keys are dense, so packing them on the map side reduces shuffle size by up to 64x. Setting a
bit is idempotent, so packing also deduplicates records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value_col: str) -> Column:
    """Return the index of the bitmap word that contains `value_col`, aliased as `word_no`."""
    return F.expr(f"shiftright(bigint(`{value_col}`), 6) AS word_no")


def pack_bits(value_col: str, condition: str = "true") -> Column:
    """Aggregate one word's values into a bitmask, including only rows that match the SQL `condition`."""
    return F.expr(
        f"bit_or(if({condition}, shiftleft(1L, int(`{value_col}` & 63)), 0L))"
    )


def mask_below(bound_col: str) -> Column:
    """Return a mask of the bits in word `word_no` that represent integers less than `bound_col`."""
    bound_word = f"shiftright(`{bound_col}`, 6)"
    return F.expr(
        f"""CASE WHEN word_no < {bound_word} THEN -1L WHEN word_no > {bound_word} THEN 0L
                 ELSE ~shiftleft(-1L, int(`{bound_col}` & 63)) END"""
    )


def explode_bits(bits_col: str) -> Column:
    """Explode the bitmask `bits_col` of word `word_no` into one row per integer it contains."""
    set_bits = f"filter(sequence(0, 63), bit -> getbit(`{bits_col}`, bit) = 1)"
    return F.expr(f"explode(transform({set_bits}, bit -> shiftleft(word_no, 6) + bit))")
