"""Encode sets of integers or dates as 64-bit masks.

Grouping by block and aggregating with ``bit_or`` gives exact distinct counts while shuffling up to 64 times
fewer rows than ``distinct``, and never more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, floor, lit, pmod, shiftright, unix_date

MASK_BITS = 64


def block_and_bit(number: Column) -> tuple[Column, Column]:
    """Return the block of 64 consecutive integers containing ``number``, and its bitmask within that block."""
    return shiftright(number, MASK_BITS.bit_length() - 1), _bit_mask(
        pmod(number, lit(MASK_BITS))
    )


def period_and_bit(week: Column) -> tuple[Column, Column]:
    """Return the 64-week period containing ``week``, and its bitmask within that period.

    Each weekday maps to separate periods, so distinct dates never collide.
    """
    epoch_day = unix_date(week)
    bit_index = pmod(floor(epoch_day / 7), lit(MASK_BITS))
    return epoch_day - 7 * bit_index, _bit_mask(bit_index)


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
