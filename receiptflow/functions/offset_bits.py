"""Offset sets encoded as bitmaps, with one 64-bit word per block of 64 consecutive offsets.

This needs up to 64 times fewer rows, lets ``bit_or`` deduplicate offsets before any shuffle,
and makes the block index a join key that cannot be skewed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS


def block_index(offset: Column | str) -> Column:
    return F.shiftright(offset, BLOCK_BITS)


def block_start(block: Column | str) -> Column:
    return F.shiftleft(block, BLOCK_BITS)


def bit_position(offset: Column) -> Column:
    return offset.bitwiseAND(BLOCK_SIZE - 1).cast("int")


def offset_bitmask(offset: Column) -> Column:
    """Return a bitmask with only this offset's bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position(offset))


def holds(bitmap: Column, offset: Column) -> Column:
    """Return whether ``offset`` is set in its block's bitmap, or false if the bitmap is null."""
    return F.coalesce(F.bit_get(bitmap, bit_position(offset)) == 1, F.lit(False))


def bitmap_to_offsets(block: Column, bitmap: Column) -> Column:
    """Return the offsets set in a block's bitmap, in ascending order."""
    start_offset = block_start(block)
    return F.filter(
        F.sequence(start_offset, start_offset + (BLOCK_SIZE - 1)),
        lambda offset: holds(bitmap, offset),
    )
