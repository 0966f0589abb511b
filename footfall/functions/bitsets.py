"""Bitsets of small integers, such as day offsets in a window, stored as arrays of 64-bit words.

Unlike ``collect_set``, bitset aggregation uses codegen and a fixed-size buffer, so a single shuffle collects
all of a user's active days into one compact row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    call_function,
    getbit,
    lit,
    sequence,
    when,
)

WORD_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the given bit set."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def bitset_agg(value: Column, size: int) -> Column:
    """Aggregate integers from 0 to ``size - 1`` into a bitset, ignoring nulls."""
    words = [
        when(
            value.between(offset, offset + WORD_BITS - 1), bit_mask(value - offset)
        ).otherwise(0)
        for offset in range(0, size, WORD_BITS)
    ]
    return array(*[bit_or(word) for word in words])


def bitset_count(bitset: Column) -> Column:
    """Count the set bits in a bitset."""
    return aggregate(bitset, lit(0), lambda acc, word: acc + bit_count(word))


def bitset_members(bitset: Column, size: int) -> Column:
    """Return the positions of the set bits as an ascending array."""
    return F.filter(
        sequence(lit(0), lit(size - 1)),
        lambda position: getbit(
            bitset[(position / WORD_BITS).cast("int")], position % WORD_BITS
        )
        == 1,
    )
