"""Column expression helpers for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation on each reference, e.g. in a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation, in O(n log n) steps."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda value, index: when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(values, scan)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers without floating-point error, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))
