"""Column expression helpers for complex per-row computations, using only built-in functions."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    decode,
    encode,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    substring,
    transform,
    when,
)

BYTES_PER_CODE_POINT = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body's lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so that it can be sliced without a scan."""
    return encode(make_valid_utf8(text), "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Decode the zero-based code point range ``[start, end)`` of a ``to_code_points`` result."""
    byte_slice = substring(
        code_points,
        start * BYTES_PER_CODE_POINT + 1,
        (end - start) * BYTES_PER_CODE_POINT,
    )
    # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in about log2(size) passes over the array."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: (
                when(i >= stride, combine(acc[i - stride], value)).otherwise(value)
            ),
        )

    return let(
        values,
        lambda initial: aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        ),
    )
