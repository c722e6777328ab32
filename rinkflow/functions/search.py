"""Binary search over a constant array."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array of length `size`, using binary search."""

    def advance(position: Column, stride: Column) -> Column:
        can_advance = get(sorted_array, position + stride - 1) <= value
        return when(can_advance, position + stride).otherwise(position)

    if not size:
        return lit(0)
    strides = [2**power for power in reversed(range(size.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
