"""Range partitioning by ID. Boundaries are computed once, when the table is created."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from rinkflow.functions.search import bisect_right
from rinkflow.operators.reshape import union_all
from rinkflow.session import estimated_bytes
from rinkflow.specs import Layout

MAX_RANGES = 1024
BYTES_PER_ROW = 64

# Beyond this many ranges, range size and count both scale with the square root of the row count.
SMALL_TABLE_RANGES = 8


class IdRanges:
    """Ranges that cover all values of a column, each identified by its inclusive lower bound."""

    def __init__(self, column: str | None, starts: Iterable[int] = ()):
        self.column = column
        self.starts = sorted({-(2**63), *starts})

    @staticmethod
    def fitted(layout: Layout, *dfs: DataFrame, rows_per_id: int = 1) -> "IdRanges":
        """Compute ranges with roughly equal row counts, reading only the layout's ID column.

        Skips the scan if the input is too small to need more than one range.
        """
        if (
            sum(map(estimated_bytes, dfs)) * rows_per_id
            < layout.range_rows * BYTES_PER_ROW
        ):
            return IdRanges(layout.ranges_of)
        ids = union_all(df.select(layout.ranges_of) for df in dfs)
        percentages = f"from_json('{[n / MAX_RANGES for n in range(MAX_RANGES)]}', 'array<double>')"
        total_rows, quantiles = ids.selectExpr(
            f"count(*) * {rows_per_id}",
            f"percentile_approx({layout.ranges_of}, {percentages}, {2 * MAX_RANGES}) AS quantiles",
        ).collect()[0]
        range_size = max(
            layout.range_rows,
            math.sqrt(total_rows * layout.range_rows / SMALL_TABLE_RANGES),
        )
        num_ranges = min(int(total_rows / range_size), len(quantiles or []))
        boundaries = (
            quantiles[MAX_RANGES * i // num_ranges] for i in range(1, num_ranges)
        )
        return IdRanges(layout.ranges_of, boundaries)

    def range_of_row(self) -> Column:
        starts = from_json(lit(str(self.starts)), "array<bigint>")
        boundaries = F.slice(starts, 2, len(self.starts))
        return starts[bisect_right(boundaries, len(self.starts) - 1, col(self.column))]
