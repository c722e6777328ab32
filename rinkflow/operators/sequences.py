"""Running aggregates over the preceding rows of ordered groups, robust to data skew.

A plain window processes a whole group in one task. Here, large groups are split into chunks at
sampled boundaries. Windows run within each chunk, and a small carry-over table propagates each
aggregate from one chunk to the next. That table is computed first, from the large groups only, so
all rows pass through a single window regardless of group size. Results are exact for any choice
of boundaries.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, sort_array, struct, when
from pyspark.sql.types import ArrayType

from rinkflow.folders import ScratchStore
from rinkflow.functions.frames import PRECEDING_ROWS_FRAME
from rinkflow.functions.search import bisect_right
from rinkflow.operators.reshape import aggregate, alias_expressions

# Target rows per chunk. Chunks grow larger if their count would otherwise exceed `MAX_CHUNKS`.
CHUNK_ROWS = 20_000
MAX_CHUNKS = 4096
SAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per chunk and then merged.

    `value` is the per-row input expression. `fold` is a SQL template that aggregates `{value}`
    over the preceding rows of a `{window}`. `combine` is a SQL template that merges an `{earlier}`
    and a `{later}` partial result.
    """

    value: str
    fold: str
    combine: str


def running_sum(value: str) -> RunningAggregate:
    """Sum `value` over the preceding rows, defaulting to 0 if there are none."""
    fold = f"coalesce(sum({{value}}) OVER ({{window}} {PRECEDING_ROWS_FRAME}), 0)"
    return RunningAggregate(
        value, fold, "coalesce({earlier}, 0) + coalesce({later}, 0)"
    )


def running_max(value: str) -> RunningAggregate:
    """Take the maximum non-null `value` over the preceding rows."""
    fold = f"max({{value}}) OVER ({{window}} {PRECEDING_ROWS_FRAME})"
    return RunningAggregate(value, fold, "greatest({earlier}, {later})")


def lag_row(*columns: str) -> RunningAggregate:
    """Get the previous row's `columns` as a struct, or null for a group's first row."""
    row_struct = f"struct({', '.join(columns)})"
    return RunningAggregate(
        row_struct, "lag({value}) OVER ({window})", "coalesce({later}, {earlier})"
    )


def lag_values(value: str, count: int) -> RunningAggregate:
    """Collect `value` from up to `count` preceding rows into an array, most recent first."""
    frame = f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING"
    recent_values = (
        f"flatten(reverse(collect_list({{value}}) OVER ({{window}} {frame})))"
    )
    combine = f"slice(concat({{later}}, coalesce({{earlier}}, array())), 1, {count})"
    return RunningAggregate(
        f"array({value})", f"slice({recent_values}, 1, {count})", combine
    )


class ChunkedWindow:
    """A window over `rows`, grouped by `group_cols` and sorted ascending by `order_cols`.

    The group and order columns must be non-null and together uniquely identify a row. The
    constructor triggers Spark actions to count and sample the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        chunk_rows: int = CHUNK_ROWS,
    ):
        self.group = list(group_cols)
        self.order = list(order_cols)
        sort_keys = rows.select(*group_cols, *order_cols)
        self._position_type = sort_keys.schema
        self._cuts = self._sample_cuts(sort_keys, chunk_rows)

    def look_back(
        self,
        rows: DataFrame,
        apart_by: Sequence[str] = (),
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add a column to `rows` for each named running aggregate.

        `rows` may have been filtered or extended since the window was created. `apart_by` adds
        partition columns, so only preceding rows with matching values are aggregated. Results are
        unreliable for rows where any of those columns is null.
        """
        partition_cols = [*self.group, *apart_by]
        partition_by = f"PARTITION BY {', '.join(partition_cols)}"
        order_by = ", ".join(self.order)
        chunk_key = [*partition_cols, "chunk"]
        chunked = self.with_chunk(rows)
        window_exprs = _build_window_expressions(
            aggregates, f"{partition_by}, chunk ORDER BY {order_by}"
        )
        partial_exprs = {}
        carry_exprs = {}
        final_exprs = {}
        for name, agg in aggregates.items():
            inclusive_expr = agg.combine.format(earlier=name, later=agg.value)
            partial_exprs[name] = f"max_by({inclusive_expr}, struct({order_by}))"
            carry_exprs[name] = agg.fold.format(
                value=name, window=f"{partition_by} ORDER BY chunk"
            )
            final_exprs[name] = agg.combine.format(
                earlier=f"carried.{name}", later=name
            )
        partials = aggregate(
            chunked.filter("chunk > 0").selectExpr("*", *window_exprs),
            chunk_key,
            **partial_exprs,
        )
        carryover = partials.selectExpr(
            *chunk_key,
            f"struct({', '.join(alias_expressions(carry_exprs))}) AS carried",
        )
        carryover = ScratchStore(rows.sparkSession, "carries").save(
            "carries", carryover
        )
        windowed = chunked.selectExpr("*", *window_exprs)
        return windowed.join(carryover, chunk_key, "left").selectExpr(
            *rows.columns, *alias_expressions(final_exprs)
        )

    def with_chunk(self, rows: DataFrame) -> DataFrame:
        """Add `chunk`: 0 for unsplit groups, otherwise an ID that increases at each boundary.

        Keeping this column between `look_back` calls means the rows are shuffled only once.
        """
        if "chunk" in rows.columns:
            return rows
        # Spark constant-folds this array, which is then binary searched for each row.
        boundaries_json = lit(json.dumps(self._cuts))
        boundaries = sort_array(
            from_json(boundaries_json, ArrayType(self._position_type))
        )
        sort_key = struct(*self.group, *self.order)

        def is_boundary_in_group(index: Column) -> Column:
            boundary_group = (
                get(boundaries, index)[name].alias(name) for name in self.group
            )
            return struct(*boundary_group) == struct(*self.group)

        insertion_index = col("chunk")
        is_split = is_boundary_in_group(insertion_index - 1) | is_boundary_in_group(
            insertion_index
        )
        indexed = rows.withColumn(
            "chunk", bisect_right(boundaries, len(self._cuts), sort_key)
        )
        return indexed.withColumn(
            "chunk", when(is_split, insertion_index + 1).otherwise(0)
        )

    def _sample_cuts(self, sort_keys: DataFrame, chunk_rows: int) -> list[dict]:
        """Sample boundaries about one chunk apart in large groups, up to roughly `MAX_CHUNKS`."""
        row_count = sort_keys.count()
        step = min(SAMPLES_PER_CHUNK, chunk_rows)
        sample = sort_keys.sample(
            step / max(chunk_rows, row_count / MAX_CHUNKS), seed=0
        )
        window = (
            f"PARTITION BY {', '.join(self.group)} ORDER BY {', '.join(self.order)}"
        )
        numbered = sample.selectExpr(
            "to_json(struct(*)) AS cut", f"row_number() OVER ({window}) AS place"
        )
        return [
            json.loads(row.cut)
            for row in numbered.filter(f"place % {step} = 0").collect()
        ]


def _build_window_expressions(
    aggregates: dict[str, RunningAggregate], window: str
) -> list[str]:
    return [
        f"{agg.fold.format(value=agg.value, window=window)} AS {name}"
        for name, agg in aggregates.items()
    ]
