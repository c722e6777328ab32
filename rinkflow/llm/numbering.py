"""Consecutive row numbering without shuffling all rows to a single partition."""

from pyspark.sql import DataFrame

from rinkflow.llm.corpus import StagingStore
from rinkflow.operators.reshape import aggregate

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def add_row_numbers(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in partition order and return the result with its row count.

    Rows are materialized first so that task retries cannot change the numbering.
    Only the per-partition counts are shuffled to a single partition.
    """
    indexed = df.selectExpr(
        "struct(*) AS row", "monotonically_increasing_id() AS id"
    ).selectExpr(
        "row",
        f"shiftright(id, {_ROW_BITS}) AS part",
        f"id & {2**_ROW_BITS - 1} AS within",
    )
    indexed, metrics = StagingStore(df.sparkSession, "numbering").save_and_measure(
        "rows", indexed, total="count(*)"
    )
    offsets = aggregate(indexed, ["part"], size="count(*)").selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS before"
    )
    result = indexed.join(offsets.hint("broadcast"), "part")
    return result.selectExpr("row.*", f"before + within AS {column}"), metrics["total"]
