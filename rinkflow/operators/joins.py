"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_aggregated(
    df: DataFrame,
    aggregated_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a DataFrame that was aggregated by the join keys.

    Adaptive query execution splits a skewed key across tasks only if both sides are shuffled for
    the join, and Spark skips the shuffle of a side that is already partitioned by the key. The
    keys of `aggregated_df` are therefore wrapped in a no-op expression that hides its partitioning.
    """
    key_exprs = [f"greatest({name}, {name}) AS {name}" for name in join_keys]
    value_columns = [name for name in aggregated_df.columns if name not in join_keys]
    return df.join(
        aggregated_df.selectExpr(*key_exprs, *value_columns), list(join_keys), how
    )
