"""Helpers for selecting, aggregating and unnesting with named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert a mapping of column names to expressions into `expression AS name` strings."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def aggregate(rows: DataFrame, by: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group on the `by` columns and compute one column for each named aggregate expression."""
    return rows.groupBy(*by).agg(*map(expr, alias_expressions(agg_exprs)))


def filter_by_values(rows: DataFrame, **allowed_values: Sequence | None) -> DataFrame:
    """Keep rows where each named column has one of its allowed values. None allows any value."""
    for name, values in allowed_values.items():
        if values is not None:
            rows = rows.filter(col(name).isin(list(values)))
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unnest(
    rows: DataFrame,
    array_expr: str,
    element_column: str,
    index_column: str = "element_index",
) -> DataFrame:
    """Explode an array into one row per element, with a 0-based index. Null arrays give no rows."""
    return rows.selectExpr(
        "*", f"posexplode({array_expr}) AS ({index_column}, {element_column})"
    )


def explode_variants(rows: DataFrame, *variants: Mapping[str, str]) -> DataFrame:
    """Emit each row once per variant, adding the variant's expressions as columns."""
    structs = ", ".join(
        f"struct({', '.join(alias_expressions(variant))})" for variant in variants
    )
    return rows.selectExpr("*", f"inline(array({structs}))")


def add_columns_without_pushdown(rows: DataFrame, **column_exprs: str) -> DataFrame:
    """Add expensive columns through a generator to block predicate pushdown on them.

    With a plain projection, the expression would be inlined into every filter that references it.
    """
    return explode_variants(rows, column_exprs)
