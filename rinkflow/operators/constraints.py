"""Validation of table constraints, which Parquet does not enforce.

Staged rows store every integer as bigint and every date as a string, so that a value which does
not fit its column can be reported instead of being lost or raising an error in a cast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkflow.functions.times import parse_date
from rinkflow.operators.reshape import add_columns_without_pushdown
from rinkflow.specs import Field, TableSpec

INTEGER_BITS = {"smallint": 16, "int": 32}


def _build_violation_checks(field: Field) -> dict[str, str]:
    """Map each violation type that applies to the field to the SQL predicate that detects it."""
    checks = {}
    if field.required:
        checks["missing"] = f"{field.name} IS NULL"
    if field.max_length is not None:
        checks["too_long"] = f"length({field.name}) > {field.max_length}"
    if field.type in INTEGER_BITS:
        limit = 2 ** (INTEGER_BITS[field.type] - 1)
        checks["out_of_range"] = f"({field.name} < {-limit} OR {field.name} >= {limit})"
    if field.type == "date":
        checks["bad_date"] = (
            f"({field.name} IS NOT NULL AND {parse_date(field.name)} IS NULL)"
        )
    return checks


def violates_constraints(spec: TableSpec) -> str:
    """Build a SQL predicate that is true when a staged row violates any table constraint."""
    return " OR ".join(
        condition
        for field in spec.fields
        for condition in _build_violation_checks(field).values()
    )


def _filter_invalid_rows(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    # With a plain filter, constraint propagation would copy this predicate for each combination
    # of column aliases, making the optimiser run out of memory on a wide table.
    flagged_df = add_columns_without_pushdown(
        staged_df, offends=violates_constraints(spec)
    )
    return flagged_df.filter("offends").drop("offends")


def find_violations(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per invalid value: the staged row plus `column_name` and `violation`."""
    violation_exprs = ", ".join(
        f"IF({condition}, struct('{field.name}' AS column_name, '{violation}' AS violation), NULL)"
        for field in spec.fields
        for violation, condition in _build_violation_checks(field).items()
    )
    invalid_df = _filter_invalid_rows(staged_df, spec)
    return invalid_df.selectExpr(
        "*", f"inline(array_compact(array({violation_exprs})))"
    )


def find_invalid_units(
    staged_df: DataFrame, spec: TableSpec, unit_columns: Sequence[str]
) -> DataFrame:
    """Return the load units with a violation. A unit (a response or a run) loads atomically."""
    return _filter_invalid_rows(staged_df, spec).select(*unit_columns).distinct()


def cast_to_table_schema(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast already validated staged rows to the table's column types."""
    column_types = {field.name: field.type for field in spec.fields}
    return staged_df.selectExpr(
        *(
            (
                f"cast({name} AS {column_types[name]}) AS {name}"
                if name in column_types
                else name
            )
            for name in staged_df.columns
        )
    )
