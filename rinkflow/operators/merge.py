"""Upserts whose result does not depend on the order in which changes arrive.

A merged row records its lineage:

- `first_write` and `last_write`: the positions, in the table's write order, of the changes that
  created it and last updated it. They are null where no change did, as for a pre-existing row.
- `created_in` and `changed_in`: the table versions that inserted it and last changed its data.
- `adopted`: a JSON snapshot of the row before any change, or empty if a change inserted it. It is
  null for a row that no change has matched.

A late-arriving change can therefore correct a row's insert-time values but never overwrites newer
ones, and replaying a change is idempotent. Batch and streaming loads share this merge.
"""

from pyspark.sql import DataFrame

from rinkflow.operators.reshape import (
    aggregate,
    add_columns_without_pushdown,
    alias_expressions,
)
from rinkflow.specs import AUDIT_FIELDS, Field, TableSpec, to_ddl

_MICROSECOND_TIMESTAMP_OPTIONS = (
    """map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""
)


def _updatable_fields(spec: TableSpec) -> tuple[Field, ...]:
    """Return the fields that a change can set."""
    write_type = f"struct<{to_ddl(spec.write_order)}>"
    write_fields = Field("first_write", write_type), Field("last_write", write_type)
    return spec.fields + AUDIT_FIELDS + write_fields


def to_merge_target(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform `df` to the merge target schema, lineage included, defaulting missing values."""
    lineage_fields = (
        Field("created_in", "int", default="0"),
        Field("changed_in", "int", default="0"),
        Field("adopted", "string"),
    )
    existing_columns = set(df.columns)
    column_exprs = {}
    for field in _updatable_fields(spec) + lineage_fields:
        value = field.name if field.name in existing_columns else "NULL"
        column_exprs[field.name] = (
            f"cast(coalesce({value}, {field.default or 'NULL'}) AS {field.type})"
        )
    return df.selectExpr(*alias_expressions(column_exprs))


def aggregate_changes(changes_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reduce each key's changes to structs of the values set by the `earliest` and `latest` one.

    This is an aggregation, so a skewed key is partially aggregated before the shuffle.
    """
    write_order = f"struct({', '.join(spec.write_columns)})"
    insert_exprs = [
        *spec.insert_only,
        "fetched_at AS created_at",
        f"{write_order} AS first_write",
    ]
    update_exprs = [
        *spec.updatable,
        "fetched_at AS updated_at",
        f"{write_order} AS last_write",
    ]
    return aggregate(
        changes_df,
        spec.key,
        earliest=f"min_by(struct({', '.join(insert_exprs)}), {write_order})",
        latest=f"max_by(struct({', '.join(update_exprs)}), {write_order})",
    )


def upsert(
    target_df: DataFrame, changes_df: DataFrame, spec: TableSpec, version: int = 1
) -> DataFrame:
    """Merge `changes_df` into `target_df`, the result of `to_merge_target` or an earlier upsert.

    `changes_df` has the table's data columns and its write order columns. A new key is inserted. An
    existing key takes the updatable columns of its latest change, nulls included, and that change's
    `fetched_at` as `updated_at` even if no value differs. Nothing is deleted.
    """
    joined_df = target_df.join(
        aggregate_changes(changes_df, spec), list(spec.key), "full"
    ).selectExpr(
        "*",
        "created_in IS NULL OR earliest.first_write <= first_write AS takes_earliest",
        "coalesce(latest.last_write >= last_write, latest IS NOT NULL) AS takes_latest",
    )
    column_sources = dict.fromkeys(spec.insert_only, "earliest") | dict.fromkeys(
        spec.updatable, "latest"
    )
    has_changed = " OR ".join(
        f"takes_{source} AND NOT {name} <=> {source}.{name}"
        for name, source in column_sources.items()
    )
    column_sources |= dict.fromkeys(["created_at", "first_write"], "earliest")
    column_sources |= dict.fromkeys(["updated_at", "last_write"], "latest")

    merge_exprs = {name: name for name in spec.columns}
    for name, source in column_sources.items():
        merge_exprs[name] = f"IF(takes_{source}, {source}.{name}, {name})"
    merge_exprs["created_in"] = f"coalesce(created_in, {version})"
    merge_exprs["changed_in"] = (
        f"IF(created_in IS NULL OR {has_changed}, {version}, changed_in)"
    )
    snapshot_expr = (
        f"struct({', '.join(field.name for field in _updatable_fields(spec))})"
    )
    merge_exprs[
        "adopted"
    ] = f"""CASE WHEN adopted IS NOT NULL OR latest IS NULL THEN adopted
        WHEN created_in IS NULL THEN '' ELSE to_json({snapshot_expr}, {_MICROSECOND_TIMESTAMP_OPTIONS}) END"""
    return joined_df.selectExpr(*alias_expressions(merge_exprs))


def restore_original_rows(target_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Restore merged rows to their state before any change, dropping rows inserted by a change."""
    snapshot_expr = f"from_json(adopted, '{to_ddl(_updatable_fields(spec))}', {_MICROSECOND_TIMESTAMP_OPTIONS})"
    restored_df = target_df.filter("adopted != ''").selectExpr(
        f"inline(array({snapshot_expr}))"
    )
    return target_df.filter("adopted IS NULL").unionByName(
        to_merge_target(restored_df, spec)
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, spec: TableSpec, version: int
) -> DataFrame:
    """Return the keys whose rows differ in `old_df` and `new_df`, with `old` and `new` structs.

    A struct is null if only the other side has the key. The new row keeps the old row's
    `created_in`, and also its `changed_in` if the data is unchanged.
    """

    def build_equality_predicate(columns: list[str]) -> str:
        return " AND ".join(f"old.{name} <=> new.{name}" for name in columns)

    joined_df = old_df.selectExpr(*spec.key, "struct(*) AS old").join(
        new_df.selectExpr(*spec.key, "struct(*) AS new"), list(spec.key), "full"
    )
    compared_df = add_columns_without_pushdown(
        joined_df,
        same_data=build_equality_predicate(spec.data_columns),
        same_history=build_equality_predicate(
            ["created_at", "updated_at", "first_write", "last_write"]
        ),
    )
    new_row_exprs = {name: f"new.{name}" for name in old_df.columns} | {
        "created_in": f"coalesce(old.created_in, {version})",
        "changed_in": f"IF(same_data, old.changed_in, {version})",
    }
    return compared_df.filter("NOT (same_data AND same_history)").selectExpr(
        *spec.key,
        "old",
        f"IF(new IS NULL, NULL, struct({', '.join(alias_expressions(new_row_exprs))})) AS new",
    )
