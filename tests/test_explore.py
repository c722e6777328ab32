"""Tests for feed profiling and schema inference."""

import pytest

from rinkflow.plans.explore.profiles import profile_nested_shapes
from rinkflow.plans.explore.schemas import (
    infer_columns,
    draft_table_schemas,
    feed_schema_drift,
)
from rinkflow.sources.inputs import read_responses
from tests.support.tables import march_timestamp, response, values


def test_shape_profile_preserves_key_order_and_ignores_json_in_strings(spark, tables):
    body = {
        "text": '[{"a": 1}]',
        "object": {key: None for key in "zyxwvutsr"},
        "rows": [{"b": 1, "a": 2}, {"c": 3}],
        "texts": ['{"a": 1}'],
    }
    shapes_df = profile_nested_shapes(spark, tables(raw_daily=[response(body)] * 2))
    assert values(shapes_df, "json_key", "first_keys", "documents", "total_length") == [
        ("object", "z,y,x,w,v,u,t,s", 1, None),
        ("rows", "b,a", 1, 2),
        ("texts", "", 1, 1),
    ]


def test_schema_drift_reports_when_field_type_changed(spark, tables):
    bodies_by_day = {
        2: {"a": [{"b": 1}, {"b": 2.5}]},
        3: {"a": [{"b": 3}], "c": {}},
        4: {"a": [{"b": "3"}]},
    }
    data_dir = tables(
        raw_daily=[
            response(body, at=march_timestamp(day))
            for day, body in bodies_by_day.items()
        ]
    )
    columns = (
        "json_path",
        "json_type",
        "occurrences",
        "documents",
        "first_seen",
        "last_seen",
    )
    assert values(feed_schema_drift(spark, data_dir), *columns) == [
        ("a[].b", "number", 3, 2, march_timestamp(2), march_timestamp(3)),
        ("a[].b", "string", 1, 1, march_timestamp(4), march_timestamp(4)),
    ]


def test_inferred_column_types_fit_all_observed_values(spark, tables):
    first_game = {
        "id": 1,
        "rate": 1,
        "on": "2026-01-02",
        "homeTeam": {"code": "A"},
        "mixed": 1,
    }
    second_game = {
        "id": 2**31,
        "rate": 0.5,
        "on": None,
        "home_team": {"code": True},
        "mixed": "x",
    }
    bodies = [
        {"games": [first_game], "tags": [-32768]},
        {"games": [second_game], "at": "2026-01-02T03:04:05Z"},
    ]
    data_dir = tables(raw_daily=list(map(response, bodies)))
    columns_df = infer_columns(read_responses(spark, data_dir))
    assert values(
        columns_df, "table_path", "column_name", "column_type", "required"
    ) == [
        ("", "at", "TIMESTAMP", False),
        ("games[]", "home_team_code", "STRING", False),
        ("games[]", "home_team_code_2", "BOOLEAN", False),
        ("games[]", "id", "BIGINT", True),
        ("games[]", "mixed", "STRING", True),
        ("games[]", "on", "DATE", False),
        ("games[]", "rate", "DOUBLE", True),
        ("tags[]", "value", "SMALLINT", True),
    ]


def test_generated_ddl_is_valid_sql(spark, tiny_dir):
    ddl_by_table = dict(
        values(draft_table_schemas(spark, tiny_dir), "table_name", "ddl")
    )
    assert "`details_x_coord` SMALLINT," in ddl_by_table["play_by_play_plays"]
    for ddl in ddl_by_table.values():
        assert "CreateDataSourceTableCommand" in spark.sql(f"EXPLAIN {ddl}").first()[0]


@pytest.mark.parametrize("job", [draft_table_schemas, feed_schema_drift])
def test_arrow_input_and_output_batch_sizes_are_bounded(
    spark, tables, monkeypatch, job
):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def check_batch_sizes(batches):
            for batch in batches:
                for output_batch in func([batch]):
                    if batch.nbytes > 10 << 20 or output_batch.num_rows > 500:
                        raise MemoryError(
                            f"{batch.nbytes} bytes, {output_batch.num_rows} documents"
                        )
                    yield output_batch

        return original_map_in_arrow(df.coalesce(1), check_batch_sizes, schema)

    large_responses = [response({"text": "x" * 200_000}) for _ in range(100)]
    data_dir = tables(
        raw_daily=large_responses + [response({"id": n}) for n in range(1000)]
    )
    expected = sorted(job(spark.newSession(), data_dir).collect())
    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    assert sorted(job(spark.newSession(), data_dir).collect()) == expected
