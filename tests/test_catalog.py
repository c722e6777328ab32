"""Tests for registering the core tables in the session catalog."""

from uuid import uuid4

import pytest
from rinkflow.sources.inputs import read_table
from rinkflow.specs import CORE_TABLES
from rinkflow.warehouse import Warehouse
from tests.support.tables import make_game_row, values


@pytest.fixture
def name():
    return f"test_{uuid4().hex}"


def test_tables_are_created_once_with_types_and_defaults(spark, tables, tmp_path, name):
    data_dir = tables(games=[make_game_row()])
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"), data_dir)
    for _ in range(2):
        warehouse.create_namespace(name)
    for spec in CORE_TABLES:
        source_df = read_table(spark, data_dir, spec.name)
        assert spark.table(f"{name}.{spec.name}").dtypes == [
            *source_df.dtypes,
            ("id_range", "bigint"),
        ]
        assert spark.catalog.getTable(f"{name}.{spec.name}").tableType == "EXTERNAL"
        assert warehouse.keyed(spec).version == 1
    (ddl,) = spark.sql(f"SHOW CREATE TABLE {name}.games").first()
    assert "completed BOOLEAN DEFAULT false" in ddl

    spark.sql(f"DROP TABLE {name}.games")
    assert values(warehouse.create_namespace(name).table("games"), "game_id") == [1]


def test_rejects_conflicting_or_invalid_namespace(spark, tables, tmp_path, name):
    Warehouse(
        spark, str(tmp_path / "first"), tables(games=[make_game_row()])
    ).create_namespace(name)
    second_warehouse = Warehouse(spark, str(tmp_path / "second"))
    with pytest.raises(ValueError, match="other tables"):
        second_warehouse.create_namespace(name)
    with pytest.raises(ValueError, match="letters"):
        second_warehouse.create_namespace("a`b")
    assert spark.table(f"{name}.games").count() == 1
