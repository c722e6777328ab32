"""Tests for versioned, keyed and append-only tables and their storage folders."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rinkflow.folders import StorageFolder, ScratchStore, create_shared_folder
from rinkflow.plans.ingest.migrate import migrate_table
from rinkflow.plans.ingest.publish import (
    publish_season_tables,
    read_published,
    table_folders,
)
from rinkflow.sources.inputs import read_table
from rinkflow.specs import GAMES, PLAYS, SHIFTS, Layout
from rinkflow.tables.keyed import KeyedTable
from rinkflow.warehouse import Warehouse
from tests.support.comparison import assert_same_rows
from tests.support.tables import (
    march_timestamp,
    make_game_row,
    nulls_first,
    make_shift_row,
    values,
)

PARTITIONED_LAYOUT = Layout("part", sort_by=("id",))


def make_ids_df(spark, *ids):
    return spark.createDataFrame(
        [(row_id, row_id // 10) for row_id in ids], "id bigint, part int"
    )


def make_game_changes_df(spark, tables, *games):
    return read_table(spark, tables(games=list(games)), "games").withColumnRenamed(
        "updated_at", "fetched_at"
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers", PARTITIONED_LAYOUT)
    table.replace(make_ids_df(spark, 1, 11))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            make_ids_df(spark, 2, 12).filter(
                "id < 10 OR raise_error('stopped') IS NULL"
            )
        )
    assert (table.version, values(table.read(), "id")) == (1, [1, 11])

    table.replace(table.read().selectExpr("id + 1 AS id", "part"))
    assert values(table.read(), "id") == [2, 12]
    assert values(table.read(version=1), "id") == [1, 11]


def test_partitions_are_replaced_emptied_or_kept(spark, warehouse):
    table = warehouse.table("numbers", PARTITIONED_LAYOUT)
    table.replace(make_ids_df(spark, 1, 11, 21))
    table.append(make_ids_df(spark, 2, 22))
    table.replace_partitions(make_ids_df(spark, 3, 31), partitions=[1])
    assert values(table.read(), "id") == [3, 21, 22, 31]
    assert values(table.read(partitions=[2, 9]), "id") == [21, 22]
    superseded = sorted(Path(folder).name for folder in table.superseded_folders())
    assert superseded == ["part=0", "part=0", "part=1"]
    assert table.superseded_folders(keep_versions=2) == []


def test_groups_are_replaced_emptied_or_kept(spark, warehouse):
    table = warehouse.table("numbers", Layout("block", derived_from="part div 2"))
    table.replace(make_ids_df(spark, 1, 11, 21, 41))
    table.replace_groups(
        make_ids_df(spark, 0, 20).select("part"), make_ids_df(spark, 2, 3)
    )
    assert values(table.read(), "id") == [2, 3, 11, 41]
    assert warehouse.table("numbers").read().columns == ["id", "part"]


def test_write_based_on_stale_version_fails(spark, warehouse):
    table = warehouse.table("numbers", PARTITIONED_LAYOUT)
    table.replace(make_ids_df(spark, 1), after=0)
    with pytest.raises(FileExistsError):
        table.replace(make_ids_df(spark, 2), after=0)
    assert values(table.read(), "id") == [1]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("nothing").read()


def test_finds_latest_log_entry_number(warehouse):
    for entry_number in range(10):
        assert warehouse.folder.last_note_number() == entry_number
        warehouse.folder.write_note(entry_number + 1, {})


def test_log_entry_cannot_be_overwritten(warehouse):
    warehouse.folder.write_note(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        warehouse.folder.write_note(1, {"by": "second"})
    assert warehouse.folder.read_note(1) == {"by": "first"}


def test_upsert_rewrites_only_affected_range_partitions(spark, tables, warehouse):
    changes_df = make_game_changes_df(
        spark,
        tables,
        make_game_row(2024020001),
        make_game_row(2025020001),
        make_game_row(2025020002),
        make_game_row(2025020001, home_score=9, updated_at=march_timestamp(2)),
        make_game_row(2025020002, updated_at=march_timestamp(2)),
    )
    table = warehouse.keyed(replace(GAMES, layout=replace(GAMES.layout, range_rows=1)))
    table.upsert(changes_df.filter("day(fetched_at) = 1"))
    files_before = set(table.read().inputFiles())
    table.upsert(changes_df.filter("day(fetched_at) = 2"))

    untouched_df = spark.read.parquet(*files_before & set(table.read().inputFiles()))
    assert values(untouched_df, "game_id") == [2024020001]
    assert values(table.read(), "game_id", "updated_at")[2] == (
        2025020002,
        march_timestamp(2),
    )
    assert values(table.changes_since(1), "game_id", "home_score") == [(2025020001, 9)]


@pytest.mark.parametrize("spec", [PLAYS, SHIFTS], ids=["plays", "shifts"])
def test_single_game_upsert_rewrites_small_fraction_of_rows(
    spark, data_root, output_dir, spec
):
    table = Warehouse(spark, output_dir, str(data_root / "sf0.1")).keyed(spec)
    table.create_if_absent()
    before_df = table.read()
    single_game_df = before_df.filter(
        f"game_id = {before_df.selectExpr('max(game_id)').first()[0]}"
    )
    write_order_exprs = [
        "created_at AS fetched_at",
        *(f"0 AS {name}" for name in spec.write_columns[1:]),
    ]
    table.upsert(
        single_game_df.drop("type_code").selectExpr(
            "*", "-1S AS type_code", *write_order_exprs
        )
    )

    after_df = table.read()
    row_counts = {
        file: pq.read_metadata(file).num_rows for file in after_df.inputFiles()
    }
    rewritten_count = sum(
        row_counts[file] for file in set(row_counts) - set(before_df.inputFiles())
    )
    assert (
        sum(row_counts.values()) == before_df.count()
        and rewritten_count < 0.15 * before_df.count()
    )
    assert min(row_counts.values()) > spec.layout.range_rows / 2
    assert after_df.filter("type_code = -1").count() == single_game_df.count()


def test_upsert_preserves_range_partitions_and_moves_shift_between_them(
    spark, tables, warehouse
):
    shifts = [
        make_shift_row(shift_id=n, game_id=n, updated_at=march_timestamp(1 + n // 20))
        for n in range(60)
    ]
    shifts.append(make_shift_row(shift_id=0, game_id=59, updated_at=march_timestamp(4)))
    changes_df = read_table(spark, tables(shifts=shifts), "shifts").selectExpr(
        "*",
        "updated_at AS fetched_at",
        *(f"0 AS {name}" for name in SHIFTS.write_columns[1:]),
    )
    table = warehouse.keyed(
        replace(SHIFTS, layout=replace(SHIFTS.layout, range_rows=8))
    )
    table.create_if_absent()
    for day in range(1, 5):
        table.upsert(changes_df.filter(f"day(fetched_at) = {day}"))
        assert len(table.files.paths()) == 2
    assert values(table.read(), "shift_id", "game_id") == [
        (n, n or 59) for n in range(60)
    ]

    rows_before = table.with_lineage().collect()
    table.compact()
    assert len(table.files.paths()) == 7
    assert_same_rows(table.with_lineage().collect(), rows_before)


def test_table_is_created_once_with_its_schema_and_defaults(spark, tables, warehouse):
    initial_df = read_table(spark, tables(games=[make_game_row()]), "games")
    table = KeyedTable(warehouse.folder / "games", GAMES, initial_df.drop("completed"))
    table.create_if_absent()
    table.create_if_absent()
    assert (table.version, table.read().dtypes) == (1, initial_df.dtypes)
    assert values(table.read(), "completed") == [False]


def test_migration_backfills_only_existing_rows_and_is_idempotent(
    spark, tables, warehouse
):
    games_df = read_table(
        spark,
        tables(games=[make_game_row(1), make_game_row(2, updated_at=None)]),
        "games",
    )
    table = warehouse.table("games", GAMES.layout)
    table.replace(games_df.filter("game_id = 1").drop("updated_at"))
    files_before = table.read().inputFiles()

    assert migrate_table(table, GAMES, march_timestamp(8, 2)) == ["updated_at"]
    assert table.read().inputFiles() == files_before
    table.append(games_df.filter("game_id = 2"))
    assert migrate_table(table, GAMES, march_timestamp(9)) == []
    assert values(table.read(), "game_id", "updated_at") == [
        (1, march_timestamp(8, 2)),
        (2, None),
    ]


def test_filters_use_migrated_column_default(spark, tables, warehouse):
    table = warehouse.table("games", GAMES.layout)
    table.replace(
        read_table(spark, tables(games=[make_game_row()]), "games").drop("completed")
    )
    migrate_table(table, GAMES, march_timestamp(2))
    assert table.read().filter("NOT completed").count() == 1
    assert table.read().filter("completed IS NULL").count() == 0


def test_migrated_table_supports_upserts(spark, tables, warehouse):
    new_game = make_game_row(2025020001, updated_at=march_timestamp(3))
    correction = make_game_row(1, updated_at=march_timestamp(4))
    changes_df = make_game_changes_df(
        spark, tables, make_game_row(1), new_game, correction
    )
    table = warehouse.keyed(GAMES)
    table.files.replace(changes_df.filter("day(fetched_at) = 1").drop("fetched_at"))
    migrate_table(table.files, GAMES, march_timestamp(2))
    table.upsert(changes_df.filter("day(fetched_at) = 3"))
    assert values(table.read(), "created_at", "updated_at") == [
        (march_timestamp(1), march_timestamp(2)),
        (march_timestamp(3), march_timestamp(3)),
    ]
    table.upsert(changes_df.filter("day(fetched_at) = 4"))
    assert values(table.read(), "created_at", "updated_at") == [
        (march_timestamp(1), march_timestamp(4)),
        (march_timestamp(3), march_timestamp(3)),
    ]


def test_append_only_table_deduplicates_by_key(spark, warehouse):
    table = warehouse.ledger("numbers", ["id"], partition_by=["part"])
    table.add(make_ids_df(spark, 1, 1, 11))
    assert values(table.add(make_ids_df(spark, 11, 12)), "id") == [1, 11, 12]


def test_published_plays_are_partitioned_by_season_and_sorted(
    spark, small_dir, output_dir, warehouse
):
    for _ in range(2):
        publish_season_tables(spark, small_dir, output_dir)
    published_df = read_published(warehouse, "plays")
    source_df = read_table(spark, small_dir, "plays")
    assert_same_rows(published_df.drop("season").collect(), source_df.collect())
    folders = values(table_folders(spark, output_dir, "by_season/plays"), "folder")
    assert (
        sum(pq.read_table(folder).num_rows for folder in folders) == source_df.count()
    )

    files_df = (
        published_df.filter("season = 20252026")
        .selectExpr("input_file_name() AS file")
        .distinct()
    )
    for file in values(files_df, "file"):
        assert "/season=20252026/" in file
        stored_rows = pq.read_table(file, columns=["game_id", "sort_order"]).to_pylist()
        sort_keys = [tuple(row.values()) for row in stored_rows]
        assert sort_keys == sorted(sort_keys, key=nulls_first)


def test_scratch_store_deletes_only_superseded_files(spark):
    scratch = ScratchStore(spark, "test")
    retained_df = scratch.save("kept", spark.range(2))
    old_state_df = scratch.save("state", spark.range(3))
    new_state_df, metrics = scratch.save_and_measure(
        "state", old_state_df.filter("id > 0"), total="sum(id)"
    )
    assert (metrics, values(new_state_df, "id"), values(retained_df, "id")) == (
        {"total": 3},
        [1, 2],
        [0, 1],
    )
    assert not any(
        StorageFolder(spark, file).exists() for file in old_state_df.inputFiles()
    )

    scratch.keep_only("kept")
    assert not any(
        StorageFolder(spark, file).exists() for file in new_state_df.inputFiles()
    )
    assert values(retained_df, "id") == [0, 1]


def test_shared_folders_are_under_checkpoint_dir(spark):
    folder = create_shared_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.path.startswith(checkpoint_dir) and not folder.exists()
