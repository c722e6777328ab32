"""Tests for query plan scalability: shuffles, broadcasts, data skipping and skew handling."""

import re
from dataclasses import replace

import pytest

from rinkflow.folders import StorageFolder
from rinkflow.jobs import JOBS, JOB_GROUPS
from rinkflow.operators.intervals import segment_by_membership
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate
from rinkflow.plans.analytics.shots import attempts_in_context
from rinkflow.plans.analytics.teams import form_at_each_game
from rinkflow.session import apply_default_settings
from rinkflow.sources.inputs import read_table
from rinkflow.specs import PLAYS, SHIFTS
from rinkflow.tables.keyed import KeyedTable
from rinkflow.tables.ranges import IdRanges
from rinkflow.tables.versioned import VersionedTable
from rinkflow.warehouse import Warehouse
from tests.support.comparison import assert_same_rows
from tests.support.metrics import get_executed_plan_nodes, get_metric, sum_scan_metric
from tests.support.tables import response, values

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_formatted_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    JOB_GROUPS["Lookups"] + JOB_GROUPS["Reports"] + JOB_GROUPS["Exploring the feeds"],
)
def test_plan_has_no_unscalable_operators(spark, tiny_dir, job):
    plan = get_executed_plan(job(spark, tiny_dir))
    assert [pattern for pattern in UNSCALABLE_PLAN_PATTERNS if pattern in plan] == []


def count_shuffled_body_rows(df):
    """Run the query and count the rows written by shuffles that include the response body."""
    return sum(
        get_metric(node, "shuffleRecordsWritten")
        for node in get_executed_plan_nodes(df, "Exchange")
        if "body" in node.schema().toDDL() + node.child().simpleString(99)
    )


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_ledger_compares_keys_before_shuffling_bodies(
    without_broadcasts, tables, output_dir
):
    ledger = Warehouse(without_broadcasts, output_dir).ledger(
        "archive", ["response_id"]
    )
    data_dir = tables(raw_plays=[response("{}", response_id=n) for n in range(50)])
    ledger.add(read_table(without_broadcasts, data_dir, "raw_plays"))
    tables(raw_plays=[response("{}", response_id=n) for n in [*range(50, 99), 98]])
    unseen_df = ledger.unseen(read_table(without_broadcasts, data_dir, "raw_plays"))
    # Only the duplicated response is shuffled: once to deduplicate, once to join the stored keys.
    assert count_shuffled_body_rows(unseen_df) == 2
    assert values(unseen_df, "response_id") == list(range(50, 99))


@pytest.fixture(scope="module")
def large_tables(spark, data_root, tmp_path_factory):
    """Write the largest dataset as `large.<table>` tables and return the input and output paths."""
    large_dir = str(data_root / "sf0.1")
    output_dir = str(tmp_path_factory.mktemp("large"))
    Warehouse(spark, output_dir, large_dir).create_namespace("large")
    return large_dir, output_dir


@pytest.mark.parametrize(
    "spec, name", [(PLAYS, "plays_by_game_type"), (SHIFTS, "shifts_by_game_period")]
)
def test_game_lookup_prunes_to_one_partition(spark, large_tables, capsys, spec, name):
    large_dir, output_dir = large_tables
    (game_id,) = (
        read_table(spark, large_dir, "plays").selectExpr("max(game_id)").first()
    )
    result_df = JOBS[name](spark, output_dir, game_ids=[game_id])
    assert (
        sum_scan_metric(result_df, "numFiles") == 1 and len(result_df.inputFiles()) > 5
    )
    assert re.search(
        r"PartitionFilters: .*id_range", get_formatted_plan(result_df, capsys)
    )
    expected = JOBS[name](spark, large_dir, game_ids=[game_id]).collect()
    assert {row.game_id for row in expected} == {game_id}
    assert_same_rows(result_df.collect(), expected)

    table_name = f"large.{spec.name}"
    by_game_df = spark.sql(f"SELECT * FROM {table_name} WHERE game_id = {game_id}")
    assert (
        sum_scan_metric(by_game_df, "numOutputRows")
        < 0.15 * spark.table(table_name).count()
    )
    by_range_df = by_game_df.filter(f"id_range = {table_name}_range({game_id})")
    assert (
        sum_scan_metric(by_range_df, "numFiles") == 1
        and by_range_df.count() == by_game_df.count() > 0
    )


@pytest.mark.parametrize("spec", [PLAYS, SHIFTS], ids=["plays", "shifts"])
def test_player_lookup_scans_only_matching_row_groups(spark, large_tables, spec):
    large_dir, output_dir = large_tables
    table_df = spark.table(f"large.{spec.name}")
    lookup_job = JOBS[f"{spec.name}_by_player"]
    (player_id,) = table_df.selectExpr(
        f"percentile_approx({spec.layout.searched[-1]}, 0.5)"
    ).first()
    player_predicate = f"{player_id} IN ({', '.join(spec.layout.searched)})"
    partition_stats_df = aggregate(
        table_df, ["id_range"], size="count(*)", is_needed=f"any({player_predicate})"
    )
    (expected_rows_read,) = (
        partition_stats_df.filter("is_needed").selectExpr("sum(size)").first()
    )
    assert expected_rows_read < table_df.count() / 2

    result_df = lookup_job(spark, output_dir, player_ids=[player_id])
    assert_same_rows(
        result_df.collect(),
        lookup_job(spark, large_dir, player_ids=[player_id]).collect(),
    )
    filtered_df = table_df.filter(
        " OR ".join(f"{column} = {player_id}" for column in spec.layout.searched)
    )
    assert (
        sum_scan_metric(result_df, "numOutputRows")
        == sum_scan_metric(filtered_df, "numOutputRows")
        == expected_rows_read
    )


def test_bloom_filters_skip_row_groups_that_min_max_stats_cannot(spark, output_dir):
    # Each block of games contains the min and max player IDs, plus ten IDs unique to that block.
    shifts_df = spark.range(80_000).selectExpr(
        "id AS shift_id",
        "id div 100 AS game_id",
        "decode(id % 12, 10, -1, 11, 999, id div 8000 * 10 + id % 12) AS player_id",
    )
    KeyedTable(
        StorageFolder(spark, output_dir) / "shifts", SHIFTS, shifts_df
    ).create_if_absent()
    no_bloom_session = spark.newSession()
    no_bloom_session.conf.set("parquet.filter.bloom.enabled", "false")
    rows_read = [
        sum_scan_metric(
            JOBS["shifts_by_player"](session, output_dir, player_ids=[55]),
            "numOutputRows",
        )
        for session in (spark, no_bloom_session)
    ]
    assert 0 < rows_read[0] < 20_000 and rows_read[1] == 80_000


@pytest.mark.parametrize("chunk_rows", [4, 20_000], ids=["hot", "ordinary"])
@pytest.mark.parametrize(
    "report, table, shuffles",
    [(form_at_each_game, "games", 1), (attempts_in_context, "plays", 2)],
)
def test_skewed_groups_add_no_scan_or_shuffle(
    spark, tiny_dir, chunk_rows, report, table, shuffles
):
    plan = get_executed_plan(report(read_table(spark, tiny_dir, table), chunk_rows))
    assert plan.count(f"{table}.parquet") == 1
    assert plan.count("Exchange hashpartitioning") <= shuffles


def test_lookups_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    by_date_plan = get_formatted_plan(JOBS["games_by_date"](spark, tiny_dir), capsys)
    assert (
        "EqualTo(season,20252026), GreaterThanOrEqual(game_date,2026-01-01)"
        in by_date_plan
    )
    by_type_plan = get_formatted_plan(
        JOBS["plays_by_game_type"](spark, tiny_dir), capsys
    )
    assert "In(event_type, [goal,shot-on-goal])" in by_type_plan
    assert "hitting_player_id" not in by_type_plan


def test_archive_index_reads_no_bodies(spark, tiny_dir, capsys):
    assert "body:string" not in get_formatted_plan(
        JOBS["archive_responses"](spark, tiny_dir), capsys
    )


@pytest.fixture
def easily_skewed(without_broadcasts):
    conf = without_broadcasts.conf
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    apply_default_settings(without_broadcasts)
    return without_broadcasts


def test_join_aggregated_splits_skewed_key(easily_skewed):
    df = easily_skewed.range(0, 20_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS key"
    )
    joined_df = join_aggregated(df, aggregate(df, ["key"], size="count(*)"), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_segmentation_splits_skewed_bucket_and_keeps_all_members(easily_skewed):
    intervals_df = easily_skewed.range(0, 20_000, 1, 8).selectExpr(
        "id * 0 AS game_id",
        "id",
        "int(id % 2 * 10) AS start_second",
        "20 AS end_second",
    )
    segments_df = segment_by_membership(intervals_df, ["game_id"], "id")
    members_by_segment = {
        (row.start_second, row.end_second): row.present for row in segments_df.collect()
    }
    assert members_by_segment == {
        (0, 10): list(range(0, 20_000, 2)),
        (10, 20): list(range(20_000)),
    }
    assert "skew=true" in get_executed_plan(segments_df)


def make_shift_changes_df(spark, start_id, end_id, response_id):
    """Build one response's change rows for shift IDs in [start_id, end_id), 128 per game."""
    return spark.range(start_id, end_id).selectExpr(
        "id AS shift_id",
        "id div 128 AS game_id",
        *(
            f"cast({response_id} AS {field.type}) AS {field.name}"
            for field in SHIFTS.fields[2:]
        ),
        f"TIMESTAMP_NTZ '2026-03-0{response_id}' AS fetched_at",
        "0 AS request_rank",
        f"{response_id}L AS response_id",
        "int(id) AS element_index",
    )


def capture_call_args(monkeypatch, target, method_name, arg_index):
    """Spy on a method and return a list that records the argument at `arg_index` of each call."""
    original_method = getattr(target, method_name)
    captured_args = []

    def spy(*args):
        captured_args.append(args[arg_index])
        return original_method(*args)

    monkeypatch.setattr(target, method_name, spy)
    return captured_args


def test_load_into_existing_table_does_not_broadcast_keys(
    spark, warehouse, monkeypatch
):
    table = warehouse.keyed(SHIFTS)
    table.load("shift_chart", make_shift_changes_df(spark, 0, 6400, 1))
    captured_dfs = capture_call_args(monkeypatch, VersionedTable, "partitions_of", 1)
    table.load("shift_chart", make_shift_changes_df(spark, 0, 6400, 2))
    broadcasts = get_executed_plan_nodes(captured_dfs[0], "BroadcastExchange")
    assert sum(get_metric(node, "numOutputRows") for node in broadcasts) <= 100
    assert values(table.read(), "player_id") == [2] * 6400


def test_shot_share_does_not_group_by_attempt_and_player(spark, tiny_dir):
    grouping_keys = re.findall(
        r"keys=\[(.*?)\]", get_executed_plan(JOBS["on_ice_shot_share"](spark, tiny_dir))
    )
    player_grouping_keys = [keys for keys in grouping_keys if "player_id#" in keys]
    assert player_grouping_keys and not any(
        re.search(r"\bsecond#", keys) for keys in player_grouping_keys
    )


def test_upsert_joins_only_existing_rows_near_incoming_keys(
    spark, warehouse, monkeypatch
):
    table = warehouse.keyed(SHIFTS)
    table.upsert(make_shift_changes_df(spark, 0, 6400, 1))
    written_dfs = capture_call_args(
        monkeypatch, VersionedTable, "replace_partitions", 1
    )
    table.upsert(make_shift_changes_df(spark, 0, 10, 2))
    shuffles = get_executed_plan_nodes(written_dfs[0], "Exchange")
    assert sum(get_metric(node, "shuffleRecordsWritten") for node in shuffles) < 200
    assert values(table.read(), "player_id") == [1] * 6390 + [2] * 10


def test_split_at_limits_comparison_to_rows_near_withdrawn_keys(spark, warehouse):
    spec = replace(SHIFTS, layout=replace(SHIFTS.layout, range_rows=8))
    table = KeyedTable(
        warehouse.folder / "shifts", spec, make_shift_changes_df(spark, 0, 6400, 1)
    )
    table.create_if_absent(IdRanges("game_id"))
    withdrawn_df = make_shift_changes_df(spark, 6390, 6410, 2)
    table.load("shift_chart", withdrawn_df)
    table.load("shift_chart", withdrawn_df.limit(0), withdrawn=withdrawn_df)
    assert [df.count() for df in table.split_at(2)] == [6336, 74, 64]
    table.upsert(make_shift_changes_df(spark, 0, 1, 3))
    assert [df.count() for df in table.split_at(2)] == [0, 6410, 6400]


def test_load_recomputes_only_keys_of_withdrawn_response(spark, warehouse, monkeypatch):
    table = warehouse.keyed(SHIFTS)
    withdrawn_df = make_shift_changes_df(spark, 5, 20, 4)
    table.load(
        "shift_chart", make_shift_changes_df(spark, 0, 10, 1).union(withdrawn_df)
    )
    recomputed_dfs = capture_call_args(monkeypatch, KeyedTable, "_recompute", 1)
    landed_df = make_shift_changes_df(spark, 15, 640, 2).union(
        make_shift_changes_df(spark, 0, 2, 3)
    )
    table.load("shift_chart", landed_df, withdrawn=withdrawn_df)
    assert values(recomputed_dfs[0], "shift_id") == list(range(5, 20))
    expected = [(n, 3 if n < 2 else 1) for n in range(10)] + [
        (n, 2) for n in range(15, 640)
    ]
    assert (table.version, values(table.read(), "shift_id", "player_id")) == (
        2,
        expected,
    )
