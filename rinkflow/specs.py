"""Definitions of the keyed tables: columns, constraints, merge rules and file layout."""

from dataclasses import dataclass, replace
from datetime import datetime

# Smaller id ranges reduce the data rewritten by an upsert, but increase the file count.
MIN_RANGE_ROWS = 8192

# In tables queried by player, limit each row group to roughly a hundred games. It then contains
# few enough distinct players for most lookups to skip it.
LOOKUP_ROW_GROUP_ROWS = 32_768
LOOKUP_ROW_GROUP_VALUES = 4096


@dataclass(frozen=True)
class Field:
    """A column and the constraints on its values. `default` is an SQL literal."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioning, sort order and Bloom filters.

    `partition_by` is the partition column. If `derived_from` is set, that column is computed from
    the expression and hidden from readers. If `ranges_of` is set, it is also hidden, and identifies
    a range of the `ranges_of` column holding about `range_rows` rows or more. Files are sorted by
    `sort_by`, so that lookups can skip most rows using Parquet statistics. With `ranged`, files
    also cover non-overlapping ranges of the sort key, at the cost of an extra pass on write.
    The `searched` columns get Bloom filters, so that lookups on them skip row groups as well.
    """

    partition_by: str | None = None
    derived_from: str | None = None
    sort_by: tuple[str, ...] = ()
    ranged: bool = False
    ranges_of: str | None = None
    range_rows: int = MIN_RANGE_ROWS
    searched: tuple[str, ...] = ()

    @property
    def write_options(self) -> dict[str, str]:
        """Parquet writer options. The writer omits Bloom filters for dictionary-encoded columns."""
        options = {}
        for column in self.searched:
            options["parquet.block.row.count.limit"] = str(LOOKUP_ROW_GROUP_ROWS)
            options[f"parquet.enable.dictionary#{column}"] = "false"
            options[f"parquet.bloom.filter.enabled#{column}"] = "true"
            options[f"parquet.bloom.filter.expected.ndv#{column}"] = str(
                LOOKUP_ROW_GROUP_VALUES
            )
        return options


def id_range_layout(
    column: str, sort_by: tuple[str, ...], searched: tuple[str, ...] = ()
) -> Layout:
    """Return a layout range-partitioned by id, with boundaries fitted to the data at table creation.

    A load or a lookup of a few ids then touches only the partitions that contain them.
    """
    return Layout("id_range", sort_by=sort_by, ranges_of=column, searched=searched)


def game_range_layout(
    sort_by: tuple[str, ...], searched: tuple[str, ...] = ()
) -> Layout:
    """Return the layout for tables that are loaded and read by game."""
    return id_range_layout("game_id", sort_by, searched)


AUDIT_FIELDS = (
    Field("created_at", "timestamp_ntz"),
    Field("updated_at", "timestamp_ntz"),
)


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Return the DDL schema string for the given fields."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table with a primary key.

    `write_order` lists the source columns that order the versions of a row from oldest to
    latest; the first is always `fetched_at`. `insert_only` columns keep the values from a
    row's first version, and all other columns are last-write-wins.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    write_order: tuple[Field, ...]
    layout: Layout
    insert_only: tuple[str, ...] = ()

    @property
    def data_columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def write_columns(self) -> list[str]:
        return [field.name for field in self.write_order]

    @property
    def updatable(self) -> list[str]:
        """The data columns that a later version of a row overwrites."""
        return [
            name
            for name in self.data_columns
            if name not in self.key + self.insert_only
        ]

    @property
    def columns(self) -> list[str]:
        """The data columns followed by the audit columns."""
        return [field.name for field in self.fields + AUDIT_FIELDS]

    @property
    def schema(self) -> str:
        return to_ddl(self.fields + AUDIT_FIELDS)

    def fields_at(self, run_time: datetime) -> tuple[Field, ...]:
        """Return the data and audit fields, with the audit fields defaulting to `run_time`."""
        run_time_sql = f"TIMESTAMP_NTZ '{run_time:%Y-%m-%d %H:%M:%S.%f}'"
        return self.fields + tuple(
            replace(field, default=run_time_sql) for field in AUDIT_FIELDS
        )


_RUN_ORDER_FIELDS = (Field("fetched_at", "timestamp_ntz"),)
_RESPONSE_ORDER_FIELDS = (
    *_RUN_ORDER_FIELDS,
    Field("request_rank", "int"),
    Field("response_id", "bigint"),
)
_ELEMENT_ORDER_FIELDS = (*_RESPONSE_ORDER_FIELDS, Field("element_index", "int"))

GAMES = TableSpec(
    name="games",
    fields=(
        Field("game_id", "bigint", required=True),
        Field("season", "int", required=True),
        Field("game_date", "date", required=True),
        Field("start_time", "string"),
        Field("venue", "string"),
        Field("home_team", "string", required=True, max_length=3),
        Field("home_score", "smallint"),
        Field("away_team", "string", required=True, max_length=3),
        Field("away_score", "smallint"),
        Field("overtime", "boolean"),
        Field("shootout", "boolean"),
        Field("completed", "boolean", required=True, default="false"),
    ),
    key=("game_id",),
    write_order=(*_RUN_ORDER_FIELDS, Field("season", "int")),
    layout=game_range_layout(sort_by=("game_date", "game_id")),
    insert_only=(
        "season",
        "game_date",
        "start_time",
        "venue",
        "home_team",
        "away_team",
    ),
)

PLAYERS = TableSpec(
    name="players",
    fields=(
        Field("player_id", "bigint", required=True),
        Field("first_name", "string", required=True),
        Field("last_name", "string", required=True),
        Field("position_code", "string", max_length=10),
        Field("team", "string", max_length=3),
        Field("birth_date", "date"),
        Field("jersey_number", "smallint"),
        Field("shoots", "string", max_length=5),
    ),
    key=("player_id",),
    write_order=_RUN_ORDER_FIELDS,
    layout=id_range_layout("player_id", sort_by=("team", "position_code")),
)

PLAYS = TableSpec(
    name="plays",
    fields=(
        Field("game_id", "bigint", required=True),
        Field("event_id", "bigint", required=True),
        Field("sort_order", "int"),
        Field("period_number", "smallint", required=True),
        Field("period_type", "string"),
        Field("time_in_period", "string", required=True),
        Field("time_remaining", "string"),
        Field("event_type", "string", required=True),
        Field("type_code", "smallint"),
        Field("situation_code", "string", max_length=4),
        Field("strength", "string"),
        Field("home_team_defending_side", "string"),
        Field("x_coord", "smallint"),
        Field("y_coord", "smallint"),
        Field("zone_code", "string", max_length=1),
        Field("event_owner_team_id", "bigint"),
        Field("distance", "smallint"),
        Field("winning_player_id", "bigint"),
        Field("losing_player_id", "bigint"),
        Field("hitting_player_id", "bigint"),
        Field("hittee_player_id", "bigint"),
        Field("shooting_player_id", "bigint"),
        Field("shot_type", "string"),
        Field("goalie_in_net_id", "bigint"),
        Field("away_sog", "smallint"),
        Field("home_sog", "smallint"),
        Field("scoring_player_id", "bigint"),
        Field("scoring_player_total", "smallint"),
        Field("assist1_player_id", "bigint"),
        Field("assist1_player_total", "smallint"),
        Field("assist2_player_id", "bigint"),
        Field("assist2_player_total", "smallint"),
        Field("away_score", "smallint"),
        Field("home_score", "smallint"),
        Field("blocking_player_id", "bigint"),
        Field("block_reason", "string"),
        Field("player_id", "bigint"),
        Field("stoppage_reason", "string"),
        Field("stoppage_secondary_reason", "string"),
        Field("miss_reason", "string"),
    ),
    key=("game_id", "event_id"),
    write_order=_ELEMENT_ORDER_FIELDS,
    layout=game_range_layout(
        sort_by=("game_id", "sort_order"),
        searched=("shooting_player_id", "scoring_player_id"),
    ),
)

SHIFTS = TableSpec(
    name="shifts",
    fields=(
        Field("shift_id", "bigint", required=True),
        Field("game_id", "bigint", required=True),
        Field("player_id", "bigint", required=True),
        Field("period_number", "smallint", required=True),
        Field("shift_number", "smallint"),
        Field("start_time", "string", required=True),
        Field("end_time", "string", required=True),
        Field("duration", "string"),
        Field("team_id", "bigint"),
        Field("team_abbrev", "string", max_length=3),
        Field("type_code", "smallint"),
        Field("detail_code", "smallint"),
        Field("event_number", "int"),
    ),
    key=("shift_id",),
    write_order=_ELEMENT_ORDER_FIELDS,
    layout=game_range_layout(
        sort_by=("game_id", "period_number"), searched=("player_id",)
    ),
)

CORE_TABLES = (GAMES, PLAYERS, PLAYS, SHIFTS)

BETTING_LINES = TableSpec(
    name="betting_lines",
    fields=(
        Field("partner_id", "bigint", required=True),
        Field("quoted_at", "timestamp_ntz", required=True),
        Field("game_id", "bigint", required=True),
        Field("side", "string", required=True),
        Field("market", "string", required=True),
        Field("qualifier", "string", required=True),
        Field("team", "string"),
        Field("starts_at", "timestamp_ntz"),
        Field("price", "double"),
        Field("line_value", "double"),
    ),
    key=("partner_id", "quoted_at", "game_id", "side", "market", "qualifier"),
    write_order=(*_ELEMENT_ORDER_FIELDS, Field("price_index", "int")),
    layout=game_range_layout(sort_by=("game_id", "quoted_at")),
)
