"""Register the four core tables in the Spark catalog so they can be queried by name in SQL."""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.folders import ScratchStore
from rinkflow.plans.ingest.season import Refresh
from rinkflow.plans.ingest.work_list import make_response_source
from rinkflow.session import job
from rinkflow.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Pre-aggregate by player and game to avoid data skew from players with many rows.
PLAYER_ACTIVITY_SQL = """
WITH mentions AS (
    SELECT game_id, role, player AS player_id
    FROM {namespace}.plays
    UNPIVOT (player FOR role IN (shooting_player_id AS shooter, scoring_player_id AS scorer))
    UNION ALL
    SELECT game_id, 'shift', player_id FROM {namespace}.shifts WHERE player_id IS NOT NULL
), appearances AS (
    SELECT player_id, game_id, count_if(role = 'shooter') AS shots,
        count_if(role = 'scorer') AS goals, count_if(role = 'shift') AS shifts
    FROM mentions
    GROUP BY player_id, game_id
), careers AS (
    SELECT player_id, sum(shots) AS shots, sum(goals) AS goals, sum(shifts) AS shifts,
        count(*) AS games, max(game_date) FILTER (WHERE completed) AS last_game_date
    FROM appearances LEFT JOIN {namespace}.games USING (game_id)
    GROUP BY player_id
)
SELECT player_id, team, coalesce(shots, 0) AS shooter_plays, coalesce(goals, 0) AS scorer_plays,
    coalesce(shifts, 0) AS shift_rows, coalesce(games, 0) AS game_count, last_game_date
FROM careers FULL JOIN {namespace}.players USING (player_id)
"""


def query_player_activity(spark: SparkSession, namespace: str) -> DataFrame:
    """Query the catalog tables for each player's team, shots, goals, shifts and games."""
    return spark.sql(PLAYER_ACTIVITY_SQL.format(namespace=f"`{namespace}`"))


@job
def catalog_season_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Register the core tables, refresh a season, and return player activity before and after.

    Registers `games`, `players`, `plays` and `shifts` in `namespace`. If it is omitted, a namespace
    is derived from the output path and logged. Every subsequent load, stream and retraction on this
    `output_dir` keeps the catalog tables up to date.
    """
    warehouse = Warehouse(spark, output_dir, initial_dir=data_dir)
    namespace = (
        namespace
        or f"rinkflow_{sha256(warehouse.folder.path.encode()).hexdigest()[:12]}"
    )
    warehouse.create_namespace(namespace)
    logger.info("The tables are in the namespace %s", namespace)
    before = ScratchStore(spark, "activity").save(
        "before", query_player_activity(spark, namespace)
    )
    Refresh(warehouse, make_response_source(spark, data_dir), season).run()
    after = query_player_activity(spark, namespace)
    return before.selectExpr("'before' AS phase", "*").union(
        after.selectExpr("'after'", "*")
    )
