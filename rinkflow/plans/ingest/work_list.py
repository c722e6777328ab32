"""Select the completed games, whose plays and shifts are final and ready to load."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.folders import StorageFolder
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import filter_by_values
from rinkflow.session import job
from rinkflow.sources.feeds import FEEDS
from rinkflow.sources.history import ResponseHistory
from rinkflow.sources.inputs import filter_by_feed, read_table
from rinkflow.sources.responses import filter_fetched_since
from rinkflow.specs import TableSpec
from rinkflow.warehouse import Warehouse

# Returns a feed's responses, optionally filtered to the given game ids for a per-game feed.
ResponseSource = Callable[[str, DataFrame | None], DataFrame]


def get_completed_game_ids(games: DataFrame, season: int | None) -> DataFrame:
    """Return the ids of the completed games in `season`, or in all seasons if it is None."""
    if season is not None:
        games = games.filter(col("season") == season)
    return games.filter("completed").select("game_id")


def of_games(df: DataFrame, game_ids: DataFrame) -> DataFrame:
    """Filter `df` to the given games.

    `game_ids` grows with the data, so Spark decides whether to broadcast it based on its size.
    """
    return df.join(game_ids.select("game_id"), "game_id", "left_semi")


def semi_join_on_game(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `game_id` also appears in `other_df`."""
    return join_aggregated(
        df, other_df.select("game_id").distinct(), ["game_id"], "left_semi"
    )


def make_response_source(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    history_dir: str | None = None,
) -> ResponseSource:
    """Create a source that reads the raw tables in `data_dir`, or the history in `history_dir`.

    `history_dir` takes precedence if set. With `since`, the source returns only responses fetched
    on or after that date.
    """

    def read(feed: str, game_ids: DataFrame | None) -> DataFrame:
        table = FEEDS[feed].table
        if history_dir:
            history = ResponseHistory(StorageFolder(spark, history_dir))
            responses = (
                history.read(table)
                if game_ids is None
                else history.of_games(table, game_ids)
            )
        else:
            responses = read_table(spark, data_dir, table)
            responses = responses if game_ids is None else of_games(responses, game_ids)
        return filter_fetched_since(filter_by_feed(responses, feed), since)

    return read


class TrackedSeasons:
    """Tracks the seasons whose completed games were loaded into a table. None means all seasons."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._notes = warehouse.folder / spec.name / "seasons"

    def add(self, season: int | None) -> None:
        self._notes.note_once("all" if season is None else season, {"season": season})

    def work_list(self, games: DataFrame) -> DataFrame:
        """Return the ids of the completed games in the tracked seasons."""
        markers = (
            self._notes.read_note(file_name.removesuffix(".json"))
            for file_name in self._notes.names()
        )
        seasons = [marker["season"] for marker in markers]
        return get_completed_game_ids(
            filter_by_values(games, season=None if None in seasons else seasons), None
        )


@job
def completed_games(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """List the ids of a season's completed games."""
    return get_completed_game_ids(read_table(spark, data_dir, "games"), season)
