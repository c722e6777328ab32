"""Definitions and request builders for the thirteen feeds of the league's API."""

from collections.abc import Iterable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from rinkflow.operators.reshape import explode_variants


@dataclass(frozen=True)
class Feed:
    """A feed, its landing table, and path and label templates filled from its request keys."""

    name: str
    table: str
    path: str
    label: str


def _make_tracking_feed(name: str) -> Feed:
    path = f"tracking/{name.replace('_', '-')}/{{player_id}}/now"
    label = f"Tracking: {name.replace('_', ' ')} for player {{player_id}}"
    return Feed(name, "raw_tracking", path, label)


TEAM_FEEDS = (
    Feed(
        "club_schedule",
        "raw_schedules",
        "club-schedule-season/{team}/{season}",
        "Club schedule for {team}/{season}",
    ),
    Feed("roster", "raw_rosters", "roster/{team}/current", "Roster for {team}"),
)
GAME_FEEDS = (
    Feed(
        "play_by_play",
        "raw_plays",
        "gamecenter/{game_id}/play-by-play",
        "Play-by-play for game {game_id}",
    ),
    Feed(
        "shift_chart",
        "raw_shifts",
        "shiftcharts?gameId={game_id}",
        "Shift charts for game {game_id}",
    ),
    Feed(
        "boxscore",
        "raw_boxscores",
        "gamecenter/{game_id}/boxscore",
        "Boxscore for game {game_id}",
    ),
)
SKATER_FEEDS = tuple(map(_make_tracking_feed, ("skater_detail", "skater_comparison")))
GOALIE_FEEDS = tuple(
    map(_make_tracking_feed, ("goalie_detail", "goalie_shot_locations", "goalie_5v5"))
)
LEAGUE_FEEDS = (
    Feed(
        "week_schedule",
        "raw_daily",
        "schedule/{request_date}?league={league_id}",
        "Schedule for {request_date}: league {league_id}",
    ),
    Feed(
        "daily_scores",
        "raw_daily",
        "score/{request_date}?league={league_id}",
        "Daily scores for {request_date}: league {league_id}",
    ),
    Feed(
        "odds",
        "raw_daily",
        "partner-game/{partner}/now?league={league_id}",
        "Game odds (partner {partner}): league {league_id}",
    ),
)
FEEDS = {
    feed.name: feed
    for feed in TEAM_FEEDS + GAME_FEEDS + SKATER_FEEDS + GOALIE_FEEDS + LEAGUE_FEEDS
}


def requests_for(keys: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Build one request per feed and row of `keys`, which must have the templates' columns."""
    variants = (
        {
            "feed": f"'{feed.name}'",
            "source_table": f"'{feed.table}'",
            "request_path": _template_to_expr(feed.path),
            "request_label": _template_to_expr(feed.label),
        }
        for feed in feeds
    )
    return explode_variants(keys, *variants)


def _template_to_expr(template: str) -> str:
    """Build a SQL expression that fills each `{column}` in `template` with its unescaped value."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(f"'{text}'")
        if column:
            parts.append(f"string({column})")
    return f"concat({', '.join(parts)})"
