"""Job registry. Each job takes `(spark, data_dir)` plus options and returns a DataFrame."""

from rinkflow.plans.analytics.ice_time import (
    lineup_stints,
    player_ice_time,
    shared_ice_time,
)
from rinkflow.plans.analytics.on_ice import on_ice_shot_share, players_on_ice
from rinkflow.plans.analytics.players import (
    goalie_save_rates,
    player_season_stats,
    scoring_leaders,
)
from rinkflow.plans.analytics.shots import shot_context, shot_map, team_shot_share
from rinkflow.plans.analytics.special_teams import power_play_efficiency
from rinkflow.plans.analytics.teams import team_form, team_standings
from rinkflow.plans.analytics.usage import approx_active_players, shift_length_quantiles
from rinkflow.plans.audit.differences import (
    play_corrections,
    reconcile_boxscores,
    stale_schedule_entries,
    unknown_players,
)
from rinkflow.plans.audit.loads import (
    constraint_violations,
    load_summary,
    pending_games,
)
from rinkflow.plans.audit.shifts import shift_anomalies
from rinkflow.plans.derived.betting import (
    closing_lines,
    load_betting_lines,
    settle_closing_lines,
)
from rinkflow.plans.derived.boxscores import (
    boxscore_goalies,
    boxscore_skaters,
    enrich_games_from_boxscores,
)
from rinkflow.plans.derived.daily import scoring_summary, week_schedule_games
from rinkflow.plans.derived.goalie_tracking import (
    goalie_recent_games,
    goalie_shot_locations,
    load_goalie_stats,
)
from rinkflow.plans.derived.skater_tracking import (
    load_skater_stats,
    skater_recent_games,
    skater_shot_locations,
    skater_speed_bands,
)
from rinkflow.plans.explore.profiles import profile_json_keys, profile_nested_shapes
from rinkflow.plans.explore.samples import (
    count_elements,
    distinct_event_types,
    sample_first_elements,
    sample_plays_by_type,
    sample_roster_players,
)
from rinkflow.plans.explore.schemas import draft_table_schemas, feed_schema_drift
from rinkflow.plans.ingest.catalog import catalog_season_tables
from rinkflow.plans.ingest.database import (
    sync_games_to_database,
    sync_season_to_database,
)
from rinkflow.plans.ingest.games import (
    load_games,
    load_games_from_daily_scores,
    stage_games,
)
from rinkflow.plans.ingest.players import load_players, roster_history, stage_players
from rinkflow.plans.ingest.plays import load_plays, stage_plays
from rinkflow.plans.ingest.portions import load_in_portions, resume_stopped_load
from rinkflow.plans.ingest.publish import (
    compact_tables,
    publish_season_tables,
    table_folders,
)
from rinkflow.plans.ingest.retraction import reinstate, retract, retract_responses
from rinkflow.plans.ingest.season import backfill_all_seasons, load_season
from rinkflow.plans.ingest.shifts import load_shifts, stage_shifts
from rinkflow.plans.ingest.work_list import completed_games
from rinkflow.plans.landing.archive import (
    archive_responses,
    list_saved_documents,
    quarantine_failed_responses,
    read_saved_documents,
    save_feed_documents,
)
from rinkflow.plans.landing.fetching import (
    fetch_and_load_season,
    fetch_live_feeds,
    fetch_responses,
    replay_season,
)
from rinkflow.plans.landing.history import compact_response_history
from rinkflow.plans.landing.requests import build_requests, build_sample_requests
from rinkflow.plans.landing.retries import retry_failed_requests
from rinkflow.plans.lookups.events import (
    plays_by_game_type,
    plays_by_player,
    shifts_by_game_period,
    shifts_by_player,
)
from rinkflow.plans.lookups.game_logs import player_game_log
from rinkflow.plans.lookups.games import (
    games_by_date,
    games_by_team,
    players_by_team_position,
)
from rinkflow.plans.models.in_game import in_game_win_chance
from rinkflow.plans.models.networks import assist_network_rank, linemate_groups
from rinkflow.plans.models.outlook import season_outlook
from rinkflow.plans.models.predictions import expected_goals_model, game_winner_model
from rinkflow.plans.models.pregame import build_pregame_features
from rinkflow.plans.models.ratings import adjusted_player_impact, team_strength_ratings
from rinkflow.plans.models.styles import similar_skaters, skater_style_clusters
from rinkflow.streaming.jobs import (
    catch_up_games,
    catch_up_line_moves,
    catch_up_players,
    catch_up_plays,
    catch_up_season,
    catch_up_shifts,
    stream_feed_health,
    stream_game_readiness,
)

JOB_GROUPS = {
    "Fetching and keeping responses": (
        build_requests,
        fetch_responses,
        fetch_live_feeds,
        archive_responses,
        read_saved_documents,
        quarantine_failed_responses,
        fetch_and_load_season,
        replay_season,
        build_sample_requests,
        save_feed_documents,
        list_saved_documents,
        compact_response_history,
        retry_failed_requests,
    ),
    "Loading the core tables": (
        load_games,
        load_players,
        load_plays,
        load_shifts,
        load_season,
        backfill_all_seasons,
        stage_games,
        stage_plays,
        sync_games_to_database,
        publish_season_tables,
        table_folders,
        completed_games,
        load_games_from_daily_scores,
        roster_history,
        stage_players,
        stage_shifts,
        sync_season_to_database,
    ),
    "Running and correcting the core tables": (
        catalog_season_tables,
        load_in_portions,
        resume_stopped_load,
        retract,
        reinstate,
        retract_responses,
        compact_tables,
    ),
    "Streams": (
        stream_feed_health,
        stream_game_readiness,
        catch_up_games,
        catch_up_players,
        catch_up_plays,
        catch_up_shifts,
        catch_up_season,
        catch_up_line_moves,
    ),
    "Tables from the other feeds": (
        week_schedule_games,
        enrich_games_from_boxscores,
        scoring_summary,
        boxscore_skaters,
        boxscore_goalies,
        load_betting_lines,
        closing_lines,
        settle_closing_lines,
        load_skater_stats,
        skater_shot_locations,
        skater_speed_bands,
        skater_recent_games,
        load_goalie_stats,
        goalie_shot_locations,
        goalie_recent_games,
    ),
    "Lookups": (
        games_by_date,
        games_by_team,
        players_by_team_position,
        plays_by_game_type,
        plays_by_player,
        shifts_by_game_period,
        shifts_by_player,
        player_game_log,
    ),
    "Exploring the feeds": (
        profile_json_keys,
        profile_nested_shapes,
        feed_schema_drift,
        draft_table_schemas,
        count_elements,
        distinct_event_types,
        sample_plays_by_type,
        sample_roster_players,
        sample_first_elements,
    ),
    "Audits": (
        constraint_violations,
        load_summary,
        pending_games,
        play_corrections,
        stale_schedule_entries,
        reconcile_boxscores,
        unknown_players,
        shift_anomalies,
    ),
    "Reports": (
        team_standings,
        team_form,
        player_season_stats,
        scoring_leaders,
        goalie_save_rates,
        team_shot_share,
        power_play_efficiency,
        shot_map,
        shot_context,
        player_ice_time,
        players_on_ice,
        on_ice_shot_share,
        shared_ice_time,
        lineup_stints,
        shift_length_quantiles,
        approx_active_players,
    ),
    "Models": (
        team_strength_ratings,
        assist_network_rank,
        linemate_groups,
        similar_skaters,
        skater_style_clusters,
        expected_goals_model,
        game_winner_model,
        adjusted_player_impact,
        season_outlook,
        build_pregame_features,
        in_game_win_chance,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
