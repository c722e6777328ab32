-- uses: tracking_snapshots, goalie_shot_locations
WITH feeds AS (
    SELECT player_id, snapshot_date,
        any_value(doc) FILTER (feed = 'goalie_detail') AS detail,
        any_value(doc->'savePctg5v5Details') FILTER (feed = 'goalie_5v5') AS five_on_five
    FROM tracking_snapshots
    WHERE feed IN ('goalie_detail', 'goalie_shot_locations', 'goalie_5v5')
    GROUP BY ALL
)
SELECT player_id, snapshot_date,
    detail->>'$.player.team.abbrev' AS team,
    (detail->>'$.player.gamesPlayed')::BIGINT AS games_played,
    (detail->>'$.player.wins')::BIGINT AS wins,
    (detail->>'$.player.losses')::BIGINT AS losses,
    (detail->>'$.player.overtimeLosses')::BIGINT AS overtime_losses,
    (detail->>'$.player.savePctg')::DOUBLE AS save_pctg,
    (detail->>'$.stats.goalsAgainstAvg.value')::DOUBLE AS goals_against_avg,
    (detail->>'$.stats.gamesAbove900.value')::DOUBLE AS games_above_900,
    (detail->>'$.stats.goalDifferentialPer60.value')::DOUBLE AS goal_differential_per_60,
    (detail->>'$.stats.goalSupportAvg.value')::DOUBLE AS goal_support_avg,
    (detail->>'$.stats.pointPctg.value')::DOUBLE AS point_pctg,
    (detail->>'$.stats.goalsAgainstAvg.percentile')::DOUBLE AS goals_against_percentile,
    (detail->>'$.stats.goalsAgainstAvg.leagueAvg')::DOUBLE AS goals_against_league_avg,
    shots_against, saves, goals_against,
    (five_on_five->>'$.savePctg.value')::DOUBLE AS save_pctg_5v5,
    (five_on_five->>'$.savePctgClose.value')::DOUBLE AS save_pctg_close_5v5,
    (five_on_five->>'$.shots.value')::DOUBLE AS shots_5v5,
    (five_on_five->>'$.shotsPer60.value')::DOUBLE AS shots_per_60_5v5
FROM feeds
LEFT JOIN (FROM goalie_shot_locations WHERE location_level = 'group' AND location_name = 'all')
    USING (player_id, snapshot_date)
