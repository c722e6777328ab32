-- uses: tracked_locations
SELECT player_id, snapshot_date, location_level, location_name,
    (entry->>'shotsAgainst')::BIGINT AS shots_against,
    (entry->>'saves')::BIGINT AS saves,
    (entry->>'goalsAgainst')::BIGINT AS goals_against,
    (entry->>'savePctg')::DOUBLE AS save_pctg,
    (entry->>'savePctgPercentile')::DOUBLE AS save_pctg_percentile,
    IF(location_level = 'group', entry->>'savePctgLeagueAvg', NULL)::DOUBLE AS save_pctg_league_avg
FROM tracked_locations
WHERE feed = 'goalie_shot_locations'
