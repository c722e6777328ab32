-- uses: tracking_snapshots
WITH feeds AS (
    SELECT player_id, snapshot_date,
        any_value(doc) FILTER (feed = 'skater_detail') AS detail,
        any_value(doc) FILTER (feed = 'skater_comparison') AS comparison
    FROM tracking_snapshots
    WHERE feed IN ('skater_detail', 'skater_comparison')
    GROUP BY ALL
)
SELECT player_id, snapshot_date,
    detail->>'$.player.team.abbrev' AS team,
    (detail->>'$.player.gamesPlayed')::BIGINT AS games_played,
    (detail->>'$.player.goals')::BIGINT AS goals,
    (detail->>'$.player.assists')::BIGINT AS assists,
    (detail->>'$.topShotSpeed.imperial')::DOUBLE AS top_shot_mph,
    (detail->>'$.topShotSpeed.percentile')::DOUBLE AS top_shot_percentile,
    (detail->>'$.topShotSpeed.leagueAvg.imperial')::DOUBLE AS top_shot_league_mph,
    (detail->>'$.skatingSpeed.speedMax.imperial')::DOUBLE AS top_speed_mph,
    (detail->>'$.skatingSpeed.speedMax.percentile')::DOUBLE AS top_speed_percentile,
    (detail->>'$.skatingSpeed.speedMax.leagueAvg.imperial')::DOUBLE AS top_speed_league_mph,
    (detail->>'$.skatingSpeed.burstsOver20.value')::BIGINT AS bursts_over_20,
    (detail->>'$.totalDistanceSkated.imperial')::DOUBLE AS total_miles,
    (detail->>'$.totalDistanceSkated.metric')::DOUBLE AS total_km,
    (detail->>'$.distanceMaxGame.imperial')::DOUBLE AS max_game_miles,
    (detail->>'$.zoneTimeDetails.offensiveZonePctg')::DOUBLE AS offensive_zone_pctg,
    (detail->>'$.zoneTimeDetails.neutralZonePctg')::DOUBLE AS neutral_zone_pctg,
    (detail->>'$.zoneTimeDetails.defensiveZonePctg')::DOUBLE AS defensive_zone_pctg,
    (comparison->>'$.shotSpeedDetails.avgShotSpeed.imperial')::DOUBLE AS avg_shot_mph,
    (comparison->>'$.skatingDistanceDetails.distancePer60.imperial')::DOUBLE AS miles_per_60,
    (comparison->>'$.zoneStarts.offensiveZoneStarts')::DOUBLE AS offensive_zone_starts,
    (comparison->>'$.zoneStarts.neutralZoneStarts')::DOUBLE AS neutral_zone_starts,
    (comparison->>'$.zoneStarts.defensiveZoneStarts')::DOUBLE AS defensive_zone_starts
FROM feeds
