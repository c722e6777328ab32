-- Each skater's four features, not yet scaled.
-- uses: usable_responses
SELECT player_id, (arg_max(doc, fetch_order)->>[
    '$.topShotSpeed.imperial', '$.skatingSpeed.speedMax.imperial',
    '$.distanceMaxGame.imperial', '$.zoneTimeDetails.offensiveZonePctg'])::DOUBLE[] AS features
FROM usable_responses
WHERE source_table = 'raw_tracking' AND feed = 'skater_detail'
GROUP BY player_id
HAVING list_count(features) = 4
