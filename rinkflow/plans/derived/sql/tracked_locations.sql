-- The last entry for each named rink area and location group in each snapshot's feeds.
-- uses: tracking_snapshots
SELECT player_id, snapshot_date, feed, location_level,
    entry->>IF(location_level = 'area', 'area', 'locationCode') AS location_name,
    arg_max(entry, place) AS entry
FROM tracking_snapshots
JOIN (VALUES
    ('skater_detail', 'area', 'sogDetails'),
    ('skater_detail', 'group', 'sogSummary'),
    ('skater_comparison', 'area', 'shotLocationDetails'),
    ('skater_comparison', 'group', 'shotLocationTotals'),
    ('goalie_shot_locations', 'area', 'shotLocationDetails'),
    ('goalie_shot_locations', 'group', 'shotLocationTotals')
) AS lists(feed, location_level, list) USING (feed),
    unnest(doc->('$.' || list)->'$[*]') WITH ORDINALITY AS listed(entry, place)
WHERE location_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
