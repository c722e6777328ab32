-- uses: latest_play_feeds
SELECT game_id, coalesce(array_to_string(types, ','), '') AS event_types, len(types) AS type_count
FROM (
    SELECT game_id, list_sort(list_distinct([(play->>'typeDescKey') FOR play IN plays])) AS types
    FROM latest_play_feeds
)
