-- uses: latest_play_feeds
WITH firsts AS (
    SELECT game_id, coalesce(play->>'typeDescKey', 'unknown') AS event_type,
        min(place) AS place, arg_min(play, place) AS play
    FROM latest_play_feeds, unnest(plays) WITH ORDINALITY AS listed(play, place)
    GROUP BY 1, 2
)
SELECT game_id, (row_number() OVER (PARTITION BY game_id ORDER BY place))::INT AS sample_rank,
    event_type, (place - 1)::INT AS play_index,
    (play->>'eventId')::BIGINT AS event_id, play->>'timeInPeriod' AS time_in_period
FROM firsts
QUALIFY sample_rank <= 6
