-- uses: stage_plays
WITH latest AS (
    SELECT game_id, arg_max(response_id, (fetched_at, request_rank, response_id)) AS response_id
    FROM raw_plays SEMI JOIN stage_plays USING (response_id) SEMI JOIN plays USING (game_id)
    GROUP BY game_id
),
listed AS (
    SELECT game_id, event_id, arg_max(to_json(stage_plays), play_index) AS new_row
    FROM stage_plays SEMI JOIN latest USING (response_id)
    WHERE event_id IS NOT NULL
    GROUP BY game_id, event_id
),
kept AS (
    SELECT game_id, event_id, to_json(play) AS old_row
    FROM (SELECT * EXCLUDE (created_at, updated_at) FROM plays) AS play
    SEMI JOIN latest USING (game_id)
)
SELECT game_id, event_id,
    CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'withdrawn' ELSE 'changed' END
        AS change_kind,
    CASE WHEN change_kind = 'changed' THEN array_to_string(list_sort(
        [name FOR name IN json_keys(old_row) IF (old_row->>name) IS DISTINCT FROM (new_row->>name)]
    ), ',') END AS changed_columns
FROM kept FULL JOIN listed USING (game_id, event_id)
WHERE change_kind != 'changed' OR changed_columns != ''
