-- uses: timed_plays
WITH used AS (
    SELECT game_id, period_number, at_second, event_type, strength,
        CASE
            WHEN situation_code[3] > situation_code[2] THEN 'home'
            WHEN situation_code[3] < situation_code[2] THEN 'away'
        END AS side,
        row_number() OVER in_order AS place,
        coalesce(lead(at_second) OVER in_order, at_second) AS next_second
    FROM timed_plays
    WHERE period_type IS DISTINCT FROM 'SO' AND at_second IS NOT NULL
        AND regexp_full_match(situation_code, '(?s).[0-9][0-9].')
    WINDOW in_order AS (
        PARTITION BY game_id, period_number ORDER BY at_second, sort_order NULLS LAST, event_id)
),
numbered AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY game_id, period_number, side ORDER BY place) AS run
    FROM used WHERE side IS NOT NULL
),
runs AS (
    SELECT game_id, side, max(next_second) - min(at_second) AS lasted,
        count(*) FILTER (event_type = 'goal' AND strength = 'PP') AS goals
    FROM numbered GROUP BY game_id, period_number, side, run
),
seen AS (
    SELECT season, lasted, goals, unnest([home_team, away_team]) AS team,
        unnest([side = 'home', side = 'away']) AS own
    FROM runs JOIN games USING (game_id)
)
SELECT season, team,
    count(*) FILTER (own) AS power_plays,
    coalesce(sum(lasted) FILTER (own), 0)::BIGINT AS pp_seconds,
    coalesce(sum(goals) FILTER (own), 0)::BIGINT AS pp_goals,
    avg(goals) FILTER (own) AS pp_rate,
    count(*) FILTER (NOT own) AS penalty_kills,
    coalesce(sum(lasted) FILTER (NOT own), 0)::BIGINT AS pk_seconds,
    coalesce(sum(goals) FILTER (NOT own), 0)::BIGINT AS pk_goals_against,
    avg((goals = 0)::INT) FILTER (NOT own) AS kill_rate
FROM seen GROUP BY season, team
