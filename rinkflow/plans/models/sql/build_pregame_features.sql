-- uses: load_skater_stats, load_goalie_stats, closing_lines
WITH sides AS (
    SELECT game_id, season, game_date, side, IF(side = 'home', home_team, away_team) AS team,
        CASE WHEN completed AND home_team != away_team AND home_score != away_score
            THEN (home_score > away_score) = (side = 'home') END AS won
    FROM games, (VALUES ('home'), ('away')) AS both_sides(side)
), earlier AS (
    SELECT own.game_id, own.side, past.game_id AS past_id, past.won
    FROM sides AS own JOIN sides AS past USING (season, team)
    WHERE past.won IS NOT NULL AND past.game_date < own.game_date
), records AS (
    SELECT game_id, side, count(*) AS games, count(*) FILTER (won) AS wins FROM earlier GROUP BY ALL
), owned AS (
    SELECT game_id AS past_id, event_owner_team_id AS owner, count(*) AS attempts FROM plays
    WHERE event_type IN ('shot-on-goal', 'goal', 'missed-shot', 'blocked-shot')
        AND period_type IS DISTINCT FROM 'SO'
    GROUP BY ALL
), shots AS (
    SELECT game_id, side, coalesce(sum(attempts) FILTER (owner = team_id), 0)::BIGINT AS attempts_for,
        coalesce(sum(attempts) FILTER (owner != team_id), 0)::BIGINT AS attempts_against
    FROM sides JOIN (SELECT team, min(team_id) AS team_id FROM clubs GROUP BY team) USING (team)
    LEFT JOIN earlier USING (game_id, side) LEFT JOIN owned USING (past_id)
    GROUP BY ALL
), last_tracked AS (
    FROM (SELECT DISTINCT game_date FROM games) JOIN (
        SELECT 'skater' AS kind, player_id, snapshot_date, team, top_speed_mph FROM load_skater_stats
        UNION ALL BY NAME
        SELECT 'goalie' AS kind, player_id, snapshot_date, team, save_pctg FROM load_goalie_stats
    ) ON snapshot_date < game_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY game_date, kind, player_id)
), rosters AS (
    SELECT team, game_date, avg(top_speed_mph) AS skater_speed_mph, avg(save_pctg) AS goalie_save_pctg
    FROM last_tracked GROUP BY ALL
), markets AS (
    SELECT game_id, avg(closing_home_chance) AS home_chance FROM closing_lines GROUP BY game_id
)
SELECT game_id, side, team, won, coalesce(games, 0) AS prior_games, coalesce(wins, 0) AS prior_wins,
    attempts_for, attempts_against, skater_speed_mph, goalie_save_pctg,
    IF(side = 'home', home_chance, 1 - home_chance) AS market_chance
FROM sides LEFT JOIN records USING (game_id, side) LEFT JOIN shots USING (game_id, side)
LEFT JOIN rosters USING (team, game_date) LEFT JOIN markets USING (game_id)
