-- uses: closing_lines, team_results
SELECT partner_id, season, team, count(*) AS bets, count(*) FILTER (won) AS wins,
    sum(IF(side = 'home', closing_home_chance, 1 - closing_home_chance)) AS expected_wins,
    sum(won::INT * IF(price > 0, 1 + price / 100, 1 - 100 / price)) AS returned
FROM (
    SELECT *, IF(side = 'home', home_price, away_price) AS price
    FROM closing_lines JOIN team_results USING (game_id)
)
GROUP BY ALL
