-- uses: load_betting_lines
WITH money_lines AS (
    SELECT *, IF(price > 0, 100 / (price + 100), -price / (100 - price)) AS implied
    FROM load_betting_lines
    WHERE market = 'MONEY_LINE_2_WAY' AND qualifier = '' AND abs(price) >= 100
        AND quoted_at < starts_at
)
SELECT partner_id, game_id, row_number() OVER in_time AS quotes,
    first_value(home.implied / (home.implied + away.implied)) OVER in_time AS opening_home_chance,
    quoted_at AS closed_at, home.price AS home_price, away.price AS away_price,
    home.implied / (home.implied + away.implied) AS closing_home_chance,
    home.implied + away.implied AS overround
FROM money_lines AS home JOIN money_lines AS away USING (partner_id, game_id, quoted_at)
WHERE home.side = 'home' AND away.side = 'away'
WINDOW in_time AS (PARTITION BY partner_id, game_id ORDER BY quoted_at)
QUALIFY lead(quoted_at) OVER in_time IS NULL
