-- uses: load_betting_lines
SELECT partner_id, game_id, side, market, qualifier, len(prices) AS quotes,
    len([place FOR place IN range(1, len(prices)) IF prices[place] != prices[place + 1]]) AS moves,
    prices[1] AS first_price, prices[-1] AS last_price, last_quoted_at
FROM (
    SELECT partner_id, game_id, side, market, qualifier,
        list(price ORDER BY quoted_at) AS prices, max(quoted_at) AS last_quoted_at
    FROM load_betting_lines
    WHERE price != 0
    GROUP BY ALL
)
