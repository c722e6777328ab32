-- uses: shared_ice_time
WITH RECURSIVE goalies AS (SELECT player_id FROM players WHERE position_code = 'G'),
links AS (
    SELECT unnest([player_a, player_b]) AS one, unnest([player_b, player_a]) AS other
    FROM shared_ice_time
    WHERE player_a NOT IN (FROM goalies) AND player_b NOT IN (FROM goalies)
    GROUP BY player_a, player_b
    HAVING sum(shared_seconds) >= 600
),
reachable(player_id, member) AS (
    SELECT one, one FROM links
    UNION SELECT player_id, other FROM reachable JOIN links ON one = member
)
SELECT player_id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE one = player_id) AS linemates
FROM reachable
GROUP BY player_id
