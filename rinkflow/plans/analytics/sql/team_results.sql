-- Each decided game as either of its teams sees it.
-- uses: game_sides
SELECT *, goals_for > goals_against AS won FROM game_sides
WHERE completed AND team != opponent AND goals_for != goals_against
