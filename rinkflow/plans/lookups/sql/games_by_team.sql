-- uses: game_sides
SELECT * EXCLUDE (overtime) FROM game_sides WHERE team IN (SELECT team FROM clubs)
