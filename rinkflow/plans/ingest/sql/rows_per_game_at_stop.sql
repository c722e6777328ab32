-- given games: FROM games WHERE game_date < DATE '2026-02-15'
-- uses: rows_per_loaded_game
FROM rows_per_loaded_game
