-- The players' activity after a refresh, whose work list comes from the freshly merged games.
-- uses: load_games, load_players
-- given games: FROM load_games
-- given players: FROM load_players
-- uses: load_plays, load_shifts
-- given plays: FROM load_plays
-- given shifts: FROM load_shifts
-- uses: player_activity
FROM player_activity
