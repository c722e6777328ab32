"""Load responses into the four core tables: games, players, plays and shifts."""
