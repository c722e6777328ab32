"""Tables derived from the non-core feeds: boxscores, goals, betting lines and player tracking."""
