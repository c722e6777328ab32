"""Reports on teams, players, shots and ice time, computed from the core tables."""
