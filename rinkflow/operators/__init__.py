"""Generic DataFrame operators that contain no hockey-specific logic and read no input tables."""
