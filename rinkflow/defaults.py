"""Default values for job parameters."""

from datetime import date

# A season id is its start year concatenated with its end year.
CURRENT_SEASON = 20252026
PREVIOUS_SEASON = 20242025

# The date requested from the schedule and score feeds, and the bookmaker id for the odds feed.
REQUEST_DATE = date(2026, 3, 25)
ODDS_PARTNER = 21

# The dates whose responses `retract_responses` rolls back, and the date before which
# `resume_stopped_load` interrupts its first run.
INVALID_DATA_DATES = (date(2026, 3, 7), date(2026, 3, 22))
SIMULATED_FAILURE_DATE = date(2026, 2, 15)
