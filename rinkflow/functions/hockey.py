"""Hockey domain logic shared by loaders and reports."""

# Distance in feet from centre ice to either goal line.
NET_X = 89

# Situation code digits, in order: away goalie, away skaters, home skaters, home goalie.
FIVE_ON_FIVE = "situation_code = '1551'"

# Predicates on the plays table. Shootout attempts only break ties and do not count as game play.
NOT_SHOOTOUT = "NOT (period_type <=> 'SO')"
UNBLOCKED_SHOT = "event_type IN ('shot-on-goal', 'goal', 'missed-shot')"
UNBLOCKED_ATTEMPT = f"{UNBLOCKED_SHOT} AND {NOT_SHOOTOUT}"
SHOT_ATTEMPT = f"event_type IN ('shot-on-goal', 'goal', 'missed-shot', 'blocked-shot') AND {NOT_SHOOTOUT}"

# Predicate on the games table that selects games with a winner.
DECIDED_GAME = "completed AND home_team != away_team AND home_score != away_score"


def is_finished(game_state: str) -> str:
    """Check whether a feed's game state indicates a final result. Never null."""
    return f"coalesce({game_state} IN ('OFF', 'FINAL'), false)"


def went_to_overtime(last_period_type: str) -> str:
    """Check whether a finished game went past regulation, including shootouts. Never null."""
    return f"coalesce({last_period_type} NOT IN ('', 'REG'), false)"


def went_to_shootout(last_period_type: str) -> str:
    """Check whether a finished game was decided by a shootout. Never null."""
    return f"({last_period_type} <=> 'SO')"


def strength_state(situation_code: str, is_home: str) -> str:
    """Return EV, PP or SH for a team with equal, more or fewer skaters than its opponent.

    Goalies are not counted, so a team that pulls its goalie for an extra skater is classed as PP.
    """
    away_skaters = f"substr({situation_code}, 2, 1)"
    home_skaters = f"substr({situation_code}, 3, 1)"
    return f"""CASE
        WHEN ({is_home}) IS NOT NULL AND length({situation_code}) = 4
            AND {away_skaters} BETWEEN '0' AND '9' AND {home_skaters} BETWEEN '0' AND '9'
        THEN CASE
            WHEN {home_skaters} = {away_skaters} THEN 'EV'
            WHEN ({home_skaters} > {away_skaters}) = ({is_home}) THEN 'PP'
            ELSE 'SH' END
        END"""


def distance_to_net(x: str, y: str, home_defending_side: str, is_home: str) -> str:
    """Return the distance to the opponent's net in rounded feet. Any side but `left` means right."""
    net_x = f"""CASE ({home_defending_side} = 'left') = ({is_home})
        WHEN true THEN {NET_X} WHEN false THEN -{NET_X} END"""
    return f"floor(sqrt(pow(double({x}) - {net_x}, 2) + pow({y}, 2)) + 0.5d)"


def extract_game_id(url: str) -> str:
    """Extract the game id from the end of a game page URL."""
    return rf"bigint(nullif(regexp_extract({url}, r'/([0-9]{{1,18}})\z', 1), ''))"


def parse_saves_and_shots(text: str) -> tuple[str, str]:
    """Parse a goalie's `saves/shots` string into two counts; both are null if it is malformed."""
    is_valid = rf"{text} RLIKE r'^[0-9]{{1,9}}/[0-9]{{1,9}}\z'"
    return (
        f"CASE WHEN {is_valid} THEN bigint(split_part({text}, '/', 1)) END",
        f"CASE WHEN {is_valid} THEN bigint(split_part({text}, '/', 2)) END",
    )
