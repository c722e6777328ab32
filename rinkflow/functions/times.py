"""Parsers for the game clock, date and time formats used by the feeds."""

CLOCK_PATTERN = r"^[0-9]{1,3}:[0-5][0-9]\z"
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
ZONE_PATTERN = r"(Z|[+-]([01][0-9]|2[0-3])(:?[0-5][0-9])?)"
DATE = rf"^{DAY_PATTERN}\z"
UTC_TIMESTAMP_PATTERN = rf"^{DAY_PATTERN}T{HOUR_MINUTE_PATTERN}:[0-5][0-9]Z\z"
ISO_TIME_PATTERN = r"([01][0-9]|2[0-3])(:[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?)?"
ISO_DATE_TIME_PATTERN = rf"^{DAY_PATTERN}([T ]{ISO_TIME_PATTERN}{ZONE_PATTERN}?)?\z"
UTC_OFFSET_PATTERN = r"^[+-]?[0-9]{1,6}(:[0-9]{1,6}){0,2}\z"

# Eastern Standard Time, assumed when a game has no UTC offset.
DEFAULT_EASTERN_OFFSET = "-05:00"


def parse_clock_seconds(clock: str) -> str:
    """Convert a `minutes:seconds` clock to seconds. It is a duration and may exceed 60 minutes."""
    return f"""CASE WHEN {clock} RLIKE r'{CLOCK_PATTERN}'
        THEN bigint(substring_index({clock}, ':', 1)) * 60 + bigint(substr({clock}, -2)) END"""


def parse_date(text: str) -> str:
    """Parse a `YYYY-MM-DD` string; null if it is not a valid calendar date."""
    return f"CASE WHEN {text} RLIKE r'{DATE}' THEN try_cast({text} AS date) END"


def parse_utc_timestamp(text: str) -> str:
    """Parse a `YYYY-MM-DDTHH:MM:SSZ` string as a `timestamp_ntz`."""
    return f"""CASE WHEN {text} RLIKE r'{UTC_TIMESTAMP_PATTERN}'
        THEN try_cast(left({text}, 19) AS timestamp_ntz) END"""


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a `timestamp_ntz` to the hour. Avoids `date_trunc`, which applies a time zone."""
    return f"timestampadd(HOUR, hour({timestamp}), cast(date({timestamp}) AS timestamp_ntz))"


def eastern_offset(variant: str) -> str:
    """Return a game's UTC offset as a string, or the default if missing. JSON null stays null."""
    return f"IF({variant} IS NULL, '{DEFAULT_EASTERN_OFFSET}', try_cast({variant} AS string))"


def shift_time_of_day(start: str, offset: str) -> str:
    """Return the `HH:mm:ss` part of an ISO datetime, shifted by an `hours[:minutes]` offset.

    Any time zone in `start` is ignored. The offset's sign applies only to the hours, so `-03:30`
    shifts the time back by two and a half hours; Eastern offsets are always whole hours. Missing
    time components default to zero, so a date-only `start` is treated as midnight.
    """
    minute = f"IF(substr({start}, 14, 1) = ':', int(substr({start}, 15, 2)), 0)"
    second = f"IF(substr({start}, 14, 4) LIKE ':__:', substr({start}, 18, 2), '00')"
    minute_of_day = f"""pmod(
        (int('0' || substr({start}, 12, 2)) + int(substring_index({offset}, ':', 1))) * 60
        + {minute} + int('0' || split_part({offset}, ':', 2)),
        24 * 60)"""
    timestamp = (
        f"string(timestampadd(MINUTE, {minute_of_day}, TIMESTAMP_NTZ '1970-01-01'))"
    )
    return f"""CASE
        WHEN {start} RLIKE r'{ISO_DATE_TIME_PATTERN}'
            AND try_cast(left({start}, 10) AS date) IS NOT NULL
            AND {offset} RLIKE r'{UTC_OFFSET_PATTERN}'
        THEN substr({timestamp}, 12, 6) || {second}
        END"""
