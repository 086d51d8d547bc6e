"""Column expressions for punch clocks: minutes worked and punch parsing.

Punches are stored as seconds since midnight (0..86399). Worked time follows
the mart's rules:

* a missing check-in or check-out counts a flat 8 hours (480 minutes);
* both punches are truncated to the minute before they are compared;
* a check-out at or before the check-in minute counts 0 (no wrap past midnight);
* otherwise the difference of the truncated minutes, with no cap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_PUNCH_MINUTES = 480
DAILY_CAP_MINUTES = 480
SECONDS_PER_DAY = 86400


def punch_minute(seconds: Column | str) -> Column:
    """Minute of the day of a punch: the punch truncated to the minute."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.floor(col / 60)


def worked_minutes(checkin: Column | str = "checkin", checkout: Column | str = "checkout") -> Column:
    """Minutes worked between two punches, as an INT column."""
    cin = F.col(checkin) if isinstance(checkin, str) else checkin
    cout = F.col(checkout) if isinstance(checkout, str) else checkout
    a = punch_minute(cin)
    b = punch_minute(cout)
    return (
        F.when(cin.isNull() | cout.isNull(), F.lit(MISSING_PUNCH_MINUTES))
        .when(a >= b, F.lit(0))
        .otherwise(b - a)
        .cast("int")
    )


def minutes_to_hours(minutes: Column) -> Column:
    return minutes.cast("double") / F.lit(60.0)


def has_missing_punch(checkin: str = "checkin", checkout: str = "checkout") -> Column:
    return F.col(checkin).isNull() | F.col(checkout).isNull()


# A punch written as H:MM:SS or HH:MM:SS with hour 0-23 and minute and second 0-59.
PUNCH_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def parse_punch(text: Column) -> Column:
    """Seconds since midnight of a punch text, NULL when the text is not a punch."""
    ok = text.rlike(PUNCH_PATTERN)
    seconds = (
        F.regexp_extract(text, PUNCH_PATTERN, 1).cast("bigint") * 3600
        + F.regexp_extract(text, PUNCH_PATTERN, 2).cast("bigint") * 60
        + F.regexp_extract(text, PUNCH_PATTERN, 3).cast("bigint")
    )
    return F.when(ok, seconds)
