"""Date and timestamp expressions. Source timestamps are timezone-naive, so none depend on the session time zone.

String arguments are column names or SQL expressions.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01'"

_NON_LEAP_DATE_PATTERN = r"\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_LEAP_DAY_PATTERN = (
    r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)-02-29"
)
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Matches a valid date (group 1), a space or T, a time of day (group 2), optional fractional seconds
# and an optional Z suffix, which does not trigger a time zone conversion.
TIMESTAMP_PATTERN = rf"(?!0000)({_NON_LEAP_DATE_PATTERN}|{_LEAP_DAY_PATTERN})[ T]({_TIME_OF_DAY_PATTERN})(?:\.\d{{1,6}})?Z?"


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day(value: date) -> Column:
    """Return a date literal."""
    return F.expr(f"DATE '{value.isoformat()}'")


def is_on_dates(value: str, dates: Collection[date]) -> Column:
    """Check whether a date or timestamp falls on one of ``dates``, which must not be empty."""
    date_literals = ", ".join(f"DATE '{dt.isoformat()}'" for dt in sorted(dates))
    return F.expr(f"date({value}) IN ({date_literals})")


def truncate_to_second(ts: str) -> Column:
    """Drop fractional seconds. Avoids ``date_trunc``, which uses the session time zone and shifts times in DST gaps."""
    return F.expr(
        f"{MIN_TIMESTAMP_SQL} + cast(bigint({ts} - {MIN_TIMESTAMP_SQL}) AS interval second)"
    )


def month_start(value: str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.expr(f"trunc(date({value}), 'month')")


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return F.expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")


def micros_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.expr(f"bigint(cast(({end}) - ({start}) AS decimal(18,6)) * 1000000)")


def minutes_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in fractional minutes."""
    return micros_between(start, end) / 60_000_000


def epoch_micros(ts: str) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01'", ts)
