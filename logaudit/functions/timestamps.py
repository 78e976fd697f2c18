"""Timestamp parsing chain for log records.

Order of attempts for a JSON timestamp string:

1. RFC 3339 with a zone (``Z`` or ``+hh:mm``), fraction optional;
2. RFC 2822 with a numeric offset, weekday optional;
3. a string of ASCII digits: epoch milliseconds when above 10,000,000,000,
   else epoch seconds.

Anything else (date only, no zone, out of range, other text) is not a
timestamp; callers substitute an explicit ``as_of`` instant and flag the
record as ``PartialTimestamp``. Fractions beyond microseconds are truncated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"
RFC2822 = (
    r"^(?:([A-Za-z]{3}),\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})\s+"
    r"([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?\s+([+-])([0-9]{2})([0-9]{2})\z"
)
DIGITS = r"^[0-9]+\z"
SYSLOG_PREFIX = r"^([A-Za-z]{3}) +([0-9]{1,2}) +([0-9]{2}):([0-9]{2}):([0-9]{2})"

# Epoch values at or below this are seconds; above it, milliseconds.
MILLIS_THRESHOLD = 10_000_000_000
# The last millisecond of year 9999; later times are out of range.
MAX_EPOCH_MILLIS = 253_402_300_799_999


def as_of_literal(as_of) -> Column:
    """A TIMESTAMP literal for an ISO-8601 string or an aware ``datetime``."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=_dt.timezone.utc)
        as_of = as_of.isoformat()
    return F.lit(str(as_of)).cast("timestamp")


def parse_rfc3339(s: Column) -> Column:
    return F.when(s.rlike(RFC3339), F.upper(s).try_cast("timestamp"))


def parse_rfc2822(s: Column) -> Column:
    """``[Wdy,] d Mon yyyy HH:mm[:ss] +hhmm``; a weekday, when given, must match the local date."""
    body = F.regexp_replace(F.regexp_replace(s, r"^[A-Za-z]{3},\s*", ""), r"\s+", " ")
    ts = F.coalesce(F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss Z")),
                    F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm Z")))
    weekday = F.regexp_extract(s, r"^([A-Za-z]{3}),", 1)
    local_day = F.try_to_timestamp(F.substring_index(body, " ", 3), F.lit("d MMM yyyy"))
    weekday_ok = (weekday == "") | (F.upper(weekday) == F.upper(F.date_format(local_day, "EEE")))
    return F.when(s.rlike(RFC2822), F.when(weekday_ok, ts))


def parse_epoch_digits(s: Column) -> Column:
    n = F.when(s.rlike(DIGITS), s.try_cast("bigint"))
    return (
        F.when(n.isNull(), F.lit(None).cast("timestamp"))
        .when(n > MILLIS_THRESHOLD, F.when(n <= MAX_EPOCH_MILLIS, F.timestamp_millis(n)))
        .otherwise(F.timestamp_seconds(n))
    )


def parse_timestamp(s: Column) -> Column:
    """First successful parse of the chain, or NULL."""
    return F.coalesce(parse_rfc3339(s), parse_rfc2822(s), parse_epoch_digits(s))


def parse_syslog_prefix(line: Column, as_of: Column) -> Column:
    """A leading ``Mon dd HH:MM:SS`` stamp read as UTC.

    The stamp has no year: it takes the year of ``as_of``, or the year before
    when that would put it more than a day after ``as_of``.
    """
    stamp = F.regexp_replace(F.regexp_extract(line, SYSLOG_PREFIX, 0), " +", " ")

    def at(year: Column) -> Column:
        return F.try_to_timestamp(F.concat(year.cast("string"), F.lit(" "), stamp), F.lit("yyyy MMM d HH:mm:ss"))

    this_year = at(F.year(as_of))
    ts = F.when(this_year > as_of + F.expr("INTERVAL 1 DAY"), at(F.year(as_of) - 1)).otherwise(this_year)
    return F.when(stamp != "", ts)


def parse_text_prefix(line: Column, as_of: Column) -> Column:
    """Timestamp at the start of a text line: syslog stamp, else an RFC 3339 first word."""
    first_word = F.substring_index(line, " ", 1)
    return F.coalesce(parse_syslog_prefix(line, as_of), parse_rfc3339(first_word))
