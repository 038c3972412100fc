"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Asia/Seoul"
INTEGER_PATTERN = r"^-?[0-9]+$"
# First and last millisecond of the years 1 to 9999 in UTC.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def parse_long(s) -> Column:
    """A string of decimal digits (optional minus) as a long; anything else is null."""
    c = F.col(s) if isinstance(s, str) else s
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def local_date_of_epoch_ms(ms, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date in ``tz`` of an instant given as epoch milliseconds.

    Independent of the session time zone: the instant is rendered as wall
    clock time in the session zone, then moved to ``tz``.  An instant outside
    the years 1 to 9999 has no date.
    """
    c = F.col(ms) if isinstance(ms, str) else ms
    wall = F.timestamp_millis(F.when(c.between(FIRST_MS, LAST_MS), c)).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(tz), wall))
