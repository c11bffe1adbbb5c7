"""Time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time_to_utc(stamp: Column, zone: str) -> Column:
    """Read a MARC 005 stamp (yyyyMMddHHmmss, fraction dropped) as wall time in ``zone``.

    Returns the UTC instant, null when absent or unparsable. In the repeated autumn hour
    the later instant is taken; a time in the spring gap is shifted forward.
    """
    digits = F.substring(F.substring_index(stamp, ".", 1), 1, 14)
    local = F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss"))
    ok = (F.length(digits) == 14) & digits.rlike("^[0-9]{14}$")
    first = F.to_utc_timestamp(local, zone)
    # to_utc_timestamp gives the earlier instant of an ambiguous hour; if the hour an
    # hour later maps back to the same wall time, the later instant is the one wanted.
    later = first + F.expr("INTERVAL 1 HOUR")
    later_is_same_wall = F.from_utc_timestamp(later, zone) == local
    return F.when(ok, F.when(later_is_same_wall, later).otherwise(first))
