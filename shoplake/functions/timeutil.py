"""Time arithmetic for generated orders.

``interpolate_time`` picks the instant a fraction of the way through a range,
truncated to whole seconds. ``local_to_utc`` reads wall-clock times in a named
zone and returns the UTC instant. Spark resolves an ambiguous autumn time to
daylight time; the shop stores such times as standard time, so the result is
moved one hour later whenever that later instant shows the same wall clock.
Times in the spring gap are read with the standard offset, which is what
Spark already does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(t) -> Column:
    """Seconds since 1970 of a UTC wall-clock timestamp_ntz (session zone UTC)."""
    return F.unix_micros(_col(t).cast("timestamp")) / 1_000_000


def interpolate_time(start, end, fraction) -> Column:
    """The instant ``fraction`` of the way from ``start`` to ``end``, whole seconds.

    ``start`` and ``end`` are timestamp_ntz columns (or literals), ``fraction``
    a double column in [0, 1). The result is a timestamp_ntz.
    """
    s = epoch_seconds(start)
    e = epoch_seconds(end)
    seconds = F.floor(s + _col(fraction) * (e - s))
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def local_to_utc(t, zone: str) -> Column:
    """Read ``t`` as wall-clock time in ``zone`` and give the UTC instant.

    Ambiguous times (the repeated autumn hour) mean standard time. The result
    is a timestamp_ntz holding the UTC wall clock; microseconds are kept.
    """
    wall = _col(t).cast("timestamp")
    first = F.to_utc_timestamp(wall, zone)
    later = first + F.expr("INTERVAL 1 HOUR")
    same_wall = F.from_utc_timestamp(later, zone) == wall
    return F.when(same_wall, later).otherwise(first).cast("timestamp_ntz")
