"""Conversions between zone-less timestamps and instants.

Streaming watermarks need instants (``TIMESTAMP``), while the lake's event times are
zone-less wall-clock values (``TIMESTAMP_NTZ``). Mapping a wall-clock value to the instant
with the same UTC reading, and back, keeps hourly and daily windows on wall-clock
boundaries whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_instant(c: Column) -> Column:
    """The instant whose UTC reading equals the zone-less value ``c``."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)
    return F.timestamp_micros(micros)


def instant_wall_clock(c: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`: the UTC reading of an instant, zone-less."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH))
