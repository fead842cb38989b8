"""Event-time grids.  Windows are half-open ``[end - size, end)`` and labelled by their
end; ends lie on multiples of the slide counted from the Unix epoch.  All arithmetic is
exact integer arithmetic on epoch microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000



def grid_end_micros(ts_micros: Column, step_seconds: int) -> Column:
    """End of the interval ``[end - step, end)`` holding the instant (a time exactly on the
    grid belongs to the interval that starts there)."""
    step = F.lit(step_seconds * MICROS)
    return ts_micros - F.pmod(ts_micros, step) + step


def grid_end(ts: Column, step_seconds: int) -> Column:
    """Timestamp form of :func:`grid_end_micros`."""
    return F.timestamp_micros(grid_end_micros(F.unix_micros(ts), step_seconds))
