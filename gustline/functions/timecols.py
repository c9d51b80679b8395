"""Time conversions between UTC instants and local wall clock.

Instants are Spark TIMESTAMPs (microseconds since the epoch). Truncation to
a minute, hour or UTC day is arithmetic on those microseconds, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, functions as F

from gustline import settings

MICROS = 1_000_000


def wall_clock(ts: Column, zone: str = settings.LOCAL_ZONE) -> Column:
    """A UTC instant as wall-clock time (TIMESTAMP_NTZ) in ``zone``.

    The instant is rendered in the session zone and then moved from that zone
    to ``zone``, so the result does not depend on the session setting.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))


def local_date(ts: Column, zone: str = settings.LOCAL_ZONE) -> Column:
    """Calendar date of a UTC instant in ``zone``."""
    return F.to_date(wall_clock(ts, zone))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, 3600)


def utc_minute(ts: Column) -> Column:
    return utc_floor(ts, 60)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return local_date(ts, "+00:00")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def epoch_micros(utc_text: str) -> int:
    """Microseconds since the epoch of a ``YYYY-MM-DD HH:MM:SS`` UTC time."""
    dt = datetime.strptime(utc_text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * MICROS


def timedelta_micros(text: str) -> int:
    """Microseconds in a length of time such as ``15 seconds`` or ``1 hour``."""
    number, unit = text.split()
    return timedelta(**{unit.rstrip("s") + "s": int(number)}) // timedelta(microseconds=1)


def tick_time(tick: Column, epoch: str = settings.TICK_EPOCH,
              seconds: int = settings.TICK_SECONDS) -> Column:
    """Instant of poll tick ``tick``: ``epoch`` (UTC) plus ``seconds * tick``."""
    return F.timestamp_micros(F.lit(epoch_micros(epoch)) + tick * F.lit(seconds * MICROS))
