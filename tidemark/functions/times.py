"""Bar-time parsing and time-zone handling as built-in column expressions.

All functions here give the same result in any session time zone: wall
times are `timestamp_ntz`, instants are `timestamp`, and conversions between
them name their zone explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a bar time as the API sends it: date, blank, clock, optional fraction.
LENIENT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# The one fixed format 'yyyy-MM-dd HH:mm:ss', without a fraction.
STRICT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Bar length in minutes per timeframe name of the historical-chart endpoint.
TIMEFRAME_MINUTES = {"1min": 1, "15min": 15, "30min": 30, "1hour": 60, "4hour": 240, "1day": 1440}

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_lenient(text: Column | str) -> Column:
    """Wall time of 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' naming a real calendar time, else null."""
    t = _col(text)
    return F.when(t.rlike(LENIENT_SHAPE), t.try_cast("timestamp_ntz"))


def parse_wall_strict(text: Column | str) -> Column:
    """Wall time of exactly 'yyyy-MM-dd HH:mm:ss' naming a real calendar time, else null."""
    t = _col(text)
    return F.when(t.rlike(STRICT_SHAPE), t.try_cast("timestamp_ntz"))


def wall_to_instant(wall: Column | str, zone: Column | str) -> Column:
    """Read a naive wall time in an IANA zone and return the UTC instant.

    A wall time inside a daylight-saving gap moves forward by the gap; one in
    an overlap takes the earlier offset (java.time rules).
    """
    w = _col(wall)
    z = _col(zone)
    return F.make_timestamp(
        F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w),
        F.date_part(F.lit("SECOND"), w), z,
    )


def instant_to_utc_wall(instant: Column | str) -> Column:
    """UTC wall clock reading (timestamp_ntz) of an instant."""
    micros = F.unix_micros(_col(instant)).cast("decimal(18,0)")
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), micros / F.lit(1_000_000))


def utc_wall_to_instant(wall: Column | str) -> Column:
    """Instant of a UTC wall clock reading."""
    return wall_to_instant(wall, F.lit("UTC"))


def utc_day(instant: Column | str) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(instant))
    days = F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def bar_time(text: Column | str, zone: Column | str) -> Column:
    """UTC instant of a bar's date text read in the series' source zone, or null if it gives no time.

    Follows the rules of `wall_to_instant`, but parses the text once.
    """
    t = _col(text)
    as_utc = F.when(t.rlike(LENIENT_SHAPE), F.concat(t, F.lit("Z")).try_cast("timestamp"))
    return F.to_utc_timestamp(as_utc, F.coalesce(_col(zone), F.lit("UTC")))


def step_minutes(timeframe: Column | str) -> Column:
    """Bar step in minutes of a timeframe name; null for an unknown one."""
    mapping = F.create_map(*[x for k, v in TIMEFRAME_MINUTES.items() for x in (F.lit(k), F.lit(v))])
    return mapping[_col(timeframe)]


def step_micros(timeframe: Column | str) -> Column:
    return step_minutes(timeframe).cast("long") * F.lit(60_000_000)


def grid_offset_micros(instant: Column | str, timeframe: Column | str) -> Column:
    """Microseconds since the previous grid time (a whole number of steps after a UTC midnight)."""
    micros = F.unix_micros(_col(instant))
    into_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.pmod(into_day, step_micros(timeframe))


def on_grid(instant: Column | str, timeframe: Column | str) -> Column:
    return grid_offset_micros(instant, timeframe) == 0


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes from `earlier` to `later`, rounded down (negative when later < earlier)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(60_000_000)).cast("long")
