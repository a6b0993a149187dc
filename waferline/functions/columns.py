"""Scalar column expressions used across the library.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferline.schemas import NO_FAILURE

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text) -> Column:
    """ISO-8601 text, with ``T`` or a space and an optional fraction, to a
    zone-less timestamp; text that is not a valid timestamp gives NULL
    instead of failing the job."""
    return _col(text).try_cast("timestamp_ntz")


def format_iso_timestamp(ts) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff``, always six digits."""
    return F.date_format(_col(ts), ISO_MICROS)


def parse_run_date(text) -> Column:
    """``yyyy-MM-dd`` text to a date; invalid text (such as the 30th of
    February) gives NULL."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def date_key(d) -> Column:
    """A date as it appears in feed file names: ``yyyyMMdd``."""
    return F.date_format(_col(d), "yyyyMMdd")


EPOCH_DATE = "1970-01-01"


def _micros_of_day(t: Column) -> Column:
    whole = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
    return whole + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end``, two zone-less timestamps.

    Computed from the wall-clock fields, so the answer never depends on
    the session time zone (Spark's timestamp arithmetic on zone-less values
    passes through it, which shifts times in a daylight-saving gap).
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * F.lit(86_400_000_000) + _micros_of_day(e) - _micros_of_day(s)


def seconds_between(start, end) -> Column:
    """Seconds, with fraction, from ``start`` to ``end`` (zone-less)."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def hour_key(ts) -> Column:
    """Whole hours from 1970-01-01 00:00 to a zone-less timestamp: a bucket
    number taken from the wall-clock fields."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit(EPOCH_DATE).cast("date")).cast("long")
    return days * 24 + F.hour(t)


def hour_start(key) -> Column:
    """The zone-less timestamp at which hour bucket ``key`` begins."""
    k = _col(key)
    day = F.date_add(F.lit(EPOCH_DATE).cast("date"), F.floor(k / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.pmod(k, F.lit(24)),
                                F.lit(0), F.lit(0))


def floor_at_zero(x) -> Column:
    """Never below zero; NULL stays NULL (``greatest`` would give 0)."""
    x = _col(x)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def failure_label(step_name) -> Column:
    """``<step_name>_Anomaly`` for a failing step, the text ``None`` when
    there is no failing step (``step_name`` is NULL)."""
    return F.coalesce(F.concat(_col(step_name), F.lit("_Anomaly")), F.lit(NO_FAILURE))


def is_failed(reason) -> Column:
    """A wafer run failed when its reason is neither NULL nor ``None``."""
    reason = _col(reason)
    return reason.isNotNull() & (reason != F.lit(NO_FAILURE))


def format_percent(x) -> Column:
    """Two decimals (an exact half goes to the even digit), no grouping
    separator, then ``%``; NULL stays NULL."""
    text = F.regexp_replace(F.format_number(_col(x), 2), ",", "")
    return F.when(_col(x).isNotNull(), F.concat(text, F.lit("%")))
