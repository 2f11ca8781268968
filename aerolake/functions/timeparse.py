"""Reading-time text to UTC instants, as native column expressions.

Accepted text: ``yyyy-MM-ddTHH:mm``, optionally ``:ss`` and a fraction,
optionally ``Z`` or a ``±HH:MM`` offset. Text without an offset is UTC; text
with one is converted to the UTC instant. Anything else (blank, ``n/a``, an
impossible date, another layout) gives null instead of failing the job. The
result never depends on the session time zone: the text is rewritten to a
fully qualified form with an explicit offset before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_READING_TIME = (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(\.\d+)?)?"
                    r"(Z|[+-]\d{2}:\d{2})?\z")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(text) -> Column:
    """ISO reading-time text to a UTC ``TIMESTAMP``; bad text gives null."""
    t = _col(text)
    # One pattern match decides; what follows only reads fixed places of text known to have this layout.
    timed = F.when(F.substring(t, 17, 1) == ":", t).otherwise(
        F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 6)))
    zoned = (F.substring(t, -1, 1) == "Z") | F.substring(t, -6, 1).isin("+", "-")
    qualified = F.concat(timed, F.when(zoned, F.lit("")).otherwise(F.lit("+00:00")))
    return F.when(t.rlike(ISO_READING_TIME), qualified.try_cast("timestamp"))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour_of_day(ts) -> Column:
    """UTC hour (0-23) of an instant, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def utc_hour_index(ts) -> Column:
    """Hours since the epoch: an integer key for equi-joins on the UTC hour."""
    return F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR)


def utc_day_index(ts) -> Column:
    """Days since the epoch: an integer key for equi-joins on the UTC day."""
    return F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY)


def iso_utc_text(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` only when the fraction is non-zero.

    Needs a UTC session (see ``aerolake.session.pin_utc``), as every job sets.
    """
    t = _col(ts)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
