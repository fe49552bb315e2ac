"""Time conversions that do not depend on the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Casts alone would take shorter forms, such as a month for its first day.
DATE_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def utc_wall_ms(col: str | Column) -> Column:
    """Epoch milliseconds of ``yyyy-MM-dd HH:mm:ss`` text read as a UTC wall time.

    Other forms of a time, such as one without seconds, give null.

    The text is cast to a zone-less timestamp and its day and time of day are
    combined arithmetically, so the result never depends on the session time
    zone (and no pattern formatter runs per row). Null when it does not parse.
    """
    ntz = _c(col).try_cast("timestamp_ntz")
    day = F.unix_date(ntz.cast("date")).cast("long")
    secs = (F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)).cast("long")
    # Added instead of wrapped around, so that Spark computes the shared cast once per row.
    well_formed = F.when(_c(col).rlike(TIME_FORM), F.lit(0))
    return day * F.lit(MS_PER_DAY) + secs * F.lit(1000) + well_formed


def action_ms(actions: DataFrame, col: str = "action_time") -> Column:
    """Epoch milliseconds of an action's time, text in the raw log and a timestamp in the typed table."""
    return utc_wall_ms(col) if dict(actions.dtypes)[col] == "string" else F.unix_millis(col)


def utc_wall_time(col: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC wall time, as a timestamp; null when it does not parse."""
    return F.timestamp_millis(utc_wall_ms(col))


def text_date(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text as a date; null when it has another form or is no real day."""
    return F.when(_c(col).rlike(DATE_FORM), _c(col).try_cast("date"))


def epoch_ms_date(ms: str | Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(MS_PER_DAY)).cast("int"))


def floor_ms(ms: str | Column, step_ms: int) -> Column:
    """Floor epoch milliseconds to a multiple of ``step_ms`` since the epoch."""
    return F.floor(_c(ms) / F.lit(step_ms)).cast("long") * F.lit(step_ms)


def bucket_time(ms: str | Column, seconds: int) -> Column:
    """The start of the ``seconds``-long bucket holding an epoch-ms instant, as a timestamp."""
    return F.timestamp_millis(floor_ms(ms, seconds * 1000))
