"""Time arithmetic in UTC, independent of the session and system time zones."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    current_timestamp,
    date_from_unix_date,
    date_sub,
    floor,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_substr,
    right,
    rpad,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    weekday,
    when,
)

from rollcall.functions.columns import ColumnOrName, to_column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_ISO_8601 = rf"^{_DATE}(T{_TIME}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
_PLAIN_TIMESTAMP = rf"^{_DATE} {_TIME}(\.\d{{6}})?\z"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def end_of_day(day: date) -> datetime:
    """Return the last microsecond of a UTC day."""
    return datetime.combine(day, time.max, UTC)


def date_range(first: date, last: date) -> list[date]:
    """Return all dates from `first` to `last`, inclusive."""
    if last < first:
        raise ValueError(
            f"The range of days ends on {last}, before its start on {first}"
        )
    return [first + DAY * offset for offset in range((last - first).days + 1)]


def timestamp_or_now(moment: datetime | None) -> Column:
    """Return `moment` as a timestamp literal, or Spark's current timestamp if it is None.

    In a streaming query, the current timestamp is the start of the micro-batch. It is checkpointed
    with the batch's offsets, so a retried batch sees the same value.
    """
    if moment is None:
        return current_timestamp()
    return lit(as_utc(moment).isoformat()).cast("timestamp")


def day_literal(day: date | str) -> Column:
    """Build a date literal via a string, as the JVM's legacy calendar corrupts very early dates."""
    return lit(str(day)).cast("date")


def shift(moment: ColumnOrName, delta: timedelta) -> Column:
    """Add a fixed duration. A day interval would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(moment) + delta // MICROSECOND)


def slot(moment: ColumnOrName, width: timedelta) -> Column:
    """Return the time bucket index since the Unix epoch. `width` must be whole seconds."""
    return floor(unix_seconds(moment) / _to_whole_seconds(width))


def time_bucket_start(moment: ColumnOrName, width: timedelta) -> Column:
    return timestamp_seconds(slot(moment, width) * _to_whole_seconds(width))


def utc_day(moment: ColumnOrName) -> Column:
    return date_from_unix_date(slot(moment, DAY).cast("int"))


def is_in_days(day: ColumnOrName, days: Collection[date | str | None]) -> Column:
    """Check whether `day` is in `days`. A None entry matches null dates."""
    is_listed = to_column(day).isin(
        [day_literal(value) for value in days if value is not None]
    )
    return is_listed | to_column(day).isNull() if None in days else is_listed


def utc_hour(moment: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(slot(moment, HOUR), lit(24)).cast("int")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(day, weekday(day))


def truncate_to_millis(moment: ColumnOrName) -> Column:
    return timestamp_millis(unix_millis(moment))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in milliseconds, rounded toward negative infinity."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function("div", micros - pmod(micros, lit(1000)), lit(1000))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DD[Thh:mm:ss[.fraction][Z|+hh:mm|-hh:mm]]` with millisecond precision.

    Invalid input returns null. The format is validated first because Spark's cast also accepts
    other formats, such as a bare year. The UTC offset is applied separately because the cast
    rejects offsets beyond 18 hours.
    """
    text = to_column(text)
    local_time = when(length(text) == 10, concat(text, lit("T00:00:00"))).otherwise(
        regexp_extract(text, r"^.{19}(\.\d{1,3})?", 0)
    )
    offset = regexp_substr(right(text, lit(6)), lit(r"[+-]\d\d:\d\d"))
    offset_minutes = coalesce(
        offset.try_cast("interval hour to minute").cast("long"), lit(0)
    )
    millis = unix_millis(_parse_as_utc(local_time)) - offset_minutes * 60_000
    return when(text.rlike(_ISO_8601), timestamp_millis(millis))


def format_plain_timestamp(moment: ColumnOrName) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS` in UTC, appending six-digit microseconds if nonzero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    text = timestamp_add("MICROSECOND", unix_micros(moment), epoch).cast("string")
    has_fraction = unix_micros(moment) % 1_000_000 != 0
    return when(has_fraction & (length(text) < 26), rpad(text, 26, "0")).otherwise(text)


def parse_plain_timestamp(text: ColumnOrName) -> Column:
    """Parse the output of `format_plain_timestamp`. Return null for any other format."""
    return when(to_column(text).rlike(_PLAIN_TIMESTAMP), _parse_as_utc(to_column(text)))


def _parse_as_utc(local_time: Column) -> Column:
    return concat(local_time, lit("Z")).try_cast("timestamp")


def _to_whole_seconds(width: timedelta) -> int:
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if remainder or seconds < 1:
        raise ValueError(
            f"A slot must last a positive whole number of seconds, not {width}"
        )
    return seconds
