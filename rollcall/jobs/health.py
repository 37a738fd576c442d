"""Hourly freshness check for the user table."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from rollcall.functions.times import HOUR, as_utc
from rollcall.operators.freshness import freshness

log = logging.getLogger(__name__)


class StaleTableError(RuntimeError):
    """Raised when there are no recent sign-ups. Not retryable; the pipeline needs investigation."""


def check_freshness(
    users: DataFrame, as_of: datetime | None = None, lookback: timedelta = HOUR
) -> int:
    """Count rows created within `lookback` of `as_of` (default: now). Raise if there are none."""
    check_time = as_utc(as_of) if as_of else datetime.now(UTC)
    result = freshness(users, [check_time], lookback).first()
    if not result.healthy:
        raise StaleTableError(
            f"The user table has no sign-up created after {check_time - lookback:%Y-%m-%d %H:%M:%S} "
            "UTC. Check that responses are being published and that the topic is being ingested."
        )
    log.info("The user table is fresh, with %d recent sign-ups", result.recent_count)
    return result.recent_count
