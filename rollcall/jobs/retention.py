"""Retention jobs that archive expired partitions and erase user data.

Both are safe to rerun after a failure. See `sources.rewrites` for how replaced files are handled.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollcall.operators.daily import summary_rows
from rollcall.operators.dead_letters import restore_dead_letters
from rollcall.operators.erasure import (
    latest_requests,
    has_non_placeholder_id,
    with_erasure_flag,
)
from rollcall.operators.offsets import require_positions
from rollcall.operators.skew import Lookup
from rollcall.schemas import POSITION_FIELDS
from rollcall.sources.days import SummaryStore
from rollcall.sources.loads import LoadTable, UserTable
from rollcall.sources.rewrites import Rewrite, remove_rows, list_replaced_folders
from rollcall.sources.scratch import materialize, short_lived_scratch
from rollcall.sources.topics import Topic

log = logging.getLogger(__name__)

_ARCHIVE_OPERATION = "archive"


class ErasureReport(NamedTuple):
    """Counts from an erasure run. Erasure is complete once the `left_to_delete` paths are gone."""

    rows_erased: int
    letters_erased: int
    tombstones_sent: int
    left_to_delete: list[str]


def archive_expired(
    users: UserTable, summary: SummaryStore, archive: UserTable, cutoff_date: date
) -> int:
    """Move rows created before `cutoff_date` to the archive and return the row count.

    Daily summaries are recomputed before any row is removed. They are computed from the archive,
    so a late-arriving row for an archived day increments that day's count instead of resetting it.
    """
    archived_count = 0
    while rewrite := Rewrite.resume(
        users, _ARCHIVE_OPERATION
    ) or _begin_archive_rewrite(users, cutoff_date):
        archived_count += archive.append(rewrite.rows(), rewrite.load_id)
        summary.replace_days(
            summary_rows(archive.read_days(archive.days_of(rewrite.load_id)))
        )
        rewrite.commit(staying=rewrite.rows().limit(0))
    log.info("Archived %d rows from before %s", archived_count, cutoff_date)
    return archived_count


def erase_user_data(
    requests: DataFrame, users: UserTable, dead_letters: LoadTable, topic: Topic
) -> ErasureReport:
    """Erase the records matching `requests`, and all records that share an id with them.

    One tombstone per id is published to `topic`. The directly matched records are the only source
    of those ids, so they are deleted last to let a retry find the same ids.
    """
    for table in (users, dead_letters):
        Rewrite.resume(table)
    with short_lived_scratch(requests.sparkSession):
        erasure_requests = latest_requests(requests)
        restored = restore_dead_letters(
            require_positions(dead_letters.read()), ["id", "email", "created_at"]
        )
        flagged_letters = with_erasure_flag(restored, erasure_requests).select(
            *POSITION_FIELDS, "msg_key", "id", "covered"
        )
        flagged_letters = materialize(flagged_letters, "letters")
        flagged_records = with_erasure_flag(users.read(), erasure_requests).unionByName(
            flagged_letters, allowMissingColumns=True
        )
        ids = (
            flagged_records.filter(col("covered") & has_non_placeholder_id())
            .select("id")
            .distinct()
        )
        ids_to_erase = Lookup(ids.withColumn("forgotten", lit(True)), ["id"])

        def flag_users_for_deletion(df: DataFrame) -> DataFrame:
            flagged_users = ids_to_erase.join(
                with_erasure_flag(df, erasure_requests), count_in=df
            )
            return flagged_users.withColumn("doomed", col("covered") | col("forgotten"))

        sent = _publish_tombstones(ids_to_erase.table, topic)
        unmatched_letters = flagged_letters.filter("NOT covered").withColumn(
            "id", col("msg_key")
        )
        letters_erased = _erase_dead_letters(
            dead_letters, ids_to_erase.join(unmatched_letters, "left_semi")
        )
        rows_erased = remove_rows(users, flag_users_for_deletion)
        letters_erased += _erase_dead_letters(
            dead_letters, flagged_letters.filter("covered")
        )
    log.info(
        "Erased %d rows and %d letters; sent %d tombstones",
        rows_erased,
        letters_erased,
        sent,
    )
    return ErasureReport(
        rows_erased,
        letters_erased,
        sent,
        list_replaced_folders(users) + list_replaced_folders(dead_letters),
    )


def _begin_archive_rewrite(users: UserTable, cutoff_date: date) -> Rewrite | None:
    parts = [
        part for parts in users.parts_before(cutoff_date).values() for part in parts
    ]
    return Rewrite.begin(users, parts, _ARCHIVE_OPERATION) if parts else None


def _publish_tombstones(ids: DataFrame, topic: Topic) -> int:
    keys = ids.select(col("id").cast("binary").alias("msg_key"))
    tombstoned_keys = (
        topic.read().filter("msg_value IS NULL").select("msg_key").distinct()
    )
    pending_keys = keys.join(tombstoned_keys, "msg_key", "left_anti")
    tombstones = pending_keys.withColumn("msg_value", lit(None).cast("binary"))
    return 0 if pending_keys.isEmpty() else topic.publish(tombstones)


def _erase_dead_letters(dead_letters: LoadTable, to_erase: DataFrame) -> int:
    positions = (
        to_erase.select(*POSITION_FIELDS).distinct().withColumn("doomed", lit(True))
    )
    return remove_rows(dead_letters, Lookup(positions, POSITION_FIELDS).join)
