"""Jobs that reprocess the dead-letter topic and recover records missing from both sinks."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from rollcall import schemas
from rollcall.functions.avro import RecordSchema
from rollcall.operators.dead_letters import (
    build_envelopes,
    get_replayable_records,
    restore_dead_letters,
)
from rollcall.operators.messages import decode_messages
from rollcall.operators.offsets import require_positions
from rollcall.operators.periods import created_on, get_creation_days
from rollcall.operators.quality import (
    ERRORS,
    Rule,
    with_created_at_rule,
    passes_rules,
    split_valid_invalid,
    tag_errors,
)
from rollcall.schemas import POSITION_FIELDS
from rollcall.sources.loads import LoadTable, RowSink, RowStore, new_load_id
from rollcall.sources.scratch import (
    cached,
    materialize,
    materialize_counted,
    short_lived_scratch,
)
from rollcall.sources.topics import Topic

log = logging.getLogger(__name__)

RESTORED_DEAD_LETTER_SCHEMA = (
    f"msg_partition bigint, msg_offset bigint, appended_at timestamp, {schemas.USER_SCHEMA}, "
    f"{ERRORS} array<string>, batch_id bigint"
)

# Sentinel batch id for dead letters created during recovery, which belong to no consumer batch.
NO_BATCH_ID = -1
_DELIVERED_SUFFIX = "-delivered"


class UnpackReport(NamedTuple):
    """Counts of dead letters written to each table."""

    readable: int
    unreadable: int


class ReplayReport(NamedTuple):
    """Counts of rows this run appended to the user table and to `leftovers`."""

    recovered: int
    kept_for_later: int


class RecoveryReport(NamedTuple):
    """Counts of undecodable messages and of distinct records already delivered or recovered."""

    undecodable: int
    already_delivered: int
    recovered: int


def unpack_dead_letters(
    dead_letters: DataFrame, sink: RowSink, quarantine: RowSink
) -> UnpackReport:
    """Write readable dead letters as typed rows and quarantine the rest with their raw value."""
    is_readable = col("readable")
    unreadable_value = when(~is_readable, col("msg_value"))
    with cached(
        restore_dead_letters(dead_letters).withColumn("msg_value", unreadable_value)
    ) as restored:
        report = UnpackReport(
            readable=sink.append(restored.filter(is_readable)),
            unreadable=quarantine.append(restored.filter(~is_readable)),
        )
    log.info("Unpacked %d letters; %d were unreadable", *report)
    return report


def replay_letters(
    dead_letters: DataFrame,
    rules: Sequence[Rule],
    users: RowStore,
    leftovers: RowStore,
    load_id: str | None = None,
) -> ReplayReport:
    """Append dead letters that now pass `rules` to `users`, skipping ids that already exist.

    Stored error labels are ignored. Dead letters that are unreadable or still invalid go to
    `leftovers`. The job is idempotent: a rerun adds nothing to either table.
    """
    is_valid = col("readable") & passes_rules(with_created_at_rule(rules))
    restored = (
        restore_dead_letters(require_positions(dead_letters))
        .withColumn("fit", is_valid)
        .drop(ERRORS, "batch_id")
    )
    with short_lived_scratch(dead_letters.sparkSession):
        invalid_value = when(~col("fit"), col("msg_value"))
        restored = materialize(
            restored.withColumn("msg_value", invalid_value), "letters"
        )
        new_invalid = restored.filter(~col("fit")).join(
            leftovers.read(), list(POSITION_FIELDS), "left_anti"
        )
        report = ReplayReport(
            recovered=users.append(
                get_replayable_records(restored.filter("fit"), users.read()), load_id
            ),
            kept_for_later=leftovers.append(new_invalid, load_id),
        )
    log.info("Recovered %d sign-ups and kept %d letters for later", *report)
    return report


def recover_missing_records(
    messages: DataFrame,
    schema: RecordSchema,
    rules: Sequence[Rule],
    users: RowStore,
    dead_letters: Topic,
    journal: LoadTable,
) -> RecoveryReport:
    """Deliver each distinct record in `messages` whose `(id, created_at)` is in neither sink.

    `journal` is a write-ahead log for the missing records and their error labels. Two versions may
    share an id and timestamp, so after a failure between the two sink writes, the sinks alone
    cannot show what is missing. Only the days present in the topic are read from the user table.
    """
    _deliver_pending_loads(journal, users, dead_letters)
    with short_lived_scratch(messages.sparkSession):
        record_counts = (
            decode_messages(messages, schema).groupBy("decoded", *schema.names).count()
        )
        record_counts = materialize(record_counts, "records")
        decode_failures = zeroifnull(F.sum(when(~col("decoded"), col("count"))))
        undecodable_count, distinct_count = record_counts.agg(
            decode_failures, count_if("decoded")
        ).first()
        records = record_counts.filter("decoded")

        ingested = created_on(users.read(), get_creation_days(records)).select(
            "id", "created_at"
        )
        dead_lettered = restore_dead_letters(
            dead_letters.read(), ["created_at"]
        ).filter("readable")
        delivered = ingested.union(
            dead_lettered.select("msg_key", "created_at")
        ).distinct()
        missing_records, missing_count = materialize_counted(
            records.join(delivered, ["id", "created_at"], "left_anti"), "missed"
        )
        if missing_count:
            journal.append(tag_errors(missing_records, rules), new_load_id())
    _deliver_pending_loads(journal, users, dead_letters)

    report = RecoveryReport(
        undecodable_count, distinct_count - missing_count, missing_count
    )
    log.info(
        "%d messages do not decode; %d records were delivered and %d recovered", *report
    )
    return report


def _deliver_pending_loads(
    journal: LoadTable, users: RowSink, dead_letters: Topic
) -> None:
    """Write pending journal loads to the sinks, marking each delivered with an empty load."""
    load_ids = set(journal.load_ids())
    for load_id in sorted(load_ids):
        if (
            not load_id.endswith(_DELIVERED_SUFFIX)
            and f"{load_id}{_DELIVERED_SUFFIX}" not in load_ids
        ):
            valid, invalid = split_valid_invalid(journal.read_load(load_id))
            users.append(valid, load_id)
            dead_letters.publish(
                build_envelopes(invalid, NO_BATCH_ID, valid.columns), load_id
            )
            journal.append(invalid.limit(0), f"{load_id}{_DELIVERED_SUFFIX}")
