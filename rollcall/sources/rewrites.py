"""Crash-safe row deletion for a `LoadTable`, compatible with concurrent appends.

Parts that contain rows to delete are replaced by one new load of the retained rows. The old load
folders remain, so retrying one of those loads is still a no-op. Only one rewrite of a table may
run at a time, and readers may briefly miss the rewritten rows.

Replaced files written by the current run are deleted. Files from earlier runs are never deleted:
they move to `_rewrites/<load id>/old`, and `list_replaced_folders` lists them for the storage
owner to clean up.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame

from rollcall.sources import files
from rollcall.sources.loads import LoadTable

log = logging.getLogger(__name__)

# Default purpose, for rewrites that have no side effects outside their table and are safe to abort.
_REWRITE_LABEL = "rewrite"


@dataclass(frozen=True)
class Rewrite:
    """A resumable operation that replaces the given `parts` of a table.

    A job that copies their rows elsewhere does so under `load_id`, between `begin` and `commit`.
    After an interruption, `resume` restores the same parts and load id.
    """

    table: LoadTable
    load_id: str
    parts: Sequence[str]

    @classmethod
    def resume(
        cls, table: LoadTable, purpose: str = _REWRITE_LABEL
    ) -> "Rewrite | None":
        """Recover from an interruption and return the uncommitted rewrite for `purpose`, if any."""
        if not files.exists(table.spark, _pending_rewrite_path(table)):
            return None
        rewrite = cls(
            table,
            **json.loads(
                files.read_text(table.spark, f"{_pending_rewrite_path(table)}/plan")
            ),
        )
        pending_purpose = rewrite.load_id.rpartition("-")[0]
        if rewrite._is_committed():
            rewrite._swap()
        elif pending_purpose == _REWRITE_LABEL:
            files.move(table.spark, _pending_rewrite_path(table), rewrite._record)
        elif pending_purpose == purpose:
            return rewrite
        else:
            raise RuntimeError(
                f"The job {pending_purpose!r} was stopped on {table.path}; rerun it first"
            )
        return None

    @classmethod
    def begin(
        cls, table: LoadTable, parts: Sequence[str], purpose: str = _REWRITE_LABEL
    ) -> "Rewrite":
        plan = {"load_id": f"{purpose}-{uuid4().hex}", "parts": list(parts)}
        rewrite = cls(table, **plan)
        files.write_text(table.spark, f"{rewrite._record}/plan", json.dumps(plan))
        files.move(table.spark, rewrite._record, _pending_rewrite_path(table))
        return rewrite

    def rows(self) -> DataFrame:
        return self.table.read_parts(self.parts)

    def commit(self, staying: DataFrame) -> None:
        self.table.write_load(staying, self.load_id, self._staged)
        self._swap()

    @property
    def _staged(self) -> str:
        return f"{_pending_rewrite_path(self.table)}/new"

    @property
    def _record(self) -> str:
        return f"{self.table.path}/_rewrites/{self.load_id}"

    def _is_committed(self) -> bool:
        return files.exists(self.table.spark, self._staged) or self.table.has_load(
            self.load_id
        )

    def _swap(self) -> None:
        table, spark = self.table, self.table.spark
        for part in self.parts:
            current_path = f"{table.path}/{part}"
            archive_path = f"{_pending_rewrite_path(table)}/old/{part}"
            if not table.discard_if_own(part) and files.list_matching_paths(
                spark, current_path, "*"
            ):
                files.move(spark, current_path, archive_path)
            files.make_folder(spark, f"{table.path}/{part.partition('/')[0]}")
        if files.exists(spark, self._staged):
            files.move(spark, self._staged, table.folder_of(self.load_id))
        files.move(spark, _pending_rewrite_path(table), self._record)
        if files.exists(spark, f"{self._record}/old"):
            log.warning(
                "Files of earlier runs are now in %s/old, and can be deleted",
                self._record,
            )


def remove_rows(table: LoadTable, flag_rows: Callable[[DataFrame], DataFrame]) -> int:
    """Delete the rows for which `flag_rows` sets `doomed` to true, and return their count.

    Parts with no flagged rows are left untouched.
    """
    Rewrite.resume(table)
    if delete_counts := count_rows_by_part(
        flag_rows(table.read_with_part()).filter("doomed")
    ):
        rewrite = Rewrite.begin(table, list(delete_counts))
        rewrite.commit(flag_rows(rewrite.rows()).filter("doomed IS NOT TRUE"))
    return sum(delete_counts.values())


def count_rows_by_part(df: DataFrame) -> dict[str, int]:
    """Return the row count per part for a DataFrame derived from `read_with_part`."""
    return {
        unquote(part): count
        for part, count in sorted(df.groupBy("part").count().collect())
    }


def list_replaced_folders(table: LoadTable) -> list[str]:
    """List the folders that still hold replaced files from earlier runs. No reader needs them."""
    relative_paths = files.list_matching_paths(
        table.spark, table.path, "_rewrites/*-*/old"
    )
    return [f"{table.path}/{relative_path}" for relative_path in relative_paths]


def _pending_rewrite_path(table: LoadTable) -> str:
    return f"{table.path}/_rewrites/pending"
