"""The persisted job table, updated from the accounting system's change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import JOB_FIELDS
from tickloom.sources.ledger import VersionedTable
from tickloom.sources.scratch import materialize

_VERSION = "struct(changed_at, change_id)"


class JobStore:
    """Job records stored at ``path``, each with the metadata of the change that wrote it.

    Each set of changes is committed atomically as one batch of a versioned table. Deletes are kept
    as tombstones, so an older change that arrives late cannot restore a deleted job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = VersionedTable(
            spark, path, schema.JOB_CHANGES, "submit_time", key=["jid"]
        )

    def create(self, jobs: DataFrame) -> None:
        """Initialize the table with deduplicated records. An existing table is left unchanged."""
        schema.require_types(jobs, schema.JOBS, "the job table")
        initial_df = (
            jobs.selectExpr(*schema.JOBS.names)
            .distinct()
            .selectExpr(
                "*",
                "CAST(NULL AS BIGINT) AS change_id",
                "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
                "CAST(NULL AS STRING) AS op",
            )
        )
        if self._ledger.next_batch() == 0:
            self._ledger.commit(0, initial_df)

    def apply(self, changes: DataFrame) -> None:
        """Upsert or delete all of a job's records using its latest change, if that is newer."""
        schema.require_types(changes, schema.JOB_CHANGES, "the change feed")
        latest_changes_df = aggregate(
            changes,
            ["jid"],
            f"max(struct(changed_at, change_id, op, {', '.join(JOB_FIELDS)})) AS last",
        ).selectExpr("jid", "last.*")
        stored_df = self._ledger.read()
        applied_versions_df = aggregate(
            stored_df.filter("change_id IS NOT NULL"),
            ["jid"],
            f"max({_VERSION}) AS applied",
        )
        new_changes_df = latest_changes_df.join(
            applied_versions_df, "jid", "left"
        ).filter(f"applied IS NULL OR {_VERSION} > applied")
        new_changes_df = materialize(new_changes_df, "job-changes")
        superseded_df = stored_df.join(new_changes_df, "jid", "left_semi")
        self._ledger.commit(
            self._ledger.next_batch(), new_changes_df, retired=superseded_df
        )

    def read(self) -> DataFrame:
        """Return the current records. ``change_id`` is null for records from the initial load."""
        current_df = self._ledger.read().filter("op IS DISTINCT FROM 'delete'")
        return current_df.selectExpr(*schema.JOBS.names, "change_id")
