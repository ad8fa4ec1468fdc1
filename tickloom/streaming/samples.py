"""Streaming versions of the restructuring steps: ingest, enrich and pivot samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema
from tickloom.functions.expressions import all_not_null, is_in
from tickloom.operators.align import MOST_ROWS_PER_METRIC
from tickloom.operators.enrich import attach_claims
from tickloom.operators.jobs import IS_SINGLE_NODE, claims_in_submit_month
from tickloom.operators.months import filter_by_months
from tickloom.operators.repeats import filter_matching_rows, prefilter_matching_rows
from tickloom.operators.sample_layout import SampleLayout, estimate_sample_layout
from tickloom.operators.skew import find_hot_keys, exceeds_broadcast_threshold
from tickloom.operators.tallies import count_by_key
from tickloom.plans.wide_table import restructure
from tickloom.schema import TICK_KEY
from tickloom.sources.ledger import VersionedTable
from tickloom.sources.scope import ScanFilter, compute_key_ranges, build_scan_filter
from tickloom.sources.scratch import IterationCheckpointer, cached, kept_on_disk
from tickloom.streaming.live_table import LiveTable, append_new_rows


class LiveSamples(LiveTable):
    """Deduplicated samples: each is stored exactly once, however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._samples = self.ledger("samples", schema.SAMPLES, "time", sorted_by="host")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(self._samples, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._samples.read()


class LiveEnrichedSamples(LiveTable):
    """Samples joined to their single-node job records, regardless of which side arrives first."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._samples = self.ledger("samples", schema.SAMPLES, "time", sorted_by="jid")
        self._jobs = self.ledger("jobs", schema.JOBS, "submit_time", sorted_by="jid")
        self._enriched = self.ledger("enriched", schema.ENRICHED, "time")

    @staticmethod
    def interleave(samples: DataFrame, jobs: DataFrame) -> DataFrame:
        """Union samples and jobs into one input stream so that both sides share a checkpoint."""
        return samples.selectExpr("struct(*) AS sample").unionByName(
            jobs.selectExpr("struct(*) AS job"), allowMissingColumns=True
        )

    def _land_samples(
        self,
        samples: DataFrame,
        tick_counts: DataFrame,
        scan_filter: ScanFilter,
        batch_id: int,
    ) -> DataFrame:
        """Append and return the new samples, given their per-tick row counts and scan filter."""
        candidate_samples = prefilter_matching_rows(
            self._samples.read(batch_id, scan_filter), tick_counts, TICK_KEY
        )
        with kept_on_disk(candidate_samples) as existing_samples:
            row_counts = tick_counts.union(
                existing_samples.selectExpr(*TICK_KEY, "1L AS _n_rows")
            )
            return append_new_rows(
                self._samples,
                samples,
                batch_id,
                known=existing_samples,
                tally=row_counts,
            )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        is_sample = all_not_null("time", "jid")
        is_job = f"{all_not_null('job.submit_time', 'job.jid')} AND {IS_SINGLE_NODE}"
        samples_and_jobs = batch_df.selectExpr(
            "sample.*", "job", "job.host_list"
        ).filter(f"{is_sample} OR {is_job}")
        samples = batch_df.selectExpr("sample.*").filter(is_sample)
        # One pass counts rows per tick and extracts the job records; a second writes the samples.
        with kept_on_disk(
            count_by_key(samples_and_jobs, [*TICK_KEY, "job"])
        ) as row_counts:
            tick_counts = row_counts.filter(is_sample).drop("job")
            jobs = row_counts.filter("job IS NOT NULL").selectExpr("job.*")
            scan_filter = (
                build_scan_filter(tick_counts, "time", "jid")
                if batch_id
                else ScanFilter()
            )
            new_samples = self._land_samples(
                samples, tick_counts, scan_filter, batch_id
            )
            new_jobs = append_new_rows(self._jobs, jobs, batch_id)
            hot_jobs = find_hot_keys(new_samples, "jid", tick_counts)
        new_job_id_ranges = compute_key_ranges(new_jobs, "jid") if batch_id else None

        # Incremental join: new samples with all jobs, plus existing samples with new jobs.
        all_jobs = self._jobs.read(
            batch_id + 1,
            ScanFilter(self._samples.months(batch_id), keys=scan_filter.keys),
        )
        existing_samples = self._samples.read(
            batch_id, ScanFilter(self._jobs.months(batch_id), keys=new_job_id_ranges)
        )
        enriched_samples = attach_claims(
            new_samples, claims_in_submit_month(all_jobs), hot_jobs
        ).union(
            attach_claims(
                existing_samples, claims_in_submit_month(new_jobs), existing_samples
            )
        )
        self._enriched.commit(batch_id, enriched_samples, rebalance=False)

    def read(self) -> DataFrame:
        return self._enriched.read()


class LiveWideTable(LiveTable):
    """The 42-column wide table, built from streaming samples and a static table of job records.

    When a tick receives a new sample, it is recomputed from all its samples and its previous rows
    are replaced. For example, a row without a GPU value is replaced once the GPU sample arrives.

    Because the job records are static, a job without a claim never produces a row. Most of its
    samples are filtered out on arrival, so they are never stored, looked up or read back.
    """

    def __init__(self, spark: SparkSession, folder: str, jobs: DataFrame):
        super().__init__(spark, folder)
        self._jobs = jobs
        self._reopened = IterationCheckpointer("reopened-ticks")
        self._samples = self.ledger("samples", schema.SAMPLES, "time", sorted_by="jid")
        self._wide = self.ledger(
            "wide",
            schema.WIDE,
            "time_block",
            key=[f"{name}_block" for name in TICK_KEY],
        )

    def _stored_for(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Read the existing samples for these ticks and checkpoint them for reuse in the batch."""
        if not batch_id:
            return self._samples.read(before=0)
        return self._reopened.store(
            filter_matching_rows(self._samples.near(ticks, batch_id), ticks, TICK_KEY)
        )

    @staticmethod
    def _layout_of(samples: DataFrame, row_counts: DataFrame) -> SampleLayout | None:
        """Estimate the sample layout from row counts.

        Return None if a tick appears oversized, since duplicates may have inflated its count.
        """
        layout = (
            estimate_sample_layout(samples, row_counts)
            if exceeds_broadcast_threshold(samples)
            else SampleLayout()
        )
        return layout if layout.largest_tick <= MOST_ROWS_PER_METRIC else None

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_samples = batch_df.filter(
            f"{all_not_null(*TICK_KEY)} AND {is_in('event', schema.EXPORT_EVENTS)}"
        )
        candidate_samples = prefilter_matching_rows(
            valid_samples, claims_in_submit_month(self._jobs), ["jid"]
        )
        with kept_on_disk(candidate_samples), cached(
            count_by_key(candidate_samples, TICK_KEY)
        ) as tick_counts:
            existing_samples = self._stored_for(tick_counts, batch_id)
            row_counts = tick_counts.union(
                existing_samples.selectExpr(*TICK_KEY, "1L AS _n_rows")
            )
            new_samples = append_new_rows(
                self._samples,
                candidate_samples,
                batch_id,
                known=existing_samples,
                tally=row_counts,
            )
            # Months that received only duplicates are left unchanged.
            affected_months = self._samples.months(batch_id)
            existing_samples = filter_by_months(
                existing_samples, "time", affected_months
            )
            samples = new_samples.unionByName(existing_samples)
            layout = self._layout_of(samples, row_counts)
        jobs = filter_by_months(self._jobs, "submit_time", affected_months)
        self._wide.commit(
            batch_id,
            restructure(samples, jobs, layout=layout),
            retired=existing_samples.selectExpr(
                *(f"{name} AS {name}_block" for name in TICK_KEY)
            ),
            rebalance=False,
        )

    def read(self) -> DataFrame:
        return self._wide.read()
