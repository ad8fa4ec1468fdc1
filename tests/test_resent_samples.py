"""Tests for duplicate samples redelivered to the live wide table."""

from __future__ import annotations

from tests.compare import row_multiset
from tests.rows import at, job, table, make_tick_samples
from tickloom import schema
from tickloom.streaming.samples import LiveWideTable

MINUTES_PER_MONTH = 30 * 24 * 60


def test_merge_preserves_rows_when_month_receives_only_duplicates(spark, tmp_path):
    jobs_df = table(
        spark, [job(), job("later", submit_time=at(MINUTES_PER_MONTH))], schema.JOBS
    )
    live_table = LiveWideTable(spark, str(tmp_path), jobs_df)
    october_samples = make_tick_samples(jid="later", time=at(MINUTES_PER_MONTH))
    for batch_id, rows in enumerate(
        [make_tick_samples(), make_tick_samples() + october_samples, october_samples]
    ):
        live_table.merge(table(spark, rows, schema.SAMPLES), batch_id)
    assert row_multiset(live_table.read(), "jid_block") == {("j",): 1, ("later",): 1}
