"""Test the rules for joining and pivoting samples and job records into the wide table."""

from __future__ import annotations

import math
import struct
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_table, row_multiset, get_physical_plan
from tests.rows import NOON, at, job, sample, sources, make_tick_samples
from tickloom import Metric, Month, SchemaError, restructure, restructure_month, schema
from tickloom.operators import align
from tickloom.operators.display import stringify_arrays
from tickloom.operators.enrich import enrich_samples
from tickloom.operators.jobs import claims_until_resubmission
from tickloom.plans.wide_table import restructure_metrics

SEPTEMBER = Month(2022, 9)
NON_CANONICAL_NAN = struct.unpack("d", struct.pack("Q", 0xFFF8_0000_0000_0001))[0]

# Case name -> (samples, job records, expected wide row count for September 2022).
CASES = {
    "plain": (make_tick_samples(), [job()], 1),
    "exact_repeats": (make_tick_samples() * 2, [job()] * 2, 1),
    "submitted_a_month_earlier": (
        make_tick_samples(),
        [job(submit_time=datetime(2022, 8, 31, 23, 59, 59))],
        0,
    ),
    "last_microsecond": (
        make_tick_samples(time=datetime(2022, 9, 30, 23, 59, 59, 999999)),
        [job()],
        1,
    ),
    "next_month": (make_tick_samples(time=datetime(2022, 10, 1)), [job()], 0),
    "other_year": (
        make_tick_samples(time=datetime(2021, 9, 10)),
        [job(submit_time=datetime(2021, 9, 9))],
        0,
    ),
    "two_hosts": (make_tick_samples(), [job(host_list=["n1", "n2"])], 0),
    "one_host_twice": (make_tick_samples(), [job(host_list=["n1", "n1"])], 0),
    "empty_list": (make_tick_samples(), [job(host_list=[])], 0),
    "null_list": (make_tick_samples(), [job(host_list=None)], 0),
    "null_element": (make_tick_samples(), [job(host_list=[None])], 1),
    "contradicting_nhosts": (make_tick_samples(), [job(nhosts=2)], 1),
    "unlisted_host": (make_tick_samples(host="n9"), [job()], 1),
    "after_the_end": (make_tick_samples(time=at(9999)), [job()], 1),
    "no_record": (make_tick_samples(), [], 0),
    "a_microsecond_late": (
        [*make_tick_samples("nfs"), sample("nfs", 6, time=NOON + timedelta(0, 0, 1))],
        [job()],
        0,
    ),
    "null_host": (make_tick_samples(host=None), [job()], 0),
    "null_time": (make_tick_samples(time=None), [job()], 0),
    "no_gpu": (make_tick_samples("gpu_usage"), [job()], 1),
    **{
        f"no_{event}": (make_tick_samples(event), [job()], 0)
        for event in schema.REQUIRED_EVENTS
    },
    "null_value": (
        [*make_tick_samples("memused"), sample("memused", None)],
        [job()],
        1,
    ),
    "two_values_of_two_metrics": (
        [*make_tick_samples(), sample("block", 1.5), sample("nfs", 6.5)],
        [job()],
        4,
    ),
    "two_records": (make_tick_samples(), [job(), job(exitcode="FAILED")], 64),
    "two_records_no_gpu": (
        make_tick_samples("gpu_usage"),
        [job(), job(exitcode="FAILED")],
        32,
    ),
    "three_records": (make_tick_samples(), [job(ncores=n) for n in (1, 2, 3)], 729),
    "two_units": ([*make_tick_samples(), sample("nfs", 6, unit="v")], [job()], 2),
    "other_events": (
        [
            *make_tick_samples(),
            *(sample(event, 9) for event in ("ib-rx", "Block", None)),
        ],
        [job()],
        1,
    ),
    "two_kinds_of_nan": (
        [
            *make_tick_samples("nfs"),
            sample("nfs", math.nan),
            sample("nfs", NON_CANONICAL_NAN),
        ],
        [job()],
        1,
    ),
    "two_kinds_of_zero": (
        [*make_tick_samples("nfs"), sample("nfs", 0.0), sample("nfs", -0.0)],
        [job()],
        1,
    ),
}


@pytest.fixture(scope="module")
def all_cases(spark):
    samples = [
        row | {"jid": name} for name, (rows, _, _) in CASES.items() for row in rows
    ]
    jobs = [row | {"jid": name} for name, (_, rows, _) in CASES.items() for row in rows]
    return sources(spark, samples, jobs)


@pytest.fixture(scope="module")
def september_counts(all_cases):
    return row_multiset(restructure_month(*all_cases, SEPTEMBER), "jid_block")


@pytest.mark.parametrize("name", CASES)
def test_row_count_per_case(september_counts, name):
    assert september_counts[(name,)] == CASES[name][2]


def test_restructure_distinguishes_same_month_in_different_years(
    all_cases, september_counts
):
    assert row_multiset(
        restructure(*all_cases), "jid_block"
    ) == september_counts + Counter([("other_year",)])


def test_columns_and_values(spark):
    wide_df = restructure(*sources(spark, make_tick_samples(), [job()]))
    assert wide_df.schema.simpleString() == schema.WIDE.simpleString()
    assert wide_df.columns[:2] + wide_df.columns[18:21] + wide_df.columns[38:] == [
        "time_block",
        "value_block",
        "username_block",
        "time_cpuuser",
        "value_cpuuser",
        "value_gpu",
        "value_memused",
        "value_memused_minus_diskcache",
        "nfs",
    ]
    assert row_multiset(wide_df, *schema.VALUE_COLUMNS, "event_cpuuser") == {
        (1, 2, 3, 4, 5, 6, "cpuuser"): 1
    }


def test_deduplication_includes_extra_columns(spark):
    samples, jobs = sources(spark, make_tick_samples("gpu_usage"), [job()])
    two_collectors_df = samples.selectExpr(
        "*", "explode(IF(event = 'nfs', array(1, 2), array(1))) AS queue"
    )
    assert row_multiset(restructure(two_collectors_df, jobs), "queue_block") == {
        ("gpu",): 2
    }
    assert (
        restructure(
            samples, jobs.selectExpr("*", "explode(array(1, 2)) AS load")
        ).count()
        == 32
    )


def test_job_matches_samples_across_months_until_id_is_reused(spark):
    months = [datetime(2022, month, 15) for month in (8, 9, 10, 11, 12)]
    job_rows = [job(), job(submit_time=datetime(2022, 11, 30), host_list=["n1", "n2"])]
    samples, jobs = sources(
        spark,
        [row for time in months for row in make_tick_samples(time=time)],
        job_rows,
    )
    assert row_multiset(
        restructure(samples, jobs, claims_until_resubmission), "month(time_block)"
    ) == {(9,): 1, (10,): 1}


@pytest.mark.usefixtures("as_if_large")
def test_ltz_timestamps_keep_type_and_use_session_timezone_for_month(spark):
    month_boundary_rows = make_tick_samples(
        time=datetime(2022, 9, 30, 23)
    ) + make_tick_samples(time=datetime(2022, 10, 1))
    samples, jobs = sources(spark, month_boundary_rows, [job()])
    ltz_df = samples.withColumn("time", samples.time.cast("timestamp"))
    wide_df = restructure_month(ltz_df, jobs, SEPTEMBER)
    assert row_multiset(wide_df, "typeof(time_block)", "hour(time_block)") == {
        ("timestamp", 23): 1
    }


def test_schema_error_names_missing_column(spark):
    samples, jobs = sources(spark, make_tick_samples(), [job()])
    with pytest.raises(SchemaError, match="job table lacks the columns host_list"):
        restructure(samples, jobs.drop("host_list"))


@pytest.mark.parametrize(
    "metrics",
    [
        [Metric.value_as("nfs", "a", required=False)],
        [Metric.value_as("nfs", "a"), Metric.value_as("nfs", "b")],
        [Metric.value_as("nfs", "a"), Metric.value_as("block", "a")],
        [Metric.value_as("nfs", "host")],
    ],
)
def test_rejects_invalid_metric_lists(spark, metrics):
    with pytest.raises(ValueError, match="required|unique"):
        restructure_metrics(*sources(spark, make_tick_samples(), [job()]), metrics)


def test_metric_and_column_names_are_safe_from_sql_injection(spark):
    event = "x' OR '${java.version}\\"
    column = "a`b.c"
    samples, jobs = sources(spark, [sample(event, 1), sample("x", 2)], [job()])
    wide_df = restructure_metrics(samples, jobs, [Metric.value_as(event, column)])
    assert wide_df.columns[-1] == column
    assert row_multiset(wide_df) == {(NOON, "j", "n1", 1): 1}


@pytest.mark.usefixtures("as_if_large")
def test_skewed_ticks_are_redistributed_without_changing_results(spark, monkeypatch):
    extra_rows = [
        sample(event, n)
        for event in ("block", "gpu_usage", "nfs")
        for n in range(10, 17)
    ]
    non_gpu_rows = [
        row | {"time": at(10)}
        for row in make_tick_samples() + extra_rows
        if row["event"] != "gpu_usage"
    ]
    rows = (
        make_tick_samples() + extra_rows + non_gpu_rows + make_tick_samples(time=at(20))
    ) * 2
    samples, jobs = sources(spark, rows, [job()])
    enriched_df = enrich_samples(samples, jobs)
    expected = stringify_arrays(align.join_metrics(enriched_df)).toArrow()
    assert expected.num_rows == 8**3 + 8**2 + 1

    monkeypatch.setattr(align, "MOST_ROWS_PER_METRIC", 1)
    wide_df = restructure_metrics(samples, jobs, schema.EXPORT_METRICS)
    for result_df in (wide_df, align.align_metrics(enriched_df)):
        assert "_axis" in get_physical_plan(result_df)
        assert_same_table(stringify_arrays(result_df), expected)


def test_small_tick_with_large_cartesian_product_is_expanded_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(align, "MOST_COMBINATIONS", 100)
    rows = [
        row | {"value": n} for row in make_tick_samples("gpu_usage") for n in range(7)
    ] + make_tick_samples(time=at(10))
    wide_df = restructure_metrics(*sources(spark, rows, [job()]), schema.EXPORT_METRICS)
    actual = row_multiset(wide_df, "spark_partition_id()", *schema.VALUE_COLUMNS)
    assert len({row[1:] for row in actual}) == actual.total() == 7**5 + 1
    assert max(Counter(row[0] for row in actual).values()) < 7**5 / 4


_SAMPLES = st.builds(
    sample,
    st.sampled_from("abc"),
    st.sampled_from([None, 1.0, math.nan]),
    host=st.sampled_from(["n1", "n1", "n2", None]),
    unit=st.sampled_from(["u", None]),
)
_JOBS = st.builds(
    job,
    ncores=st.sampled_from([1, 2, None]),
    host_list=st.sampled_from([["n1"], [None], []]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@example([sample("c", 1.0, host=None), sample("c", 1.0)], [job()], [False, False, True])
@given(
    st.lists(_SAMPLES, min_size=6, max_size=14),
    st.lists(_JOBS, min_size=1, max_size=3),
    st.lists(st.booleans(), min_size=3, max_size=3).filter(any),
)
def test_single_shuffle_alignment_matches_per_metric_joins(
    spark, sample_rows, job_rows, required
):
    metrics = [
        Metric.whole("a", required[0]),
        Metric.value_as("b", "b", required[1]),
        Metric.whole("c", required[2]),
    ]
    samples, jobs = sources(spark, sample_rows, job_rows)
    enriched_df = enrich_samples(samples, jobs)
    expected = stringify_arrays(align.join_metrics(enriched_df, metrics)).toArrow()
    assert_same_table(
        stringify_arrays(restructure_metrics(samples, jobs, metrics)), expected
    )
    assert_same_table(
        stringify_arrays(align.align_metrics(enriched_df, metrics)), expected
    )
