"""Tests for CSV formatting and write/read round trips."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import product

import pyarrow as pa
import pytest

from tests import plain_csv
from tests.compare import assert_same_table
from tests.rows import job, sample, settings, table
from tickloom import Month, restructure_month, schema
from tickloom.plans import queries
from tickloom.sources import csv_files
from tickloom.sources.tables import Telemetry

TEXTS = [
    None,
    "",
    "NULL",
    "null",
    " x ",
    'a"b',
    '"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "a\\",
    '\\"',
    "#",
    "\t",
    "{x}",
    "é",
    "é",
    "\U0001f9ea",
    "\x00",
    " ",
    "x" * 50_000,
    '"\\' * 20_000,
]
TIMES = [
    datetime(2022, 9, 1, 1, 2, 3),
    datetime(2022, 9, 1, 1, 2, 3, 123450),
    datetime(2022, 3, 13, 2, 30, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    None,
]
JOBS = [
    job(
        text, jobname=text, host_list=[text], end_time=TIMES[n % 5], ncores=-(2**63) + n
    )
    for n, text in enumerate(TEXTS)
    if text != "#"
] + [job(jobname="#", host_list=hosts) for hosts in (None, [], TEXTS)]


def read_output_text(output_dir) -> str:
    return "".join(
        path.read_bytes().decode() for path in sorted(output_dir.glob("part-*"))
    )


@pytest.mark.usefixtures("as_if_large")
def test_output_matches_csv_dialect_and_round_trips(spark, tmp_path):
    csv_files.write_csv(table(spark, JOBS, schema.JOBS).coalesce(1), str(tmp_path))
    records = [
        ",".join(schema.JOBS.names),
        *(plain_csv.format_record(row, schema.JOBS) for row in JOBS),
    ]
    assert read_output_text(tmp_path) == "".join(f"{record}\n" for record in records)
    assert (
        csv_files.read_csv(spark, str(tmp_path), schema.JOBS).toArrow().to_pylist()
        == JOBS
    )


def test_special_character_combinations_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in product('",\\\r\n\x00 {a', repeat=n)
    ]
    rows = [{"text": text, "names": [text, text], "last": text} for text in texts]
    input_df = table(
        spark, rows, "text string, names array<string>, last string"
    ).coalesce(1)
    csv_files.write_csv(input_df, str(tmp_path))
    assert (
        csv_files.read_csv(spark, str(tmp_path), input_df.schema).toArrow().to_pylist()
        == rows
    )


def test_formats_nulls_strings_arrays_and_timestamps(spark, tmp_path):
    row = {
        "a": None,
        "b": "",
        "c": 'a"b',
        "d": ["n 1", None, "n2"],
        "e": TIMES[1],
        "f": TIMES[0],
    }
    schema_ddl = "a string, b string, c string, d array<string>, e timestamp_ntz, f timestamp_ntz"
    csv_files.write_csv(table(spark, [row], schema_ddl), str(tmp_path))
    expected = (
        ',"","a""b","{""n 1"",NULL,n2}",2022-09-01 01:02:03.12345,2022-09-01 01:02:03'
    )
    assert read_output_text(tmp_path) == f"a,b,c,d,e,f\n{expected}\n"


def test_doubles_round_trip(spark, tmp_path):
    values = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        1e7,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    csv_files.write_csv(
        table(spark, [sample("e", v) for v in values], schema.SAMPLES), str(tmp_path)
    )
    result_df = csv_files.read_csv(spark, str(tmp_path), schema.SAMPLES)
    assert sorted(repr(row.value) for row in result_df.collect()) == sorted(
        map(repr, values)
    )


@pytest.mark.parametrize(
    ("zone", "offset"), [("America/Denver", "-06"), ("Asia/Kolkata", "+05:30")]
)
def test_timezone_aware_timestamps_include_utc_offset(spark, zone, offset):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        formatted_df = csv_files.format_csv_columns(
            spark.sql("SELECT TIMESTAMP '2022-09-01 01:02:03.5' AS t")
        )
        assert formatted_df.first().t == f"2022-09-01 01:02:03.5{offset}"


def test_every_file_has_a_header(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 2)
    csv_files.write_csv(spark.range(5, numPartitions=1), str(tmp_path))
    assert read_output_text(tmp_path) == "id\n0\n1\nid\n2\n3\nid\n4\n"


# These files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("b,a\n1,2\n", "header"),
        ("a,b,c\n1,2,3\n", "header"),
        ("a,c\n", "header"),
        ("A,B\n1,2\n", "header"),
        ("a,B\n", "header"),
        ("a,b\n1\n", "MALFORMED"),
        ("a,b\nx,2\n", "not a valid bigint: x"),
    ],
)
def test_rejects_mismatched_headers_and_malformed_records(
    spark, tmp_path, content, complaint
):
    (tmp_path / "part-0.csv").write_text(content)
    for part_number in range(1, 20):
        (tmp_path / f"part-{part_number}.csv").write_text("a,b\n" + "1,2\n" * 9)
    csv_schema = schema.build_schema(a=schema.COUNT, b=schema.COUNT)
    with pytest.raises(Exception, match=complaint):
        csv_files.read_csv(spark, str(tmp_path), csv_schema).select("a").collect()


def test_monthly_csv_export_matches_wide_table(spark, awkward_dir):
    data = Telemetry(spark, awkward_dir)
    wide_rows = (
        restructure_month(data.samples, data.jobs, Month(2022, 9)).toArrow().to_pylist()
    )
    expected_rows = [
        {
            k: v if k in schema.VALUE_COLUMNS else plain_csv.text(v)
            for k, v in row.items()
        }
        for row in wide_rows
    ]
    actual = queries.export_wide_csv(spark, awkward_dir).toArrow()
    assert expected_rows
    assert_same_table(actual, pa.Table.from_pylist(expected_rows, actual.schema))
