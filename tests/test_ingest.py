"""Tests for parsing raw dumps. All records are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import plain_csv
from tests.awkward_data import write_table
from tests.rows import table
from tickloom import schema
from tickloom.plans import queries
from tickloom.sources.dumps import parse_dump

SAMPLE_PARSE_CASES = {
    "2022-09-01 01:02:03.12345,n1,j,nfs,MB/s,-1.5e-06": "ok",
    '"2022-09-01 01:02:03","n,1","j""","a\nb","","+1"': "ok",
    "2023-03-12 02:30:00,n1,j,nfs,u,NaN": "ok",
    ",,,,,": "ok",
    None: "bad_shape",
    "": "bad_shape",
    ",,,,": "bad_shape",
    ",,,,,,": "bad_shape",
    ',"n1,,,,': "bad_shape",
    ',n"1,,,,': "bad_shape",
    ',"n1" ,,,,': "bad_shape",
    '"time",host,jid,event,unit,value': "bad_time",
    '"",,,,,': "bad_time",
    "2022-02-30 01:02:03,,,,,x": "bad_time",
    "2022-09-01 24:00:00,,,,,": "bad_time",
    "2022-09-01 23:59:60,,,,,": "bad_time",
    "2022-09-01T01:02:03,,,,,": "bad_time",
    "2022-09-01 01:02:03.1234567,,,,,": "bad_time",
    "0000-09-01 01:02:03,,,,,": "bad_time",
    '"2022-09-01 01:02:03\n",,,,,': "bad_time",
    ",,,,, 1": "bad_value",
    ",,,,,nan": "bad_value",
    ",,,,,1d": "bad_value",
    ",,,,,0x10": "bad_value",
    ",,,,,١": "bad_value",
    ',,,,,""': "bad_value",
}


def make_dump_df(spark, records):
    rows = [
        {"line_id": n, "file_name": "f.csv", "raw_text": text}
        for n, text in enumerate(records)
    ]
    return table(spark, rows, schema.DUMP)


def parse_dump_in_python(data_dir, table_name, target_schema):
    records = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        {
            "line_id": record["line_id"],
            **plain_csv.parse(record["raw_text"], target_schema),
        }
        for record in records
        if record["raw_text"] != ",".join(target_schema.names)
    ]


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.usefixtures("as_if_large")
def test_assigns_parse_status_to_sample_records(spark):
    parsed_df = parse_dump(
        make_dump_df(spark, ["time,host,jid,event,unit,value", *SAMPLE_PARSE_CASES]),
        schema.SAMPLES,
    )
    assert {
        row.raw_text: row.status for row in parsed_df.collect()
    } == SAMPLE_PARSE_CASES


def test_parses_and_validates_integers_and_arrays(spark):
    many_hosts = [f"n{n}" for n in range(20_000)]
    cases = {
        ("-9223372036854775808", "{}"): ("ok", []),
        (
            "007",
            '"{nULl,""null"","""",""a\\""\\\\\\b"",NULLS}"',
        ): ("ok", [None, "null", "", 'a"\\b', "NULLS"]),
        ("", '"{' + ",".join(many_hosts) + '}"'): ("ok", many_hosts),
        ("", ""): ("ok", None),
        ("9223372036854775808", "{"): ("bad_number", None),
        ("+1", ""): ("bad_number", None),
        ("1.0", ""): ("bad_number", None),
        **{
            ("", text): ("bad_list", None)
            for text in ('""', "{a b}", '"{a,}"', "{{a}}", "{a}x", '"{""a}"')
        },
    }
    dump_df = make_dump_df(
        spark, [f"j,,,,{number},,,,,,,,,{hosts}" for number, hosts in cases]
    )
    parsed_rows = parse_dump(dump_df, schema.JOBS).orderBy("line_id").collect()
    assert [(row.status, row.host_list) for row in parsed_rows] == list(cases.values())
