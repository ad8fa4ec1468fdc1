"""Generate a small, fully synthetic dataset of edge cases.

Keys have low cardinality, timestamps fall on and around every relevant boundary, and any field may
be null. The data is skewed: one job accounts for about a third of the samples.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tests import plain_csv
from tickloom import schema

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)

# Month and year ends, a leap day, both DST transitions in Denver, and the Unix epoch.
START_TIMES = [
    datetime(1969, 12, 31, 21),
    datetime(2022, 8, 31, 21),
    datetime(2022, 9, 15, 12),
    datetime(2022, 9, 30, 20),
    datetime(2022, 11, 6, 0),
    datetime(2022, 12, 31, 21),
    datetime(2023, 2, 28, 20),
    datetime(2023, 3, 12, 0),
    datetime(2023, 9, 10, 8),
    datetime(2024, 2, 29, 21),
]
HOSTS = [
    "n1",
    "n1",
    "n1",
    "n2",
    "n2",
    "n3",
    "N1",
    "n 4",
    "",
    "null",
    'n"5\\',
    "n{6},",
    "né",
]
JOB_NAMES = [
    "sim",
    "sim",
    "sim",
    "fit",
    "",
    "NULL",
    " pad ",
    'a "b", c',
    "x\r\ny\nz\r",
    "é",
    "e\u0301",
    "\\",
]
EDGE_CASE_EVENTS = ["Block", "nfs ", "scratch/read", "", "it's", "%41=${x}", "007"]
EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -3.0,
    0.0,
    -0.0,
    100.0,
    250.0,
    1.5e-7,
    3e9,
]
EXIT_CODES = ["COMPLETED"] * 3 + [
    "FAILED",
    "FAILED",
    "NODE_FAIL",
    "OUT_OF_MEMORY",
    "TIMEOUT",
    "failed",
]
SAMPLE_INTERVALS = [10 * MINUTE] * 24 + [
    n * MINUTE + extra
    for n in (15, 25, 30, 60)
    for extra in (0 * MICROSECOND, MICROSECOND)
]
TIME_OFFSETS = [
    MICROSECOND,
    -MICROSECOND,
    MINUTE / 2,
    -MINUTE / 2,
    MINUTE,
    MINUTE + MICROSECOND,
]


def write_table(
    data_dir: Path, name: str, rows: list[dict], table_schema: StructType
) -> None:
    """Write rows as a Parquet table in the data directory."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table_schema)),
        data_dir / f"{name}.parquet",
    )


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def blanked(self, row: dict, null_rate: float) -> dict:
        return {
            name: None if self.chance(null_rate) else value
            for name, value in row.items()
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def job(self, jid: str) -> dict:
        submit_time = self.pick(START_TIMES) + 10 * MINUTE * self.random.randrange(30)
        start_time = submit_time + self.pick([0, 0, 10, 10, 7.5, 60, -10]) * MINUTE
        duration = (
            self.pick([0, 3, 10, 20, 30, 60, 60, 90, 120, 200]) * MINUTE
            + self.pick([0, 0, 1]) * MICROSECOND
        )
        hosts = [
            self.pick([*HOSTS, None])
            for _ in range(self.pick([0, 1, 1, 1, 1, 1, 2, 2, 3]))
        ]
        return {
            "jid": jid,
            "submit_time": submit_time,
            "start_time": start_time,
            "end_time": start_time + duration,
            "timelimit": self.pick([0, 1800, 7200, 86400]),
            "nhosts": self.pick([len(hosts)] * 5 + [2]),
            "ncores": self.pick([-1, 0, 1, 4, 4, 64]),
            "ngpus": self.pick([-1, 0, 0, 1, 2]),
            "account": self.pick(["a", "b", ""]),
            "username": self.pick(
                ["u"] * 20 + [f"u{n}" for n in range(14)] + ["\U0001f9ea", "\uff5e"]
            ),
            "queue": self.pick(["shared", "shared", "gpu", ""]),
            "jobname": self.pick(JOB_NAMES),
            "exitcode": self.pick(EXIT_CODES),
            "host_list": hosts,
        }

    def series(
        self, jid: str, host: str | None, times: list[datetime], event: str
    ) -> list[dict]:
        baseline = self.pick([1, 2, 4.9, 30, 80])
        slope = self.pick([0, 0, 0, 0.37])
        rows, noise = [], 0.0
        for step, time in enumerate(times):
            if step == 0 or self.chance(0.08):
                noise = self.pick([0, 0.1, 0.1])
            value = baseline + slope * step + noise * self.random.random()
            row = {
                "time": time,
                "host": host,
                "jid": jid,
                "event": event,
                "unit": "u",
                "value": value,
            }
            for _ in range(self.pick([0, 2] + [1] * 30)):
                overrides = {
                    "time": time + self.pick(TIME_OFFSETS),
                    "event": self.pick(EDGE_CASE_EVENTS),
                    "unit": self.pick(["v", ""]),
                    "value": self.pick(EDGE_CASE_VALUES),
                    "jid": self.pick([None, None, "orphan"]),
                }
                rows.append(
                    self.blanked(
                        row | {k: v for k, v in overrides.items() if self.chance(0.03)},
                        0.004,
                    )
                )
        return rows

    def samples(self, job: dict, intervals: list[timedelta]) -> list[dict]:
        times = [job["start_time"]]
        for interval in intervals:
            times.append(times[-1] + interval)
        events = schema.EXPORT_EVENTS if job["ngpus"] else schema.REQUIRED_EVENTS
        hosts = dict.fromkeys(job["host_list"] or ["n1"])
        return [
            row
            for host in hosts
            for event in events
            for row in self.series(job["jid"], host or "n2", times, event)
        ]

    def dump(self, rows: list[dict], table_schema: StructType) -> list[dict]:
        """Serialize rows as CSV records, deliberately corrupting some of them."""
        records = [",".join(table_schema.names), None, "", ",".join(table_schema.names)]
        for row in rows:
            record = plain_csv.format_record(
                row, table_schema, quote_all=self.chance(0.1)
            )
            if self.chance(0.1):
                pos = self.random.randrange(len(record))
                replacement = self.pick(['"', ",", "", "9", " ", "{", "\\", "-", "\n"])
                record = record[:pos] + replacement + record[pos + self.pick([0, 1]) :]
            records.append(record)
        return [
            {"line_id": n, "file_name": f"f{n // 99}.csv", "raw_text": r}
            for n, r in enumerate(records)
        ]


def write_edge_case_data(data_dir: Path, seed: int = 7) -> None:
    """Generate all six tables and write them to ``data_dir``."""
    gen = _DataGenerator(seed)
    jobs = [gen.job(f"j{n}") for n in range(260)]
    skewed_job = gen.job("hot") | {
        "submit_time": START_TIMES[3],
        "start_time": START_TIMES[3],
        "host_list": ["n1"],
    }
    skewed_job["end_time"] = START_TIMES[3] + timedelta(days=70)

    samples = gen.samples(skewed_job, [MINUTE * 0.75] * 500)
    for job in jobs[:90]:
        samples += gen.samples(
            job,
            [gen.pick(SAMPLE_INTERVALS) for _ in range(gen.pick([0, 3, 8, 12, 20]))],
        )
    samples = gen.with_repeats(samples)
    late_samples = (
        samples[:500]
        + [row | {"value": 7.0} for row in samples[500:600]]
        + samples[600:700]
    )
    late_samples = [
        row | {"arrived_at": gen.pick(START_TIMES)}
        for row in gen.with_repeats(late_samples)
    ]

    variants = [
        job | {name: gen.job("")[name]}
        for job, name in zip(jobs, schema.JOBS.names[1:])
    ]
    variants += [gen.job(job["jid"]) for job in jobs[10:24]]
    job_records = gen.with_repeats(
        [skewed_job, *(gen.blanked(job, 0.02) for job in jobs), *variants]
    )

    changes = [
        gen.blanked(gen.job(""), 0.05)
        | {
            "jid": gen.pick(["j1"] * 20 + [f"j{n}" for n in range(230, 280)]),
            "change_id": change_id,
            "changed_at": gen.pick(START_TIMES[1:5])
            + gen.pick([0, 0, 30, 600]) * MINUTE,
            "op": gen.pick(["upsert", "upsert", "upsert", "delete", "Delete"]),
        }
        for change_id in range(150)
    ]

    write_table(data_dir, "host_data", samples[500:], schema.SAMPLES)
    write_table(data_dir, "job_data", job_records, schema.JOBS)
    write_table(data_dir, "host_data_late", late_samples, schema.LATE_SAMPLES)
    write_table(
        data_dir, "job_data_changes", gen.with_repeats(changes), schema.JOB_CHANGES
    )
    write_table(
        data_dir, "host_data_dump", gen.dump(samples, schema.SAMPLES), schema.DUMP
    )
    write_table(
        data_dir, "job_data_dump", gen.dump(job_records * 2, schema.JOBS), schema.DUMP
    )
