"""Collect input and shuffle metrics for Spark jobs from a dedicated event log."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@dataclass
class ExecutionMetrics:
    """Rows read from files and caches, shuffle writes, and per-task shuffle reads by stage.

    ``broadcast`` is the row count of the largest broadcast, and ``steps`` holds the description
    of every node in every physical plan.
    """

    read: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    broadcast: int = 0
    steps: set[str] = field(default_factory=set)
    received: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))


def _steps(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _steps(child)


def _max_broadcast_rows(events: list[dict], plan_nodes: list[dict]) -> int:
    accumulator_ids = {
        metric["accumulatorId"]
        for node in plan_nodes
        for metric in node["metrics"]
        if (node["nodeName"], metric["name"])
        == ("BroadcastExchange", "number of output rows")
    }
    updates = (update for event in events for update in event.get("accumUpdates", ()))
    return max(
        (row_count for acc_id, row_count in updates if acc_id in accumulator_ids),
        default=0,
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for all Spark jobs run in the block. Values are populated only on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    metrics = ExecutionMetrics()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "work").open() as log_file:
        events = list(map(json.loads, log_file))
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    plan_nodes = [node for plan in plans for node in _steps(plan)]
    metrics.broadcast = _max_broadcast_rows(events, plan_nodes)
    metrics.steps = {node["simpleString"] for node in plan_nodes}
    for event in events:
        if task_metrics := event.get("Task Metrics"):
            metrics.read += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.received[event["Stage ID"]].append(shuffle_rows_read)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row and column by writing to the noop sink."""
    df.write.format("noop").mode("append").save()
