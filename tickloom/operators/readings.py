"""Deduplicate samples into readings: one valid value per job, host, event and time.

Collectors emit duplicate and conflicting samples. A reading is the maximum finite value for its
key, regardless of how the unit is spelled, so duplicate samples never change downstream results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tickloom.functions.expressions import (
    is_finite,
    literal,
    all_not_null,
    is_in,
    position_in,
    quoted,
)
from tickloom.operators.grouping import aggregate
from tickloom.schema import (
    EXPORT_EVENTS,
    EXPORT_METRICS,
    REQUIRED_EVENTS,
    SERIES_KEY,
    TICK_KEY,
    Metric,
)

# Aggregate over samples that sets a bit for each export metric present, regardless of its value.
EVENTS_SEEN_BITMASK = (
    f"bit_or(shiftleft(1, {position_in('event', EXPORT_EVENTS)})) AS events_seen"
)


def has_events(events: Iterable[str] = REQUIRED_EVENTS) -> str:
    """Build a predicate that checks whether ``events_seen`` has all the given export events."""
    mask = sum(1 << EXPORT_EVENTS.index(event) for event in events)
    return f"(events_seen & {mask}) = {mask}"


def readings(samples: DataFrame, events: Iterable[str] | None = None) -> DataFrame:
    """Return readings as ``jid, host, event, time, value``, optionally filtered to ``events``."""
    valid_samples = samples.filter(
        f"{all_not_null(*SERIES_KEY, 'time')} AND {is_finite('value')}"
    )
    if events is not None:
        valid_samples = valid_samples.filter(is_in("event", events))
    return aggregate(valid_samples, [*SERIES_KEY, "time"], "max(value) AS value")


def tick_readings(
    samples: DataFrame, metrics: Sequence[Metric] = EXPORT_METRICS
) -> DataFrame:
    """Pivot samples to one row per tick, with each metric's reading and ``events_seen``.

    Only ticks with a sample of at least one of the metrics are included.
    """
    events = [metric.event for metric in metrics]
    value_exprs = (
        f"max(IF(event = {literal(metric.event)} AND {is_finite('value')}, value, NULL))"
        f" AS {quoted(metric.value_column)}"
        for metric in metrics
    )
    metric_samples = samples.filter(
        f"{all_not_null(*TICK_KEY)} AND {is_in('event', events)}"
    )
    return aggregate(metric_samples, TICK_KEY, *value_exprs, EVENTS_SEEN_BITMASK)
