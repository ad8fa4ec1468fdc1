"""Tests for a single step of the host effects solver."""

from __future__ import annotations

import re

from tests.compare import row_multiset, get_physical_plan
from tickloom.models import host_effects
from tickloom.sources.scratch import materialize


def test_solver_step_avoids_broadcast_join_on_job_name(spark):
    pairs_df = spark.range(12).selectExpr(
        "id % 3 AS host", "id DIV 3 AS jobname", "1L AS n"
    )
    cells_df = materialize(pairs_df, "cells")
    host_totals_df = host_effects._sum_name_effects_by_host(
        cells_df, cells_df.selectExpr("*", "8D AS amount"), 5
    )
    assert not re.search(
        r"BroadcastHashJoin \[jobname", get_physical_plan(host_totals_df)
    )
    assert row_multiset(host_totals_df) == {(host, 12): 1 for host in range(3)}
