"""Estimate each host's effect on CPU usage, controlling for the programs it ran.

CPU usage is modelled as a global mean plus a host effect plus a job name effect, with a ridge
penalty. The name effects are eliminated, and the remaining equations for the hosts are solved by
preconditioned conjugate gradients. All vectors are DataFrames, so neither hosts nor names need to
fit on one machine. The solver uses the Chronopoulos and Gear (1989) recurrence, which takes one
pass over the data per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.models.parameters import number
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import non_conflicting_jobs
from tickloom.operators.readings import readings
from tickloom.sources.scratch import IterationCheckpointer, materialize

_MAX_ITERATIONS = 500


def _sum_name_effects_by_host(
    cells: DataFrame, amounts: DataFrame, penalty: float
) -> DataFrame:
    """Fit job name effects to the ``amount`` of each (host, job name) cell and sum them by host."""
    name_effects = aggregate(
        amounts, ["jobname"], f"sum(amount) / (sum(n) + {penalty}D) AS name_effect"
    )
    # Spark can't tell how few names there are and would otherwise broadcast all cells every iteration.
    fitted = cells.join(name_effects.hint("shuffle_hash"), "jobname")
    return aggregate(fitted, ["host"], "sum(n * name_effect) AS explained")


def _solve_host_effects(
    cells: DataFrame, state: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    preconditioned = f"residual / (n_jobs + {penalty}D)"
    checkpointer = IterationCheckpointer("host-effects")
    alpha = None
    prev_gamma = None
    state = checkpointer.store(state)
    for _ in range(_MAX_ITERATIONS):
        amounts = cells.join(state, "host").selectExpr(
            "jobname", "n", f"n * {preconditioned} AS amount"
        )
        state = checkpointer.store(
            state.join(_sum_name_effects_by_host(cells, amounts, penalty), "host")
        )
        gamma, delta, max_residual = state.selectExpr(
            f"sum(residual * {preconditioned})",
            f"sum((residual - explained) * {preconditioned})",
            "nvl(max(abs(residual)), 0)",
        ).first()
        # The equations are diagonally dominant by the penalty, so this bounds every effect's error.
        if max_residual / penalty <= tolerance:
            return state
        beta = gamma / prev_gamma if alpha else 0
        alpha = gamma / (delta - (beta * gamma / alpha if alpha else 0))
        prev_gamma = gamma
        direction = f"({preconditioned} + {number(beta)} * direction)"
        residual_change = f"(residual - explained + {number(beta)} * change)"
        state = state.selectExpr(
            "host",
            "n_jobs",
            "raw_cpu",
            f"effect + {number(alpha)} * {direction} AS effect",
            f"residual - {number(alpha)} * {residual_change} AS residual",
            f"{direction} AS direction",
            f"{residual_change} AS change",
        )
    raise ArithmeticError(
        f"the host effects did not converge in {_MAX_ITERATIONS} steps"
    )


def host_cpu_effects(
    samples: DataFrame, jobs: DataFrame, penalty: float = 5, tolerance: float = 1e-7
) -> DataFrame:
    """Return each host's mean CPU usage over its jobs, raw and adjusted for job name effects."""
    loads = aggregate(
        readings(samples, ["cpuuser"]), ["jid", "host"], "avg(value) AS load"
    )
    observations = loads.join(
        non_conflicting_jobs(jobs).filter("jobname IS NOT NULL"), "jid"
    )
    cells = materialize(
        aggregate(
            observations, ["host", "jobname"], "count(*) AS n", "sum(load) AS total"
        ),
        "cells",
    )
    global_mean = number(cells.selectExpr("nvl(sum(total) / sum(n), 0)").first()[0])

    centred_totals = cells.selectExpr(
        "jobname", "n", f"total - n * {global_mean} AS amount"
    )
    hosts = aggregate(
        cells, ["host"], "sum(n) AS n_jobs", "sum(total) / sum(n) AS raw_cpu"
    )
    initial_state = hosts.join(
        _sum_name_effects_by_host(cells, centred_totals, penalty), "host"
    ).selectExpr(
        "* EXCEPT (explained)",
        f"n_jobs * (raw_cpu - {global_mean}) - explained AS residual",
        *(f"0D AS {name}" for name in ("effect", "direction", "change")),
    )
    solution = _solve_host_effects(cells, initial_state, penalty, tolerance)
    return solution.selectExpr(
        "host", "n_jobs", "raw_cpu", f"{global_mean} + effect AS adjusted_cpu"
    )
