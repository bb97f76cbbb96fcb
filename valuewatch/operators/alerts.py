"""The service's alert rules, evaluated every 30 seconds (one tick) over a five-minute sliding window of the log.

The log is first aggregated to counts per tick, so later steps scale with the time span rather than the request
volume. No dense grid of ticks is built: a rule's state can only change when counts enter or leave the window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    ceil_step_index,
    step_to_timestamp,
)
from valuewatch.sources.prediction_log import ERROR, SUCCESS
from valuewatch.sources.tables import literal_table

TICK = 30 * SECOND
WINDOW_TICKS = 5 * MINUTE // TICK
SLOW_MS = 50
MIN_REQUESTS = 30
COUNTS = ("n_requests", "n_errors", "n_timed", "n_slow")

_BLOCK_TICKS = DAY // TICK


@dataclass(frozen=True)
class AlertRule:
    """A condition on a struct of `COUNTS`, and how long it must hold, in microseconds, before the alert fires."""

    name: str
    holds: Callable[[Column], Column]
    hold_time: int


# The bucketed 95th percentile exceeds the bucket bound `SLOW_MS` exactly when over 5% of the latencies do.
# The conditions use integer arithmetic to avoid rounding errors.
RULES = (
    AlertRule(
        "high_latency",
        lambda counts: counts["n_slow"] * 20 > counts["n_timed"],
        5 * MINUTE,
    ),
    AlertRule(
        "high_error_rate",
        lambda counts: counts["n_errors"] * 100 > counts["n_requests"],
        5 * MINUTE,
    ),
    AlertRule(
        "low_volume", lambda counts: counts["n_requests"] < MIN_REQUESTS, 10 * MINUTE
    ),
)


def tick_counts(predictions: DataFrame) -> DataFrame:
    """Aggregate flattened log rows into `COUNTS` per `tick`, the index of the first tick at or after each row."""
    latency = F.when(F.col("status") == SUCCESS, F.col("latency_ms"))
    return predictions.groupBy(
        ceil_step_index(F.col("ts_utc"), TICK).alias("tick")
    ).agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status") == ERROR).alias("n_errors"),
        F.count(latency).alias("n_timed"),
        F.count_if(latency > SLOW_MS).alias("n_slow"),
    )


def _tick_block(tick: Column) -> Column:
    return F.floor(tick / _BLOCK_TICKS)


def tick_span(counts: DataFrame) -> tuple[int | None, int | None]:
    """Return the first and last tick in the output of `tick_counts`."""
    return tuple(counts.agg(F.min("tick"), F.max("tick")).first())


def _explode_rule_states(
    ticks: DataFrame, state_fn: Callable[[AlertRule], Column]
) -> DataFrame:
    """Unpivot the rule states into rows of `tick`, `alert_name` and `holds`, dropping null states."""
    states = ticks.select("tick", *(state_fn(rule).alias(rule.name) for rule in RULES))
    return states.unpivot("tick", None, "alert_name", "holds").where(
        "holds IS NOT NULL"
    )


def rule_changes(counts: DataFrame) -> DataFrame:
    """Return each rule's state transitions: `tick`, `alert_name` and the new state, `holds`.

    Each tick's counts are added when they enter the window and subtracted when they leave it, so a running sum
    gives the window totals. The sum is partitioned by day; counts whose window spans midnight go to both days.
    """
    tick = F.col("tick")
    deltas = (
        counts.withColumn(
            "block",
            F.explode(F.sequence(_tick_block(tick), _tick_block(tick + WINDOW_TICKS))),
        )
        .repartition("block")
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy(
            "block",
            F.when(F.col("sign") > 0, tick)
            .otherwise(tick + WINDOW_TICKS)
            .alias("tick"),
        )
        .agg(*(F.expr(f"sum(sign * {name}) AS {name}") for name in COUNTS))
    )
    cumulative_window = (
        Window.partitionBy("block")
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_totals = deltas.withColumn(
        "now",
        F.struct(*(F.sum(name).over(cumulative_window).alias(name) for name in COUNTS)),
    )
    current = F.col("now")
    previous = F.struct(*((current[name] - F.col(name)).alias(name) for name in COUNTS))
    in_block_totals = window_totals.where(_tick_block(tick) == F.col("block"))
    return _explode_rule_states(
        in_block_totals,
        lambda rule: F.when(
            rule.holds(current) != rule.holds(previous), rule.holds(current)
        ),
    )


def build_episodes(
    changes: DataFrame, first_tick: int | None, last_tick: int | None
) -> DataFrame:
    """Convert materialized `rule_changes` into runs of consecutive ticks in which a rule holds, within the tick range.

    Returns `alert_name`, the run's first and last tick as `started_at` and `ended_at`, `fired_at` if it reached
    the hold time, and `resolved_at`, the tick after the run, or null if it is still ongoing.
    """
    tick = F.col("tick")
    # A rule that holds with no traffic already held before the log began, so its run starts at the first tick.
    zero_counts = F.struct(*(F.lit(0).alias(name) for name in COUNTS))
    first_tick_df = literal_table(changes.sparkSession, [(first_tick,)], "tick bigint")
    initial_states = _explode_rule_states(
        first_tick_df, lambda rule: F.when(rule.holds(zero_counts), True)
    )
    transitions = (
        changes.unionByName(initial_states)
        .where(tick <= last_tick)
        .withColumn("block", _tick_block(tick))
    )

    # A day's last transition is followed by the first one of a later day. That lookup has one row per alert and day.
    partition_keys = ["alert_name", "block"]
    next_tick_same_day = F.lead("tick").over(
        Window.partitionBy(*partition_keys).orderBy("tick", F.desc("holds"))
    )
    next_tick_later_day = F.lead(F.min("tick")).over(
        Window.partitionBy("alert_name").orderBy("block")
    )
    run_starts = transitions.withColumn("next_tick", next_tick_same_day).where("holds")
    runs = run_starts.join(
        transitions.groupBy(*partition_keys).agg(
            next_tick_later_day.alias("later_tick")
        ),
        partition_keys,
    )

    resolved_tick = F.coalesce("next_tick", "later_tick")
    end_tick = F.coalesce(resolved_tick - 1, F.lit(last_tick))
    fired_tick = tick + F.coalesce(
        *(
            F.when(F.col("alert_name") == rule.name, rule.hold_time // TICK)
            for rule in RULES
        )
    )
    return runs.where(tick <= end_tick).select(
        "alert_name",
        step_to_timestamp(tick, TICK).alias("started_at"),
        step_to_timestamp(end_tick, TICK).alias("ended_at"),
        step_to_timestamp(F.when(fired_tick <= end_tick, fired_tick), TICK).alias(
            "fired_at"
        ),
        step_to_timestamp(resolved_tick, TICK).alias("resolved_at"),
    )
