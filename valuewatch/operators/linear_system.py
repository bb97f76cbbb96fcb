"""Solver for sparse symmetric positive definite linear systems stored in coordinate (COO) format."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuewatch.operators.execution import Materialized, checkpoint, measure, stage
from valuewatch.operators.joins import skew_aware_join
from valuewatch.sources.tables import literal_table

DIRECT_SOLVE_LIMIT = 4096
FETCH_LIMIT_BYTES = 256 * 1024 * 1024


def solve(entries: DataFrame) -> DataFrame:
    """Solve a system given as (`term`, `other`, `value`) rows and return the `weight` of each `term`.

    Each row is a matrix entry, with symmetric pairs stored once; a null `other` marks the term's right-hand side.
    Terms are eliminated on the cluster until the system fits `DIRECT_SOLVE_LIMIT` and `FETCH_LIMIT_BYTES`, then the
    rest is collected and solved on the driver. Both phases use Gaussian elimination, so the limits affect cost but not
    the solution. Levels of the same categorical feature never share an entry, so most are eliminated in one iteration.
    """
    system = _stage_entries(entries)
    elimination_steps = []
    while (
        system.metrics["n_terms"] > DIRECT_SOLVE_LIMIT
        or system.n_bytes > FETCH_LIMIT_BYTES
    ):
        pivots, equations = _choose_pivots(system.rows)
        system = _stage_entries(_eliminate_pivots(system.rows, pivots, equations))
        elimination_steps.append(equations)
    solution = _solve_directly(system.rows)
    for equations in reversed(elimination_steps):
        by_term = skew_aware_join(
            equations.rows, solution.toDF("other", "known"), ["other"], "left"
        ).groupBy("term")
        weight = F.expr(
            "sum(if(other IS NULL, value, -value * known) / diagonal) AS weight"
        )
        solution = checkpoint(solution.union(by_term.agg(weight)))
    return solution


def _stage_entries(entries: DataFrame) -> Materialized:
    # A checkpoint would keep the plan's size estimate, whose digit count multiplies each round until planning stalls.
    return stage(entries, n_terms=F.count_if(F.col("other").isNull()))


def _solve_directly(entries: DataFrame) -> DataFrame:
    table = entries.toArrow()
    terms = (
        table.filter(table["other"].is_null()).sort_by("term")["term"].combine_chunks()
    )
    size = len(terms)
    row_indices = pc.index_in(table["term"], terms).to_numpy()
    col_indices = pc.index_in(table["other"], terms).fill_null(size).to_numpy()
    augmented = np.zeros((size + 1, size + 1))
    augmented[row_indices, col_indices] = augmented[col_indices, row_indices] = table[
        "value"
    ].to_numpy()
    # Scale to a unit diagonal so that terms of very different magnitudes are solved with equal precision.
    scale = 1 / np.sqrt(augmented.diagonal()[:size])
    weights = scale * np.linalg.solve(
        augmented[:size, :size] * scale * scale[:, None], augmented[:size, size] * scale
    )
    solution = zip(terms.to_pylist(), weights.tolist())
    return literal_table(
        entries.sparkSession, solution, "term string, weight double"
    ).coalesce(1)


def _choose_pivots(entries: DataFrame) -> tuple[Materialized, Materialized]:
    """Select terms of locally minimum degree as pivots. Return them with their `diagonal`, and their other entries.

    No two pivots are adjacent, so all can be eliminated at once, and their low degree limits fill-in.
    """
    symmetric_df = entries.union(
        entries.where("term != other").select("other", "term", "value")
    )
    rank = F.struct(F.count("*"), F.xxhash64("term"), "term").alias("rank")
    terms = measure(
        symmetric_df.groupBy("term").agg(
            rank, F.expr("sum(value) FILTER (WHERE other = term) AS diagonal")
        )
    )
    ranked_df = skew_aware_join(
        symmetric_df,
        terms.narrowed(lambda df: df.selectExpr("term AS other", "rank")),
        ["other"],
    )
    local_minima_df = (
        ranked_df.groupBy("term")
        .agg(F.min_by("other", "rank").alias("least"))
        .where("term = least")
    )
    pivots = measure(
        terms.rows.join(local_minima_df, "term").select("term", "diagonal")
    )
    return pivots, measure(
        skew_aware_join(
            symmetric_df.where("term IS DISTINCT FROM other"), pivots, ["term"]
        )
    )


def _eliminate_pivots(
    entries: DataFrame, pivots: Materialized, equations: Materialized
) -> DataFrame:
    """Compute the Schur complement by subtracting each pivot's contribution from the remaining entries."""
    for join_key in ("term", "other"):
        joined_df = skew_aware_join(
            entries,
            pivots.narrowed(lambda df, name=join_key: df.toDF(name, "diagonal")),
            [join_key],
            "left",
        )
        entries = joined_df.where("diagonal IS NULL").select("term", "other", "value")
    partners = equations.narrowed(
        lambda df: df.selectExpr("term", "other AS partner", "value AS partner_value")
    )
    pairs_df = skew_aware_join(
        equations.rows.where("other IS NOT NULL"), partners, ["term"]
    )
    updates = pairs_df.where("partner IS NULL OR other <= partner")
    updates = updates.selectExpr(
        "other", "partner", "-value * partner_value / diagonal"
    )
    max_term = F.when(F.col("other").isNotNull(), F.greatest("term", "other"))
    by_pair = entries.union(updates).groupBy(
        F.least("term", "other").alias("term"), max_term.alias("other")
    )
    return by_pair.agg(F.sum("value").alias("value"))
