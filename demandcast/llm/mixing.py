"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, entropy balancing picks those
with the smallest KL divergence from sampling every document once. The rates are exp(tilt * size),
capped at `max_copies`, with one dual variable `tilt` per source's word-count constraint.
Newton's method solves for the tilts, and the rates are then rounded to integer copy counts.

Per-source state stays in a DataFrame throughout. Documents are pre-aggregated before shuffling and
never sorted or collected by source, so neither skew nor high source cardinality overloads a task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from demandcast.errors import ModelError
from demandcast.llm.corpus import text_or_empty
from demandcast.llm.expressions import WORD_PATTERN, count_matches, uniform
from demandcast.session import broadcast_if_small, materialize

# Number of discrete ranks used to order documents for rounding up.
RANKS = 2**14
_RANKS_PER_BAND = 2**7
_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 100
_ZERO_TARGET_TILT = -1000.0


@dataclass(frozen=True)
class MixPlan:
    """A fitted sampling plan: one row per source with its target, tilt and rounding cutoff."""

    sources: DataFrame
    max_copies: int

    def assign(self, sampling_inputs: DataFrame) -> DataFrame:
        """Add `source_size`, `target`, `rate` and `copies` to the output of `compute_sampling_inputs`."""
        with_rates = _with_rates(sampling_inputs, self.sources, self.max_copies)
        rounded_up = (col("rank") <= col("last_rank")) | col("draw").eqNullSafe(
            col("closing_draw")
        )
        copies = (floor("rate") + rounded_up.cast("int")).cast("int")
        return with_rates.select(
            *sampling_inputs.columns,
            "source_size",
            "target",
            "rate",
            copies.alias("copies"),
        )


def compute_sampling_inputs(
    docs: DataFrame, *extra_cols: Column | str, seed: int = 0
) -> DataFrame:
    """Return each row's source as a non-null `stratum`, its `size` in words and its seeded random `draw`."""
    return docs.select(
        struct("source").alias("stratum"),
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        *extra_cols,
    )


def fit_mix(
    sampling_inputs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
) -> MixPlan:
    """Fit a sampling plan with a budget of `share` times the total word count.

    `sampling_inputs` is the materialized output of `compute_sampling_inputs`. `weights` has `source`
    and `weight`; null is a valid source, and weights for the same source are summed. Sources without
    a positive weight are excluded. Each target is capped at `max_copies` times the source size, and
    the excess is redistributed to other sources by weight. Documents without words get no copies.
    Duplicate rows are counted separately and get the same number of copies.
    """
    if max_copies < 1 or share < 0:
        raise ValueError("`max_copies` must be at least 1 and `share` at least 0")
    histogram = materialize(
        sampling_inputs.groupBy("stratum", "size").agg(F.sum("size").alias("words"))
    )
    weights_by_source = weights.filter(col("weight") > 0).groupBy(
        struct("source").alias("stratum")
    )
    source_sizes = histogram.groupBy("stratum").agg(F.sum("words").alias("source_size"))
    sources = source_sizes.join(
        weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
        "stratum",
        "left",
    )
    targets = _capped_targets(
        materialize(sources.fillna({"weight": 0.0})), share, max_copies
    )
    return MixPlan(
        _plan_rounding(
            sampling_inputs, _solve_tilts(histogram, targets, max_copies), max_copies
        ),
        max_copies,
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, seed: int = 0, **settings
) -> DataFrame:
    """Resample `docs`, emitting each row with all its columns as many times as the `fit_mix` plan specifies."""
    plan = fit_mix(
        materialize(compute_sampling_inputs(docs, seed=seed)), weights, **settings
    )
    assigned = plan.assign(
        compute_sampling_inputs(docs, struct("*").alias("row"), seed=seed)
    )
    return assigned.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _capped_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources exhaust the budget."""
    cap = max_copies * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "stratum", "source_size", least(cap, level * weight).alias("target")
            )
        level = next_level


def _rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual for each source's tilt using Newton's method, with one aggregation per step.

    Sources share no documents, so the Hessian is diagonal. The rate cap flattens the dual, so a
    step that leaves the current bracket falls back to bisection.
    """
    target = col("target")
    tilt = col("tilt")
    expected_words = col("taken")
    rate = _rate(max_copies)
    max_tilt = math.log(max_copies) + 1
    initial_tilt = when(target <= 0, _ZERO_TARGET_TILT).when(
        target >= max_copies * col("source_size"), max_tilt
    )
    state = targets.withColumns(
        {
            "tilt": initial_tilt.otherwise(0.0),
            "low": lit(_ZERO_TARGET_TILT),
            "high": lit(max_tilt),
        }
    )
    columns = state.columns
    converged = F.abs(expected_words - target) <= _TOLERANCE * target
    low = when(expected_words < target, tilt).otherwise(col("low"))
    high = when(expected_words < target, col("high")).otherwise(tilt)
    newton_tilt = tilt - try_divide(expected_words - target, col("curvature"))
    next_tilt = (
        when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    # Round to single precision to mask summation-order noise and keep reruns reproducible.
    updates = {
        "solved": converged,
        "low": low,
        "high": high,
        "tilt": next_tilt.cast("float").cast("double"),
    }
    for _ in range(_MAX_NEWTON_STEPS):
        by_source = histogram.join(state, "stratum").groupBy(*columns)
        derivatives = by_source.agg(
            F.sum(rate * col("words")).alias("taken"),
            F.sum(when(rate < max_copies, rate * col("words") * col("size"))).alias(
                "curvature"
            ),
        )
        state = broadcast_if_small(materialize(derivatives.withColumns(updates)))
        if state.agg(count_if(~col("solved"))).first()[0] == 0:
            return state.select("stratum", "source_size", "target", "tilt")
    raise ModelError(f"entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps")


def _with_rates(
    sampling_inputs: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add the sampling `rate` and the `rank` for rounding up by Pareto order sampling (Rosén, 1997).

    Larger fractional parts tend to rank earlier. An integer rate gets rank `RANKS` and is never rounded up.
    """
    with_rates = sampling_inputs.join(
        broadcast_if_small(sources), "stratum"
    ).withColumn("rate", _rate(max_copies))
    fraction = col("rate") % 1
    uniform_draw = uniform(col("draw"))
    numerator = uniform_draw * (1 - fraction)
    return with_rates.withColumn(
        "rank", floor(numerator / (numerator + fraction * (1 - uniform_draw)) * RANKS)
    )


def _with_cumulative_words(ranks: DataFrame) -> DataFrame:
    """Add the source's word count with all rates rounded down (`floor`) and rounded up through this rank (`taken`).

    The running total is computed in bands of ranks, so no window partition holds more than one band's rows.
    """
    ranks = ranks.withColumn("band", floor(col("rank") / _RANKS_PER_BAND))
    word_sum = F.sum("words")
    source_window = Window.partitionBy("stratum")
    bands = ranks.groupBy("stratum", "band").agg(
        word_sum.alias("words"), F.sum("certain").alias("certain")
    )
    preceding_words = word_sum.over(source_window.orderBy("band")) - col("words")
    band_offsets = bands.select(
        "stratum",
        "band",
        F.sum("certain").over(source_window).alias("floor"),
        preceding_words.alias("earlier"),
    )
    band_cumsum = word_sum.over(Window.partitionBy("stratum", "band").orderBy("rank"))
    return ranks.join(band_offsets, ["stratum", "band"]).withColumn(
        "taken", col("floor") + col("earlier") + band_cumsum
    )


def _plan_rounding(
    sampling_inputs: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Round up in rank order while within the target, then pick the document that best closes the remaining gap."""
    size = col("size")
    rank = col("rank")
    gap = col("gap")
    by_rank = _with_rates(sampling_inputs, sources, max_copies).groupBy(
        *sources.columns, "rank"
    )
    ranks = by_rank.agg(
        F.sum(size).alias("words"), F.sum(floor("rate") * size).alias("certain")
    )
    within_target = (col("taken") <= col("target")) & (rank < RANKS)
    cutoffs = materialize(
        _with_cumulative_words(materialize(ranks))
        .groupBy(*sources.columns)
        .agg(
            F.max(when(within_target, rank).otherwise(-1)).alias("last_rank"),
            F.min(
                col("target")
                - when(within_target, col("taken")).otherwise(col("floor"))
            ).alias("gap"),
        )
    )
    candidates = _with_rates(sampling_inputs, cutoffs, max_copies).filter(
        (rank > col("last_rank")) & (rank < RANKS)
    )
    residuals = candidates.groupBy("stratum", "gap", "draw").agg(
        F.abs(F.sum(size) - gap).alias("miss")
    )
    improving_draws = residuals.filter(col("miss") < gap).groupBy("stratum")
    best_draws = improving_draws.agg(
        F.min(struct("miss", "draw"))["draw"].alias("closing_draw")
    )
    return materialize(cutoffs.join(best_draws, "stratum", "left"))
