"""Corpus sampling that meets target token shares for source, language and topic simultaneously.

Tokens are summed per cell, a combination of the margins' values. Iterative proportional fitting
(raking) scales the cells' sampling rates to each margin in turn until all are met (Deming and
Stephan, 1940). Each document is then sampled at its cell's rate. No text is shuffled.

Plain sweeps converge slowly when margins are highly correlated, such as when each source has a
single language. The log rates are therefore extrapolated after every third sweep (SQUAREM; Varadhan
and Roland, 2008).
"""

import itertools
import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.llm.tables import deduplicate_by_id
from matchvault.operators.joins import (
    is_broadcastable,
    broadcast_if_small,
    skew_safe_join,
    union_all,
)
from matchvault.session import (
    materialize,
    materialize_as_table,
    materialize_and_count,
    scratch_folder,
)

# Relative error tolerances for convergence and for reporting a target as missed, respectively.
_TOLERANCE = 1e-9
_TARGET_TOLERANCE = 1e-6
# Margins conflict if the probabilities change by less than this fraction of the remaining error.
_STALL_TOLERANCE = 1e-7
# Iteration limit for conflicts that never stall. Any targets still missed are reported.
_MAX_EXTRAPOLATIONS = 5000
_SWEEPS_PER_EXTRAPOLATION = 3
_MAX_EXTRAPOLATION_STEP = 0.5
_MIN_LOG_LEVEL = -600.0
_DRAW_BITS = 53

_PerCell = np.ndarray | Column


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of a ``column``.

    Shares are proportional to ``weights``, where the key None matches null and unlisted values get
    zero weight. Without weights, shares are proportional to each value's token count raised to
    ``exponent``: 1 preserves the corpus distribution, and 0 makes it uniform. Every value gets its
    own target, regardless of the column's cardinality.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0


def mix_documents(
    docs: DataFrame, margins: Sequence[Margin], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the tokens in ``(doc_id, n_tokens)`` to match the margins.

    Returns every document with those two columns, the margin columns, its sampling ``probability``
    and a ``selected`` flag. Selection depends only on the probability, the id and the ``seed``, so
    identical documents are sampled independently. The random draw must be strictly less than the
    probability.

    Sampling is without replacement: a value with fewer tokens than its target is included in full,
    and the shortfall is redistributed among the other values. If the margins conflict, the first
    takes priority and a warning is logged. ``missed_margins`` then lists the margins in which a
    document's value misses its target. See :func:`build_mixture_report` for the token counts.

    Null is treated as a regular value, and null or negative token counts as 0. Rows with a null id
    are dropped, ids are deduplicated and other columns are ignored. Empty input produces empty
    output.
    """
    columns = [margin.column for margin in margins]
    tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    docs = deduplicate_by_id(materialize(docs.select("doc_id", *columns, tokens)))
    cell_key = F.array(*[F.col(column).cast("string") for column in columns])
    docs = docs.withColumn("_cell", cell_key)
    totals = docs.groupBy("_cell").agg(F.sum("n_tokens").alias("supply"))
    totals, count = materialize_and_count(
        totals.withColumn("id", F.monotonically_increasing_id())
    )

    fitted = broadcast_if_small(
        _fit_probabilities(totals, count, margins, fraction), count
    )
    rates = broadcast_if_small(
        totals.join(fitted, "id").drop("id", "supply"), count * len(margins)
    )
    draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    selected = (draw < F.col("probability")).alias("selected")
    joined = skew_safe_join(docs, rates, "_cell")
    return joined.select(
        "doc_id", *columns, "n_tokens", "probability", selected, "missed_margins"
    )


def build_mixture_report(
    mixed: DataFrame, margins: Sequence[Margin], fraction: float
) -> DataFrame:
    """Summarize the output of :func:`mix_documents` by ``margin`` and ``value``.

    Each row has the available (``supply``), ``target``, ``expected`` and sampled (``drawn``) token
    counts, and whether the target was ``met`` in expectation.
    """
    mixed, tokens = materialize(mixed), F.col("n_tokens")

    def summarize_margin(margin: Margin) -> DataFrame:
        totals = materialize(
            mixed.groupBy(
                F.array(F.col(margin.column).cast("string")).alias("key")
            ).agg(
                F.sum(tokens).alias("supply"),
                F.sum(tokens * F.col("probability")).alias("expected"),
                F.sum(tokens * F.col("selected").cast("int")).alias("drawn"),
            )
        )
        return totals.withColumn(
            "target", _target_tokens(totals, margin, fraction)
        ).select(
            F.lit(margin.column).alias("margin"),
            F.col("key")[0].alias("value"),
            *("supply", "target", "expected", "drawn"),
            _is_target_met().alias("met"),
        )

    return union_all(map(summarize_margin, margins))


def rake(
    supply: np.ndarray,
    targets: Sequence[np.ndarray],
    initial_rate: float,
    coords: Sequence[np.ndarray] | None = None,
) -> np.ndarray:
    """Fit sampling probabilities so that expected token counts sum to ``targets`` along each axis.

    ``supply`` holds the available tokens per cell, either as a dense grid or as a flat array with
    ``coords`` giving each cell's index along each axis.
    """
    axes = list(zip(np.indices(supply.shape) if coords is None else coords, targets))
    is_eligible = np.all([target[idx] > 0 for idx, target in axes], axis=0)
    supply = supply * is_eligible
    # A cell's rate is ``exp(log_rate)``. ``step`` is the current sweep's update to ``log_rate``.
    log_rate, step = np.full(supply.shape, math.log(initial_rate or 1)), np.zeros(
        supply.shape
    )

    def compute_rates() -> np.ndarray:
        return np.exp(np.clip(log_rate + step, _MIN_LOG_LEVEL, 0)) * is_eligible

    for iteration in itertools.count(1):
        for _ in range(_SWEEPS_PER_EXTRAPOLATION):
            log_rate, prev_step, step, error = (
                log_rate + step,
                step,
                np.zeros(supply.shape),
                0,
            )
            for idx, target in reversed(axes):
                expected = np.bincount(
                    idx.ravel(), (supply * compute_rates()).ravel(), len(target)
                )
                delta = np.log(
                    np.divide(
                        target, expected, out=np.ones(len(target)), where=expected > 0
                    )
                )
                step, error = step + delta[idx], np.abs(delta).max(initial=error)
        sensitivity = np.where(step > 0, log_rate + step < 0, compute_rates()) * (
            supply > 0
        )
        max_change = np.abs(sensitivity * step).max(initial=0)
        weight = sensitivity * supply
        step_sq = (weight * prev_step**2).sum()
        diff_sq = (weight * (step - prev_step) ** 2).sum()
        if not (
            stride := _extrapolation_stride(
                iteration, error, max_change, step_sq, diff_sq
            )
        ):
            return compute_rates()
        step = _extrapolate_step(prev_step, step, stride)


def _extrapolation_stride(
    iteration: int, error: float, max_change: float, step_sq: float, diff_sq: float
) -> float:
    """Return the extrapolation length in sweeps, or 0 if converged, stalled or out of iterations.

    ``max_change`` is the largest step among cells that can still change: a rate cannot rise above 1
    or fall below 0. ``step_sq`` and ``diff_sq`` are the weighted squared norms of the previous step
    and of its difference from the latest step.
    """
    if (
        error < _TOLERANCE
        or max_change < _STALL_TOLERANCE * error
        or iteration >= _MAX_EXTRAPOLATIONS
    ):
        return 0
    return max(
        1,
        min(
            math.sqrt(step_sq / diff_sq) if diff_sq else math.inf,
            _MAX_EXTRAPOLATION_STEP / max_change,
        ),
    )


def _extrapolate_step(prev_step: _PerCell, step: _PerCell, stride: float) -> _PerCell:
    """Return the extrapolated replacement for ``step``. A stride of 1 leaves it unchanged."""
    return (2 * stride - 1) * prev_step + stride**2 * (step - prev_step)


def _is_target_met() -> Column:
    return F.abs(F.col("expected") - F.col("target")) <= _TARGET_TOLERANCE * F.col(
        "target"
    )


def _fit_probabilities(
    totals: DataFrame, num_cells: int, margins: Sequence[Margin], fraction: float
) -> DataFrame:
    """Return ``(id, probability, missed_margins)`` per cell. Small inputs are fit on the driver."""
    cells, margin_sizes = totals, []
    for axis, margin in enumerate(margins):
        # Wrapping the join key in an array makes the join null-safe.
        key = F.slice("_cell", axis + 1, 1).alias("key")
        sums = totals.groupBy(key).agg(
            F.min("id").alias("id"), F.sum("supply").alias("supply")
        )
        values, size = materialize_and_count(sums)
        target = _target_tokens(values, margin, fraction).alias(f"target_{axis}")
        values = values.select("key", F.col("id").alias(f"value_{axis}"), target)
        cells = skew_safe_join(
            cells.select("*", key), broadcast_if_small(values, size), "key"
        ).drop("key")
        margin_sizes.append(size)
    cells = cells.drop("_cell")
    if is_broadcastable(num_cells * len(cells.columns)):
        return _with_missed_margins(
            _rake_in_memory(cells, len(margins), fraction), margins
        )
    return _with_missed_margins(
        _rake_distributed(cells, margin_sizes, fraction), margins
    )


def _with_missed_margins(raked: DataFrame, margins: Sequence[Margin]) -> DataFrame:
    def to_struct(axis: int, margin: Margin) -> Column:
        fields = [F.col(f"{name}_{axis}").alias(name) for name in ("value", "target")]
        return F.struct(F.lit(margin.column).alias("margin"), *fields)

    by_margin = raked.select(
        "*", F.inline(F.array(*itertools.starmap(to_struct, enumerate(margins))))
    )
    expected = F.sum(F.col("supply") * F.col("probability")).alias("expected")
    totals = by_margin.groupBy("margin", "value", "target").agg(expected)
    missed, num_missed = materialize_and_count(totals.where(~_is_target_met()))
    if not num_missed:
        return raked.select("id", "probability", F.lit("").alias("missed_margins"))
    logging.getLogger(__name__).warning(
        "the margins conflict, so %d targets are missed", num_missed
    )
    flagged = skew_safe_join(
        by_margin, broadcast_if_small(missed, num_missed), ["margin", "value"], "left"
    )
    names = F.sort_array(
        F.collect_list(F.when(F.col("expected").isNotNull(), F.col("margin")))
    )
    return flagged.groupBy("id", "probability").agg(
        F.array_join(names, ",").alias("missed_margins")
    )


def _target_tokens(totals: DataFrame, margin: Margin, fraction: float) -> Column:
    """Allocate ``fraction`` of all tokens by margin weight, capping each value at its supply."""
    supply, value = F.col("supply"), F.col("key")[0]
    if margin.weights is None:
        weight = F.when(supply > 0, supply**margin.exponent).otherwise(0.0)
    else:
        non_null_weights = {
            key: float(w) for key, w in margin.weights.items() if key is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(non_null_weights)).cast("array<string>"),
            F.lit(list(non_null_weights.values())),
        )
        null_weight = F.when(value.isNull(), float(margin.weights.get(None, 0)))
        weight = F.coalesce(
            null_weight, F.try_element_at(weight_map, value), F.lit(0.0)
        )

    # Water-filling: the shortfall from capped values raises the scale, which may cap more values.
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale > supply
        num_capped, total_tokens, capped_tokens, uncapped_weight = totals.agg(
            F.count_if(is_capped),
            F.sum(supply),
            F.sum(F.when(is_capped, supply).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return F.least(supply, weight * scale)
        scale = max(scale, (fraction * total_tokens - capped_tokens) / uncapped_weight)
        prev_num_capped = num_capped


def _rake_in_memory(cells: DataFrame, num_axes: int, initial_rate: float) -> DataFrame:
    """Run :func:`rake` on the driver. With few cells, this is faster than launching a Spark job."""
    table = cells.toArrow()
    targets, coords = [], []
    for axis in range(num_axes):
        values = table[f"value_{axis}"].to_numpy()
        _, first_idx, inverse_idx = np.unique(
            values, return_index=True, return_inverse=True
        )
        targets.append(table[f"target_{axis}"].to_numpy()[first_idx])
        coords.append(inverse_idx)
    rates = rake(table["supply"].to_numpy(), targets, initial_rate, coords)
    return cells.sparkSession.createDataFrame(
        table.append_column("probability", [rates])
    )


def _rake_distributed(
    cells: DataFrame, margin_sizes: Sequence[int], initial_rate: float
) -> DataFrame:
    """Run the :func:`rake` algorithm in Spark, for any number of cells.

    ``margin_sizes`` holds the number of distinct values in each margin.
    """
    supply, log_rate, prev_step, step = map(
        F.col, ("supply", "level", "earlier", "step")
    )
    is_eligible = (
        F.array_min(F.array(*[f"target_{axis}" for axis in range(len(margin_sizes))]))
        > 0
    )
    clipped = F.least(F.greatest(log_rate + step, F.lit(_MIN_LOG_LEVEL)), F.lit(0.0))
    probability = F.when(is_eligible, F.exp(clipped)).otherwise(0.0)
    can_increase = (log_rate + step < 0).cast("double")
    sensitivity = F.when(
        is_eligible & (supply > 0),
        F.when(step > 0, can_increase).otherwise(probability),
    )
    step_sq, diff_sq = (
        F.sum(sensitivity * supply * delta**2)
        for delta in (prev_step, step - prev_step)
    )

    def run_sweep(cells: DataFrame, scratch_dir: str) -> DataFrame:
        zero = F.lit(0.0)
        cells = cells.withColumns(
            {"level": log_rate + step, "earlier": step, "step": zero, "error": zero}
        )
        for axis, size in reversed(list(enumerate(margin_sizes))):
            scale_factor = F.try_divide(
                F.max(f"target_{axis}"), F.sum(supply * probability)
            )
            delta = F.zeroifnull(F.log(scale_factor)).alias("change")
            deltas = materialize_as_table(
                cells.groupBy(f"value_{axis}").agg(delta), scratch_dir
            )
            updates = {
                "step": step + F.col("change"),
                "error": F.greatest("error", F.abs("change")),
            }
            cells = skew_safe_join(
                cells, broadcast_if_small(deltas, size), f"value_{axis}"
            )
            cells = cells.withColumns(updates).drop("change")
        return materialize_as_table(cells, scratch_dir)

    initial_log_rate = F.lit(math.log(initial_rate or 1))
    cells = materialize(
        cells.withColumns({"level": initial_log_rate, "step": F.lit(0.0)})
    )
    with ExitStack() as stack:
        for iteration in itertools.count(1):
            for _ in range(_SWEEPS_PER_EXTRAPOLATION):
                # Delete the previous sweep's scratch folder as soon as this sweep is materialized.
                with stack.pop_all():
                    cells = run_sweep(
                        cells, stack.enter_context(scratch_folder(cells.sparkSession))
                    )
            metrics = cells.agg(
                F.max("error"), F.max(F.abs(sensitivity * step)), step_sq, diff_sq
            ).first()
            if not (
                stride := _extrapolation_stride(
                    iteration, *(metric or 0 for metric in metrics)
                )
            ):
                return materialize(cells.withColumn("probability", probability))
            cells = cells.withColumn("step", _extrapolate_step(prev_step, step, stride))
