"""Mix sources according to a curriculum of target weights, using only built-in functions.

A source's weight is a piecewise linear curve over the training run. Its integral determines how many tokens the source
contributes in total, and its shape determines when. Each source's documents are queued in random order; a document is
scheduled when its source's cumulative demand reaches the document's midpoint. Sorting by that position interleaves the
sources so that every interval of the run has the scheduled proportions.

No single task processes all documents of a source or the full list of sources, so each web host can be its own source.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright import scratch
from martwright.llm.numbering import with_row_index
from martwright.llm.queues import GroupQueues
from martwright.llm.words import word_count
from martwright.operators.joins import skew_join

Curve = Sequence[float]


def _count_knots(curves: Iterable[Curve]) -> int:
    curves = list(curves)
    if len({len(curve) for curve in curves}) != 1 or len(curves[0]) < 2:
        raise ValueError(
            "All curves need the same number of weights, and at least two."
        )
    if not all(0 <= weight < math.inf for curve in curves for weight in curve):
        raise ValueError("Weights must be finite and not negative.")
    return len(curves[0])


def _curve_literal(curve: Curve) -> Column:
    return F.lit([float(weight) for weight in curve])


@dataclass(frozen=True)
class Curriculum:
    """Per-source weights at ``knots`` evenly spaced points from the start to the end of training.

    ``curve`` computes the weights from the ``source`` and ``place`` columns, where ``place`` is the source's index in
    code point order, nulls last.
    """

    knots: int
    curve: Column

    @classmethod
    def by_name(
        cls, curves: Mapping[str, Curve], default: Curve | None = None
    ) -> "Curriculum":
        """Assign curves by source name. Unlisted and null sources use ``default``, or are excluded if it is not set."""
        num_knots = _count_knots([*curves.values(), *([default] if default else [])])
        curve_map = F.map_from_arrays(
            F.lit(list(curves)), F.array(*map(_curve_literal, curves.values()))
        )
        return cls(
            num_knots,
            F.coalesce(
                F.try_element_at(curve_map, F.col("source")),
                _curve_literal(default or [0] * num_knots),
            ),
        )

    @classmethod
    def in_rotation(cls, curves: Sequence[Curve]) -> "Curriculum":
        """Assign curves round-robin to sources in code point order, nulls last."""
        return cls(
            _count_knots(curves),
            F.get(
                F.array(*map(_curve_literal, curves)),
                (F.col("place") % len(curves)).cast("int"),
            ),
        )


def _cumulative_integrals(rates: Sequence[Column]) -> list[Column]:
    """Return the area under the curve up to each knot, using the trapezoidal rule with unit spacing."""
    return list(
        accumulate(
            ((left + right) / 2 for left, right in pairwise(rates)), initial=F.lit(0.0)
        )
    )


def _build_demand(rates: Sequence[Column]) -> Column:
    return F.struct(
        F.array(*rates).alias("rates"),
        F.array(*_cumulative_integrals(rates)).alias("due"),
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals, because a floating-point sum would depend on row order."""
    return F.zeroifnull(F.sum(value.cast("decimal(38, 18)")).cast("double"))


def _solve_tokens_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Solve for the tokens allocated per unit of weight by water-filling.

    Allocates the budget by weight, caps exhausted sources and redistributes the rest until no more reach their cap.
    Each iteration is one aggregation and a Newton step from below, so a few suffice for any number of sources.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    estimate = 0.0
    while True:
        has_capacity = size * float(max_epochs) > weight * estimate
        capped_tokens = F.sum(
            F.when((weight > 0) & ~has_capacity, size).otherwise(0)
        ) * float(max_epochs)
        estimate_expr = F.try_divide(
            F.sum(size) * float(budget) - capped_tokens,
            _deterministic_sum(F.when(has_capacity, weight)),
        )
        if (
            next_estimate := sources.agg(F.zeroifnull(estimate_expr)).first()[0]
        ) <= estimate:
            return estimate
        estimate = next_estimate


def _add_source_demands(
    sources: DataFrame, curriculum: Curriculum, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` token count and its ``demand`` over time."""
    knot_weights = [F.col("curve")[knot] for knot in range(curriculum.knots)]
    total_weight = F.col("weight")
    sources = with_row_index(sources, [F.asc_nulls_last("source")], "place").withColumn(
        "curve", curriculum.curve
    )
    sources = sources.withColumn("weight", _cumulative_integrals(knot_weights)[-1])
    target = F.least(
        F.col("source_size") * float(max_epochs),
        total_weight * _solve_tokens_per_weight(sources, budget, max_epochs),
    )
    rates = [
        F.zeroifnull(F.try_divide(F.col("target") * knot_weight, total_weight))
        for knot_weight in knot_weights
    ]
    return sources.withColumn("target", target).select(
        "queue", "source_size", "target", _build_demand(rates).alias("demand")
    )


def _compute_total_demand(demands: DataFrame, num_knots: int) -> Column:
    rates = demands.agg(
        *(_deterministic_sum(F.col("demand.rates")[knot]) for knot in range(num_knots))
    ).first()
    return _build_demand([F.lit(rate) for rate in rates])


def _position(offset: Column, demand: Column, total_demand: Column) -> Column:
    """Return the cumulative token demand of all sources at the point where one source's demand reaches ``offset``."""
    segment = (
        F.least(
            F.size(F.filter(demand["due"], lambda cumulative: cumulative < offset)),
            F.size(demand["due"]) - 1,
        )
        - 1
    )
    start_rate = demand["rates"][segment]
    end_rate = demand["rates"][segment + 1]
    remaining = offset - demand["due"][segment]
    # Solve start_rate * x + (end_rate - start_rate) * x^2 / 2 = remaining, in a form that also holds for a flat segment.
    elapsed = (
        2
        * remaining
        / (
            start_rate
            + F.sqrt(
                F.greatest(
                    start_rate * start_rate + 2 * (end_rate - start_rate) * remaining,
                    F.lit(0.0),
                )
            )
        )
    )
    start_rate = total_demand["rates"][segment]
    end_rate = total_demand["rates"][segment + 1]
    return total_demand["due"][segment] + elapsed * (
        start_rate + (end_rate - start_rate) * elapsed / 2
    )


def schedule_documents(
    docs: DataFrame,
    curriculum: Curriculum,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``document`` (all input columns), ``size``, ``source_size``, ``target`` and ``positions`` for each row.

    The token budget is ``budget`` times the corpus size. Each source is capped at ``max_epochs`` times its own size;
    the excess is redistributed by weight, or left unused if all sources are exhausted. ``positions`` holds one token
    offset in the training run for each time the document is sampled. Documents are never split, so a source deviates
    from its ``target`` by at most half a document.

    ``docs`` requires ``doc_id`` and ``source``; ``size`` defaults to the word count of ``text``. Null is treated as a
    regular source. Documents with null or non-positive size are never sampled. Duplicate rows, and rows with a null or
    duplicate id, are separate documents. The result depends on ``seed`` but not on row order or partitioning.
    """
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    sized_docs = docs.select(
        F.struct("*").alias("document"),
        F.struct("source").alias("queue"),
        size.alias("size"),
    )
    queues = GroupQueues(
        sized_docs, "queue", F.col("size"), [F.col("document.doc_id")], seed
    )
    sources = queues.totals().select(
        "queue", "queue.source", F.col("total").alias("source_size")
    )
    demands = scratch.save(_add_source_demands(sources, curriculum, budget, max_epochs))
    total_demand = _compute_total_demand(demands, curriculum.knots)

    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint < F.col("target"))
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: _position(midpoint, F.col("demand"), total_demand),
    )
    queued_docs = skew_join(
        queues.with_total_before("before"), demands, "queue", keys_from=sized_docs
    )
    return queued_docs.select(
        "document", "size", "source_size", "target", positions.alias("positions")
    )


def expand_to_training_order(scheduled_docs: DataFrame) -> DataFrame:
    """Explode ``schedule_documents`` output to one row per sample with its original columns, range-sorted by position."""
    samples = scheduled_docs.select(
        "document", F.explode("positions").alias("position")
    )
    return samples.orderBy("position", "document.source").select("document.*")
