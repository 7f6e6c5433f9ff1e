"""Corpus sampling to target token shares by iterative proportional fitting, or raking (Deming and Stephan, 1940).

Token counts are aggregated per cell, that is per combination of source, language and topic. Each level of each margin
gets a scaling factor, and the factors are updated in turn until the expected token counts meet the targets on all
margins. A document's sampling probability is the product of its factors, capped at 1. Sampling is deterministic, based
on a hash of the document.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forgelake.llm.frames import filter_by_key, row_key, stored
from forgelake.llm.topics import SINGLE_TOPIC_WEIGHTS, fit_topics, topic_and_length
from forgelake.operators.joins import lookup_join
from forgelake.session import run_concurrently
from forgelake.sources.scratch import LoopState

# Up to this many cells are raked on the driver, which saves several jobs per iteration. Larger inputs use joins.
LOCAL_CELLS = 200_000

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
_DEVIATION_WARNING_THRESHOLD = 0.005

# Clip the factor products, which would otherwise diverge when targets conflict.
_LEAST_PRODUCT, _MOST_PRODUCT = 1e-50, 1e50


@dataclass(frozen=True)
class Margin:
    """The target distribution of tokens over the values of one column.

    If ``shares`` is given, it sets the targets explicitly and omitted values get zero. Otherwise the targets are the
    observed shares raised to ``power``, which flattens the distribution, and every value gets a share, including null.
    """

    column: str
    shares: Mapping[object, float] | None = None
    power: float = 0.5


MARGINS = (
    Margin("source", power=0.5),
    Margin("lang", power=0.7),
    Margin("topic", power=0.5),
)


class RakingResult(NamedTuple):
    """The fitted ``cells`` (margin columns, ``n_tokens`` and ``probability``) and a per-level ``report``."""

    cells: DataFrame
    report: DataFrame


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin] = MARGINS,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the margin columns, ``n_tokens``, ``probability`` and a ``sampled`` flag for each row.

    The expected sample size is ``token_share`` of all tokens, unless explicit shares exclude too many. A level with too
    few tokens for its target is included in full, with a warning, and the margin's other levels cover the shortfall.
    Tokens are words. ``topic`` always refers to the topics from :mod:`forgelake.llm.topics`; use another column name
    for custom labels. Null or blank text has zero tokens, but is sampled with its cell's probability. Duplicate rows
    each count and share one sampling decision. Empty input gives empty output, and other columns are ignored.
    """
    return _drawn(_compute_doc_stats(docs, margins), margins, token_share, seed).drop(
        "row"
    )


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin] = MARGINS,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by :func:`mix_documents`, with all their original columns."""
    flagged = _drawn(_compute_doc_stats(docs, margins), margins, token_share, seed)
    return filter_by_key(
        docs,
        row_key(),
        stored(flagged.filter("sampled").select("row").distinct(), "sampled"),
        keep=True,
    )


def mixture_report(
    docs: DataFrame, margins: Sequence[Margin] = MARGINS, token_share: float = 0.5
) -> DataFrame:
    """Return the ``available``, ``wanted`` and ``expected`` token counts per ``margin`` and ``value``.

    ``shortfall`` is how many tokens a level lacks to meet its share. It is included in the other levels' ``wanted``.
    """
    return rake(_compute_doc_stats(docs, margins), margins, token_share).report


def rake(
    doc_stats: DataFrame, margins: Sequence[Margin], token_share: float
) -> RakingResult:
    """Fit per-cell sampling probabilities from ``n_tokens`` and the margin columns. Warn if targets cannot be met."""
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be in (0, 1]")
    # Wrap each level's value in a struct to make the join key null-safe.
    levels = {f"level_{i}": margin for i, margin in enumerate(margins)}
    grouped = doc_stats.groupBy(
        *(
            struct(col(m.column).alias("value")).alias(name)
            for name, m in levels.items()
        )
    )
    share_filters = [
        _explicit_share(level, margin) > 0
        for level, margin in levels.items()
        if margin.shares is not None
    ]
    cells = grouped.agg(F.sum("n_tokens").cast("double").alias("n_tokens"))
    cells = stored(
        cells.withColumn(
            "allowed", reduce(lambda a, b: a & b, share_filters, lit(True))
        ),
        "cells",
    )
    n_cells, total_tokens, allowed_tokens = cells.agg(
        F.count("*"), _sum_or_zero("n_tokens"), _sum_or_zero("IF(allowed, n_tokens, 0)")
    ).first()
    in_memory = n_cells <= LOCAL_CELLS
    budget = min(token_share * total_tokens, allowed_tokens)
    cells = cells.coalesce(1) if in_memory else cells

    jobs = (
        partial(_compute_targets, cells, level, margin, budget)
        for level, margin in levels.items()
    )
    targets = dict(zip(levels, run_concurrently(cells.sparkSession, *jobs)))
    cells = cells.withColumn("free", col("allowed"))
    for level, target in targets.items():
        cells = lookup_join(
            cells,
            target.selectExpr(level, f"wanted AS wanted_{level}", "whole"),
            [level],
        )
        cells = cells.withColumn("free", expr("free AND NOT whole")).drop("whole")
    cells = cells.withColumn("taken", expr("IF(allowed AND NOT free, n_tokens, 0)"))
    cells = _with_probability(
        (_rake_in_memory if in_memory else _rake_with_joins)(cells, list(levels)),
        budget,
    )

    reports = (
        _build_margin_report(cells, targets[level], level, margin)
        for level, margin in levels.items()
    )
    report = stored(reduce(DataFrame.union, reports), "mixture-report")
    if budget < token_share * total_tokens:
        warnings.warn(
            f"the named shares leave only {allowed_tokens / total_tokens:.1%} of the tokens to sample",
            stacklevel=2,
        )
    _warn_unmet_targets(report, budget)
    columns = (
        col(level)["value"].alias(margin.column) for level, margin in levels.items()
    )
    return RakingResult(cells.select(*columns, "n_tokens", "probability"), report)


def _sum_or_zero(expression: str) -> Column:
    return expr(f"coalesce(sum({expression}), 0D)")


def _explicit_share(level: str, margin: Margin) -> Column:
    share_expr = when(lit(False), 0.0)
    for value, share in margin.shares.items():
        share_expr = share_expr.when(
            col(level)["value"].eqNullSafe(value), float(share)
        )
    return share_expr.otherwise(0.0)


def _compute_targets(
    cells: DataFrame, level: str, margin: Margin, budget: float
) -> DataFrame:
    """Return each level's ``available``, ``wanted`` and ``shortfall`` tokens, with ``whole`` set if fully sampled."""
    level_stats = cells.groupBy(level).agg(
        F.sum("n_tokens").alias("available"),
        _sum_or_zero("IF(allowed, n_tokens, 0)").alias("room"),
    )
    weight = (
        col("available") ** margin.power
        if margin.shares is None
        else _explicit_share(level, margin)
    )
    level_stats = stored(
        level_stats.withColumn(
            "weight", when(col("available") > 0, weight).otherwise(0.0)
        ),
        "levels",
    )
    total_tokens, total_weight = level_stats.agg(
        _sum_or_zero("available"), _sum_or_zero("weight")
    ).first()
    if (
        any(share < 0 for share in (margin.shares or {}).values())
        or total_tokens
        and not total_weight
    ):
        raise ValueError(
            f"the shares of {margin.column} must not be negative, and must name a value that occurs"
        )
    allocation = col("weight") * _water_filling_scale(level_stats, budget)
    capacity = col("room")
    return level_stats.select(
        level,
        "available",
        least(allocation, capacity).alias("wanted"),
        greatest(
            col("weight") * (budget / (total_weight or 1)) - capacity, lit(0.0)
        ).alias("shortfall"),
        ((capacity > 0) & (allocation >= capacity * (1 - _TOLERANCE))).alias("whole"),
    )


def _water_filling_scale(df: DataFrame, budget: float) -> float:
    """Find the scale at which ``min(weight * scale, room)`` sums to ``budget`` over all rows."""
    scale = 0.0
    while True:
        flagged = df.withColumn("filled", col("weight") * scale >= col("room"))
        capped_tokens, uncapped_weight = flagged.agg(
            _sum_or_zero("IF(filled, room, 0)"), _sum_or_zero("IF(filled, 0, weight)")
        ).first()
        if not uncapped_weight or (
            budget - capped_tokens
        ) / uncapped_weight <= scale * (1 + _TOLERANCE):
            return scale
        scale = (budget - capped_tokens) / uncapped_weight


def _rake_in_memory(cells: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add each cell's factor ``product``, fitting the ``free`` cells to the targets minus the tokens already ``taken``.

    Probabilities are capped at 1 inside the loop, so that other cells compensate for a saturated one.
    """
    table = cells.sortWithinPartitions(*levels).toArrow()
    is_free, tokens, fixed_tokens = (
        table[name].to_numpy() for name in ("free", "n_tokens", "taken")
    )
    margins, product = [], np.ones(len(tokens))
    for level in levels:
        values = table[level].combine_chunks().field("value")
        level_ids = pc.dictionary_encode(
            values, null_encoding="encode"
        ).indices.to_numpy()
        margins.append(
            (
                level_ids,
                table[f"wanted_{level}"].to_numpy()
                - np.bincount(level_ids, fixed_tokens)[level_ids],
            )
        )
    for _ in range(_MAX_ITERATIONS):
        previous = product
        for level_ids, remaining_target in margins:
            expected = np.bincount(
                level_ids, is_free * tokens * np.minimum(product, 1)
            )[level_ids]
            adjustment = np.divide(
                remaining_target,
                expected,
                out=np.ones(len(expected)),
                where=is_free & (expected > 0),
            )
            product = np.clip(product * adjustment, _LEAST_PRODUCT, _MOST_PRODUCT)
        delta = np.where(
            product > previous,
            (previous < 1) * (product / previous - 1),
            previous - product,
        )
        if delta.max(initial=0) < _TOLERANCE:
            break
    return cells.sparkSession.createDataFrame(
        table.append_column("product", pa.array(product))
    ).coalesce(1)


def _rake_with_joins(cells: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Distributed version of :func:`_rake_in_memory` that scales to any number of cells."""
    loop_state = LoopState("raked-cells")
    cells = stored(cells.withColumn("product", lit(1.0)), loop_state)
    expected = _sum_or_zero("IF(free, n_tokens * least(product, 1), 0)")
    product = expr("IF(free, product * coalesce(step, 1), product)")
    clipped = least(greatest(product, lit(_LEAST_PRODUCT)), lit(_MOST_PRODUCT))
    delta = expr(
        "IF(product > before, IF(before < 1, product / before - 1, 0), before - product)"
    )
    for _ in range(_MAX_ITERATIONS):
        cells = cells.withColumn("before", col("product"))
        for level in levels:
            adjustments = cells.groupBy(level).agg(
                try_divide(F.max(f"wanted_{level}") - F.sum("taken"), expected).alias(
                    "step"
                )
            )
            cells = stored(
                lookup_join(cells, adjustments, [level])
                .withColumn("product", clipped)
                .drop("step"),
                loop_state,
            )
        if cells.filter(delta >= _TOLERANCE).isEmpty():
            break
    return cells.drop("before")


def _with_probability(cells: DataFrame, budget: float) -> DataFrame:
    """Rescale the products uniformly to meet the budget, which the last iteration may miss if targets conflict."""
    free_cells = cells.filter("free").selectExpr(
        "n_tokens AS room", "n_tokens * product AS weight"
    )
    fixed_tokens, capacity = cells.agg(
        _sum_or_zero("taken"), _sum_or_zero("IF(free, n_tokens, 0)")
    ).first()
    scaled = least(
        col("product")
        * (
            _water_filling_scale(free_cells, budget - fixed_tokens) if capacity else 1.0
        ),
        lit(1.0),
    )
    return cells.withColumn(
        "probability",
        when(col("free"), scaled).otherwise(col("allowed").cast("double")),
    )


def _build_margin_report(
    cells: DataFrame, targets: DataFrame, level: str, margin: Margin
) -> DataFrame:
    expected = cells.groupBy(level).agg(
        _sum_or_zero("n_tokens * probability").alias("expected")
    )
    label_columns = lit(margin.column).alias("margin"), col(level)["value"].cast(
        "string"
    ).alias("value")
    return targets.join(expected, level).select(
        *label_columns, "available", "wanted", "expected", "shortfall"
    )


def _warn_unmet_targets(report: DataFrame, budget: float) -> None:
    shortfall_count = count_if(col("shortfall") > _TOLERANCE * col("available"))
    summary = report.groupBy("margin").agg(
        shortfall_count, F.sum("shortfall"), expr("max(abs(expected - wanted))")
    )
    for column, count, shortfall, max_deviation in sorted(summary.collect()):
        if count:
            shortfall_msg = f"{shortfall:,.0f} tokens short of their shares"
            warnings.warn(
                f"scarce levels of {column} are taken whole: {count:,}, {shortfall_msg}",
                stacklevel=3,
            )
        if max_deviation > _DEVIATION_WARNING_THRESHOLD * budget:
            deviation_msg = f"a level of {column} is off by {max_deviation / budget:.1%} of the sample"
            warnings.warn(f"the margins conflict: {deviation_msg}", stacklevel=3)


def _compute_doc_stats(docs: DataFrame, margins: Sequence[Margin]) -> DataFrame:
    columns = [margin.column for margin in margins]
    input_columns = [name for name in columns if name != "topic"]
    weights = fit_topics(docs) if "topic" in columns else SINGLE_TOPIC_WEIGHTS
    doc_stats = docs.select(
        "doc_id",
        *input_columns,
        row_key().alias("row"),
        topic_and_length(weights).alias("derived"),
    )
    return stored(
        doc_stats.select("*", "derived.*").select(
            "doc_id", *columns, "n_tokens", "row"
        ),
        "described",
    )


def _drawn(
    doc_stats: DataFrame, margins: Sequence[Margin], token_share: float, seed: int
) -> DataFrame:
    cell_key = struct(*(margin.column for margin in margins)).alias("_cell")
    cells = rake(doc_stats, margins, token_share).cells.select(cell_key, "probability")
    uniform_hash = shiftrightunsigned(xxhash64("row", lit(seed)), 11) / float(1 << 53)
    joined = lookup_join(doc_stats.select("*", cell_key), cells, ["_cell"]).drop(
        "_cell"
    )
    return joined.withColumn("sampled", uniform_hash < col("probability"))
