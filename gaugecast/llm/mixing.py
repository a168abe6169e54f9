"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Documents with the same value in every dimension form a cell. Iterative proportional fitting (raking) scales the cell
weights to each dimension's targets in turn until all are met (Deming and Stephan, 1940). Weights are clipped at 1, so
they can be used as sampling probabilities and no document needs to be upsampled.
"""

import logging
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.errors import JobError
from gaugecast.llm.rows import temp_column_name, deterministic_uniform
from gaugecast.operators.lookup import broadcast_if_small

log = logging.getLogger(__name__)

# Raking holds one total per cell in driver memory. Exceeding this limit raises an error; cells are never dropped.
MAX_CELLS = 2_000_000
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 2000
_MAX_WEIGHT = 1e100


@dataclass(frozen=True)
class MixtureConfig:
    """The fraction of corpus tokens to keep and their target distribution.

    `targets` maps each dimension's values to weights; unlisted values get weight 0. A dimension without targets is
    smoothed by raising its observed shares to the power 1 / `temperature`. Null is treated as a regular value.
    A value with too few tokens for its target is kept in full, and the shortfall is redistributed proportionally.
    """

    dimensions: Sequence[str] = ("source", "lang", "topic")
    targets: Mapping[str, Mapping[Hashable, float]] = field(default_factory=dict)
    temperature: float = 2.0
    keep_share: float = 0.5
    tokens: str = "n_tokens"


@dataclass(frozen=True)
class Calibration:
    """Per-cell sampling probabilities and `gap`, the largest deviation from a target as a fraction of kept tokens."""

    dimensions: Sequence[str]
    cells: DataFrame
    gap: float


def calibrate(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> Calibration:
    """Sum token counts by cell and fit the cells' sampling probabilities to the mixture targets by raking.

    Null and negative token counts are treated as 0, and duplicate rows are all counted. Targets can conflict, for
    example when a targeted source contains only an excluded language. Later dimensions then take precedence, and the
    gap is logged and returned.
    """
    if not 0 < config.keep_share <= 1 or not set(config.targets) <= set(
        config.dimensions
    ):
        raise ValueError(
            "keep_share must lie in (0, 1], and targets must belong to the dimensions"
        )
    key_cols = [f"key_{i}" for i in range(len(config.dimensions))]
    cell_totals = docs.groupBy(
        *map(
            lambda dimension, key: F.col(dimension).alias(key),
            config.dimensions,
            key_cols,
        )
    ).agg(
        F.sum(F.greatest(F.col(config.tokens), F.lit(0))).cast("double").alias("tokens")
    )
    cell_totals = broadcast_if_small(cell_totals)
    if cell_totals.count() > MAX_CELLS:
        raise JobError(
            f"{', '.join(config.dimensions)} form more than {MAX_CELLS} cells; use coarser ones"
        )
    cells = cell_totals.toArrow().sort_by([(key, "ascending") for key in key_cols])
    token_counts = cells["tokens"].to_numpy()

    marginals = []
    for dimension, key in zip(config.dimensions, key_cols):
        encoded = cells[key].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy()
        available = np.bincount(codes, token_counts).astype(float)
        weights = available ** (1 / config.temperature)
        if dimension in config.targets:
            weights = np.array(
                [
                    config.targets[dimension].get(value, 0)
                    for value in encoded.dictionary.to_pylist()
                ],
                float,
            )
        marginals.append((codes, available, weights))
    budget = min(
        config.keep_share * token_counts.sum(),
        *(available[weights > 0].sum() for _, available, weights in marginals),
    )
    targets = [
        (codes, _allocate_budget(budget, available, weights))
        for codes, available, weights in marginals
    ]
    is_eligible = np.all(
        [weights[codes] > 0 for codes, _, weights in marginals], axis=0
    )
    probabilities, gap = rake(token_counts, is_eligible * config.keep_share, targets)
    if gap > _TOLERANCE:
        log.warning(
            "the mixture's targets cannot all be met: one is missed by %.3g of the kept tokens",
            gap,
        )
    fitted_cells = docs.sparkSession.createDataFrame(
        cells.select(key_cols).append_column("probability", pa.array(probabilities))
    )
    return Calibration(config.dimensions, broadcast_if_small(fitted_cells), gap)


def rake(
    token_counts: np.ndarray,
    weights: np.ndarray,
    targets: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, float]:
    """Run iterative proportional fitting and return the per-cell probabilities and the residual gap.

    `targets` has one pair per dimension: the value code of each cell, and the target token count of each value.
    """

    def compute_marginal(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, token_counts * np.minimum(weights, 1))

    for _ in range(_MAX_ITERATIONS):
        for codes, target in targets:
            marginal = compute_marginal(codes)
            factors = np.divide(
                target,
                marginal,
                out=np.ones(len(target)),
                where=marginal > target / _MAX_WEIGHT,
            )
            weights = np.minimum(weights * factors[codes], _MAX_WEIGHT)
        gap = max(
            np.abs(compute_marginal(codes) - target).max(initial=0)
            / (target.sum() or 1)
            for codes, target in targets
        )
        if gap <= _TOLERANCE:
            break
    return np.minimum(weights, 1), float(gap)


def add_sampling_columns(
    docs: DataFrame,
    calibration: Calibration,
    seed: int = 0,
    probability_col: str = "probability",
    sampled_col: str = "sampled",
) -> DataFrame:
    """Add or replace columns for each row's sampling probability and whether it is sampled. No rows are dropped.

    The random draw depends only on `doc_id` and `seed`, so rows with the same id, including null, get the same draw.
    Cells that are missing from the calibration, or that have a dimension value with no tokens, get probability 0.
    """
    key_cols = [temp_column_name("key") for _ in calibration.dimensions]
    lookup_col = temp_column_name("probability")
    join_condition = [
        F.col(dimension).eqNullSafe(F.col(key))
        for dimension, key in zip(calibration.dimensions, key_cols)
    ]
    probability = F.coalesce(lookup_col, F.lit(0.0))
    return (
        docs.join(calibration.cells.toDF(*key_cols, lookup_col), join_condition, "left")
        .withColumns(
            {
                probability_col: probability,
                sampled_col: deterministic_uniform(F.col("doc_id"), "mixture", seed)
                < probability,
            }
        )
        .drop(*key_cols, lookup_col)
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), seed: int = 0
) -> DataFrame:
    """Return the rows sampled with the probabilities from `calibrate`, unchanged. Empty input gives empty output."""
    probability_col = temp_column_name("probability")
    sampled_col = temp_column_name("sampled")
    flagged_docs = add_sampling_columns(
        docs, calibrate(docs, config), seed, probability_col, sampled_col
    )
    return flagged_docs.filter(sampled_col).drop(probability_col, sampled_col)


def _allocate_budget(
    budget: float, available: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Allocate the token budget in proportion to `weights`, capping each value at its available tokens."""
    is_capped = np.zeros(len(available), bool)
    while True:
        scale = max(budget - available[is_capped].sum(), 0) / (
            weights[~is_capped].sum() or 1
        )
        allocation = np.where(is_capped, available, weights * scale)
        if not (allocation > available).any():
            return allocation
        is_capped |= allocation > available
