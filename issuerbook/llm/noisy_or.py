"""Fit a noisy-OR model to labelled bags (multiple-instance learning), aggregating gradients with Spark.

A bag is positive if any of its instances is, and an instance is a set of weighted features (`cues`). Each
iteration is one pass over the bags. Each partition returns its partial gradient, so the driver only collects
vectors about the size of the weight vector, regardless of bag size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from issuerbook.llm.arrays import Lists
from issuerbook.llm.staging import stage
from issuerbook.workspace import workspace

# The distinct sets of feature ids in a bag, each with its instance count.
INSTANCES_SCHEMA = "array<struct<cues: array<bigint>, count: bigint>>"
# Log odds of an instance with no features. A feature needs about this much weight to matter on its own.
BIAS = -6.0

_STEPS, _STEP_SIZE = 30, 1.5
# Update rates (1 - beta) of Adam's first and second moment estimates.
_MOMENTUM_RATE, _SCALE_RATE = 0.6, 0.5
# Multiples of this sum exactly in floating point, so the fit does not depend on partitioning.
_QUANTIZATION_STEP = 2.0**-24


def hazard(evidence: np.ndarray) -> np.ndarray:
    """Return `-log(1 - score)` from each instance's summed weights. Adding hazards combines scores by noisy-OR."""
    return np.logaddexp(0, BIAS + evidence) - np.logaddexp(0, BIAS)


def fit_noisy_or(bags_df: DataFrame, costs: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights and base hazard by penalized maximum likelihood, using projected Adam.

    `bags_df` has a boolean `label` and `instances`. `costs` holds the L1 penalty of each weight.
    """
    weights, first_moment, second_moment = np.zeros((3, len(costs)))
    base_hazard = 0.1
    with workspace():
        staged_df = stage(bags_df.select("label", "instances").hint("rebalance"))
        for step in range(1, _STEPS + 1 if len(costs) else 2):
            partition_stats = staged_df.mapInArrow(
                partial(_compute_gradient_stats, weights, base_hazard),
                "sums array<double>",
            ).collect()
            *loss_gradient, n_unexplained, n_bags = sum(
                (row.sums for row in partition_stats), np.zeros(len(costs) + 2)
            )
            gradient = loss_gradient + costs

            first_moment += max(_MOMENTUM_RATE, 1 / step) * (gradient - first_moment)
            second_moment += max(_SCALE_RATE, 1 / step) * (gradient**2 - second_moment)
            step_size = _STEP_SIZE * min(1, 2 - 2 * step / (_STEPS + 1))
            weights = np.maximum(
                weights - step_size * first_moment / np.sqrt(second_moment + 1e-12), 0
            )
            # Smooth with pseudocounts: one unexplained positive bag and two negative bags.
            base_hazard = float(-np.log1p(-(n_unexplained + 1) / (n_bags + 3)))
    return weights, base_hazard


def _compute_gradient_stats(
    weights: np.ndarray, base_hazard: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one vector: the gradient, the expected count of positive bags no instance explains, and the total bag count."""
    sums = np.zeros(len(weights) + 2)
    for batch in batches:
        is_positive = batch["label"].to_numpy(zero_copy_only=False)
        instances = batch["instances"]
        bag_idx = np.repeat(np.arange(len(batch)), instances.value_lengths().to_numpy())
        features, counts = instances.flatten().flatten()
        features = Lists.from_arrow(features)
        counts = counts.to_numpy()
        instance_idx = features.rows
        feature_idx = features.values.view(np.int64)

        evidence = np.bincount(instance_idx, weights[feature_idx], len(counts))
        hazards = base_hazard + np.bincount(
            bag_idx, counts * hazard(evidence), len(batch)
        )
        # Derivative of each bag's negative log likelihood with respect to its hazard.
        hazard_gradient = np.where(
            is_positive, -1 / np.expm1(np.minimum(hazards, 50)), 1
        )
        instance_gradient = (
            counts * hazard_gradient[bag_idx] / (1 + np.exp(-BIAS - evidence))
        )
        sums[:-2] += np.bincount(
            feature_idx, _quantize(instance_gradient)[instance_idx], len(weights)
        )
        sums[-2:] += _quantize(
            np.expm1(-base_hazard) / np.expm1(-hazards[is_positive])
        ).sum(), len(batch)
    yield pa.record_batch({"sums": [sums]})


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
