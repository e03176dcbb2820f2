"""Text quality classifier based on Bradley-Terry pairwise ranking.

A text's strength is a linear function of its features, and text A is preferred to text B with
probability ``sigmoid(strength_a - strength_b)``. The weights minimise the pairwise logistic loss.
Strengths are only relative, so the rejection threshold is a quantile over the whole corpus.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.arrays import list_view, lengths_to_offsets
from chargelake.llm.quality_features import FEATURE_COUNT, extract_text_features
from chargelake.llm.rows import column, text_or_empty
from chargelake.shipping import ship_package

log = logging.getLogger(__name__)

KEEP_SCORE = 0.7
MAX_LABELLED = 20_000
PAIRS_PER_TEXT = 5

# The strength histogram has at most 2 * _MAX_STRENGTH * _BINS_PER_UNIT + 1 bins.
_MAX_STRENGTH, _BINS_PER_UNIT = 100, 100
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with strength ``(features - centre) @ weights``."""

    centre: np.ndarray
    weights: np.ndarray

    def strength(self, text: Column) -> Column:
        """Compute the Bradley-Terry strength of each text."""

        @F.arrow_udf("double")
        def compute_strength(texts: pa.Array) -> pa.Array:
            values = ((extract_text_features(texts) - self.centre) * self.weights).sum(
                axis=1
            )
            return pa.array(values.clip(-_MAX_STRENGTH, _MAX_STRENGTH))

        return compute_strength(text)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_labelled: int = MAX_LABELLED,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 if ``score >= KEEP_SCORE``, else 0.

    Texts labelled 1 are preferred to those labelled 0. The weights are fitted on a hash-based
    sample of at most ``max_labelled`` texts; all other steps use every row. Scores are calibrated
    so that ``KEEP_SCORE`` falls at the ``reject_fraction`` quantile of all documents, by default
    the quantile with the fewest misclassified labels. Documents are scored on text alone, so
    identical texts tie, and tied texts get the same prediction. No text is shuffled.

    Null text is scored as an empty string, and long texts are not truncated. Labels that are null,
    have a null id or match no document are ignored; if either class is missing, every prediction
    is 1. All rows, including duplicates, are preserved. Other columns pass through unless an output
    column of the same name replaces them. Empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    valid_labels = labels.select(
        column(id_column).alias("id"), column(label_column).alias("label")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    ranker = fit_ranker(*_collect_labelled_features(texts, valid_labels, max_labelled))
    threshold = _quantile_threshold(texts, valid_labels, ranker, reject_fraction)
    margin = ranker.strength(text_or_empty(text_column)) - threshold
    score = 1 / (1 + (1 / KEEP_SCORE - 1) * F.exp(-margin))
    return docs.withColumns(
        {"score": score, "predicted": (score >= KEEP_SCORE).cast("int")}
    )


def fit_ranker(positives: np.ndarray, negatives: np.ndarray) -> Ranker:
    """Fit a ranker on random positive/negative pairs. Weights are zero if either class is empty."""
    if not len(positives) or not len(negatives):
        return Ranker(np.zeros(FEATURE_COUNT), np.zeros(FEATURE_COUNT))
    features = np.concatenate([positives, negatives])
    rng = np.random.default_rng(0)
    num_pairs = PAIRS_PER_TEXT * len(features)
    scale = features.std(axis=0) + 0.01
    differences = (
        rng.choice(positives, num_pairs) - rng.choice(negatives, num_pairs)
    ) / scale
    return Ranker(features.mean(axis=0), fit_bradley_terry(differences) / scale)


def fit_bradley_terry(
    differences: np.ndarray, penalty: float = _L2_PENALTY
) -> np.ndarray:
    """Fit weights minimising L2-regularised logistic loss on winner-minus-loser feature differences."""
    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ candidate)).mean()
            + penalty / 2 * candidate @ candidate
        )

    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_prob @ differences / num_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob)) @ differences / num_pairs
        )
        step = np.linalg.solve(hessian + penalty * np.eye(num_features), gradient)
        prev_loss = compute_loss(weights)
        if gradient @ step < 1e-10:
            break
        while compute_loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
    return weights


def _collect_labelled_features(
    texts: DataFrame, labels: DataFrame, max_labelled: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect positive and negative feature matrices, sampling up to ``max_labelled // 2`` per class."""

    @F.arrow_udf("array<double>")
    def extract_features(values: pa.Array) -> pa.Array:
        offsets = np.arange(len(values) + 1) * FEATURE_COUNT
        return pa.ListArray.from_arrays(offsets, extract_text_features(values).ravel())

    matched_labels = labels.join(texts, "id", "left_semi").withColumn(
        "draw", F.xxhash64("id")
    )
    positives, negatives = (
        matched_labels.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(max_labelled // 2)
        for label in (1, 0)
    )
    sampled_texts = texts.join(F.broadcast(positives.union(negatives)), "id")
    labelled_features = sampled_texts.select(
        "draw", "label", extract_features("text").alias("features")
    )
    sample = (
        labelled_features.orderBy(labelled_features.columns)
        .limit(max_labelled)
        .toArrow()
    )
    features = list_view(sample["features"])[0].reshape(-1, FEATURE_COUNT)
    is_positive = sample["label"].to_numpy() == 1
    return features[is_positive], features[~is_positive]


def _quantile_threshold(
    texts: DataFrame, labels: DataFrame, ranker: Ranker, reject_fraction: float | None
) -> float:
    """Return the strength at a corpus quantile, midway between the last rejected and first accepted bin."""
    label_counts = labels.groupBy("id").agg(
        F.sum("label").alias("good"), F.count("*").alias("labels")
    )
    strength = ranker.strength(F.col("text"))
    binned = texts.select("id", F.floor(strength * _BINS_PER_UNIT).alias("bin"))
    agg_exprs = [F.count("*"), F.sum("good"), F.sum(F.col("labels") - F.col("good"))]
    histogram = (
        binned.join(label_counts, "id", "left")
        .groupBy("bin")
        .agg(*agg_exprs)
        .fillna(0)
        .collect()
    )
    bins, counts, positive_counts, negative_counts = (
        np.array(sorted(histogram), np.int64).reshape(-1, 4).T
    )
    fractions_below = lengths_to_offsets(counts) / max(counts.sum(), 1)
    if reject_fraction is None:
        reject_fraction = fractions_below[
            _find_best_cutoff(bins, positive_counts, negative_counts)
        ]
    cutoff = np.searchsorted(fractions_below, reject_fraction, "right") - 1
    log.info(
        "quality: the lowest %.2f%% of %d texts go",
        100 * fractions_below[cutoff],
        counts.sum(),
    )
    if not 0 < cutoff < len(bins):
        edge = bins.max() + 2 if cutoff else bins.min(initial=0) - 1
        return float(edge / _BINS_PER_UNIT)
    return float((bins[cutoff - 1] + 1 + bins[cutoff]) / 2 / _BINS_PER_UNIT)


def _find_best_cutoff(
    bins: np.ndarray, positive_counts: np.ndarray, negative_counts: np.ndarray
) -> int:
    """Return how many bins to reject to minimise misclassifications. Ties use the most central cutoff."""
    if not positive_counts.any() or not negative_counts.any():
        return 0
    errors = (
        lengths_to_offsets(positive_counts)
        + negative_counts.sum()
        - lengths_to_offsets(negative_counts)
    )[:-1]
    best_cutoffs = np.flatnonzero(errors == errors.min())
    midpoint = (bins[max(best_cutoffs[0] - 1, 0)] + bins[best_cutoffs[-1]]) / 2
    return best_cutoffs[np.searchsorted(bins[best_cutoffs], midpoint)]
