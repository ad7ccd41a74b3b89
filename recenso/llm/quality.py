"""A positive-unlabelled (PU) quality classifier, trained on trusted texts and the corpus without negative labels.

The class prior (the fraction of good texts) comes from best bin estimation on a trusted-versus-unlabelled
classifier (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).
Given that prior, the negative-class risk is the corpus risk minus the positive-class contribution,
constrained to be non-negative (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017). Training uses every document: shards are fitted in parallel and their weights are averaged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenso.llm.batches import map_texts
from recenso.llm.corpus import hash_sample
from recenso.llm.linear import minimise_with_adam, sigmoid
from recenso.llm.text_signals import SIGNALS, compute_text_signals
from recenso.operators.grouping import aggregate
from recenso.session import materialize

MIN_SCORE = 0.3
MAX_POSITIVES = 20_000
PRIOR_L2_PENALTY = 30_000
PRIOR_RIDGE = 2.0
RISK_L2_PENALTY = 0.03
# Failure probability of the error bound used in best bin estimation of the prior.
PRIOR_UNCERTAINTY = 0.1

_NUM_INPUTS = 2 * len(SIGNALS) + 1
_PENALTY_MASK = np.arange(_NUM_INPUTS) > 0


@dataclass(frozen=True)
class _FeatureScaler:
    """Standardises signals using their median in trusted texts and their standard deviation in the corpus."""

    usual: np.ndarray
    spread: np.ndarray

    def inputs(self, signals: np.ndarray) -> np.ndarray:
        """Return an intercept and each signal's positive and negative deviation from the median, saturating at 1."""
        z_scores = (signals - self.usual) / (self.spread + 0.01)
        deviations = np.tanh(np.maximum(np.hstack([z_scores, -z_scores]) - 0.5, 0) / 2)
        return np.column_stack([np.ones(len(signals)), deviations])


@dataclass(frozen=True)
class QualityModel:
    prior: float
    norms: _FeatureScaler
    weights: np.ndarray

    def _predict(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                (self.norms.inputs(compute_text_signals(texts)) * self.weights).sum(
                    axis=1
                )
            )
        )

    def score(self, column: str = "text") -> Column:
        """Score each document from 0 to 1, higher meaning more like the trusted texts. Null is scored as empty text."""
        return map_texts(self._predict, "double", column)


def _fit_balanced_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced logistic regression of trusted versus unlabelled texts and return its weights."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        pos_grad = (
            PRIOR_RIDGE * weights * _PENALTY_MASK
            - sigmoid(-positive @ weights) @ positive
        )
        return pos_grad / len(positive) + sigmoid(
            unlabelled @ weights
        ) @ unlabelled / len(unlabelled)

    return minimise_with_adam(
        compute_gradient, np.zeros(_NUM_INPUTS), steps=200, rate=0.2
    )


def _compute_top_bin_fractions(
    weights: np.ndarray, positive: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return the fractions of `texts` that reach the score thresholds of the top 100%, 99%, ... 10% of trusted texts."""
    thresholds = np.quantile(positive @ weights, np.linspace(0, 0.9, 91)) - 1e-9
    return ((texts @ weights)[:, None] >= thresholds).mean(axis=0)


def minimise_non_negative_risk(
    prior: float, positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise prior P(reject | good) + max(0, P(accept | any) - prior P(accept | good))."""

    def compute_acceptance(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        probs = sigmoid(features @ weights)
        return probs.mean(), (probs * (1 - probs)) @ features / len(features)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        (pos_rate, pos_grad), (corpus_rate, corpus_grad) = compute_acceptance(
            positive, weights
        ), compute_acceptance(unlabelled, weights)
        neg_risk = corpus_rate - prior * pos_rate
        neg_grad = corpus_grad - prior * pos_grad
        # A risk below zero can only come from overfitting, so reverse the gradient to correct it.
        grad = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        return grad + RISK_L2_PENALTY * weights * _PENALTY_MASK / len(positive)

    return minimise_with_adam(
        compute_gradient, np.zeros(_NUM_INPUTS), steps=300, rate=0.2
    )


def _to_signal_matrix(table: pa.Table) -> np.ndarray:
    return (
        table.sort_by("draw")["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNALS))
    )


def _average_over_shards(
    measured: DataFrame,
    norms: _FeatureScaler,
    positive: Broadcast,
    function: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply `function` to the positive features and each shard's features, and return the mean weighted by shard size."""

    def process_shard(shard: pa.Table) -> pa.Table:
        values = function(positive.value, norms.inputs(_to_signal_matrix(shard)))
        return pa.table(
            {
                "place": np.arange(len(values)),
                "value": values,
                "rows": np.full(len(values), len(shard)),
            }
        )

    results = measured.groupBy("shard").applyInArrow(
        process_shard, "place long, value double, rows long"
    )
    return (
        aggregate(results, ["place"], mean="sum(value * rows) / sum(rows)")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )


def train_quality(
    docs: DataFrame,
    trusted: DataFrame,
    max_positives: int = MAX_POSITIVES,
    shard_rows: int = PRIOR_L2_PENALTY,
) -> QualityModel:
    """Train on all of `docs` as unlabelled examples, and on those whose doc_id is in `trusted` as positives.

    At most `max_positives` trusted documents are sampled by hash. Features are derived from `text` only.
    Rows are deduplicated by id and text, so duplicates can't skew a shard or dominate the
    sample. Rows with a null id are never trusted. If there are no trusted documents, the
    returned model scores every text 0.5.
    """
    signals = map_texts(
        lambda texts: pa.array(list(compute_text_signals(texts))), "array<float>"
    ).alias("signals")
    doc_signals = materialize(
        docs.select(
            "doc_id", F.xxhash64("doc_id", "text").alias("draw"), signals
        ).distinct()
    )
    positives = doc_signals.join(trusted.select("doc_id"), "doc_id", "left_semi")
    trusted_signals = _to_signal_matrix(
        hash_sample(positives, F.col("draw"), max_positives).toArrow()
    )
    if not len(trusted_signals):
        return QualityModel(
            0.5,
            _FeatureScaler(np.zeros(len(SIGNALS)), np.ones(len(SIGNALS))),
            np.zeros(_NUM_INPUTS),
        )

    stddev_exprs = (f"stddev_pop(signals[{index}])" for index in range(len(SIGNALS)))
    num_docs, *stddevs = doc_signals.selectExpr("count(*)", *stddev_exprs).first()
    scaler = _FeatureScaler(
        np.median(trusted_signals, axis=0), np.array(stddevs, np.float32)
    )
    positive = docs.sparkSession.sparkContext.broadcast(scaler.inputs(trusted_signals))
    sharded = doc_signals.selectExpr(
        "draw", "signals", f"pmod(draw, {num_docs // shard_rows + 1}) AS shard"
    )
    corpus_mean = partial(_average_over_shards, sharded, scaler, positive)

    top_bin_fractions = partial(
        _compute_top_bin_fractions, corpus_mean(_fit_balanced_logistic_regression)
    )
    corpus_fractions = corpus_mean(top_bin_fractions)
    trusted_fractions = top_bin_fractions(positive.value, positive.value)
    error_bound = sum(
        np.sqrt(np.log(4 / PRIOR_UNCERTAINTY) / (2 * size))
        for size in (num_docs, len(trusted_signals))
    )
    best_bin = np.argmin((corpus_fractions + error_bound) / trusted_fractions)
    prior = round(
        min(float(corpus_fractions[best_bin] / trusted_fractions[best_bin]), 1.0), 6
    )
    return QualityModel(
        prior, scaler, corpus_mean(partial(minimise_non_negative_risk, prior))
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to rows that score at least `min_score`, preserving all columns. Text is never shuffled."""
    return docs.filter(train_quality(docs, trusted).score() >= min_score)
