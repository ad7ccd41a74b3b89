"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification", 2011).

Each category has a logistic regression model whose features are the words and stems of the full text
and the probabilities of all earlier categories. Training uses out-of-fold predictions for those
probabilities, so later models learn how reliable they are on unseen texts.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recenso.llm.batches import lengths_to_offsets, map_texts
from recenso.llm.corpus import hash_sample
from recenso.llm.linear import minimise_with_adam, sigmoid
from recenso.operators.grouping import aggregate
from recenso.session import materialize

MAX_EXAMPLES = 20_000
MAX_WORDS = 8_000_000
FOLDS = 4
STEM_SIZES = (4, 5, 7)
WORDS_PER_MODEL = 512
MIN_SIGNIFICANCE = 0.4
# Regularisation of the summed loss: L1 on word weights, which should be sparse, and L2 on all weights.
L1_PENALTY = 0.5
L2_PENALTY = 0.02

# Common English keywords used to categorise texts already known to be toxic.
CATEGORY_KEYWORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "jerk", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": (
        "attack",
        "hurt",
        "kill",
        "murder",
        "punch",
        "shoot",
        "stab",
        "strangle",
    ),
}

_WORD = re.compile(r"\w+")


def _extract_words_and_stems(text: str) -> set[str]:
    """Return the distinct case-folded words and their prefixes, which act as stems to cover unseen inflections."""
    words = set(_WORD.findall(text.casefold()))
    return words | {
        f"{word[:size]}-" for size in STEM_SIZES for word in words if len(word) >= size
    }


def _hash_words(texts: pa.Array) -> pa.Array:
    """Return the sorted 64-bit hashes of each text's words and stems."""
    words_per_text = (
        map(str.encode, _extract_words_and_stems(text)) for text in texts.to_pylist()
    )
    hashes = [
        np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64))
        for words in words_per_text
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, hashes))),
        np.concatenate(hashes).view(np.int64),
    )


class _BagOfWords:
    """Sparse binary document-term matrix: text `rows[i]` contains the word at index `words[i]` of `vocabulary`."""

    def __init__(self, hashes: pa.Array) -> None:
        encoded = hashes.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.rows = np.repeat(
            np.arange(len(hashes), dtype=np.int32), hashes.value_lengths()
        )

    def texts_with_each_word(self, among: np.ndarray) -> np.ndarray:
        return np.bincount(self.words[among[self.rows]], minlength=len(self.vocabulary))

    def occurrences(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (text indices, indices into `word_hashes`) for all occurrences of the given words."""
        indices = (
            pc.index_in(self.vocabulary, pa.array(word_hashes))
            .fill_null(-1)
            .to_numpy()[self.words]
        )
        return self.rows[indices >= 0], indices[indices >= 0]


@dataclass(frozen=True)
class _CategoryModel:
    """One model in the chain. `weights` holds the coefficients for `words`, then those for the dense features."""

    words: np.ndarray
    weights: np.ndarray

    def predict(self, bags: _BagOfWords, dense: np.ndarray) -> np.ndarray:
        return _predict_probabilities(
            self.weights, *bags.occurrences(self.words), dense
        )


def _predict_probabilities(
    weights: np.ndarray, rows: np.ndarray, places: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    return sigmoid(
        np.bincount(rows, weights[places], len(dense))
        + (dense * weights[-dense.shape[1] :]).sum(axis=1)
    )


def _log_likelihood_ratio(
    positive: np.ndarray, negative: np.ndarray, rate: float
) -> np.ndarray:
    """Return each word's one-sided log-likelihood ratio against the base `rate`, given its text counts per class."""
    word_rate = np.clip(
        positive / np.maximum(positive + negative, 1e-9), rate, 1 - 1e-12
    )
    return positive * np.log(word_rate / rate) + negative * np.log(
        (1 - word_rate) / (1 - rate)
    )


def _select_discriminative_words(
    bags: _BagOfWords, positive: np.ndarray, negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select words that predict the positive class, and return them with their significance.

    Significance is the log-likelihood ratio relative to the chance level for this vocabulary size. A text's
    weight is halved for each selected word it contains, so near-duplicates cannot dominate the selection.
    """
    base_rate = (positive.sum() + 0.5) / (positive.sum() + negative.sum() + 1)
    chance_level = np.log(len(bags.vocabulary) + 2)
    negative_counts = bags.texts_with_each_word(negative)
    significance = (
        _log_likelihood_ratio(
            bags.texts_with_each_word(positive), negative_counts, base_rate
        )
        / chance_level
    )
    is_candidate = positive[bags.rows] & (significance > MIN_SIGNIFICANCE)[bags.words]
    rows, (words, word_indices) = bags.rows[is_candidate], np.unique(
        bags.words[is_candidate], return_inverse=True
    )
    sample_weights = np.ones(len(positive))
    selected = []
    for _ in range(min(WORDS_PER_MODEL, len(words))):
        gains = _log_likelihood_ratio(
            np.bincount(word_indices, sample_weights[rows]),
            negative_counts[words],
            base_rate,
        )
        gains[selected] = 0
        if gains.max() < 1:
            break
        selected.append(gains.argmax())
        sample_weights[rows[word_indices == selected[-1]]] /= 2
    return bags.vocabulary.to_numpy()[words[selected]], significance[words[selected]]


def _fit_link(
    bags: _BagOfWords, dense: np.ndarray, labels: np.ndarray, training: np.ndarray
) -> _CategoryModel:
    """Fit a logistic regression with an adaptive lasso, which penalises individually weak words more heavily."""
    training = training & ~np.isnan(labels)
    words, significance = _select_discriminative_words(
        bags, training & (labels == 1), training & (labels == 0)
    )
    rows, word_indices = bags.occurrences(words)
    l1_penalties = np.append(L1_PENALTY / significance**2, np.zeros(dense.shape[1]))

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = np.where(
            training,
            _predict_probabilities(weights, rows, word_indices, dense) - labels,
            0,
        )
        loss_gradient = np.append(
            np.bincount(word_indices, errors[rows], len(words)), errors @ dense
        )
        # Add half a negative pseudo-example to the intercept so that an unlabelled category is not predicted.
        loss_gradient[len(words)] += 0.5 * sigmoid(weights[len(words)])
        return loss_gradient + l1_penalties * np.sign(weights) + L2_PENALTY * weights

    return _CategoryModel(
        words,
        minimise_with_adam(gradient, np.zeros(len(l1_penalties)), steps=250, rate=0.5),
    )


@dataclass(frozen=True)
class ClassifierChain:
    links: dict[str, _CategoryModel]

    def _predict(self, texts: pa.Array) -> pa.Array:
        bags = _BagOfWords(_hash_words(texts))
        dense = np.ones((len(texts), 1))
        for model in self.links.values():
            dense = np.column_stack([dense, model.predict(bags, dense)])
        return pa.StructArray.from_arrays(list(dense.T[1:]), list(self.links))

    def probabilities(self, column: str = "text") -> Column:
        """Return a struct column of per-category probabilities for the full text. Null is treated as empty text."""
        return map_texts(
            self._predict, ", ".join(f"`{name}` double" for name in self.links), column
        )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Hash-sample up to `max_examples` ids from (doc_id, label, ...) rows and return their `text` and labels.

    Conflicting labels for the same id resolve to 1.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    resolved = aggregate(
        labels.dropna("all", subset=label_cols),
        ["doc_id"],
        **{name: f"max(`{name}`)" for name in label_cols},
    )
    sampled = hash_sample(resolved, F.xxhash64("doc_id"), max_examples)
    return docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")


def derive_weak_labels(
    examples: DataFrame,
    label: str,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Derive weak category labels from an overall label: positive texts get each category whose keywords they match."""

    def has_keyword(words: Sequence[str]) -> Column:
        return F.coalesce(
            F.col("text").rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"),
            F.lit(False),
        )

    overall = F.col(label).cast("int")
    return examples.withColumns(
        {
            name: F.when(overall == 1, has_keyword(words).cast("int")).otherwise(
                overall
            )
            for name, words in keywords.items()
        }
    )


def train_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_words: int = MAX_WORDS,
) -> ClassifierChain:
    """Fit a chain to rows with a `text` and a 0/1 column per category, in the order of `categories`.

    Training uses a hash sample of at most `max_examples` distinct texts with at most `max_words` words
    in total, counting each word once per text. Texts are deduplicated so that they cannot leak across
    folds. A null label excludes a row for that category only.
    A category without positive examples is never predicted.
    """
    labels = {
        f"label_{i}": F.col(f"`{name}`").cast("double")
        for i, name in enumerate(categories)
    }
    features = examples.select(
        F.xxhash64("text").alias("draw"),
        map_texts(_hash_words, "array<long>").alias("words"),
        *(label.alias(name) for name, label in labels.items()),
    )
    features = materialize(
        aggregate(
            features,
            ["draw"],
            words="first(words)",
            **{name: f"max({name})" for name in labels},
        )
    )
    sizes = hash_sample(
        features.select("draw", F.size("words")), F.col("draw"), max_examples
    ).toArrow()
    sampled_hashes = sizes["draw"].filter(np.cumsum(sizes[1].to_numpy()) <= max_words)
    sample = (
        features.filter(F.col("draw") <= F.lit(pc.max(sampled_hashes).as_py()))
        .toArrow()
        .sort_by("draw")
    )

    bags = _BagOfWords(sample["words"].combine_chunks())
    folds = sample["draw"].to_numpy() % FOLDS
    models, dense = {}, np.ones((len(sample), 1))
    for category, name in zip(categories, labels):
        targets = sample[name].to_numpy()
        oof_probs = np.zeros(len(sample))
        models[category] = _fit_link(bags, dense, targets, np.ones(len(sample), bool))
        if len(models) < len(categories):
            for fold in range(FOLDS):
                oof_probs[folds == fold] = _fit_link(
                    bags, dense, targets, folds != fold
                ).predict(bags, dense)[folds == fold]
            dense = np.column_stack([dense, oof_probs])
    return ClassifierChain(models)
