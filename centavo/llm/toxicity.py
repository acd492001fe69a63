"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no labelled non-toxic examples.

Unlabelled text is a mix of both classes in a known proportion, the class *prior*. The risk on non-toxic text can
therefore be estimated as the risk on unlabelled text minus its toxic contribution. Overfitting drives this estimate
below zero, which the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017) prevents.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from centavo.functions.sql import aliased_columns
from centavo.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    find_sorted,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from centavo.llm.text import TokenizedBatch, split_words
from centavo.llm.workers import Columns, map_partitions, with_batch_columns
from centavo.operators.skew import first_per_key
from centavo.sources.workspace import scratch

# Stems are word prefixes of these byte lengths, so inflected forms share features.
_STEM_BYTES = range(3, 13)
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15
# Added to each text's word count when computing stem rates per hundred words, to smooth the rates of short texts.
_SMOOTHING_WORDS = 50
# Feature selection: a stem must be this many times as frequent in toxic texts as in unlabelled ones, and pass a
# likelihood-ratio test at the 0.05 significance level.
_MIN_LIFT = 1.5
_MIN_EVIDENCE = 3.84


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters. The first three bound the data collected to the driver."""

    max_toxic: int = 10_000
    max_unlabelled: int = 20_000
    max_stems: int = 2000
    steps: int = 300
    learning_rate: float = 0.2
    # L2 penalty, divided by each stem's likelihood-ratio statistic so that stems selected by chance keep small weights.
    penalty: float = 0.01


@dataclass(frozen=True)
class FeatureRates:
    """A sparse (COO) text-by-feature matrix of occurrences per hundred words, capped at 1."""

    texts: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model over word stem rates. ``stems`` holds the sorted hashes of the selected stems."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rates = _compute_stem_rates(texts, self.stems)
        return _sigmoid(
            self.bias
            + np.bincount(
                rates.texts, rates.values * self.weights[rates.features], len(texts)
            )
        )


def fit(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, settings: Settings = Settings()
) -> Classifier:
    """Train with documents whose ``doc_id`` is in ``toxic_ids`` as positives and all ``docs`` as unlabelled examples.

    ``prior`` is the fraction of ``docs`` that is toxic, labelled or not. Both sets are sampled by id hash, up to the
    limits in ``settings``, and texts are not truncated. Ids are deduplicated and null ids are dropped. If there are no
    positive examples, every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must be from 0 to 1, got {prior}")
    with scratch(docs.sparkSession, "toxicity") as checkpoint:
        sample = checkpoint(_sample_training_docs(docs, toxic_ids, settings))
        label_counts = dict(sample.groupBy("is_toxic").count().collect())
        if True not in label_counts:
            return Classifier(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        stems, g_statistics = _select_discriminative_stems(
            sample, label_counts[True], label_counts[False], settings.max_stems
        )

        def extract_features(texts: pa.Array) -> Columns:
            rates = _compute_stem_rates(texts, stems)
            counts = np.bincount(rates.texts, minlength=len(texts))
            return {
                "features": to_list_array(rates.features, counts),
                "values": to_list_array(rates.values, counts),
            }

        sample_features = with_batch_columns(
            sample,
            extract_features,
            "features array<int>, values array<double>",
            "text",
        )
        rows = (
            sample_features.drop("text")
            .toArrow()
            .sort_by([("is_toxic", "ascending"), ("doc_id", "ascending")])
        )

    text_indices = parent_indices(pc.list_value_length(rows["features"]).to_numpy())
    rates = FeatureRates(
        text_indices,
        *(pc.list_flatten(rows[name]).to_numpy() for name in ("features", "values")),
    )
    penalties = settings.penalty / g_statistics
    return Classifier(
        stems,
        *minimise_risk(rates, penalties, rows["is_toxic"].to_numpy(), prior, settings),
    )


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] for each full text, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    Scores depend only on the text. Null or empty texts score like any text with no selected stems. Needs no shuffle.
    """
    scored = with_batch_columns(
        docs, lambda texts: {"score": classifier.scores(texts)}, "score double", "text"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def minimise_risk(
    rates: FeatureRates,
    penalties: np.ndarray,
    is_toxic: np.ndarray,
    prior: float,
    settings: Settings,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk under logistic loss, using full-batch Adam.

    Rows where ``is_toxic`` is false are unlabelled. Each feature has its own L2 penalty, and weights are constrained to
    be non-negative so that no word can offset a toxic one.
    """
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = ~is_toxic / (~is_toxic).sum() - positive_weights
    # The last parameter is the bias, initialised to the log-odds of the prior.
    parameters, first_moment, second_moment = np.zeros((3, len(penalties) + 1))
    parameters[-1] = np.log((prior + 1e-6) / (1 - prior + 1e-6))
    for step in range(1, settings.steps + 1):
        logits = parameters[-1] + np.bincount(
            rates.texts, rates.values * parameters[rates.features], len(is_toxic)
        )
        probs = _sigmoid(logits)
        negative_class_risk = negative_weights @ np.logaddexp(0, logits)
        logit_grads = (
            positive_weights * (probs - 1) + negative_weights * probs
            if negative_class_risk >= 0
            else -negative_weights * probs
        )

        weight_grads = np.bincount(
            rates.features, rates.values * logit_grads[rates.texts], len(penalties)
        )
        gradient = np.append(
            weight_grads + penalties * parameters[:-1], logit_grads.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters -= settings.learning_rate * (1 - step / settings.steps) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample_training_docs(
    docs: DataFrame, toxic_ids: DataFrame, settings: Settings
) -> DataFrame:
    def sample_ids(ids: DataFrame, max_rows: int, is_toxic: bool) -> DataFrame:
        # Downsample before the limit, or every task would send its own top ids to a single task.
        id_hash = xxhash64("doc_id")
        downsampled = ids.filter(pmod(id_hash, max(1, ids.count() // max_rows)) == 0)
        return (
            downsampled.orderBy(id_hash, "doc_id")
            .limit(max_rows)
            .withColumn("is_toxic", lit(is_toxic))
        )

    ids = docs.select("doc_id").dropna().distinct()
    positive_ids = ids.join(toxic_ids.select("doc_id").distinct(), "doc_id")
    sampled_ids = sample_ids(positive_ids, settings.max_toxic, True).union(
        sample_ids(ids, settings.max_unlabelled, False)
    )
    return first_per_key(
        docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id"),
        sampled_ids.columns,
        ["text"],
    )


def _select_discriminative_stems(
    sample: DataFrame, num_toxic: int, num_unlabelled: int, max_stems: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stems most significantly overrepresented in toxic texts, and their likelihood-ratio (G) statistics.

    Each text is weighted by its rate of the stem, so a long text containing nearly every stem once contributes little.
    """

    def sum_stem_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(batch["text"])
            hashes, stems_per_word = _hash_stems(words.vocabulary)
            stems, features = np.unique(hashes, return_inverse=True)
            rates = _aggregate_feature_rates(words, features, stems_per_word)
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[rates.texts]
            # Quantise to integer thousandths so that sums do not depend on summation order.
            scaled_rates = np.rint(1000 * rates.values)
            toxic_sums, unlabelled_sums = (
                np.bincount(rates.features, scaled_rates * mask)
                for mask in (is_toxic, ~is_toxic)
            )
            yield {"stem": stems, "toxic": toxic_sums, "unlabelled": unlabelled_sums}

    def log_likelihood(count_expr: str, num_texts: int) -> str:
        cells = (f"({count_expr})", f"({num_texts} - ({count_expr}))")
        return " + ".join(
            f"nvl({cell} * ln({cell} / {num_texts}), 0)" for cell in cells
        )

    unpooled_log_likelihood = f"{log_likelihood('toxic', num_toxic)} + {log_likelihood('unlabelled', num_unlabelled)}"
    g_statistic = f"2 * ({unpooled_log_likelihood} - ({log_likelihood('toxic + unlabelled', num_toxic + num_unlabelled)}))"
    significant_stems = (
        map_partitions(
            sample, sum_stem_rates, "stem long, toxic double, unlabelled double"
        )
        .groupBy("stem")
        .agg(
            *aliased_columns(
                toxic="sum(toxic) / 1000", unlabelled="sum(unlabelled) / 1000"
            )
        )
        .filter(
            f"toxic / {num_toxic} > {_MIN_LIFT} * unlabelled / {num_unlabelled} AND {g_statistic} > {_MIN_EVIDENCE}"
        )
        .orderBy(expr(g_statistic).desc(), "stem")
    )
    top_stems = (
        significant_stems.limit(max_stems)
        .selectExpr("stem", f"{g_statistic} AS evidence")
        .toArrow()
        .sort_by("stem")
    )
    return top_stems["stem"].to_numpy(), top_stems["evidence"].to_numpy()


def _compute_stem_rates(texts: pa.Array, stems: np.ndarray) -> FeatureRates:
    words = split_words(texts)
    hashes, stems_per_word = _hash_stems(words.vocabulary)
    features = find_sorted(stems, hashes)
    return _aggregate_feature_rates(
        words, features[features >= 0], segment_sums(features >= 0, stems_per_word)
    )


def _aggregate_feature_rates(
    words: TokenizedBatch, features: np.ndarray, features_per_word: np.ndarray
) -> FeatureRates:
    """Compute per-text feature rates. Vocabulary word ``i`` has ``features_per_word[i]`` consecutive ``features``."""
    counts = features_per_word[words.ids]
    packed_keys = (
        np.repeat(parent_indices(words.counts), counts) << 32
        | features[
            concat_ranges(counts_to_offsets(features_per_word)[words.ids], counts)
        ]
    )
    packed_keys, occurrences = np.unique(packed_keys, return_counts=True)
    text_indices = packed_keys >> 32
    return FeatureRates(
        text_indices,
        packed_keys & 0xFFFFFFFF,
        np.minimum(
            100 * occurrences / (words.counts[text_indices] + _SMOOTHING_WORDS), 1
        ),
    )


def _hash_stems(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem hashes and the number of stems per word, ignoring case and surrounding punctuation."""
    normalised = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
    data, offsets = to_bytes_and_offsets(normalised)
    # Append a space to distinguish a complete word from the same prefix of a longer word.
    data = np.insert(data, offsets[1:], ord(" "))
    starts = offsets[:-1] + np.arange(len(normalised))
    hashes = np.zeros((_STEM_BYTES.stop, len(normalised)), np.int64)
    for length in range(1, _STEM_BYTES.stop):
        hashes[length] = (
            hashes[length - 1] + data.take(starts + length - 1, mode="clip")
        ) * _HASH_MULTIPLIER
    has_stem = np.array(_STEM_BYTES) <= np.diff(offsets)[:, None] + 1
    return hashes[_STEM_BYTES.start :].T[has_stem], has_stem.sum(axis=1)
