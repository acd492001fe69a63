"""Language identification using one interpolated Kneser-Ney character model per language."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from centavo.functions.sql import aliased_columns
from centavo.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    find_sorted,
    concat_ranges,
    segment_sums,
)
from centavo.llm.workers import Columns, map_partitions, with_batch_columns
from centavo.sources.workspace import scratch

UNDETERMINED = "und"

_CODE_POINTS = 0x110000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Normalise digits and whitespace, since the specific character says nothing about the language.
_NORMALISATION_TABLE = bytes.maketrans(b"123456789\t\n\v\f\r", b"000000000     ")
# The minimum number of folds (one is held out), and the held-out texts a language needs to get a rejection threshold.
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 10
_TEMPERATURES = np.geomspace(0.1, 30, 60)


@dataclass(frozen=True)
class Settings:
    """Training settings. The two limits bound the data collected to the driver, regardless of corpus size."""

    order: int = 4
    # Maximum number of n-grams per model; the most frequent are kept.
    max_grams: int = 250_000
    # Maximum number of calibration texts per language.
    calibration_texts: int = 1000
    # Target upper bound on each language's false rejection rate.
    false_rejections: float = 0.005


class KneserNey:
    """A character n-gram model stored in arrays sorted by n-gram hash or context hash."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """Fit the model from distinct n-grams (one row of code points each) and their counts."""
        self.size, self._levels = len(grams), []
        while grams.size:
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
            )
            contexts, context_ids, successor_counts = np.unique(
                _hash_ngrams(grams[:, :-1]), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, counts)
            keys = _hash_ngrams(grams)
            discounted_probs = (counts - discount) / totals[context_ids]
            sort_order = np.argsort(keys)
            # The last entry of each weight array is the default for unseen n-grams or contexts.
            backoff_weights = np.append(discount * successor_counts / totals, 1)
            self._levels.insert(
                0,
                (
                    keys[sort_order],
                    np.append(discounted_probs[sort_order], 0),
                    contexts,
                    backoff_weights,
                ),
            )
            # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
            _, first_indices, counts = np.unique(
                _hash_ngrams(grams[:, 1:]), return_index=True, return_counts=True
            )
            grams = grams[first_indices, 1:]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probs = np.full(len(grams), 1 / _CODE_POINTS)
        for length, (keys, discounted_probs, contexts, backoff_weights) in enumerate(
            self._levels, 1
        ):
            gram_hashes = _hash_ngrams(grams[:, -length:])
            context_hashes = _hash_ngrams(grams[:, -length:-1])
            probs = (
                discounted_probs[find_sorted(keys, gram_hashes)]
                + backoff_weights[find_sorted(contexts, context_hashes)] * probs
            )
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their cross-entropy rejection thresholds, in bits per character."""

    order: int
    languages: list[str]
    models: list[KneserNey]
    limits: np.ndarray
    temperature: float = 1.0

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text (rows) and language (columns), and the text lengths."""
        grams, ids, lengths = _extract_ngrams(texts, self.order)
        bits = np.zeros((len(texts), len(self.models)))
        for language_index, model in enumerate(self.models):
            bits[:, language_index] = segment_sums(model.bits(grams).take(ids), lengths)
        return bits / np.maximum(lengths, 1)[:, None], lengths


def fit(labelled: DataFrame, settings: Settings = Settings()) -> LanguageIdentifier:
    """Train an identifier on the full ``text`` of all rows with a ``lang``, ignoring null and empty texts.

    For calibration, a held-out sample is scored by models trained without it. A language's rejection threshold is the
    midpoint between the median cross-entropy of its own texts and that of other languages, a proxy for unknown ones.
    It is raised if needed so that the false rejection rate is at most ``false_rejections``. A language with too few
    held-out texts has no threshold.
    """
    labelled = labelled.select("lang", "text").filter("lang IS NOT NULL")
    folds = f"greatest({_CALIBRATION_FOLDS}, ceil(count(*) / {settings.calibration_texts:d}))"
    docs = labelled.filter("text != ''").join(
        broadcast(labelled.groupBy("lang").agg(*aliased_columns(folds=folds))), "lang"
    )
    docs = docs.selectExpr(
        "lang",
        "text",
        "xxhash64(text) AS lot",
        "pmod(xxhash64(text), folds) = 0 AS is_aside",
    )
    counts = _count_ngrams(docs, settings)
    languages = sorted(counts["lang"].unique().to_pylist())

    def build_models(count_col: str) -> Iterator[KneserNey]:
        for language in languages:
            language_counts = counts.filter(
                (pc.field("lang") == language) & (pc.field(count_col) > 0)
            )
            grams = (
                to_bytes_and_offsets(language_counts["gram"].combine_chunks())[0]
                .view(np.uint32)
                .reshape(-1, settings.order)
            )
            yield KneserNey(grams, language_counts[count_col].to_numpy())

    uncalibrated = LanguageIdentifier(
        settings.order,
        languages,
        list(build_models("trial_count")),
        np.full(len(languages), np.inf),
    )
    return replace(
        _calibrate(uncalibrated, docs.filter("is_aside"), settings),
        models=list(build_models("count")),
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, the language with the lowest ``cross_entropy`` on the full text, breaking ties by name.

    ``score`` is that language's calibrated probability among the trained languages, and ``rejected`` is true if the
    text exceeds its threshold. Null texts and texts without letters are labelled 'und', score 0 and are rejected. If
    the identifier has no languages, all other texts are also 'und' but are not rejected. Requires no shuffle.
    """
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_batch_columns(
        docs,
        lambda texts: _identify_batch(texts, broadcast_identifier.value),
        schema,
        "text",
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects, leaving the columns unchanged."""
    return (
        identify_language(docs.select("text", struct("*").alias("row")), identifier)
        .filter("NOT rejected")
        .select("row.*")
    )


def _identify_batch(texts: pa.Array, identifier: LanguageIdentifier) -> Columns:
    has_no_letters = (
        ~pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    if not identifier.languages:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
        return {name: [value] * len(texts) for name, value in defaults.items()} | {
            "rejected": has_no_letters
        }
    entropies, lengths = identifier.cross_entropies(texts)
    best_indices = entropies.argmin(axis=1)
    min_entropies = entropies.min(axis=1)
    probs = np.exp(
        _log_probabilities(entropies, lengths, identifier.temperature).max(axis=1)
    )
    return {
        "lang_pred": np.where(
            has_no_letters,
            UNDETERMINED,
            np.array(identifier.languages, object)[best_indices],
        ),
        "score": np.where(has_no_letters, 0, probs),
        "cross_entropy": pa.array(min_entropies, mask=has_no_letters),
        "rejected": has_no_letters | (min_entropies > identifier.limits[best_indices]),
    }


def _log_probabilities(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return the log-softmax over languages. Logits scale with sqrt(length) because characters are highly correlated."""
    logits = -entropies * np.sqrt(lengths)[:, None] / temperature
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _count_ngrams(docs: DataFrame, settings: Settings) -> pa.Table:
    """Return each language's most frequent n-grams, counted both with and without the held-out texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for language in batch["lang"].unique():
                language_batch = batch.filter(pc.equal(batch["lang"], language))
                grams, ids, lengths = _extract_ngrams(
                    language_batch["text"], settings.order
                )
                in_train_split = np.repeat(
                    ~language_batch["is_aside"].to_numpy(zero_copy_only=False), lengths
                )
                yield {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": to_binary_array(
                        grams, np.arange(len(grams) + 1) * grams[0].nbytes
                    ),
                    "count": np.bincount(ids),
                    "trial_count": np.bincount(
                        ids[in_train_split], minlength=len(grams)
                    ),
                }

    partial_counts = map_partitions(
        docs.drop("lot"),
        count_partition,
        "lang string, gram binary, count long, trial_count long",
    )
    with scratch(docs.sparkSession, "n-grams") as checkpoint:
        counts = checkpoint(
            partial_counts.groupBy("lang", "gram").sum().toDF(*partial_counts.columns)
        )
        # Derive the cut-off from a histogram to avoid sorting a whole language in one task. N-grams with similar counts
        # are hashed into progressively smaller tiers, so some fit under the limit no matter how many are tied.
        tier = f"floor(-4 * log2(1 + pmod(xxhash64(gram), {1 << 62})))"
        binned = counts.selectExpr(
            "*", f"256 * floor(4 * log2(count)) + {tier} AS level"
        )
        cut_offs = (
            binned.groupBy("lang", "level")
            .agg(*aliased_columns(grams="count(*)"))
            .selectExpr(
                "*",
                "sum(grams) OVER (PARTITION BY lang ORDER BY level DESC) AS at_least_as_frequent",
            )
            .filter(f"at_least_as_frequent <= {settings.max_grams:d}")
            .groupBy("lang")
            .agg(*aliased_columns(cut_off="min(level)"))
        )
        return (
            binned.join(broadcast(cut_offs), "lang")
            .filter("level >= cut_off")
            .select(counts.columns)
            .toArrow()
        )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, settings: Settings
) -> LanguageIdentifier:
    broadcast_identifier = holdout.sparkSession.sparkContext.broadcast(identifier)

    def score_batch(texts: pa.Array) -> Columns:
        entropies, lengths = broadcast_identifier.value.cross_entropies(texts)
        return {
            "entropies": to_list_array(
                entropies.ravel(), np.full(len(texts), entropies.shape[1])
            ),
            "length": lengths,
        }

    scored = with_batch_columns(
        holdout, score_batch, "entropies array<double>, length long", "text"
    )
    deduplicated = scored.select("lang", "lot", "entropies", "length").distinct()
    sample = (
        deduplicated.orderBy("lot", "lang")
        .limit(settings.calibration_texts * len(identifier.languages))
        .toArrow()
    )
    sample = sample.filter(
        pc.is_in(sample["lang"], pa.array(identifier.languages, pa.string()))
    )
    if len(sample) < _MIN_CALIBRATION_TEXTS:
        return identifier
    entropies = np.stack(sample["entropies"].to_numpy())
    is_true_language = sample["lang"].to_numpy()[:, None] == np.array(
        identifier.languages, object
    )

    # Smooth the labels, as in Platt scaling, so that a perfectly classified sample does not drive the temperature to 0.
    targets = (is_true_language * len(sample) + 1) / (
        len(sample) + len(identifier.languages)
    )
    compute_log_probs = partial(
        _log_probabilities, entropies, sample["length"].to_numpy()
    )
    temperature = max(
        _TEMPERATURES,
        key=lambda candidate: np.sum(targets * compute_log_probs(candidate)),
    )
    thresholds = [
        _rejection_threshold(bits[mask], bits[~mask], settings.false_rejections)
        for bits, mask in zip(entropies.T, is_true_language.T)
    ]
    return replace(
        identifier, limits=np.array(thresholds), temperature=float(temperature)
    )


def _rejection_threshold(
    language_entropies: np.ndarray,
    other_entropies: np.ndarray,
    false_rejection_rate: float,
) -> float:
    if len(language_entropies) < _MIN_CALIBRATION_TEXTS:
        return math.inf
    other_median = (
        np.median(other_entropies) if len(other_entropies) else math.log2(_CODE_POINTS)
    )
    return max(
        (np.median(language_entropies) + other_median) / 2,
        np.quantile(language_entropies, 1 - false_rejection_rate),
    )


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct lower-cased n-grams, the id of the n-gram ending at each character, and the text lengths."""
    padding = " " * (order - 1)
    lowered = pc.utf8_lower(texts).fill_null("")
    lengths = pc.utf8_length(lowered).to_numpy()
    joined = (
        padding.join(["", *lowered.to_pylist(), " "])
        .encode()
        .translate(_NORMALISATION_TABLE)
        .decode()
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), order
    )

    positions = concat_ranges(counts_to_offsets(lengths + len(padding))[:-1], lengths)
    encoded = pa.array(_hash_ngrams(windows)[positions]).dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.intp)
    position_by_id = np.empty(len(encoded.dictionary), np.intp)
    position_by_id[ids] = positions
    return windows[position_by_id], ids, lengths


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(grams), np.uint64)
    for characters in grams.T:
        hashes += characters
        hashes *= _HASH_MULTIPLIER
    return hashes
