"""Text likelihood scoring with a log-bilinear language model trained on the whole corpus.

Tokens are ASCII-lowercased words, plus one end token per text. The network predicts the most frequent tokens directly,
and all others by a class based on their two-character suffix. A class's probability is split among its tokens by their
add-one smoothed counts, with one extra count reserved for unseen tokens. This lets the vocabulary be arbitrarily large
and stay in Spark, while probabilities are still normalised exactly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, monotonically_increasing_id, pmod, xxhash64

from centavo.functions.sql import literal, aliased_columns, is_in
from centavo.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)
from centavo.llm.log_bilinear import LogBilinear
from centavo.llm.text import TokenizedBatch, split_words
from centavo.llm.workers import Columns, map_batches, map_groups, with_batch_columns
from centavo.operators.skew import spread_join
from centavo.sources.workspace import materialize

# Words are never empty, so this cannot collide with a real token.
END_TOKEN = ""

_SUFFIX_CHARS = 2
_MAX_EPOCHS = 5
# Tokens rarer than one in this many are excluded from the lexicon, which bounds the number of candidates to sort.
_RAREST_LISTED = 1 << 24
# Values are quantised to integer multiples of this step so that sums do not depend on summation order.
_QUANTISATION_STEP = 2.0**-32
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, log_counts double, log_network double, rare array<string>"
)


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters. These bound the size of everything that is collected or broadcast."""

    context: int = 3
    dimension: int = 16
    # Number of most frequent tokens with their own input (context) and output (outcome) embeddings.
    input_tokens: int = 4096
    outcome_tokens: int = 256
    # Number of suffixes with their own class; the rest share a fallback class.
    endings: int = 255
    # Number of token counts to broadcast; the rest are looked up with a join. Does not affect the result.
    broadcast_tokens: int = 1 << 18
    # Approximate number of tokens per lane, the training shard handled by one task.
    lane_tokens: int = 1_000_000


@dataclass(frozen=True)
class Lexicon:
    """The top tokens and suffixes by descending frequency, and the total add-one smoothed count of each outcome."""

    settings: Settings
    tokens: pa.Array
    counts: np.ndarray
    endings: pa.Array
    masses: np.ndarray

    @property
    def network(self) -> LogBilinear:
        """The network, whose input ids are the suffix classes, the frequent tokens, then a start-of-text marker."""
        num_inputs = len(self.endings) + 1 + self.settings.input_tokens + 1
        return LogBilinear(
            num_inputs,
            self.settings.context,
            self.settings.dimension,
            self.masses / self.masses.sum(),
        )

    def read(self, tokens: TokenizedBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if not in the lexicon), context input ids and outcome id."""
        ranks = pc.index_in(tokens.vocabulary, self.tokens).fill_null(-1).to_numpy()
        suffixes = pc.utf8_slice_codeunits(tokens.vocabulary, -_SUFFIX_CHARS)
        classes = (
            pc.index_in(suffixes, self.endings).fill_null(len(self.endings)).to_numpy()
        )
        inputs, outcomes = (
            np.where(
                (ranks >= 0) & (ranks < rank_limit),
                len(self.endings) + 1 + ranks,
                classes,
            )[tokens.ids]
            for rank_limit in (self.settings.input_tokens, self.settings.outcome_tokens)
        )
        context_size = self.settings.context
        offsets = counts_to_offsets(tokens.counts + context_size)
        padded = np.full(offsets[-1], self.network.inputs - 1, np.int32)
        positions = concat_ranges(offsets[:-1], tokens.counts)
        padded[positions + context_size] = inputs
        return (
            ranks[tokens.ids],
            padded[positions[:, None] + np.arange(context_size)],
            outcomes,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has one row per distinct training ``token`` and is stored in the shared workspace."""

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    weights: np.ndarray


def fit(docs: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Count tokens over all rows and train the network on the deduplicated texts. Null texts are treated as empty.

    Texts are hash-partitioned into training shards (lanes). The first lane is trained alone as a warm start, which
    keeps embeddings aligned across lanes. The others then train from those weights in parallel and are averaged. The
    model does not depend on row order or partitioning. A model fitted on empty input scores every text as 0.
    """
    texts = docs.selectExpr("coalesce(text, '') AS text")
    counts = (
        map_batches(texts, _count_tokens, "token string, count long")
        .groupBy("token")
        .sum()
    )
    counts = materialize(counts.toDF("token", "count"), "token-counts")
    total_tokens, distinct_tokens = counts.agg(
        *aliased_columns(total="nvl(sum(count), 0)", tokens="count(*)")
    ).first()

    lexicon = _build_lexicon(counts, total_tokens, settings)
    num_lanes = math.ceil(total_tokens / settings.lane_tokens)
    weights = lexicon.network.initial_weights()
    sharded_texts = texts.withColumn(
        "lane", pmod(xxhash64("text"), num_lanes)
    ).distinct()
    if num_lanes:
        epochs = min(_MAX_EPOCHS, math.ceil(settings.lane_tokens / total_tokens))
        weights = _train(sharded_texts.filter("lane = 0"), lexicon, weights, epochs)
    if num_lanes > 1:
        weights = _train(sharded_texts.filter("lane > 0"), lexicon, weights, 1)
    return LanguageModel(counts, total_tokens, distinct_tokens, lexicon, weights)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text, including duplicate rows and null ids. A null or empty text has only the end token.

    Returns ``doc_id``; ``n_tokens``, of which ``n_known`` were seen in training; ``train_tokens``; the model's log10
    probability as ``score``; and that of an add-one smoothed unigram baseline as ``base_score``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.weights)
    )
    texts = docs.select("doc_id", "text")
    scored = with_batch_columns(
        texts,
        lambda batch: _compute_partial_scores(batch, *broadcast_model.value),
        _PARTIAL_SCORES_SCHEMA,
        "text",
    )
    # Materialize the generated row ids so they stay stable if an executor is lost.
    scored = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id()),
        "token-scores",
    )

    rare_counts = spread_join(
        scored.selectExpr("row", "explode(rare) AS token"),
        model.counts.hint("merge"),
        ["token"],
    )
    log_rare = f"sum(bigint(rint(log10(count + 1) / {literal(_QUANTISATION_STEP)}))) * {literal(_QUANTISATION_STEP)}"
    rare_stats = rare_counts.groupBy("row").agg(
        *aliased_columns(known_rare="count(*)", log_rare=log_rare)
    )
    log_counts = "log_counts + nvl(log_rare, 0)"
    log_normaliser = literal(math.log10(model.total_tokens + model.distinct_tokens + 1))
    return scored.join(rare_stats, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - size(rare) + nvl(known_rare, 0) AS n_known",
        f"{model.total_tokens}L AS train_tokens",
        f"{log_counts} - n_tokens * {log_normaliser} AS base_score",
        f"{log_counts} + log_network AS score",
    )


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    return TokenizedBatch(
        vocabulary,
        np.insert(words.ids, np.cumsum(words.counts), len(words.vocabulary)),
        words.counts + 1,
    )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    tokens = _tokenize(batch["text"])
    return {"token": tokens.vocabulary, "count": np.bincount(tokens.ids)}


def _build_lexicon(counts: DataFrame, total_tokens: int, settings: Settings) -> Lexicon:
    max_tokens = max(
        settings.broadcast_tokens, settings.input_tokens, settings.outcome_tokens
    )
    candidates = counts.filter(f"count >= {total_tokens // _RAREST_LISTED}")
    top_tokens = candidates.orderBy(desc("count"), "token").limit(max_tokens).toArrow()
    tokens = top_tokens["token"].combine_chunks()
    frequencies = top_tokens["count"].to_numpy()

    tail_counts = counts.filter(
        f"NOT ({is_in('token', tokens[: settings.outcome_tokens].to_pylist())})"
    )
    suffix_masses = tail_counts.groupBy(
        *aliased_columns(ending=f"right(token, {_SUFFIX_CHARS})")
    ).agg(*aliased_columns(mass="sum(count + 1)"))
    classes = (
        suffix_masses.orderBy(desc("mass"), "ending").limit(settings.endings).toArrow()
    )
    masses = classes["mass"].to_numpy()
    fallback_mass = (
        tail_counts.selectExpr("nvl(sum(count + 1), 0)").first()[0] - masses.sum()
    )
    masses = (
        np.concatenate(
            [masses, [fallback_mass], frequencies[: settings.outcome_tokens]]
        )
        + 1
    )
    return Lexicon(
        settings, tokens, frequencies, classes["ending"].combine_chunks(), masses
    )


def _train(
    sharded_texts: DataFrame, lexicon: Lexicon, weights: np.ndarray, epochs: int
) -> np.ndarray:
    """Train each lane starting from ``weights``, and average the weight updates in Spark."""
    broadcast_model = sharded_texts.sparkSession.sparkContext.broadcast(
        (lexicon, weights)
    )

    def train_lane(lane: pa.Table) -> Columns:
        lexicon, initial_weights = broadcast_model.value
        _, contexts, outcomes = lexicon.read(
            _tokenize(lane["text"].sort().combine_chunks())
        )
        trained_weights = lexicon.network.train(
            initial_weights, contexts, outcomes, epochs, seed=lane["lane"][0].as_py()
        )
        return {
            "weight": np.arange(len(initial_weights)),
            "change": np.rint(
                (trained_weights - initial_weights) / _QUANTISATION_STEP
            ).astype(np.int64),
        }

    updates = map_groups(sharded_texts, ["lane"], train_lane, "weight int, change long")
    mean_updates = (
        updates.groupBy("weight")
        .agg(*aliased_columns(change="sum(change) / count(*)"))
        .toArrow()
    )
    weights = weights.copy()
    weights[mean_updates["weight"].to_numpy()] += (
        mean_updates["change"].to_numpy() * _QUANTISATION_STEP
    )
    return weights


def _compute_partial_scores(
    texts: pa.Array, lexicon: Lexicon, weights: np.ndarray
) -> Columns:
    """Compute each text's score terms, except the counts of ``rare`` tokens, which are not in the lexicon."""
    tokens = _tokenize(texts)
    ranks, contexts, outcomes = lexicon.read(tokens)
    log_scores = (
        lexicon.network.log_probabilities(weights, contexts, outcomes)
        - np.log(lexicon.masses)[outcomes]
    )
    is_rare = ranks < 0
    return {
        "n_tokens": tokens.counts,
        "log_counts": segment_sums(
            np.log10(np.append(lexicon.counts, 0) + 1)[ranks], tokens.counts
        ),
        "log_network": segment_sums(log_scores, tokens.counts) / math.log(10),
        "rare": to_list_array(
            tokens.vocabulary.take(tokens.ids[is_rare]),
            segment_sums(is_rare, tokens.counts),
        ),
    }
