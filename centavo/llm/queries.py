"""Predefined queries that run each corpus operator on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from centavo.llm import (
    bpe,
    jaccard,
    language,
    packing,
    passages,
    quality,
    scoring,
    search,
    sharding,
    toxicity,
)
from centavo.llm.chunks import tokenizer_path
from centavo.llm.partenum import PartEnum
from centavo.sources.tables import table_path

# Storage overhead per record, in addition to its text.
_RECORD_HEADER_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after shuffling the corpus into 40 shards of equal row count."""
    sharded = sharding.assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), shards=40
    )
    return sharded.selectExpr(
        "doc_id",
        f"octet_length(coalesce(text, '')) + {_RECORD_HEADER_BYTES}L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json")
    )
    digest_exprs = (
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return round_tripped.selectExpr("doc_id", "n_tokens", *digest_exprs)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    assessed = quality.assess_quality(read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_repeats",
        "repeat_chars",
        "longest_repeat",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json")
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and a Jaccard threshold of 0.85."""
    components = jaccard.components(
        read_documents(spark, data_dir), shingle_words=4, scheme=PartEnum(percent=85)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate spans of at least 400 bytes, with a digest of the remaining bytes.

    ``n_shared_words`` counts the words in passages of over 50 words that also occur in another document, whether or
    not they were removed.
    """
    cleaned = passages.remove_duplicate_spans(
        read_documents(spark, data_dir), min_bytes=400, min_words=51
    )
    digest_expr = "sha2(kept, 256) AS kept_sha256"
    return cleaned.selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", digest_expr, "n_shared_words"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one fifth of the documents ``held_out`` from training.

    This is positive-unlabelled learning: the labels supply the confirmed toxic documents and the class prior, and the
    classifier sees no labelled negatives.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = (
        spark.read.parquet(table_path(data_dir, "labels"))
        .filter(~held_out)
        .dropna(subset=["doc_id", "toxic"])
    )
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = doc_labels.selectExpr("nvl(avg(int(toxic = 1)), 0)").first()[0]
    classifier = toxicity.fit(
        docs.filter(~held_out), doc_labels.filter("toxic = 1"), prior
    )
    return toxicity.score(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third of the documents ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    predictions = language.identify_language(docs, language.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, return the top ten others by inner product, quantised in steps of 1/1024."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return search.top_k(
        embeddings.withColumn("vector", search.quantize("embedding")),
        col("vec_id") % 100 == 0,
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, with one seventh of the documents ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    scored = scoring.score(docs, scoring.fit(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
