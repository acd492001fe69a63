"""Five-stage pipeline from raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous one. All stages except the
last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from centavo.llm import jaccard, language, packing, passages, quality
from centavo.llm.chunks import tokenizer_path
from centavo.llm.queries import read_documents
from centavo.sources.workspace import materialize, scratch

# About 40 words: low enough to catch a 50-word passage, high enough to ignore a common phrase or two.
PASSAGE_BYTES = 250


def drop_repetitive_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules: null, too short or repetitive."""
    return quality.drop_repetitive(docs)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in the corpus.

    Documents without a ``lang`` label are classified like any other. If no document is labelled, only those without
    letters are dropped.
    """
    return language.drop_unidentified(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8, 5-word shingles).

    Rows without words never match another row and are all kept.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate passages, drop documents left empty and recompute ``n_chars``."""
    stripped_df = passages.strip_duplicate_spans(docs, PASSAGE_BYTES).filter(
        "text != ''"
    )
    return stripped_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents into 2,048-token sequences, treating null text as empty.

    Returns one row per document segment, with its token ``ids`` and its position in a sequence.
    """
    segments = packing.tokenize_and_split(docs, tokenizer_path("word_bpe_49k.json"))
    return packing.pack(segments).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_repetitive_documents),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch(spark, "corpus") as materialize_temp:
        for _, stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
