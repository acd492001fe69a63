import random
from collections import Counter

import pytest

import corpus_pipeline
from centavo.llm import queries
from tests.builders import collect_column, make_df, write_parquet
from tests.compare import assert_same_rows
from tests.llm.corpus import apply_random_edits, random_text, with_edge_case_rows

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}
QUERIES = [
    queries.near_duplicate_components,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.shuffled_shards,
    queries.repeated_passages,
    queries.bpe_round_trip,
    queries.nearest_neighbours,
    queries.repetition_rules,
    queries.likelihood_scores,
    queries.packed_sequences,
    corpus_pipeline.run,
]


def to_document_records(rows, lang="aa") -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(tmp_path / f"{name}.parquet", [], schema)
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_null_rows(spark, tmp_path, query):
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            tmp_path / f"{name}.parquet",
            [{}, {}, {"doc_id": 1, "toxic": 1, "vec_id": 0}],
            schema,
        )
    expect_empty = query in (queries.nearest_neighbours, corpus_pipeline.run)
    assert len(query(spark, str(tmp_path)).collect()) == (0 if expect_empty else 3)


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES],
    ids=lambda stage: stage.__name__,
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, stage):
    colliding_columns = [
        "kept",
        "rejected",
        "score",
        "row",
        "key_high",
        "size",
        "position",
        "lot",
        "ids",
        "length",
        "count",
    ]
    rows = with_edge_case_rows(
        [
            random_text(random.Random(seed), n_words)
            for seed, n_words in enumerate([30, 30, 200_000, 30])
        ]
    )
    records = [
        record | dict.fromkeys(colliding_columns, 7)
        for record in to_document_records(rows, lang=None)
    ]
    docs_df = make_df(
        spark,
        records,
        ", ".join(
            [TABLE_SCHEMAS["documents"], *(f"{name} int" for name in colliding_columns)]
        ),
    )
    result_df = stage(spark, docs_df, "")
    if stage is corpus_pipeline.pack_sequences:
        assert Counter(
            collect_column(result_df.filter("piece = 0"), "doc_id")
        ) == Counter(doc_id for doc_id, _ in rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert (
            result_df.filter("doc_id = 2").collect()
            == docs_df.filter("doc_id = 2").collect()
        )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(13)
    texts = {doc_id: random_text(rng, 120) for doc_id in range(300)}
    passage = random_text(rng, 51)
    texts |= {
        300: f"{random_text(rng, 40)} <{passage}>",
        301: f"[{passage}] {random_text(rng, 40)}",
    }
    rejects_by_stage = {
        "quality_rules": {400: "buy now " * 50, 401: "too short", 402: None},
        "language_id": {
            500: " ".join(map(str, range(50))),
            501: random_text(rng, 80, "ция ка ло ми ну ре"),
        },
        "near_duplicates": {600: texts[1], 601: apply_random_edits(rng, texts[2], 1)},
    }
    remaining = texts | {
        doc_id: text
        for group in rejects_by_stage.values()
        for doc_id, text in group.items()
    }
    records = [
        record | {"lang": None if record["doc_id"] == 501 else "aa"}
        for record in to_document_records(remaining.items())
    ]
    write_parquet(tmp_path / "documents.parquet", records, TABLE_SCHEMAS["documents"])

    docs_df = queries.read_documents(spark, tmp_path)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        remaining = {
            doc_id: text
            for doc_id, text in remaining.items()
            if doc_id not in rejects_by_stage.get(name, ())
        }
        if name == "repeated_passages":
            remaining = {
                doc_id: text.replace(passage, "") for doc_id, text in remaining.items()
            }
        expected = [(doc_id, text, len(text)) for doc_id, text in remaining.items()]
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars").collect(), expected
        )
    assert sorted(
        collect_column(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    ) == sorted(texts)
