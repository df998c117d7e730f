import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_multiset,
    get_physical_plan,
    run_sql,
)
from tillroll.llm import queries
from tillroll.runtime import materialize
from tillroll.sources.datasets import load

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
QUERIES_WITH_SQL = [
    (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    (queries.quality_verdicts, queries.QUALITY_COUNTS_SQL),
    (queries.license_findings, queries.COMMON_LICENSE_NAMES_SQL),
]
QUERIES_WITHOUT_SQL = [
    queries.piece_digests,
    queries.toxicity_scores,
    queries.token_file_index,
    queries.shard_assignments,
    queries.page_texts,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
]


def write_tables(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_queries_match_reference_sql(spark, samples, tmp_path, query, statement):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "MIT license, cc by CC-BY-NC; not licensed under the Apache License\nx\nx",
        "la " * 20,
    ]
    write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
        benchmark=[(10, "a"), (2, "cc by"), (11, "LA " * 14), (3, None), (9, "la la")],
    )
    for data_dir in (samples / "sf0.01", tmp_path):
        sql_columns, _ = run_sql(f"FROM ({statement}) LIMIT 0", data_dir)
        assert_matches_sql(
            query(spark, str(data_dir)).select(*sql_columns), statement, data_dir
        )


@pytest.mark.parametrize(
    "query", [*(query for query, _ in QUERIES_WITH_SQL), *QUERIES_WITHOUT_SQL]
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.license_findings])
def test_plans_have_no_python_udfs_or_cross_joins(spark, samples, capsys, query):
    plan = get_physical_plan(query(spark, str(samples / "sf0.001")), capsys)
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(150, doc_id) for doc_id in range(60)}
    # Synthetic test data: an insult, corrupted text, duplicates and a leaked benchmark item.
    dropped_by_stage = [
        {100: f"{generate_text(150, 100)}. You are an idiot."},
        {
            101: None,
            102: "",
            103: "again and " * 40,
            104: generate_text(400, 104).replace(" ", " ### "),
        },
        {105: clean_texts[1], 106: f"{clean_texts[2]} more"},
        {107: f"{generate_text(100, 107)} {generate_text(20, 999)}"},
    ]
    rows = [
        *clean_texts.items(),
        (0, clean_texts[0]),
        *(row for cases in dropped_by_stage for row in cases.items()),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        labels=[(doc_id, 1, 0) for doc_id in clean_texts]
        + [(100, 1, 1), (104, 0, None)],
        benchmark=[(1, generate_text(20, 999))],
    )
    df = with_conflicting_columns(
        load(spark, data_dir, "documents"),
        "score kept toxic quality component_id n_words ids",
    )
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=False
    ):
        filtered_df = materialize(stage(spark, df, data_dir), name)
        assert filtered_df.columns == df.columns and set(
            collect_multiset(filtered_df)
        ) <= set(collect_multiset(df))
        assert set(collect_multiset(df, "doc_id")) - set(
            collect_multiset(filtered_df, "doc_id")
        ) == set(expected)
        df = filtered_df
    encoded = collect_multiset(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids_sha256"
    )
    assert encoded == collect_multiset(
        corpus_pipeline.encode(spark, df, data_dir), "doc_id", "ids_sha256"
    )
    assert sorted(doc_id for doc_id, _ in encoded.elements()) == list(clean_texts)
