"""Tests for the corpus plans and the corpus pipeline on the sample tables."""

import re

import duckdb
import pytest

import corpus_pipeline
from orderlake.llm import plans
from orderlake.llm.tables import stage
from orderlake.sources.tables import load_table
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_corpus,
    to_sorted_tuples,
    generate_text,
    table,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.repeated_passages, plans.REPEATED_PASSAGES_SQL),
        (plans.url_verdicts, plans.URL_VERDICTS_SQL),
        (plans.near_duplicate_groups, plans.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["repeated_passages", "url_verdicts", "near_duplicate_groups"],
)
def test_plan_matches_reference_sql(spark, sample_tables, plan, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = plan(spark, sample_tables).toArrow()
    assert actual.column_names == expected.column_names
    assert sorted_rows(actual) == sorted_rows(expected)


def test_near_duplicate_groups_count_every_link(spark, tmp_path):
    text = generate_text("original", 100)
    texts = [
        text,
        text,
        f"{text} one",
        f"{text} two",
        generate_text("other", 100),
        None,
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(plans.near_duplicate_groups(spark, str(tmp_path)).collect())
    assert [(row.component_id, row.n_links) for row in rows] == [(0, 3)] * 4 + [
        (4, 0),
        (5, 0),
    ]


def test_language_accuracy_on_held_out_set(spark, sample_tables):
    docs = load_table(spark, sample_tables, "documents")
    rows = (
        plans.languages(spark, sample_tables)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows) > 0


def test_toxicity_recall_and_precision_on_held_out_set(spark, sample_tables):
    larger_tables = sample_tables.replace("sf0.01", "sf0.1")
    scored_df = plans.toxicity_scores(spark, larger_tables).filter("held_out")
    rows = scored_df.join(
        load_table(spark, larger_tables, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.85 * sum(row.toxic for row in rows)
    assert true_positives > 0.95 * sum(row.predicted for row in rows)


def test_benchmark_leaks_flag_documents_containing_benchmark_items(
    spark, sample_tables
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize(row.text)
        for row in load_table(spark, sample_tables, "benchmark").collect()
    ]
    docs = load_table(spark, sample_tables, "documents")
    rows = plans.benchmark_leaks(spark, sample_tables).join(docs, "doc_id").collect()
    assert any(row.contaminated for row in rows)
    for row in rows:
        assert row.n_items == sum(map(normalize(row.text).__contains__, items))


def test_secret_counts_match_spans(spark, sample_tables):
    rows = plans.secrets(spark, sample_tables).collect()
    assert any(row.n_assign for row in rows)
    for row in rows:
        assert (row.n_assign, row.n_hex) == (
            row.spans.count("assign:"),
            row.spans.count("hex:"),
        )


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    # The insult, benchmark item and password are synthetic test data.
    item = generate_text("item", 30)
    clean = [(n, generate_text(n, 60), "en", f"src{n % 2}") for n in range(60)]
    edge_cases = [
        (None, None, None, None),
        (70, "", None, "src0"),
        (70, "", None, "src0"),
    ]
    toxic = [
        (100 + n, f"{generate_text(100 + n, 60)} blockhead", "en", "src0")
        for n in range(30)
    ]
    duplicates = [clean[0], (200, f"{clean[1][1]} extra", "en", "src1")]
    leak = (300, f"{generate_text(300, 60)} {item}", "en", "src1")
    secret = (400, "my password: hunter22 ok", "en", "src1")
    redacted = (400, "my [REDACTED] ok", "en", "src1")
    labels = [(row[0], int(row in toxic)) for row in clean[:40] + toxic[:20]]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs = with_clashing_columns(
        make_corpus(spark, [*clean, *edge_cases, *toxic, *duplicates, leak, secret])
    )
    remaining_by_stage = [
        [*duplicates, leak, secret],
        [leak, secret],
        [secret],
        [redacted],
    ]
    for (name, transform), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        result = stage(transform(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        rows, docs = result.collect(), result
        assert to_sorted_tuples(row[:4] for row in rows) == to_sorted_tuples(
            [*clean, *edge_cases, *remaining]
        )
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)

    mixed_rows = corpus_pipeline.mixed(spark, docs, str(tmp_path)).collect()
    assert_clashing_columns_preserved(mixed_rows)
    sources = [row.source for row in mixed_rows]
    assert sources.count("src0") > 1.5 * sources.count("src1") > 0


def test_pipeline_handles_empty_tables(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
