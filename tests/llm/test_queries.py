"""Tests for the query entry points and the corpus pipeline on sample and empty tables."""

import hashlib
import inspect

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from starhouse.llm import queries
from starhouse.llm.secret_scan import find_secrets
from starhouse.operators.frames import run_concurrently
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import run_reference_query, assert_same_rows, get_reference_rows

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", [queries.archived_pages, queries.repeated_passages])
def test_query_matches_reference_sql(spark, medium, query):
    assert_same_rows(
        query(spark, medium.folder), get_reference_rows(medium, query.__name__)
    )


def test_quality_counts_match_reference_sql(spark, small):
    counts_df = queries.quality_verdicts(spark, small.folder).drop("kept", "reasons")
    assert_same_rows(counts_df, get_reference_rows(small, "quality_counts"))


def test_site_rules_match_reference_sql_and_fall_back_to_blocklist(spark, medium):
    verdicts_df = queries.url_verdicts(spark, medium.folder)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(rule_verdicts_df, get_reference_rows(medium, "site_rule_verdicts"))
    unmatched_df = (
        verdicts_df.filter("rule IS NULL")
        .selectExpr("verdict", "listed_as IS NOT NULL")
        .distinct()
    )
    assert_same_rows(unmatched_df, [("allow", False), ("block", True)])


def test_benchmark_leaks_in_sample_equal_verbatim_matches(spark, medium):
    verbatim_matches = run_reference_query(
        medium,
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    assert verbatim_matches
    assert_same_rows(
        queries.benchmark_leaks(spark, medium.folder).select("doc_id", "item_id"),
        verbatim_matches,
    )


def test_reports_format_spans_digests_and_fingerprints_as_documented(spark, tmp_path):
    # The address and token are synthetic.
    rows = [
        (1, f"𝔘 1.2.3.4@a.bc token={'f' * 16} call 212-555-0100"),
        (2, "Word"),
        (3, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_report_row(
        doc_id: int,
        counts: tuple[int, ...],
        pattern_spans: str = "",
        model_spans: str = "",
    ) -> tuple:
        return (
            doc_id,
            *counts,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + model_spans,
        )

    expected_pii = (
        build_report_row(1, (1, 1, 0, 0), "email:2:14,ip:2:9", ",phone:43:55"),
        build_report_row(2, (0,) * 4),
        build_report_row(3, (0,) * 4),
    )
    assert_same_rows(queries.personal_data_spans(spark, str(tmp_path)), expected_pii)
    expected_secrets = (
        build_report_row(1, (1, 0, 1), "assign:15:37,hex:21:37"),
        build_report_row(2, (0,) * 3),
        build_report_row(3, (0,) * 3),
    )
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected_secrets)
    groups_df = queries.near_duplicate_groups(spark, str(tmp_path)).filter("doc_id > 1")
    assert_same_rows(
        groups_df, [(2, xxhash.xxh64_hexdigest(b"word", 42), 2), (3, "0" * 16, 3)]
    )


def test_empty_input_returns_same_schema_and_no_rows(spark, small, tmp_path):
    for table in ("documents", "pages", "benchmark"):
        small.read_as_stored(table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )

    def check_query(query) -> None:
        sample_df = query(spark, small.folder)
        empty_df = query(spark, str(tmp_path))
        assert (
            sample_df.dtypes == empty_df.dtypes
            and sample_df.collect()
            and not empty_df.collect()
        )

    run_concurrently(spark, check_query, [*QUERIES, corpus_pipeline.run])


def test_each_pipeline_stage_consumes_previous_stage_output(spark, small, tmp_path):
    benchmark_text = small.read_as_stored("benchmark").first().text
    small.read_as_stored("benchmark").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(n, prose(n, 300), "en", [None, "a", "b"][n % 3]) for n in range(30)]
    rows += [(None, prose(30, 60_000), None, None)]
    # The password is synthetic.
    rows += [
        (40, f"{prose(40, 300)} password=0123456789abcdef01"),
        (50, f"{prose(50, 300)} {benchmark_text}"),
    ]
    rows += [
        rows[0],
        (60, prose(1, 300).upper()),
        (70, prose(70, 300).replace(" ", " | ")),
        *enumerate(EDGE_CASE_TEXTS, 80),
    ]
    corpus = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    corpus.write.parquet(str(tmp_path / "documents.parquet"))

    blocks_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    *filtered_dfs, _ = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    for stage_df, extra_ids in zip(
        filtered_dfs, [[0, 60, 50], [50], [], []], strict=True
    ):
        assert (
            stage_df.dtypes == corpus.dtypes
            and stage_df.filter("n_chars != length(text)").isEmpty()
        )
        assert_same_rows(
            stage_df.select("doc_id"), zip([*range(30), None, 40, *extra_ids])
        )
    assert [
        find_secrets(stage_df).filter("size(spans) > 0").count()
        for stage_df in filtered_dfs[-2:]
    ] == [1, 0]
    assert blocks_df.agg(F.sum("n_words")).first()[0] == pytest.approx(
        31 * 300 + 60_001, abs=2
    )
