"""Queries that run the operators on a directory of corpus tables, each covering every row of its input table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    length,
    sha1,
    sha2,
    substring_index,
    transform,
    when,
)

from starhouse.llm import labelers, secret_scan, warc
from starhouse.llm.decontamination import find_leaks, split_questions_and_answers
from starhouse.llm.mixing import assign_weights_round_robin, mix_sources
from starhouse.llm.personal_data import find_personal_data
from starhouse.llm.quality import evaluate_quality
from starhouse.llm.simhash import group_near_duplicates
from starhouse.llm.substrings import remove_duplicate_substrings
from starhouse.llm.text import normalize_whitespace
from starhouse.llm.url_filter import DigestArray, classify_urls, store_rules
from starhouse.operators.frames import create_literal_df
from starhouse.sources.inputs import Inputs
from starhouse.sources.scratch import create_scratch_folder, scratch_scope

SOURCE_WEIGHTS = (5, 2, 1)

SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Adult, advertising, gambling and spam sites in the sample crawl. Production runs use a published blocklist.
BLOCKLIST = tuple(
    (f"{site}.example.{tld}", "", "block")
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC archives, make the archives seekable, then read back and summarize each record."""
    seekable_path = f"{create_scratch_folder(spark, 'archives')}/seekable"
    with scratch_scope():
        monolithic_path = f"{create_scratch_folder(spark, 'archives')}/monolithic"
        # Use the fastest compression level because these files are read once and then deleted.
        warc.write_archives(_read(spark, sf_dir, "pages"), monolithic_path, level=1)
        warc.normalize_archives(spark, monolithic_path, seekable_path)

    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    size = when(
        is_revisit, col("http_fields")["content-length"].cast("bigint")
    ).otherwise(length("payload"))
    digest = when(
        is_revisit, substring_index(fields["warc-payload-digest"], ":", -1)
    ).otherwise(sha1("payload"))
    return warc.read_records(spark, seekable_path).select(
        fields["page-id"].cast("bigint").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the fixed-pattern matches."""
    return _build_span_report(
        find_personal_data(_read(spark, sf_dir, "documents")), labelers.PATTERN_KINDS
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the blocklist."""

    def build_digest_array(rules: Sequence[tuple[str, str, str]]) -> DigestArray:
        rules_df = create_literal_df(
            spark, rules, dict.fromkeys(("host", "path", "verdict"), "string")
        )
        return store_rules(
            rules_df, f"{create_scratch_folder(spark, 'rules')}/digests"
        ).copied_to_executors(spark)

    return classify_urls(
        _read(spark, sf_dir, "pages"),
        build_digest_array(SITE_RULES),
        build_digest_array(BLOCKLIST),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier 13-grams, and hash the remaining text."""
    deduplicated_df = remove_duplicate_substrings(_read(spark, sf_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row for each document and benchmark item it contains."""
    return find_leaks(
        _read(spark, sf_dir, "documents"),
        split_questions_and_answers(_read(spark, sf_dir, "benchmark")),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words taken from each document when mixing sources by ``SOURCE_WEIGHTS``."""
    documents = _read(spark, sf_dir, "documents")
    return mix_sources(
        documents, assign_weights_round_robin(documents, SOURCE_WEIGHTS)
    ).documents


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the rules it violates."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_quality(_read(spark, sf_dir, "documents"))
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("reasons"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-pattern matches."""
    return _build_span_report(
        secret_scan.find_secrets(_read(spark, sf_dir, "documents")),
        secret_scan.PATTERN_KINDS,
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(_read(spark, sf_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return Inputs(spark, sf_dir).read_as_stored(table)


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.score.isNull())
    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
