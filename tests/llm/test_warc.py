import gzip
import io
from pathlib import Path

import pytest

from starhouse.llm.warc import (
    INDEX_SUFFIX,
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from starhouse.llm.warc_format import (
    DamagedArchive,
    encode_record,
    parse_fields,
    read_block,
    read_header,
)
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic records, including one whose payload looks like another WARC record.
RECORDS = [
    encode_record({"WARC-Type": "warcinfo"}, b"software: test"),
    encode_record(
        {"WARC-Type": "resource"}, encode_record({"WARC-Type": "decoy"}, b"\0\xff")
    ),
    encode_record({"WARC-Type": "resource"}, b""),
    encode_record({"WARC-Type": "resource"}, prose(0, 400_000).encode()),
    *[
        encode_record({"WARC-Type": "metadata"}, prose(seed, 50).encode())
        for seed in range(40)
    ],
]


def write_archive_folder(tmp_path: Path, **archives: bytes) -> str:
    (tmp_path / "in put+1").mkdir()
    for name, content in archives.items():
        (tmp_path / "in put+1" / f"{name}.warc.gz").write_bytes(content)
    return str(tmp_path / "in put+1")


def test_writes_one_gzip_member_per_record_at_indexed_offset(spark, tmp_path):
    uncompressed = b"".join(RECORDS)
    split_mid_record = gzip.compress(uncompressed[:50]) + gzip.compress(
        uncompressed[50:]
    )
    source = write_archive_folder(
        tmp_path,
        whole=gzip.compress(uncompressed),
        cut=split_mid_record,
        empty=gzip.compress(b""),
    )
    target = tmp_path / "out put"

    result_df = normalize_archives(spark, source, str(target)).drop("source")

    assert_same_rows(
        result_df,
        [
            ("whole.warc.gz", 44, None),
            ("cut.warc.gz", 44, None),
            ("empty.warc.gz", 0, None),
        ],
    )
    index = read_index(spark, str(target)).orderBy("offset").collect()
    for name in ("whole.warc.gz", "cut.warc.gz"):
        archive_bytes = (target / name).read_bytes()
        members = [
            archive_bytes[row.offset :][: row.length]
            for row in index
            if row.archive == name
        ]
        assert (
            list(map(gzip.decompress, members)) == RECORDS
            and b"".join(members) == archive_bytes
        )
        assert (target / f"{name}{INDEX_SUFFIX}").exists()


def test_splits_archive_across_tasks_and_reads_only_matching_records(spark, tmp_path):
    target = str(tmp_path / "out")
    normalize_archives(
        spark,
        write_archive_folder(tmp_path, one=gzip.compress(b"".join(RECORDS))),
        target,
    )
    records_df = read_records(
        spark, target, "record_type = 'metadata'", split_bytes=500
    )
    rows = records_df.selectExpr("payload", "spark_partition_id() AS task").collect()
    assert sorted(row.payload.decode() for row in rows) == sorted(
        prose(seed, 50) for seed in range(40)
    )
    assert len({row.task for row in rows}) > 3


def test_corruption_raises_in_strict_mode_and_skips_rest_of_file_otherwise(
    spark, tmp_path
):
    # Deliberately corrupted archives.
    valid_prefix = b"".join(RECORDS[:3])
    truncated = gzip.compress(valid_prefix + RECORDS[3])[:-1000]
    source = write_archive_folder(
        tmp_path,
        truncated=truncated,
        junk=gzip.compress(valid_prefix + b"junk"),
        plain=valid_prefix,
    )
    with pytest.raises(Exception, match="DamagedArchive"):
        normalize_archives(spark, source, str(tmp_path / "strict"))
    result_df = normalize_archives(
        spark, source, str(tmp_path / "lenient"), strict=False
    )
    recovered_df = result_df.filter("error IS NOT NULL").select("archive", "records")
    assert_same_rows(
        recovered_df,
        [("truncated.warc.gz", 3), ("junk.warc.gz", 3), ("plain.warc.gz", 0)],
    )
    assert read_records(spark, str(tmp_path / "lenient")).count() == 6


def test_pages_round_trip_and_large_duplicates_become_revisits_of_last_page(
    spark, tmp_path, like_a_cluster
):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    tied_html = prose(1, 300_000)
    pages = [
        (1, "http://a/\r\nWARC-Type: x", large_html),
        (9, "http://b", large_html),
        (None, None, large_html),
    ]
    pages += [
        (2, "u", small_html),
        (3, "u", small_html),
        (4, "u", None),
        (5, "u", "\r\n\r\n"),
        (6, "u", tied_html),
        (6, "u", tied_html),
    ]
    write_archives(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages)),
        str(tmp_path / "a"),
    )
    normalize_archives(spark, str(tmp_path / "a"), str(tmp_path / "b"))

    records = read_records(spark, str(tmp_path / "b")).collect()

    responses = {
        row.fields["warc-record-id"]: row
        for row in records
        if row.fields["warc-type"] == "response"
    }
    restored = [
        (
            row.fields.get("page-id"),
            responses.get(row.fields.get("warc-refers-to"), row).payload.decode(),
        )
        for row in records
    ]
    assert_same_rows(
        restored, [(page_id and str(page_id), html or "") for page_id, _, html in pages]
    )
    revisits = [row for row in records if row.fields["warc-type"] == "revisit"]
    assert {
        (
            row.fields["warc-target-uri"],
            row.fields["refers-to-page-id"],
            len(row.payload),
        )
        for row in revisits
    } == {
        ("http://a/%0D%0AWARC-Type:%20x", "9", 0),
        ("about:blank", "9", 0),
    }


def test_write_archives_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, PAGE_SCHEMA, []), str(tmp_path))


def test_unfolds_header_fields_and_requires_content_length():
    stream = io.BytesIO(b"\r\nWARC/1.0\r\nLong-Field: one\r\n\ttwo: three\r\n\r\n")
    fields = parse_fields(read_header(stream))
    assert fields == {"long-field": "one two: three"}
    with pytest.raises(DamagedArchive):
        list(read_block(stream, fields))
