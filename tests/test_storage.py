"""Tests for tables, CSV I/O and scratch storage. All data is synthetic and some is deliberately malformed."""

import csv
import gzip
import io
import itertools
import random
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from starhouse.sources.csv import CsvTable, read_csv
from starhouse.sources.folders import Folder
from starhouse.sources.lines import number_lines, read_lines
from starhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from starhouse.sources.tables import Partitioning, Table
from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    collect_rows,
    settings,
    stopped_before_publishing,
)

SCHEMA = "id long, shelf string"


@pytest.fixture
def shelves(spark, tmp_path) -> Table:
    table = Table(spark, f"{tmp_path}/shelves", Partitioning("part", col("shelf")))
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    return table


def test_replacing_table_from_itself_preserves_reader_snapshot(shelves):
    snapshot_df = shelves.read()
    shelves.replace(snapshot_df.filter("id > 2"))
    assert collect_rows(shelves.read()) == [(3, "c")]
    assert snapshot_df.count() == 3


def test_failed_or_interrupted_write_leaves_table_unchanged(shelves):
    with pytest.raises(Exception, match="broken row"):
        shelves.replace(
            shelves.read().filter(assert_true(col("id") < 3, "broken row").isNull())
        )
    with stopped_before_publishing("shelves"):
        shelves.replace(shelves.read().limit(1))
    assert (shelves.version(), shelves.read().count()) == (1, 3)


def test_conflicting_concurrent_write_is_rejected(spark, shelves):
    def merge_with_concurrent_write(existing_df):
        Table(spark, shelves.path).replace(existing_df)
        return existing_df

    with pytest.raises(FileExistsError):
        shelves.rewrite(shelves.read(), merge_with_concurrent_write)


def test_appends_match_columns_by_name_and_can_be_compacted(spark, shelves):
    for i in range(4, 9):
        shelves.append(
            create_df(spark, "shelf string, id int", [("a", i)]), batch=str(i)
        )
    assert (shelves.version(), len(shelves.folders())) == (6, 8)
    shelves.compact()
    assert (shelves.last_batch(), len(shelves.folders())) == ("8", 3)
    assert sorted(row.id for row in shelves.read(["a"]).collect()) == [1, 4, 5, 6, 7, 8]


def test_rewrite_replaces_only_affected_partitions_and_can_empty_them(shelves):
    folder_a, folder_b, folder_c = shelves.folders()
    assert shelves.rewrite(shelves.read().filter("id = 2"), lambda df: df.limit(0)) == [
        "b"
    ]
    assert_same_rows(shelves.read(), [(1, "a"), (3, "c")])
    assert {folder_a, folder_c} <= set(shelves.folders())
    assert shelves.superseded_folders() == [folder_b]
    assert Path(folder_b).exists()


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_rewrite_files_retains_unaffected_files_in_same_folder(
    spark, tmp_path, is_partitioned
):
    partitioning = Partitioning("part", col("shelf")) if is_partitioned else None
    table = Table(spark, f"{tmp_path}/a=b c", partitioning, "default.patched_shelves")
    rows = [(row_id, "ab"[row_id % 2]) for row_id in range(8)]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        table.replace(create_df(spark, SCHEMA, rows))
    files_before = set(table.read().inputFiles())
    for deleted_id in (0, 2):
        table.rewrite_files(
            lambda df: df.filter(col("id") == deleted_id), lambda df: df.limit(0)
        )
        rows.remove((deleted_id, "a"))
        assert_same_rows(table.read(), rows)
        assert_same_rows(spark.table("patched_shelves"), rows)
    assert len(files_before - set(table.read().inputFiles())) == 2
    assert_same_rows(
        spark.read.parquet(*table.superseded_folders()).select("id"), [(0,), (2,)]
    )


def test_catalog_table_reflects_every_write(spark, tmp_path):
    table = Table(
        spark,
        f"{tmp_path}/with space",
        Partitioning("part", col("shelf")),
        "default.followed_shelves",
    )
    for rows in ([(1, "a"), (2, "b")], [], [(3, "c")]):
        table.replace(create_df(spark, SCHEMA, rows))
        assert_same_rows(spark.table("followed_shelves"), rows)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/nothing").read()


@pytest.mark.parametrize("keep_empty_text", [False, True])
def test_csv_round_trips_special_characters(spark, tmp_path, keep_empty_text):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "a", "\U0001f600"]
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product(alphabet, repeat=length)
        ),
    ]
    schema = {"first": "string", "id": "bigint", "last": "string"}
    table = CsvTable(
        spark, str(tmp_path), "texts", schema, keep_empty_text=keep_empty_text
    )
    table.replace(
        create_df(
            spark, schema, [(text, row_id, text) for row_id, text in enumerate(texts)]
        )
    )
    expected_texts = texts if keep_empty_text else [text or None for text in texts]
    assert_same_rows(
        table.read(),
        [(text, row_id, text) for row_id, text in enumerate(expected_texts)],
    )


def test_csv_table_reads_latest_external_file_or_write(spark, tmp_path):
    source_csv = "\ufeffuntil,is_open\r\n9999-12-31,True\r\n2026-01-02,False"
    (tmp_path / "doors.csv").write_bytes(source_csv.encode())
    table = CsvTable(
        spark, str(tmp_path), "doors", {"until": "date", "is_open": "boolean"}
    )
    assert collect_rows(table.read()) == [(date.max, True), (date(2026, 1, 2), False)]
    table.replace(table.read().filter("is_open"))
    (part_file,) = (tmp_path / "doors.csv").glob("part-*.csv")
    assert part_file.read_text() == "until,is_open\n9999-12-31,True\n"
    assert [
        backup.read_bytes() for backup in tmp_path.glob("_previous/doors.csv/2*")
    ] == [source_csv.encode()]

    (tmp_path / "doors.csv").rename(tmp_path / "yesterday")
    (tmp_path / "doors.csv").write_text("until,is_open\n,False")
    assert collect_rows(table.read()) == [(None, False)]


@pytest.mark.parametrize("renames", [0, 1, 2, 3])
def test_interrupted_csv_write_leaves_old_or_new_version(spark, tmp_path, renames):
    table = CsvTable(spark, str(tmp_path), "ids", {"id": "bigint"})
    original_move = Folder.move
    table.replace(spark.range(1))
    allowed_moves = iter(range(renames))

    def move_until_interrupted(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with mock.patch.object(Folder, "move", move_until_interrupted), pytest.raises(
        InterruptedError
    ):
        table.replace(spark.range(2))
    expected_count = 2 if renames == 3 else 1
    assert table.read().count() == expected_count
    table.replace(table.read().union(spark.range(5)))
    assert spark.read.csv(table.path, header=True).count() == expected_count + 5


def test_csv_writes_doubles_without_scientific_notation_or_precision_loss(
    spark, tmp_path
):
    price_strings = [
        "12000000.0",
        "0.0005",
        "-123456789.123456",
        "-0.0000030000000000000005",
        "1" + "0" * 30 + ".0",
        "2.5",
    ]
    table = CsvTable(spark, str(tmp_path), "prices", {"price": "double"})
    table.replace(create_df(spark, table.types, zip(map(float, price_strings))))
    assert_same_rows(spark.read.csv(table.path, header=True), zip(price_strings))


@pytest.mark.parametrize(
    "content",
    ["day,id\n1,2026-01-02\n", "id,day\n1,02-01-2026\n", "id,day\none,2026-01-02\n"],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="Malformed"):
        read_csv(
            spark, f"{tmp_path}/bad.csv", {"id": "bigint", "day": "date"}
        ).collect()


def test_read_csv_infers_schema_and_parses_null_markers(spark, tmp_path):
    (tmp_path / "free.csv").write_text("id,price,note\n1,2.5,NA\n2,3,fine\n")
    df = read_csv(spark, f"{tmp_path}/free.csv", null_markers=["NA"])
    assert collect_rows(df) == [(1, 2.5, None), (2, 3.0, "fine")]


@pytest.mark.parametrize("task_bytes", ["300", "128m"])
def test_read_csv_is_independent_of_split_size(spark, tmp_path, task_bytes):
    schema = {"id": "bigint", "note": "string"}
    (tmp_path / "mixed.csv").write_bytes(
        b"id,note\n" + b'1,y\r\n2,a\rb\n\n3,"c\r"\n4,55"\n' * 50
    )
    (tmp_path / "spaces.csv").write_bytes(b"id,note\n" + b"1,y\n" * 200 + b"  \n")
    (tmp_path / "open.csv").write_bytes(b'id,note\n0,"y\n' + b"1,y\n" * 200)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        mixed_df = read_csv(spark, f"{tmp_path}/mixed.csv", schema)
        assert_same_rows(mixed_df, [(1, "y"), (2, "a\rb"), (3, "c\r"), (4, '55"')] * 50)
        for name, expected_error in (
            ("spaces", "Malformed"),
            ("open", "open.csv never ends"),
        ):
            with pytest.raises(Exception, match=expected_error):
                read_csv(spark, f"{tmp_path}/{name}.csv", schema).collect()


def test_large_multiline_csv_is_split_across_partitions_and_preserves_order(
    spark, tmp_path, like_a_cluster
):
    rng = random.Random(0)

    def generate_field() -> str:
        quoted = "".join(
            rng.choices(
                ['""', ",", "\n", "\n", "\r", "a"], k=rng.choice([0, 1, 2, 3, 5, 40])
            )
        )
        return rng.choice([f'"{quoted}"', f'"{quoted}"', "plain", '5" nail', '55"', ""])

    content = (
        "".join(f"{generate_field()},{generate_field()}\n" for _ in range(800))
        + '"'
        + "\n" * 1000
        + '",last\na,b'
    )
    (tmp_path / "large.csv").write_bytes(f"a,b\n{content}".encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert largest_partition_share(read_lines(spark, str(tmp_path))) < 0.3
        df = read_csv(
            spark,
            f"{tmp_path}/large.csv",
            {"a": "string", "b": "string"},
            position="position",
        )
    expected = [
        (a or None, b or None) for a, b in csv.reader(io.StringIO(content, newline=""))
    ]
    assert collect_rows(df.orderBy("position").drop("position")) == expected
    assert largest_partition_share(df) < 0.3


def test_file_position_orders_rows_across_splits_and_files(spark, tmp_path):
    for name, ids in (("part-10", range(500, 1000)), ("part-9", range(500))):
        (tmp_path / f"{name}.csv").write_text("\n".join(["id", *map(str, ids)]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        ordered_df = read_csv(
            spark, str(tmp_path), {"id": "bigint"}, position="position"
        ).orderBy("position")
        assert [row.id for row in ordered_df.collect()] == list(range(1000))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}\r" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "in box").mkdir()
    (tmp_path / "in box" / "a+b 1%.csv").write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"only"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        numbered_df = number_lines(read_lines(spark, str(tmp_path)), str(tmp_path))
    expected = [
        ("in box/a+b 1%.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(numbered_df, [*expected, ("packed.csv.gz", 1, "only")])


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_folder = Path(urlparse(create_scratch_folder(spark, "test")).path)
        assert scoped_folder.exists()
    assert not scoped_folder.exists()
    assert outer_df.count() == 3


def test_scratch_folder_uses_directory_from_session_config(spark, tmp_path):
    with mock.patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        folder = create_scratch_folder(spark, "test")
    assert Path(urlparse(folder).path).parent == tmp_path


def test_scratch_folder_requires_shared_storage_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")
