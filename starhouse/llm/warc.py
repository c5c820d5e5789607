"""Write WARC archives, normalize them for random access, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
:func:`normalize_archives` decompresses it once and rewrites each record as a separate gzip member,
with a sidecar index of member offsets. Any number of tasks can then read the file in parallel.

Tasks access files through Arrow, so folders must be mounted or on a filesystem that Arrow supports.
"""

import gzip
import hashlib
import io
import json
import posixpath
import string
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    replace,
    sha2,
    sort_array,
    struct,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starhouse.llm.storage import (
    create_file,
    early_shuffle_cleanup,
    create_folder,
    open_file,
)
from starhouse.llm.warc_format import (
    RECORD_END,
    DamagedArchive,
    encode_record,
    parse_fields,
    read_block,
    read_header,
)
from starhouse.operators.frames import repartition_by
from starhouse.operators.skew import lookup
from starhouse.sources.folders import Folder
from starhouse.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_WRITE_RESULT_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_NORMALIZE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    level: int = 6,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new folder, one gzip stream per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is stored as a
    response record and the others as revisit records that refer to it. Rows tied for that ID are all responses,
    and null IDs sort lowest. Null html becomes an empty payload, and a null url becomes about:blank.
    Returns each ``archive`` and its ``records`` count. Empty input produces no archives.
    """
    folder = create_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        archive = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with create_file(f"{folder}/{archive}") as file, gzip.GzipFile(
            "", "wb", level, file, mtime=0
        ) as stream:
            for count, page in enumerate(chain([first_row], rows), 1):
                stream.write(_encode_page_record(page, warc_date))
        yield pa.RecordBatch.from_pylist(
            [{"archive": archive, "records": count}], _WRITE_RESULT_SCHEMA
        )

    with early_shuffle_cleanup(pages.sparkSession):
        return materialize(
            _with_originals(pages, min_revisit_bytes).mapInArrow(
                write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
            )
        )


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 6, strict: bool = True
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in a folder to a new folder, with one gzip member per record and a sidecar index.

    Input files may have one or many gzip members, with arbitrary boundaries. Record bytes and order are
    preserved, and each task buffers one compressed record at a time. A corrupt archive fails the job
    unless ``strict`` is false, in which case the records before the corruption are kept.
    Returns each ``source``, its new ``archive``, its ``records`` count and any ``error``.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(source)
    )
    paths = listing.select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias("path")
    )
    target = create_folder(spark, target)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in _rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalize_file(file["path"], target, level, strict)],
                _NORMALIZE_RESULT_SCHEMA,
            )

    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return materialize(
        partitioned_paths.mapInArrow(
            normalize_partition, from_arrow_schema(_NORMALIZE_RESULT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive, offset, length, record_type, record_id and url of each record in a normalized folder."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    spark: SparkSession,
    folder: str,
    predicate: Column | str = "true",
    split_bytes: int = 2**22,
) -> DataFrame:
    """Read and decompress only the records in a normalized folder whose index rows match ``predicate``.

    Returns ``archive``, ``offset``, the ``fields`` and ``http_fields`` maps keyed by lowercase name, and
    ``payload``. For non-HTTP records, the payload is the entire content block.
    """
    folder = Folder(spark, folder).url()
    filtered_index = (
        read_index(spark, folder)
        .where(predicate)
        .withColumn("split", floor(col("offset") / split_bytes))
    )
    splits = (
        repartition_by(filtered_index, "archive", "split")
        .groupBy("archive", "split")
        .agg(sort_array(collect_list(array("offset", "length"))).alias("members"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _rows(batches):
            records, buffered_bytes = [], 0
            for record in _read_gzip_members(
                folder, split["archive"], split["members"]
            ):
                if buffered_bytes > split_bytes:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
                records.append(record)
                buffered_bytes += len(record["payload"])
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return splits.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for duplicate payloads, the ``original`` page that stores it.

    Groups by digest rather than by the full payload.
    """
    payload = coalesce("html", lit("")).cast("binary")
    digest = when(F.length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    url = make_valid_utf8(coalesce("url", lit("about:blank")))
    hashed_pages = pages.select(
        "page_id", url.alias("url"), payload.alias("payload"), digest.alias("content")
    )
    originals = (
        hashed_pages.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("content").alias("copies"),
        )
        .where("copies > 1")
    )
    return lookup(hashed_pages, materialize(originals.drop("copies")), "content").drop(
        "content"
    )


def _encode_page_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha1(payload).hexdigest()

    def build_record_id(capture: dict) -> str:
        return f"<{uuid5(NAMESPACE_URL, json.dumps([capture['page_id'], capture['url'], warc_date, digest])).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return encode_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=string.punctuation),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _normalize_file(source: str, target: str, level: int, strict: bool) -> dict:
    archive = posixpath.basename(source)
    result = {"source": source, "archive": archive, "records": 0, "error": None}
    # Close the index last so that it never references a missing archive.
    with create_file(f"{target}/{archive}{INDEX_SUFFIX}") as index, create_file(
        f"{target}/{archive}"
    ) as output:
        with open_file(source) as file, gzip.GzipFile(
            mode="rb", fileobj=file
        ) as stream:
            try:
                for fields, member in _iter_gzip_members(stream, level):
                    entry = {
                        "archive": archive,
                        "offset": output.tell(),
                        "length": len(member),
                        "record_type": fields.get("warc-type"),
                        "record_id": fields.get("warc-record-id"),
                        "url": fields.get("warc-target-uri"),
                    }
                    output.write(member)
                    index.write(f"{json.dumps(entry)}\n".encode())
                    result["records"] += 1
            except (DamagedArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
                if strict:
                    raise DamagedArchive(
                        f"{source}, after {result['records']} records: {error}"
                    ) from error
                result["error"] = str(error)
    return result


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, record as a gzip member) for each record in a decompressed stream."""
    while header := read_header(stream):
        fields = parse_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        parts = [
            compressor.compress(chunk)
            for chunk in chain([header], read_block(stream, fields), [RECORD_END])
        ]
        yield fields, b"".join([*parts, compressor.flush()])


def _read_gzip_members(
    folder: str, archive: str, members: list[list[int]]
) -> Iterator[dict]:
    start = members[0][0]
    with open_file(f"{folder}/{archive}") as file:
        compressed = memoryview(file.read_at(sum(members[-1]) - start, start))
    for offset, length in members:
        stream = io.BytesIO(
            zlib.decompress(compressed[offset - start :][:length], _GZIP_WBITS)
        )
        fields = parse_fields(read_header(stream))
        http_header = b""
        payload = b"".join(read_block(stream, fields))
        if fields.get("content-type", "").startswith("application/http"):
            http_header, _, payload = payload.partition(b"\r\n\r\n")
        yield dict(
            zip(
                _RECORD_SCHEMA.names,
                (archive, offset, fields, parse_fields(http_header), payload),
            )
        )


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int = 64) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()
