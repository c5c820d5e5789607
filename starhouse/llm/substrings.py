"""Exact substring deduplication against earlier documents, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so passages are routed by *anchor*.
A window's anchor is its minimizer, the minimum hash of its word n-grams, so equal windows have equal anchors.
The earliest document containing an anchor is its *holder*. Holders are indexed in shards, and later documents
query the shards of their anchors' holders. The resulting matching statistics identify the duplicates.

An unmatched window may still duplicate a window of another document that is not a holder. In that case
both are unmatched, so the search is repeated on the few remaining passages, with whole windows as anchors.
Hashes are only used for routing, so collisions do not affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from starhouse.llm.fm_index import FmIndex
from starhouse.llm.storage import early_shuffle_cleanup
from starhouse.llm.text import (
    Words,
    map_texts,
    offsets,
    runs,
    sanitize_text,
    word_start_offsets,
)
from starhouse.operators.frames import union_all
from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A passage is a slice of a document starting at word ``offset``. ``version`` is the hash of the
# document's full text and distinguishes rows with the same id.
_PASSAGE_SCHEMA = (
    "doc_id bigint, version bigint, offset bigint, n_words bigint, text string"
)
_ROUTED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "version", "offset", "n_words"), pa.int64()),
        "text": pa.string(),
        "holder": pa.int64(),
    }
)


def find_duplicate_intervals(
    documents: DataFrame,
    window: int = 13,
    anchor_words: int = 6,
    shard_words: int = 10**6,
) -> DataFrame:
    """Find word intervals in which every run of ``window`` words also occurs in a document with a lower id.

    Returns ``doc_id``, the text's ``version`` hash, and the word range [``start``, ``stop``). Intervals may
    overlap. ``anchor_words`` and ``shard_words`` only affect how the work is partitioned.
    """
    passages = (
        _with_version_hash(documents)
        .filter("doc_id IS NOT NULL")
        .withColumn("offset", lit(0).cast("bigint"))
    )
    matches = []
    with early_shuffle_cleanup(documents.sparkSession):
        while not matches or not passages.isEmpty():
            ngram_size = window if matches else min(anchor_words, window)
            routed = _route_passages(
                passages,
                partial(
                    _find_anchors, window=window, phrase=ngram_size, seed=len(matches)
                ),
            )
            results = materialize(_search_shards(routed, window, shard_words))
            matches.append(results.filter("text IS NULL"))
            passages = results.filter("text IS NOT NULL").drop("n_words")
    return union_all(matches).selectExpr(
        "doc_id", "version", "offset AS start", "offset + n_words AS stop"
    )


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 13,
    anchor_words: int = 6,
    shard_words: int = 10**6,
) -> DataFrame:
    """Remove the intervals that :func:`find_duplicate_intervals` finds in the original (doc_id, text) rows.

    Returns doc_id, n_words, n_removed and the remaining ``text``, with its line breaks preserved, for every row.
    Null text is treated as empty. Repeats within a single text are kept. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    intervals = find_duplicate_intervals(documents, window, anchor_words, shard_words)
    by_text = intervals.groupBy("doc_id", "version").agg(
        collect_set(array("start", "stop")).alias("intervals")
    )
    remove_udf = arrow_udf(
        _remove_intervals, "n_words bigint, n_removed bigint, text string"
    )
    joined = _with_version_hash(documents).join(by_text, ["doc_id", "version"], "left")
    return joined.select("doc_id", remove_udf("text", "intervals").alias("cut")).select(
        "doc_id", "cut.*"
    )


def _with_version_hash(documents: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("bigint")
    return documents.select(
        doc_id, xxhash64("text").alias("version"), sanitize_text("text").alias("text")
    )


def _route_passages(passages: DataFrame, find_anchors: partial) -> DataFrame:
    """Return the passage slices whose anchors occur in multiple documents, each tagged with its ``holder``."""
    spark = passages.sparkSession
    path = f"{create_scratch_folder(spark, 'passages')}/data"
    anchors = map_texts(
        "text", find_anchors, "array<struct<anchor: bigint, start: int, n_words: int>>"
    )
    with scratch_scope():
        anchored = materialize(passages.select("doc_id", "offset", inline(anchors)))
        holders = anchored.groupBy("anchor").agg(
            F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")
        )
        shared_anchors = materialize(holders.filter("holder < last").drop("last"))
        routes = materialize(
            lookup(anchored, shared_anchors, "anchor", "inner")
            .groupBy("doc_id", "offset")
            .agg(
                flatten(collect_set(array("holder", "start", "n_words"))).alias(
                    "routes"
                )
            )
        )
        parts = passages.join(routes, ["doc_id", "offset"]).mapInArrow(
            _extract_routed_parts, f"{_PASSAGE_SCHEMA}, holder bigint"
        )
        parts.write.parquet(path)
    return spark.read.schema(parts.schema).parquet(path)


def _search_shards(routed: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Split non-holder passages into matched parts (with null text) and unmatched parts.

    Hot shards that receive more than ``shard_words`` query words, e.g. for a common licence, are replicated.
    """
    num_shards = max(
        math.ceil(routed.agg(zeroifnull(F.sum("n_words"))).first()[0] / shard_words), 1
    )
    sharded = routed.withColumn("shard", pmod(xxhash64("holder"), lit(num_shards)))
    is_indexed = col("doc_id") == col("holder")
    replicas = (
        sharded.filter(~is_indexed)
        .groupBy("shard")
        .agg(ceil(F.sum("n_words") / shard_words).alias("count"))
    )
    num_replicas = coalesce("count", lit(1))
    replica_ids = when(is_indexed, sequence(lit(0), num_replicas - 1)).otherwise(
        array(pmod(xxhash64("doc_id", "offset"), num_replicas))
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    replicated = lookup(
        sharded, materialize(replicas.filter("count > 1")), "shard"
    ).withColumn("replica", explode(replica_ids))
    return replicated.groupBy("shard", "replica").applyInArrow(search, _PASSAGE_SCHEMA)


def _find_anchors(texts: pa.Array, window: int, phrase: int, seed: int) -> pa.ListArray:
    """Return each text's runs of consecutive windows with the same ``anchor``, and the word ranges they cover."""
    words = Words.of(texts)
    encoded = words.values.dictionary_encode()
    digests = [
        xxhash.xxh3_64_intdigest(word, seed)
        for word in encoded.dictionary.cast(pa.binary()).to_numpy(False)
    ]
    word_hashes = np.pad(
        np.array(digests, np.uint64)[encoded.indices.to_numpy()], (0, window)
    )
    ngram_hashes = word_hashes.copy()
    for step in range(1, phrase):
        ngram_hashes[:-step] = (
            ngram_hashes[:-step] * _ODD_MULTIPLIER + word_hashes[step:]
        )
    min_hashes = ngram_hashes.copy()
    for step in range(1, window - phrase + 1):
        np.minimum(min_hashes[:-step], ngram_hashes[step:], out=min_hashes[:-step])

    text_idx, starts = words.windows(window)
    anchors = min_hashes[starts].view(np.int64)
    run_starts, run_lengths = runs(text_idx, anchors)
    fields = [
        anchors[run_starts],
        starts[run_starts] - words.bounds[text_idx[run_starts]],
        run_lengths + window - 1,
    ]
    list_offsets = offsets(np.bincount(text_idx[run_starts], minlength=len(texts)))
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, ["anchor", "start", "n_words"])
    )


def _extract_routed_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the text for each route, merging overlapping or adjacent routes to the same holder."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(max_chunksize=256):
            parts = []
            for passage, routes in zip(
                chunk.drop_columns("routes").to_pylist(), chunk["routes"]
            ):
                text = passage["text"].encode()
                byte_offsets = word_start_offsets(text)
                for holder, start, stop in _merge_routes(
                    routes.values.to_numpy(), len(byte_offsets) - 1
                ):
                    part = {
                        "offset": passage["offset"] + start,
                        "n_words": stop - start,
                        "holder": holder,
                    }
                    parts.append(
                        passage
                        | part
                        | {"text": text[byte_offsets[start] : byte_offsets[stop]]}
                    )
            yield pa.RecordBatch.from_pylist(parts, _ROUTED_SCHEMA)


def _merge_routes(routes: np.ndarray, n_words: int) -> list[tuple[int, int, int]]:
    """Merge overlapping or adjacent routes per holder and clip them to the text's length.

    Rows with the same id receive each other's routes, which is harmless after clipping.
    """
    merged = []
    for holder, start, size in sorted(routes.reshape(-1, 3).tolist()):
        if merged and merged[-1][0] == holder and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], start + size)
        else:
            merged.append([holder, start, start + size])
    return [
        (holder, start, min(stop, n_words))
        for holder, start, stop in merged
        if start < n_words
    ]


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    is_indexed = pc.equal(shard["doc_id"], shard["holder"])
    indexed = shard.filter(is_indexed)
    queries = shard.filter(pc.invert(is_indexed))
    index = FmIndex(
        Words.of(indexed["text"].combine_chunks()),
        indexed["doc_id"].to_numpy(),
        longest=window,
    )
    words = Words.of(queries["text"].combine_chunks())
    match_lengths = index.matching_statistics(words, queries["doc_id"].to_numpy())

    passage_idx, starts = words.windows(window)
    run_starts, sizes = runs(passage_idx, match_lengths[starts] >= window)
    passage_idx, starts, sizes = (
        passage_idx[run_starts],
        starts[run_starts],
        sizes + window - 1,
    )
    unmatched_texts = [
        (
            None
            if match_lengths[start] >= window
            else " ".join(words.values.slice(start, size).to_numpy(False))
        )
        for start, size in zip(starts, sizes)
    ]
    return pa.table(
        {
            "doc_id": queries["doc_id"].take(passage_idx),
            "version": queries["version"].take(passage_idx),
            "offset": queries["offset"].to_numpy()[passage_idx]
            + starts
            - words.bounds[passage_idx],
            "n_words": sizes,
            "text": pa.array(unmatched_texts, pa.string()),
        }
    )


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    results = []
    for text, text_intervals in zip(texts.cast(pa.binary()), intervals):
        text = text.as_py()
        byte_offsets = word_start_offsets(text)
        n_words, bounds = len(byte_offsets) - 1, []
        for start, stop in sorted(text_intervals.as_py() or []):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], stop)
            else:
                bounds += [start, stop]
        keep_ranges = list(pairwise([0, *byte_offsets[bounds], len(text)]))[::2]
        results.append(
            (
                n_words,
                sum(bounds[1::2]) - sum(bounds[::2]),
                b"".join(text[a:b] for a, b in keep_ranges),
            )
        )
    return pa.array(
        results,
        pa.struct(
            {"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()}
        ),
    )
