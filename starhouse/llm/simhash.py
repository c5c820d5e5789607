"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming radius share a variant that is within half that radius of both.
Each fingerprint is therefore expanded to all variants in its half-radius Hamming ball, and equal variants
are grouped. At radius 4 that is 2,081 variants per fingerprint, too many to shuffle individually. Instead,
each shuffled row holds a bit prefix (``stem``) representing all of the fingerprint's variants with that prefix.
The receiving task enumerates them. Prefixes are extended wherever a task would get too many variants.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from starhouse.llm.storage import early_shuffle_cleanup
from starhouse.llm.text import Words, map_texts, offsets, runs, segment_indices
from starhouse.operators.dedup import first_per_key
from starhouse.operators.frames import repartition_by, union_all
from starhouse.operators.graph import connected_components
from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_STEM_STEP = 8
_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of all shingles, including repeats.

    ASCII letters are lowercased. A text shorter than a shingle forms one shingle, and a text with no words gives 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts are connected if their fingerprints differ in at most ``radius`` bits; null and empty texts all match.
    The row count is preserved. A shared id does not connect rows, and a group with only null ids has a null component.
    """
    hashed = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    component_ids = _find_group_representatives(
        hashed, "doc_id", radius
    ).withColumnRenamed("first", "component_id")
    return lookup(hashed, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`group_near_duplicates` group, choosing the lowest id (nulls last).

    Ties between rows with the same id are broken deterministically by their values.
    """
    identity = struct(
        isnull("doc_id").alias("lacks_id"), "doc_id", xxhash64("text").alias("text")
    )
    hashed = documents.select(
        identity.alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    retained_keys = (
        _find_group_representatives(hashed, "identity", radius)
        .select(col("first").alias("identity"))
        .distinct()
    )
    # After an inner join, unlike a semi join, Spark knows that the rows are already partitioned by identity.
    rows = documents.select(identity.alias("identity"), struct("*").alias("row")).join(
        retained_keys, "identity"
    )
    return first_per_key(
        rows, ["identity"], [col("row").dropFields("text").cast("string")]
    ).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 4, variants_per_task: int = 2**22
) -> DataFrame:
    """Return unique edges (``a``, ``b``) between distinct ``fingerprint`` values within the Hamming radius.

    The edges give the same connected components as all such pairs would, but omit most pairs in dense clusters.
    """
    half_radius = math.ceil(radius / 2)
    if half_radius and variants_per_task < _hamming_ball_size(
        _FINGERPRINT_BITS, half_radius
    ):
        raise ValueError(
            f"A task must hold the {_hamming_ball_size(_FINGERPRINT_BITS, half_radius)} variants of one fingerprint."
        )
    remaining_flips = half_radius - bit_count(
        col("fingerprint").bitwiseXOR(col("variant"))
    )
    pending = fingerprints.select("fingerprint", col("fingerprint").alias("variant"))
    finalized = []
    for suffix_bits in range(_FINGERPRINT_BITS - _STEM_STEP, -1, -_STEM_STEP):
        flip_masks = array(
            *[
                lit(_generate_bit_masks(_STEM_STEP, r).view(np.int64))
                for r in range(half_radius + 1)
            ]
        )
        variant = (
            col("variant").bitwiseXOR(shiftleft("flip", suffix_bits)).alias("variant")
        )
        prefixes = pending.select(
            "*", explode(flip_masks[remaining_flips]).alias("flip")
        ).select(
            "fingerprint",
            variant,
            lit(suffix_bits).alias("free"),
            shiftright(variant, suffix_bits).alias("stem"),
        )
        variant_count = F.sum(
            lit([_hamming_ball_size(suffix_bits, r) for r in range(half_radius + 1)])[
                remaining_flips
            ]
        )
        prefix_loads = prefixes.groupBy("stem").agg(variant_count.alias("load"))
        hot_prefixes = materialize(
            prefix_loads.filter(col("load") > variants_per_task).select("stem")
        )
        if hot_prefixes.isEmpty():
            finalized.append(prefixes)
            break
        finalized.append(lookup(prefixes, hot_prefixes, "stem", "anti"))
        pending = materialize(
            lookup(prefixes, hot_prefixes, "stem", "semi").select(
                "fingerprint", "variant"
            )
        )

    def find_pairs(prefix_group: pa.Table) -> pa.Table:
        return _find_colliding_pairs(prefix_group, radius)

    by_prefix = repartition_by(union_all(finalized), "free", "stem").groupBy(
        "free", "stem"
    )
    return by_prefix.applyInArrow(find_pairs, "a bigint, b bigint")


def compress_edges(links: DataFrame, edges_per_task: int = 2**20) -> DataFrame:
    """Hash-partition the edges and rewrite each partition's components as star graphs, preserving connectivity.

    This eliminates most connected-components iterations, each of which takes several shuffles.
    """
    links = materialize(links)
    num_buckets = max(math.ceil(links.count() / edges_per_task), 1)
    by_bucket = links.withColumn(
        "share", pmod(xxhash64("a", "b"), lit(num_buckets))
    ).groupBy("share")
    return by_bucket.applyInArrow(_to_star_edges, links.schema)


def _find_group_representatives(
    hashed: DataFrame, order_col: str, radius: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the minimum ``order_col`` value in its component."""
    with early_shuffle_cleanup(hashed.sparkSession):
        nodes = materialize(
            hashed.groupBy("fingerprint").agg(F.min(order_col).alias("first"))
        )
        edges = compress_edges(find_near_duplicate_edges(nodes, radius))
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        connected_nodes = materialize(nodes.join(components, "fingerprint"))
        representatives = connected_nodes.groupBy("component").agg(
            F.min("first").alias("first")
        )
        grouped = lookup(
            connected_nodes.select("fingerprint", "component"),
            representatives,
            "component",
        ).drop("component")
        return materialize(
            nodes.join(connected_nodes, "fingerprint", "anti").unionByName(grouped)
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words.values)], words.values), " "
    )
    joined = joined.cast(pa.binary())[0].as_py()
    word_offsets = offsets(pc.binary_length(words.values).to_numpy() + 1)

    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_idx, positions = segment_indices(shingle_counts)
    word_idx = words.bounds[text_idx] + positions
    starts = word_offsets[word_idx]
    ends = (
        word_offsets[np.minimum(word_idx + shingle_words, words.bounds[text_idx + 1])]
        - 1
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (
            hash_fn(joined[start:end], _SEED)
            for start, end in zip(starts.data, ends.data)
        ),
        np.uint64,
    )

    has_words = shingle_counts > 0
    shingle_offsets = offsets(shingle_counts[has_words])[:-1]
    result = np.zeros(len(texts), np.uint64)
    for bit in range(_FINGERPRINT_BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        result[has_words] |= (2 * votes > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return result.view(np.int64)


def _find_colliding_pairs(prefix_group: pa.Table, radius: int) -> pa.Table:
    """Pair each fingerprint with the smallest one sharing a variant, then deduplicate and verify the distance.

    A pair collides at several variants, and is emitted only for the one obtained by flipping the lower half
    of the differing bits in the smaller fingerprint. If an even smaller fingerprint shares that variant,
    both are within the radius of it, so by induction they stay connected.
    """
    variants, fingerprints = _find_shared_variants(prefix_group, math.ceil(radius / 2))
    order = np.lexsort(
        (
            fingerprints,
            np.bitwise_count(variants ^ fingerprints) > radius // 2,
            variants,
        )
    )
    variants = variants[order]
    members = fingerprints[order]
    run_starts, run_lengths = runs(variants)
    hubs = np.repeat(members[run_starts], run_lengths)

    distance = np.bitwise_count(hubs ^ members)
    hub_flips = hubs ^ variants
    member_flips = members ^ variants
    is_midpoint = (np.bitwise_count(hub_flips) == distance // 2) & (
        hub_flips < (member_flips & -member_flips)
    )
    is_edge = is_midpoint & (hubs < members) & (distance <= radius)
    return pa.table(
        {"a": hubs[is_edge].view(np.int64), "b": members[is_edge].view(np.int64)}
    )


def _find_shared_variants(
    prefix_group: pa.Table, half_radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel (variant, fingerprint) arrays for this prefix's variants shared by multiple fingerprints."""
    fingerprints, base_variants = (
        prefix_group[name].to_numpy().view(np.uint64)
        for name in ("fingerprint", "variant")
    )
    remaining_flips = half_radius - np.bitwise_count(
        fingerprints ^ base_variants
    ).astype(int)
    order = np.argsort(remaining_flips, kind="stable")
    masks = [
        _generate_bit_masks(prefix_group["free"][0].as_py(), r)
        for r in range(half_radius + 1)
    ]
    variants = np.concatenate(
        [
            (base_variants[remaining_flips == r, None] ^ masks[r]).ravel()
            for r in range(half_radius + 1)
        ]
    )
    sorted_variants = np.sort(variants)
    duplicates = pa.array(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    shared_idx = (
        pc.indices_nonzero(pc.is_in(variants, duplicates)).to_numpy().astype(np.int64)
    )
    end_offsets = np.cumsum(
        np.array([len(flip_masks) for flip_masks in masks])[remaining_flips[order]]
    )
    return (
        variants[shared_idx],
        fingerprints[order[np.searchsorted(end_offsets, shared_idx, "right")]],
    )


def _to_star_edges(links: pa.Table) -> pa.Table:
    """Connect each node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        np.minimum.at(
            parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return pa.table({"a": nodes[parents], "b": nodes}).filter(nodes[parents] != nodes)


def _generate_bit_masks(num_bits: int, max_set_bits: int) -> np.ndarray:
    """Return all masks of width ``num_bits`` with at most ``max_set_bits`` bits set."""
    bit_values = [1 << bit for bit in range(num_bits)]
    return np.array(
        [
            sum(subset)
            for k in range(max_set_bits + 1)
            for subset in combinations(bit_values, k)
        ],
        np.uint64,
    )


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, k) for k in range(radius + 1))
