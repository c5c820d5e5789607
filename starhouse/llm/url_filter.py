"""URL filtering with rules stored as a sorted, memory-mapped array of digests.

URLs are never shuffled. A task hashes each URL's host suffixes and path prefixes with XXH64, looks them
up by binary search, and verifies the stored rule text, so hash collisions never affect a verdict.
All tasks on a machine share the mapped pages, and only the pages that a search touches are loaded.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from starhouse.functions.columns import ascii_lower
from starhouse.llm.storage import create_file, memory_map_file, create_folder
from starhouse.llm.text import map_texts, segment_indices, sanitize_text
from starhouse.sources.scratch import materialize

# Must match the seed of Spark's xxhash64, which hashes the stored keys.
_SEED = 42
# Appended to a host to form a sentinel key indicating that the host has rules. Never occurs in a host or path.
_HAS_RULES_MARKER = "?"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(sanitize_text(url), _URL_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(sanitize_text(url), _URL_PATTERN, 2)


def normalize_url(url: Column | str) -> Column:
    """Reduce a URL to ``://host/path``, stripping the userinfo, port and trailing dot that can obscure its host."""
    host = regexp_replace(extract_host(url), r"(?s)\A.*@|\.?(?::[0-9]*)?\z", "")
    return concat(lit("://"), host, extract_path(url))


@dataclass(frozen=True)
class DigestArray:
    """An on-disk rule index, partitioned by digest modulo the file count and sorted by digest within each file."""

    folder: str
    name: str
    files: int
    filled_files: Sequence[int]
    size: int
    longest_host: int
    path_lengths: Sequence[int]
    digest_mask: int
    is_on_executors: bool = False

    def copied_to_executors(
        self, spark: SparkSession, max_bytes: int = 2**32
    ) -> "DigestArray":
        """Distribute the files once to each executor. An index larger than ``max_bytes`` is read in place instead."""
        if self.size > max_bytes:
            return self
        for file_id in self.filled_files:
            spark.sparkContext.addFile(
                f"{self.folder}/{_file_name(self.name, file_id)}"
            )
        return replace(self, is_on_executors=True)

    def best_rule(self, url: Column | str) -> Column:
        """Return the longest matching ``rule`` and its ``verdict``, or null. Ties go to the longer host.

        A rule matches its host and all subdomains if its path is a prefix of the URL's path.
        """
        address = concat(extract_host(url), extract_path(url))
        return map_texts(
            address, self._best_rules, "struct<rule: string, verdict: string>"
        )

    def _best_rules(self, addresses: pa.Array) -> list[tuple[str, str] | None]:
        domains = []
        for row_idx, address in enumerate(addresses.to_pylist()):
            host, slash, rest = address.partition("/")
            domains += [
                (row_idx, domain, slash + rest)
                for domain in _iter_domain_suffixes(host, self.longest_host)
            ]
        matched_indices = sorted(
            idx
            for idx, _ in self._find(
                [domain + _HAS_RULES_MARKER for _, domain, _ in domains]
            )
        )
        candidates = [
            (row_idx, domain + path[:length])
            for row_idx, domain, path in (domains[idx] for idx in matched_indices)
            for length in self.path_lengths
            if length <= len(path)
        ]
        best_matches = [None] * len(addresses)
        for idx, is_blocked in sorted(self._find([rule for _, rule in candidates])):
            row_idx, rule = candidates[idx]
            if best_matches[row_idx] is None or len(rule) > len(
                best_matches[row_idx][0]
            ):
                best_matches[row_idx] = rule, "block" if is_blocked else "allow"
        return best_matches

    def _find(self, keys: list[str]) -> Iterator[tuple[int, bool | None]]:
        """Yield the position in ``keys`` and the ``blocks`` flag of each key found in the index."""
        hashes = np.array(
            [xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
        )
        digests = hashes.view(np.int64) & self.digest_mask
        query_keys = pa.array(keys, pa.string())
        file_ids = digests % self.files
        for file_id in np.intersect1d(file_ids, self.filled_files):
            name = _file_name(self.name, file_id)
            with memory_map_file(
                f"file:{SparkFiles.get(name)}"
                if self.is_on_executors
                else f"{self.folder}/{name}"
            ) as file:
                entries = pa.ipc.open_file(file).get_batch(0)
                stored_digests, key_idx = entries["digest"].to_numpy(), np.flatnonzero(
                    file_ids == file_id
                )
                starts = np.searchsorted(stored_digests, digests[key_idx], "left")
                probe_idx, steps = segment_indices(
                    np.searchsorted(stored_digests, digests[key_idx], "right") - starts
                )
                candidates = entries.take(starts[probe_idx] + steps).append_column(
                    "place", pa.array(key_idx[probe_idx])
                )
                matches = candidates.filter(
                    pc.equal(candidates["key"], query_keys.take(candidates["place"]))
                )
                yield from zip(
                    matches["place"].to_pylist(), matches["blocks"].to_pylist()
                )


def store_rules(
    rules: DataFrame, folder: str, file_bytes: int = 2**26, digest_bits: int = 64
) -> DigestArray:
    """Write an index of (host, path, verdict) rules to a new folder.

    A null or empty path matches every URL on the host; other paths get a leading slash if it is missing.
    Rules without a host, or with a verdict other than allow or block, are ignored. If a rule has both
    verdicts, block takes precedence. Lowering ``digest_bits`` increases collisions but does not change verdicts.
    """
    entries = materialize(_build_rule_entries(rules))
    total_bytes, max_host_length, path_lengths = entries.agg(
        zeroifnull(F.sum(octet_length("key") + 16)),
        zeroifnull(F.max("host_length")),
        sort_array(collect_set("path_length")),
    ).first()
    folder, name = create_folder(rules.sparkSession, folder), f"rules-{uuid4().hex}"
    num_files = max(math.ceil(total_bytes / file_bytes), 1)
    mask = -1 if digest_bits == 64 else 2**digest_bits - 1

    def write_partition(partition: pa.Table) -> pa.Table:
        sorted_entries = (
            partition.select(["digest", "key", "blocks"])
            .sort_by("digest")
            .combine_chunks()
        )
        with create_file(
            f"{folder}/{_file_name(name, partition['file'][0].as_py())}"
        ) as file:
            with pa.ipc.new_file(file, sorted_entries.schema) as writer:
                writer.write_table(sorted_entries)
        return partition.select(["file"]).slice(0, 1)

    digest = xxhash64("key").bitwiseAND(mask)
    bucketed = entries.select(
        "key",
        "blocks",
        digest.alias("digest"),
        pmod(digest, lit(num_files)).alias("file"),
    )
    file_ids = [
        row.file
        for row in bucketed.groupBy("file")
        .applyInArrow(write_partition, "file bigint")
        .collect()
    ]
    return DigestArray(
        folder,
        name,
        num_files,
        file_ids,
        total_bytes,
        max_host_length,
        path_lengths,
        mask,
    )


def classify_urls(
    pages: DataFrame, rules: DigestArray, blocklist: DigestArray
) -> DataFrame:
    """Classify each row's ``url`` using the site ``rules``, falling back to the ``blocklist`` if none match.

    Returns page_id, host, path, the site ``rule``, the ``verdict``, and the blocklist's rule as ``listed_as``.
    Unmatched URLs, null URLs and URLs without ``://`` are allowed. The row count is preserved.
    Site rules match the host as written. The blocklist ignores userinfo, ports and trailing dots to prevent evasion.
    """
    site_match = rules.best_rule("url")
    blocklist_match = blocklist.best_rule(normalize_url("url"))
    matches = pages.select(
        "page_id", "url", site_match.alias("site"), blocklist_match.alias("listed")
    )
    return matches.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "site.rule",
        coalesce("site.verdict", "listed.verdict", lit("allow")).alias("verdict"),
        col("listed.rule").alias("listed_as"),
    )


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')").select(
        ascii_lower("host").alias("host"),
        regexp_replace(sanitize_text("path"), "^(?=[^/])", "/").alias("path"),
        (col("verdict") == "block").alias("blocks"),
    )
    markers = valid_rules.select("host", lit(_HAS_RULES_MARKER).alias("path"))
    return (
        valid_rules.filter(~col("path").contains(_HAS_RULES_MARKER))
        .unionByName(markers, allowMissingColumns=True)
        .groupBy(
            concat("host", "path").alias("key"), F.length("host").alias("host_length")
        )
        .agg(F.max("blocks").alias("blocks"))
        .withColumn(
            "path_length",
            when(isnotnull("blocks"), F.length("key") - col("host_length")),
        )
    )


def _iter_domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any longer than ``max_length``."""
    if len(host) <= max_length:
        yield host
    suffix = host[-max_length - 1 :]
    while "." in suffix:
        suffix = suffix.partition(".")[2]
        yield suffix


def _file_name(name: str, file_id: int) -> str:
    return f"{name}-{file_id:05d}.arrow"
