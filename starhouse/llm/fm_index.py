"""FM-index (compressed full-text index) over one shard of words, with batched search.

Matching statistics are computed by backward search, widening to the parent LCP interval on a mismatch
(Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on compressed
full-text indexes", 2010). Ranges are (2, n) arrays of starts and ends, with one column per query.
"""

import numpy as np
import pyarrow.compute as pc

from starhouse.llm.text import Words, offsets, segment_indices

_FAN_OUT = 16


class WaveletTree:
    """Small-integer sequence compressed to near its entropy. Frequency-balanced splits keep common symbols shallow."""

    def __init__(self, symbols: np.ndarray):
        self.below = offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(self.below) - 1])
        bits, sizes, splits, children = [], [], [], []
        while len(low):
            median = np.searchsorted(
                self.below, (self.below[low] + self.below[high]) // 2
            )
            splits.append(np.clip(median, low + 1, high - 1))
            sizes.append(self.below[high] - self.below[low])
            bits.append(symbols >= np.repeat(splits[-1], sizes[-1]))
            low = np.concatenate([low, splits[-1]])
            high = np.concatenate([splits[-1], high])
            is_inner = high - low > 1
            # Encode each child as an inner node index or, for a leaf, the bitwise complement of its symbol.
            children.append(
                np.where(
                    is_inner, sum(map(len, splits)) + np.cumsum(is_inner) - 1, ~low
                )
                .reshape(2, -1)
                .T
            )
            symbols = np.concatenate([symbols[~bits[-1]], symbols[bits[-1]]])
            symbols = symbols[np.repeat(is_inner, self.below[high] - self.below[low])]
            low, high = low[is_inner], high[is_inner]

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._bits = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = offsets(np.bitwise_count(self._bits)).astype(
            np.min_scalar_type(8 * len(packed))
        )
        self._split = np.concatenate(splits)
        self._child = np.concatenate(children).ravel()
        self._start = offsets(np.concatenate(sizes))
        self._ones_at_start = self._ones_before(self._start)

    def rank(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the start and before the end of its range."""
        return self._descend(ranges, symbols)[1]

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each range. Ranges must be non-empty."""
        return self._descend(ranges, None)[0]

    def _descend(
        self, ranges: np.ndarray, symbols: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        queries = np.arange(ranges.shape[1])
        nodes = np.zeros_like(queries)
        leaves = np.empty_like(queries)
        leaf_ranges = np.empty_like(ranges)
        while len(queries):
            ones = (
                self._ones_before(self._start[nodes] + ranges)
                - self._ones_at_start[nodes]
            )
            zeros = ranges - ones
            goes_right = (
                zeros[0] == zeros[1]
                if symbols is None
                else symbols[queries] >= self._split[nodes]
            )
            ranges = np.where(goes_right, ones, zeros)
            nodes = self._child[2 * nodes + goes_right]
            if len(finished := np.flatnonzero(nodes < 0)):
                leaves[queries[finished]], leaf_ranges[:, queries[finished]] = (
                    ~nodes[finished],
                    ranges[:, finished],
                )
                active = np.flatnonzero(nodes >= 0)
                queries = queries[active]
                nodes = nodes[active]
                ranges = ranges.take(active, axis=1)
        return leaves, leaf_ranges

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._ones[word_idx].astype(np.int64) + np.bitwise_count(
            self._bits[word_idx] & low_mask
        )


class FmIndex:
    """Word-level index of one or more texts, each with a numeric owner ID. Match lengths are capped at ``longest``."""

    def __init__(self, words: Words, owner_ids: np.ndarray, longest: int):
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._longest = longest
        self._stride = 4 * longest
        # Symbol 0 is the end-of-text sentinel.
        symbols = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
        suffix_array, self._shared = _build_suffix_array(
            symbols, self._stride + longest - 1
        )
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._owner_ids, owner_ranks = np.unique(owner_ids, return_inverse=True)
        self._owners = WaveletTree(
            np.repeat(owner_ranks.astype(np.int32), words.counts + 1)[suffix_array]
        )
        self._everything = np.array([[0], [len(symbols)]])
        self._minima = [_reshape_to_blocks(self._shared)]
        while len(self._minima[-1]) > 1:
            self._minima.append(_reshape_to_blocks(self._minima[-1].min(axis=1)))

    def matching_statistics(self, words: Words, owner_ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each word, among indexed texts with a lower owner ID.

        Texts are split into overlapping windows and searched as one batch, so long texts cost no more per word.
        """
        symbols = (
            pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        text_idx, window_idx = segment_indices(-(-words.counts // self._stride))
        starts = words.bounds[text_idx] + window_idx * self._stride
        cursors = (
            np.minimum(
                starts + self._stride + self._longest - 1, words.bounds[text_idx + 1]
            )
            - 1
        )
        owner_ranks = np.searchsorted(self._owner_ids, owner_ids)[text_idx]
        ranges = np.repeat(self._everything, len(cursors), axis=1)
        lengths = np.zeros_like(cursors)
        statistics = np.zeros(len(symbols), np.int64)
        while len(cursors):
            symbol = symbols[cursors]
            narrowed = self._preceding.below[symbol] + self._preceding.rank(
                symbol, ranges
            )
            is_match = (narrowed[0] < narrowed[1]) & (symbol > 0)
            is_match[is_match] = (
                self._owners.minimum(narrowed.compress(is_match, axis=1))
                < owner_ranks[is_match]
            )
            should_retry = ~is_match & (lengths > 0) & (symbol > 0)
            parent_lengths = np.where(should_retry, self._shared[ranges].max(axis=0), 0)
            ranges = np.where(is_match, narrowed, self._widened(ranges, parent_lengths))
            lengths = np.where(is_match, lengths + 1, parent_lengths)
            np.maximum.at(statistics, cursors[is_match], lengths[is_match])
            cursors = cursors - ~should_retry
            active = cursors >= starts
            cursors = cursors[active]
            starts = starts[active]
            owner_ranks = owner_ranks[active]
            lengths = lengths[active]
            ranges = ranges.compress(active, axis=1)
        return np.minimum(statistics, self._longest)

    def _widened(self, ranges: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand each range to all suffixes that share its prefix of ``lengths`` words."""
        widened = np.repeat(self._everything, len(lengths), axis=1)
        nonzero = np.flatnonzero(lengths)
        for side, direction in enumerate((-1, 1)):
            widened[side, nonzero] = self._nearest_below(
                ranges[side, nonzero], lengths[nonzero], direction
            )
        return widened

    def _nearest_below(
        self, starts: np.ndarray, bounds: np.ndarray, direction: int, level: int = 0
    ) -> np.ndarray:
        """Scan from each start in ``direction`` and return the first position whose LCP value is below its bound."""
        (rows, columns), minima = np.divmod(starts, _FAN_OUT), self._minima[level]
        is_below = (minima[rows] < bounds[:, None]) & (
            direction * (np.arange(_FAN_OUT) - columns[:, None]) >= 0
        )
        if len(misses := np.flatnonzero(~is_below.any(axis=1))):
            rows[misses] = self._nearest_below(
                rows[misses] + direction, bounds[misses], direction, level + 1
            )
            is_below[misses] = minima[rows[misses]] < bounds[misses, None]
        return (
            rows * _FAN_OUT
            + np.arange(_FAN_OUT)[::direction][is_below[:, ::direction].argmax(axis=1)]
        )


def _build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling, sorted on the first ``depth`` symbols.

    Also returns the longest common prefix (LCP) length of each suffix with its predecessor, zero-padded at both ends.
    """
    num_symbols = len(symbols)
    is_sentinel = symbols == 0
    ranks = [
        np.where(
            is_sentinel, np.cumsum(is_sentinel), symbols + is_sentinel.sum()
        ).astype(np.int32)
        - 1
    ]
    while (span := 2 ** (len(ranks) - 1)) < depth and ranks[-1].max() < num_symbols - 1:
        pairs = ranks[-1].astype(np.int64) * num_symbols + np.roll(ranks[-1], -span)
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    suffix_array = np.argsort(ranks[-1])
    lcp = np.zeros(num_symbols - 1, np.int64)
    for level in reversed(range(len(ranks))):
        lcp += (
            ranks[level][suffix_array[:-1] + lcp]
            == ranks[level][suffix_array[1:] + lcp]
        ) * 2**level
    return suffix_array, np.pad(np.minimum(lcp, depth), 1).astype(
        np.min_scalar_type(depth)
    )


def _reshape_to_blocks(values: np.ndarray) -> np.ndarray:
    return np.pad(values, (0, -len(values) % _FAN_OUT)).reshape(-1, _FAN_OUT)
