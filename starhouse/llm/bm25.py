"""BM25 inverted index with batched block-max WAND search.

Each query holds one cursor per term's posting list, and all queries advance together in vectorized
steps (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).
"""

import numpy as np

from starhouse.llm.text import offsets, runs, segment_indices

_ROUNDING_TOLERANCE = 1e-6


class Bm25Index:
    """Inverted index built from a flat array of term IDs and the length of each document.

    Scores are normalized by each document's BM25 self-score, so a query containing all of its terms scores 1.
    """

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 16,
    ):
        self._end = len(lengths)
        vocabulary = np.arange(terms.max() + 1)
        # Terminate each posting list with a zero-weight sentinel (document ``_end``) where exhausted cursors stop.
        postings = [
            self._key(terms, segment_indices(lengths)[0]),
            self._key(vocabulary, self._end),
        ]
        self._keys, term_freqs = np.unique(np.concatenate(postings), return_counts=True)
        term_ids, doc_ids = np.divmod(self._keys, self._end + 1)
        list_starts, list_lengths = runs(term_ids)

        idf = np.log1p(
            (self._end - (list_lengths - 1) + 0.5) / (list_lengths - 1 + 0.5)
        )
        length_norm = k1 * (1 - b + b * np.append(lengths, 0) / lengths.mean())
        weights = (
            idf[term_ids] * term_freqs * (k1 + 1) / (term_freqs + length_norm[doc_ids])
        )
        self._weight = (
            weights / np.bincount(doc_ids, weights)[doc_ids] * (doc_ids < self._end)
        )

        # Cumulative score within each document, from its most common term up to and including each posting's term.
        common_first = np.lexsort((-list_lengths[term_ids], doc_ids))
        doc_starts = offsets(np.bincount(doc_ids))[doc_ids[common_first]]
        prefix_sums = np.concatenate([[0], np.cumsum(self._weight[common_first])])
        self._score_through = (prefix_sums[1:] - prefix_sums[doc_starts])[
            np.argsort(common_first)
        ]

        block_starts, block_lengths = runs(
            term_ids,
            segment_indices(list_lengths)[1] // block_size,
            doc_ids == self._end,
        )
        self._block_keys = self._keys[block_starts + block_lengths - 1]
        self._block_max = np.maximum.reduceat(self._weight, block_starts)

        # A cursor is a posting's rank in document order, so sorting cursors orders them by document ID.
        doc_order = np.argsort(doc_ids, kind="stable")
        self._cursor = np.argsort(doc_order).astype(np.int32)
        self._first_cursor = self._cursor[list_starts]
        self._entry, self._list_key = (
            doc_ids[doc_order],
            self._key(term_ids, 0)[doc_order],
        )
        self._list_max = (
            np.maximum.reduceat(self._weight, list_starts)[term_ids]
            * (doc_ids < self._end)
        )[doc_order]
        self._cursors_through = np.cumsum(np.bincount(doc_ids)).astype(np.int32)

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Search (query, term) pairs and return each (query, document, score) at or above a positive threshold."""
        # Bounds and scores are summed in different orders. Allow for rounding error to keep hits on the threshold.
        threshold *= 1 - 1e-12
        pairs = np.sort(query_ids * len(self._first_cursor) + terms)
        query_ids, terms = np.divmod(pairs[runs(pairs)[0]], len(self._first_cursor))
        active, cursors = self._open_cursors(query_ids, terms)
        stops = np.sort(
            np.concatenate(
                [
                    self._within_reach(query_ids, terms, threshold),
                    self._key(active, self._end),
                ]
            )
        )
        hits = []
        while len(active):
            cursors.sort(axis=1)
            can_match = np.cumsum(self._list_max.take(cursors), axis=1) >= threshold
            has_pivot = can_match[:, -1]
            active, cursors, pivot_column = (
                active[has_pivot],
                cursors[has_pivot],
                can_match.argmax(axis=1)[has_pivot],
            )
            rows = np.arange(len(active))
            pivot = self._entry[cursors[rows, pivot_column]]

            is_leading = cursors < self._cursors_through[pivot, None]
            num_leading = np.count_nonzero(is_leading, axis=1)
            cursor_rows = np.repeat(rows, num_leading)
            list_keys = self._list_key.take(cursors[is_leading])
            pivot_keys = list_keys + pivot[cursor_rows]
            blocks = np.searchsorted(self._block_keys, pivot_keys)
            passes_block_max = (
                np.bincount(cursor_rows, self._block_max[blocks]) >= threshold
            )

            to_score = np.flatnonzero(passes_block_max[cursor_rows])
            postings = np.searchsorted(self._keys, pivot_keys[to_score])
            weights = self._weight[postings] * (
                self._keys[postings] == pivot_keys[to_score]
            )
            scores = np.bincount(cursor_rows[to_score], weights, len(rows))
            hits += zip(
                *(
                    column[scores >= threshold].tolist()
                    for column in (active, pivot, scores)
                )
            )

            # If the block-max bound is below the threshold, skip ahead until a block ends or another list contributes.
            skip_to = self._entry[cursors[rows, num_leading]]
            np.minimum.at(
                skip_to, cursor_rows, self._block_keys[blocks] - list_keys + 1
            )
            min_next_keys = self._key(
                active, np.where(passes_block_max, pivot + 1, skip_to)
            )
            next_docs = stops[np.searchsorted(stops, min_next_keys)] % (self._end + 1)
            cursors[is_leading] = self._cursor[
                np.searchsorted(self._keys, list_keys + next_docs[cursor_rows])
            ]
        return hits

    def _within_reach(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the candidate (query, document) keys that cursors must not skip.

        This is prefix filtering: a document's most common terms sum to below the threshold, so a hit needs a rarer one.
        """
        essential_keys = self._keys[
            self._score_through >= threshold - _ROUNDING_TOLERANCE
        ]
        starts = np.searchsorted(essential_keys, self._key(terms, 0))
        pair_idx, positions = segment_indices(
            np.searchsorted(essential_keys, self._key(terms, self._end)) - starts
        )
        return self._key(
            query_ids[pair_idx],
            essential_keys[starts[pair_idx] + positions] % (self._end + 1),
        )

    def _open_cursors(
        self, query_ids: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct query IDs and a row of per-term cursors for each, padded with sentinel cursors."""
        starts, term_counts = runs(query_ids)
        cursors = np.full(
            (len(term_counts), term_counts.max(initial=0) + 1),
            len(self._entry) - 1,
            np.int32,
        )
        cursors[segment_indices(term_counts)] = self._first_cursor[terms]
        return query_ids[starts], cursors

    def _key(self, terms: np.ndarray, doc_ids: np.ndarray | int) -> np.ndarray:
        return terms.astype(np.int64) * (self._end + 1) + doc_ids
