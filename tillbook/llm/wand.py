"""An inverted index for score-threshold search using block-max WAND (Ding and Suel, 2011).

Entries have integer ids, and each term's posting list is split into blocks by id range. The index
stores the maximum impact per term and per block. A query keeps one block cursor per term and
repeats three steps:

1. Sort the cursors and find the *pivot*: the first range where the cumulative maximum term impact
   reaches the threshold. No earlier entry can qualify, so the cursors skip to it.
2. Scan the next ranges, reading only the block maximums, and prune ranges whose upper bound is
   below the threshold.
3. Sum the postings in the remaining ranges.

These steps are vectorised across queries. A frequent term such as "the" would have a block in
every range and prevent skipping, so each entry's most frequent terms are *deferred*, up to a
combined impact of half the threshold. Upper bounds assume that the query contains the deferred
terms, which are looked up only for entries that qualify under that assumption.
"""

from collections.abc import Iterator

import numpy as np

from tillbook.llm.arrays import (
    group_start_mask,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

RANGE_ENTRIES = 16
RANGES_PER_STEP = 256
# Bounds and scores are summed in different orders, so allow for floating-point error.
_TOLERANCE = 1e-6


class BlockMaxIndex:
    """An index over postings where term `terms[i]` adds `impacts[i]` to the score of `entries[i]`.

    `vocabulary` lists the distinct terms. Queries refer to terms by vocabulary index.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        self.vocabulary, terms, doc_freqs = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self._threshold = threshold
        self._range_count = int(entries.max()) // RANGE_ENTRIES + 1
        order = np.lexsort((terms, -doc_freqs[terms], entries))
        terms = terms[order]
        entries = entries[order]
        impacts = impacts[order]
        cumulative = np.cumsum(impacts)
        is_deferred = (
            cumulative - (cumulative - impacts)[np.searchsorted(entries, entries)]
            <= threshold / 2
        )
        self._set_aside(terms[is_deferred], entries[is_deferred], impacts[is_deferred])
        self._invert(terms[~is_deferred], entries[~is_deferred], impacts[~is_deferred])

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (queries, entries, scores) for all matches at or above the threshold.

        Query `queries[i]` contains term `terms[i]`. These pairs must be distinct and sorted.
        """
        query_term_keys = queries * len(self.vocabulary) + terms
        cursors = self._term_blocks[terms]
        while (is_active := cursors < self._term_blocks[terms + 1]).any():
            queries = queries[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]
            pivots = self._pivots(queries, terms, cursors)
            starts = self._seek(terms, pivots, cursors)
            cursors = self._seek(terms, pivots + RANGES_PER_STEP, starts)
            candidates = self._hopeful_blocks(queries, pivots, starts, cursors - starts)
            yield self._complete(query_term_keys, *self._sum_postings(*candidates))

    def _set_aside(
        self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> None:
        """Store deferred postings by entry and compute residual thresholds per entry and range."""
        num_entries = self._range_count * RANGE_ENTRIES
        self._aside_terms, self._aside_impacts = terms, impacts
        self._entry_asides = sizes_to_offsets(
            np.bincount(entries, minlength=num_entries)
        )
        self._entry_needs = self._threshold * (1 - _TOLERANCE) - np.bincount(
            entries, impacts, num_entries
        )
        self._range_needs = self._entry_needs.reshape(-1, RANGE_ENTRIES).min(axis=1)

    def _invert(
        self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> None:
        order = np.lexsort((entries, terms))
        terms, self._entries, self._impacts = (
            terms[order],
            entries[order],
            impacts[order],
        )
        block_starts = np.flatnonzero(
            group_start_mask(terms, self._entries // RANGE_ENTRIES)
        )
        self._block_postings = np.append(block_starts, len(terms))
        self._block_range = self._entries[block_starts] // RANGE_ENTRIES
        self._block_key = terms[block_starts] * self._range_count + self._block_range
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._term_blocks = sizes_to_offsets(
            np.bincount(terms[block_starts], minlength=len(self.vocabulary))
        )
        self._term_max = np.zeros(len(self.vocabulary))
        np.maximum.at(self._term_max, terms[block_starts], self._block_max)

    def _pivots(
        self, queries: np.ndarray, terms: np.ndarray, cursors: np.ndarray
    ) -> np.ndarray:
        """Return the pivot of each cursor's query, or the range count if there is no pivot."""
        order = np.argsort(queries * self._range_count + self._block_range[cursors])
        starts = np.flatnonzero(group_start_mask(queries))
        ends = np.append(starts[1:], len(queries))
        bounds = np.append(0, np.cumsum(self._term_max[terms[order]]))
        pivot_idx = (
            np.searchsorted(bounds, bounds[starts] + self._range_needs.min()) - 1
        )
        pivot_ranges = self._block_range[
            cursors[order[np.clip(pivot_idx, starts, ends - 1)]]
        ]
        return np.repeat(
            np.where(pivot_idx < ends, pivot_ranges, self._range_count), ends - starts
        )

    def _seek(
        self, terms: np.ndarray, targets: np.ndarray, cursors: np.ndarray
    ) -> np.ndarray:
        """Return the cursors advanced to their first block at or after the target range."""
        ends = self._term_blocks[terms + 1]
        new_cursors = np.where(targets < self._range_count, cursors, ends)
        needs_seek = (new_cursors < ends) & (
            self._block_range.take(new_cursors, mode="clip") < targets
        )
        target_keys = terms[needs_seek] * self._range_count + targets[needs_seek]
        new_cursors[needs_seek] = np.searchsorted(self._block_key, target_keys)
        return new_cursors

    def _hopeful_blocks(
        self,
        queries: np.ndarray,
        pivots: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (queries, blocks) for scanned ranges whose bound meets the residual threshold."""
        blocks = concat_ranges(starts, counts)
        ranges = self._block_range[blocks]
        keys = np.repeat(queries * RANGES_PER_STEP - pivots, counts) + ranges
        is_candidate = (
            np.bincount(keys, self._block_max[blocks])[keys]
            >= self._range_needs[ranges]
        )
        return keys[is_candidate] // RANGES_PER_STEP, blocks[is_candidate]

    def _sum_postings(
        self, queries: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (queries, entries, partial scores) for pairs that meet the residual threshold."""
        sizes = self._block_postings[blocks + 1] - self._block_postings[blocks]
        postings = concat_ranges(self._block_postings[blocks], sizes)
        pair_keys = (
            np.repeat(queries, sizes) * len(self._entry_needs) + self._entries[postings]
        )
        pair_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
        queries, entries = divmod(pair_keys, len(self._entry_needs))
        partial_scores = np.bincount(pair_idx, self._impacts[postings])
        is_candidate = partial_scores >= self._entry_needs[entries]
        return (
            queries[is_candidate],
            entries[is_candidate],
            partial_scores[is_candidate],
        )

    def _complete(
        self,
        query_term_keys: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        partial_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add the impacts of deferred terms found in each query, then filter by the threshold."""
        sizes = self._entry_asides[entries + 1] - self._entry_asides[entries]
        postings = concat_ranges(self._entry_asides[entries], sizes)
        pair_idx = parent_indices(sizes_to_offsets(sizes))
        lookup_keys = (
            queries[pair_idx] * len(self.vocabulary) + self._aside_terms[postings]
        )
        in_query = (
            query_term_keys.take(
                np.searchsorted(query_term_keys, lookup_keys), mode="clip"
            )
            == lookup_keys
        )
        scores = partial_scores + np.bincount(
            pair_idx, self._aside_impacts[postings] * in_query, len(partial_scores)
        )
        is_match = scores >= self._threshold
        return queries[is_match], entries[is_match], scores[is_match]
