"""Repeat detection within each of many sequences, using a single shared suffix array."""

import numpy as np

from delaylake.llm.arrays import offsets_to_segment_ids, run_start_mask


def longest_repeat_lengths(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest substring at each position that repeats in its sequence.

    This is the depth of the innermost longest-common-prefix (LCP) interval containing the
    position's suffix, i.e. the larger of its LCPs with its two neighbours in the suffix array.
    The two occurrences may overlap.
    """
    symbol_positions, suffixes, ranks = _sort_suffixes(symbols, offsets)
    lcp = np.pad(_common_prefix_lengths(suffixes[:-1], suffixes[1:], ranks), 1)
    repeat_lengths = np.empty(len(suffixes), np.int64)
    repeat_lengths[suffixes] = np.maximum(lcp[:-1], lcp[1:])[: len(suffixes)]
    return repeat_lengths[symbol_positions]


def covered_by_repeats(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by maximal repeats of at least ``min_length``.

    A repeat is maximal unless it is a suffix of the repeat that starts one position earlier.
    """
    positions = np.arange(len(repeat_lengths))
    ends = positions + repeat_lengths
    is_maximal = run_start_mask(ends) & (repeat_lengths >= min_length)
    return np.maximum.accumulate(np.where(is_maximal, ends, 0)) > positions


def _sort_suffixes(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    Each sequence gets its own alphabet and end sentinel, so matches never cross sequences. Returns
    the symbol positions after inserting sentinels, the suffix array, and for k = 0, 1, ... the
    ranks of the suffixes by their first 2**k symbols.
    """
    sequence_ids = offsets_to_segment_ids(offsets)
    symbol_positions = np.arange(len(symbols)) + sequence_ids
    keys = offsets_to_segment_ids(offsets + np.arange(len(offsets))) * (
        int(symbols.max(initial=0)) + 2
    )
    keys[symbol_positions] += symbols + 1

    size = len(keys)
    suffixes, tied = np.arange(size), np.arange(size)
    rank, ranks = np.zeros(size, np.int32), []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied[order]]
        is_run_start = run_start_mask(keys[order])
        rank = rank.copy()
        rank[sorted_suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        tied_suffixes = suffixes[tied]
        keys = (
            rank[tied_suffixes].astype(np.int64) * size
            + rank[tied_suffixes + 2 ** len(ranks)]
        )
        ranks.append(rank)
    return symbol_positions, suffixes, ranks


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP length of each suffix pair by binary lifting over the stored ranks."""
    lcp = np.zeros(len(left), np.int64)
    if ranks:
        pairs = np.flatnonzero(ranks[0][left] == ranks[0][right])
        left = left[pairs]
        right = right[pairs]
        lengths = lcp[pairs]
        for level, rank in reversed(list(enumerate(ranks[:-1]))):
            lengths += (rank[left + lengths] == rank[right + lengths]) * 2**level
        lcp[pairs] = lengths
    return lcp
