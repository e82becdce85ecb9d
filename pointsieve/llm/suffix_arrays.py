"""Suffix array construction for one text shard, and merging of sorted windows across shards.

A *window* is a fixed-length substring that starts at a given position.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pointsieve.llm.buffers import changes, find_runs, splitmix64

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text``, sorted by at least their first ``depth`` bytes.

    Uses the prefix doubling algorithm of Larsson and Sadakane (2007). Suffixes that share their
    first ``prefix_len`` bytes form a group, ranked by its position in the array. Sorting a group
    by the ranks ``prefix_len`` bytes ahead doubles the sorted prefix length. Singleton groups are
    skipped in later iterations.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes, got {size}")
    symbols = np.concatenate([text.astype(np.int64) + 1, np.zeros(3, np.int64)])
    keys = symbols[:-3] << 27 | symbols[1:-2] << 18 | symbols[2:-1] << 9 | symbols[3:]
    prefix_len, unsorted = 4, np.arange(size)
    keys = keys << _POSITION_BITS | unsorted
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    while len(keys):
        keys.sort()
        order[unsorted] = suffixes = keys & MAX_SHARD_BYTES
        if prefix_len >= depth:
            break
        is_group_start = changes(keys >> _POSITION_BITS)
        rank[suffixes] = group = np.maximum.accumulate(unsorted * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        group = group[tied]
        keys = (
            group << _POSITION_BITS | rank.take(suffixes + prefix_len, mode="clip")
        ) << _POSITION_BITS | suffixes
        prefix_len *= 2
    return order


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to ``limit``.

    Kasai et al. (2001) visit suffixes in text order, because dropping the first byte of two
    adjacent suffixes shortens their common prefix by exactly one. Here each such chain of pairs is
    compared only once, at its end, and the other lengths are derived from their distance to it.
    """
    size = len(text)
    prev_suffix = np.full(size, -1)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    is_chained = (
        (prev_suffix >= 0)
        & (text == text[prev_suffix])
        & (np.diff(prev_suffix, append=-1) == 1)
    )
    chain_ends = np.flatnonzero(~is_chained)
    match_ends = chain_ends + _match_lengths(
        text, chain_ends, prev_suffix[chain_ends], limit
    )
    lcp = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(size)
    return np.minimum(lcp, limit)[suffix_array]


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, up to ``limit``.

    Compares eight bytes at a time. A negative ``right`` gives 0.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text), "<u8", padded, strides=1).copy()
    lengths = np.where(
        right < 0, 0, np.minimum(len(text) - np.maximum(left, right), limit)
    )
    active, offset = np.flatnonzero(lengths), 0
    while len(active):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        equal_bytes = (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3).astype(
            np.int64
        )
        upper_bounds = np.minimum(
            lengths[active], np.where(equal_bytes < 8, offset + equal_bytes, limit)
        )
        lengths[active] = upper_bounds
        offset += 8
        active = active[upper_bounds > offset]
    return lengths


def mark_cross_run_duplicates(
    text: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    run_ids: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` that also occur in another run of their group.

    Windows must be sorted by ``group_ids``, ``run_ids`` (from 0 in each group) and content, and be
    distinct within a run. Adjacent runs are merged pairwise, level by level: a binary search locates
    each window of the odd run in the even run, and only one of two equal windows is kept for the
    next level.
    """
    is_duplicate = np.zeros(len(starts), bool)
    windows, active = sliding_window_view(text, length), np.arange(len(starts))
    while run_ids.any():
        first_idx, sizes = find_runs(group_ids)
        needs_merge = np.repeat(run_ids[first_idx + sizes - 1] > 0, sizes)
        active, group_ids, run_ids = (
            active[needs_merge],
            group_ids[needs_merge],
            run_ids[needs_merge],
        )

        # Prefix each window with the id of its pair of runs, so that one search covers all pairs.
        pair_prefix = (
            np.cumsum(changes(group_ids, run_ids >> 1))
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        even, odd = np.flatnonzero(~run_ids & 1), np.flatnonzero(run_ids & 1)
        even_keys, odd_keys = (
            np.hstack([pair_prefix[side], windows[starts[active[side]]]])
            .view(f"S{4 + length}")
            .ravel()
            for side in (even, odd)
        )
        insert_idx = np.searchsorted(even_keys, odd_keys)
        is_match = even_keys.take(insert_idx, mode="clip") == odd_keys
        is_duplicate[active[odd[is_match]]] = is_duplicate[
            active[even[insert_idx[is_match]]]
        ] = True

        merged = np.insert(even, insert_idx[~is_match], odd[~is_match])
        active, group_ids, run_ids = (
            active[merged],
            group_ids[merged],
            run_ids[merged] >> 1,
        )
    return is_duplicate


def find_window_anchors(
    text: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's *anchor* position, and the hash of every ``width``-byte substring.

    The anchor is the window's minimizer: its ``width``-byte substring with the lowest hash. It
    depends only on the window's content, so equal windows have equal anchors, and adjacent windows
    usually share one.
    """
    hashed_bytes = min(width, 8)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text) - hashed_bytes + 1, "<u8", padded, strides=1)
    hashes = splitmix64(words << np.uint64(64 - 8 * hashed_bytes))
    while step := min(hashed_bytes, width - hashed_bytes):
        hashes = (
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * hashed_bytes)
            + hashes[step:]
        )
        hashed_bytes += step

    min_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_compared = 1
    while step := min(num_compared, length - width + 1 - num_compared):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_compared += step
    return min_keys.view(np.int64) & MAX_SHARD_BYTES, hashes.view(np.int64)
