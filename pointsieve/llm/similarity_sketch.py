"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import math
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from pointsieve.llm.buffers import splitmix64, iter_word_chunks

_EMPTY_BIN = np.uint64(2**64 - 1)

# Number of random low bits in a sketch value. The round number is stored in the high bits, so
# values from earlier rounds always compare lower.
_VALUE_BITS = 48


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, lowercasing ASCII.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    hash_chunks = [np.empty(0, np.uint64)]
    for words in iter_word_chunks(text.lower()):
        hash_chunks.append(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        )
    shingles = words = np.concatenate(hash_chunks)
    for shift in range(1, min(width, len(words))):
        shingles = shingles[:-1] * np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> 32
        shingles += words[shift:]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def sketch_sets(sets: Sequence[np.ndarray], num_bins: int, seed: int) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values for each set, one row per set.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.

    Each round hashes every element to a bin and a value, and each bin keeps its minimum value.
    A set is finished once it has no empty bins, which takes one round for a long text. After
    ``num_bins`` rounds, each further round assigns all elements to one fixed bin, so even a
    single-element set fills every bin. Only an empty set leaves bins empty.
    """
    sketches = np.full((len(sets), num_bins), _EMPTY_BIN)
    sizes = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    unfinished = np.flatnonzero(sizes)
    salts = np.random.default_rng(seed).integers(
        2**64, size=2 * num_bins, dtype=np.uint64
    )
    for round_idx, salt in enumerate(salts):
        if not len(unfinished):
            break
        hashes = splitmix64(elements ^ salt)
        bin_idx = (
            ((hashes >> 32) * num_bins >> 32).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = splitmix64(hashes) >> (64 - _VALUE_BITS) | round_idx << _VALUE_BITS
        row_offsets = np.repeat(unfinished * num_bins, sizes[unfinished])
        np.minimum.at(sketches.ravel(), row_offsets + bin_idx, values)
        has_empty_bins = sketches[unfinished].max(axis=1) == _EMPTY_BIN
        elements = elements[np.repeat(has_empty_bins, sizes[unfinished])]
        unfinished = unfinished[has_empty_bins]
    return sketches


def pack_bands(sketches: np.ndarray, bins_per_band: int) -> np.ndarray:
    """Pack bins into 64-bit bands, keeping the low ``bits_per_bin(bins_per_band)`` bits of each."""
    bits = bits_per_bin(bins_per_band)
    bit_fields = sketches.reshape(len(sketches), -1, bins_per_band) & (1 << bits) - 1
    bit_fields <<= np.arange(bins_per_band, dtype=np.uint64) * bits
    return np.bitwise_or.reduce(bit_fields, axis=2).view(np.int64)


def bits_per_bin(bins_per_band: int) -> int:
    """Return the number of bits kept from each bin in a packed band."""
    return min(63 // bins_per_band, 32)


def min_matching_bins(
    similarity: float, num_bins: int, false_negative_rate: float
) -> int:
    """Return the minimum number of matching bins to require of sets with this ``similarity``.

    Such sets match in fewer bins with probability below ``false_negative_rate``. The number of
    matching bins obeys the Chernoff bound, as it would for independent MinHash values.
    """
    if similarity >= 1:
        return num_bins
    for count in range(math.floor(similarity * num_bins), 0, -1):
        match_rate = count / num_bins
        kl_divergence = match_rate * math.log(match_rate / similarity)
        kl_divergence += (1 - match_rate) * math.log(
            (1 - match_rate) / (1 - similarity)
        )
        if num_bins * kl_divergence >= -math.log(false_negative_rate):
            return count + 1
    return 0
