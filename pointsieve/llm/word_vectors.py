"""Word vectors by random indexing (Kanerva et al., 2000), and document embeddings by pooling.

Every word has a fixed, sparse *index vector* with a few random +1 or -1 entries. Its word vector is
the sum of its neighbours' index vectors over the whole corpus, so words that occur in similar
contexts get similar vectors. The sums are integers, so task results can be merged in any order.

Words are runs of letters and digits, runs of punctuation, and line breaks, and are case-sensitive.
They are hashed into a fixed number of slots, which bounds the table size for any vocabulary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import columns_to_numpy
from pointsieve.llm.buffers import (
    changes,
    flatten_bytes,
    iter_chunk_slices,
    concat_ranges,
    find_runs,
    splitmix64,
)
from pointsieve.llm.frames import lean
from pointsieve.parameters import require_count

# Texts are split at word boundaries into sections of about this size to bound memory use.
_SECTION_BYTES = 1 << 17

_INDEX_NONZEROS = 2
_CONTEXT_WINDOW = 2

# Pseudo-count added to each text's word count, which shrinks the means of short texts towards zero.
_SMOOTHING_WORDS = 4


def fit_word_vectors(
    docs: DataFrame, slots: int = 1 << 16, dimensions: int = 32, seed: int = 0
) -> np.ndarray:
    """Learn an embedding table of ``slots`` unit vectors from all words in the ``text`` column."""
    require_count("slots", slots, 1)
    require_count("dimensions", dimensions, 1)
    sum_cols = ["seen", *(f"axis{axis}" for axis in range(dimensions))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        axes = rng.integers(dimensions, size=(_INDEX_NONZEROS, slots))
        signs = rng.choice([-1, 1], size=(_INDEX_NONZEROS, slots))
        word_counts = np.zeros(slots, np.int64)
        context = np.zeros(slots * dimensions, np.int64)
        for batch in batches:
            for doc_ids, word_slots in _iter_word_slots(batch["text"], slots):
                np.add.at(word_counts, word_slots, 1)
                row_offsets = word_slots * dimensions
                for axis, sign in zip(axes[:, word_slots], signs[:, word_slots]):
                    for lag in range(1, _CONTEXT_WINDOW + 1):
                        same_doc = doc_ids[lag:] == doc_ids[:-lag]
                        np.add.at(
                            context,
                            row_offsets[lag:] + axis[:-lag],
                            sign[:-lag] * same_doc,
                        )
                        np.add.at(
                            context,
                            row_offsets[:-lag] + axis[lag:],
                            sign[lag:] * same_doc,
                        )
        used_slots = np.flatnonzero(word_counts)
        columns = [
            used_slots,
            word_counts[used_slots],
            *context.reshape(slots, dimensions)[used_slots].T,
        ]
        yield pa.record_batch(columns, names=["slot", *sum_cols])

    schema = ", ".join(f"{name} long" for name in ("slot", *sum_cols))
    partial_sums = (
        docs.select("text").toDF("text").mapInArrow(aggregate_partition, schema)
    )
    totals = partial_sums.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    with lean(docs.sparkSession):
        slot_ids, word_counts, *context = columns_to_numpy(
            totals.toArrow(), "slot", *sum_cols
        )

    # Subtract the context expected by chance; otherwise frequent neighbours would dominate.
    context = np.column_stack(context)
    context = context - np.outer(
        word_counts, context.sum(axis=0) / max(word_counts.sum(), 1)
    )
    vectors = np.zeros((slots, dimensions), np.float32)
    vectors[slot_ids] = context / np.maximum(
        np.linalg.norm(context, axis=1, keepdims=True), 1e-6
    )
    return vectors


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text. Texts that are null or lack words get zeros.

    The features are the mean and mean square of the word vectors, the mean similarity between words
    one and two positions apart, and the norm of the mean vector.
    """
    slots, dimensions = vectors.shape
    totals = np.zeros((len(texts), 2 * dimensions + _CONTEXT_WINDOW))
    counts = np.full(len(texts), _SMOOTHING_WORDS)
    for doc_ids, word_slots in _iter_word_slots(texts, slots):
        for start, count in zip(*find_runs(doc_ids)):
            embeddings = vectors[word_slots[start : start + count]]
            doc_totals = totals[doc_ids[start]]
            doc_totals[:dimensions] += np.einsum("ij->j", embeddings)
            doc_totals[dimensions:-_CONTEXT_WINDOW] += np.einsum(
                "ij,ij->j", embeddings, embeddings
            )
            for lag in range(1, _CONTEXT_WINDOW + 1):
                doc_totals[-lag] += np.vdot(embeddings[lag:], embeddings[:-lag])
            counts[doc_ids[start]] += count
    means = totals / counts[:, None]
    return np.column_stack([means, np.linalg.norm(means[:, :dimensions], axis=1)])


def _iter_word_slots(
    texts: pa.Array, slots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash slot of every word in ``texts``, one chunk at a time."""
    space, letter, punctuation, line_break = range(4)
    class_lookup = np.full(256, punctuation, np.uint8)
    class_lookup[[byte for byte in range(256) if byte > 127 or chr(byte).isalnum()]] = (
        letter
    )
    class_lookup[list(b" \t\v\f\r")], class_lookup[ord("\n")] = space, line_break
    bigram_hashes = splitmix64(np.arange(1, 65_537, dtype=np.uint64)).astype(np.uint32)

    data, offsets = flatten_bytes(texts)
    section_counts = -(-np.diff(offsets) // _SECTION_BYTES)
    doc_ids = np.repeat(np.arange(len(texts)), section_counts)
    bounds = offsets[doc_ids] + _SECTION_BYTES * concat_ranges(
        np.zeros_like(section_counts), section_counts
    )
    for idx in np.flatnonzero(bounds > offsets[doc_ids]):
        lookback = class_lookup.take(
            data[bounds[idx] - _SECTION_BYTES : bounds[idx] + 1]
        )[::-1]
        bounds[idx] -= max(np.argmax(lookback != lookback[0]) - 1, 0)
    bounds = np.append(bounds, len(data))
    for chunk in iter_chunk_slices(bounds, _SECTION_BYTES):
        text = data[bounds[chunk.start] : bounds[chunk.stop]]
        section_starts = bounds[chunk] - bounds[chunk.start]
        char_classes = class_lookup.take(text)
        is_run_start = changes(char_classes)
        is_run_start[section_starts] = True
        run_starts = np.flatnonzero(is_run_start)
        # A word's hash is the sum of its byte bigram hashes (each byte with the previous one).
        bigrams = (np.roll(text, 1) * ~is_run_start).astype(np.uint16) << 8 | text
        prefix_sums = np.cumsum(bigram_hashes.take(bigrams), dtype=np.uint32)
        hashes = np.diff(
            prefix_sums[np.append(run_starts[1:], len(text)) - 1], prepend=np.uint32(0)
        )
        word_indices = np.flatnonzero(char_classes[run_starts] != space)
        counts = np.diff(
            np.searchsorted(run_starts[word_indices], section_starts),
            append=len(word_indices),
        )
        yield np.repeat(doc_ids[chunk], counts), hashes[word_indices].astype(
            np.int64
        ) * slots >> 32
