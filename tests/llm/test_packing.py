import math
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest

from pointsieve.llm import queries
from pointsieve.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from pointsieve.llm.tokenization import TokenizerFile, WordTokenCache
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    in_order,
    make_docs,
    with_doc_ids,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import library_encoder
from tests.support import make_frame, collect_rows

WORD_BPE_FILE = "word_bpe_49k.json"


def reference_chunks(rows, max_length):
    encode = library_encoder(WORD_BPE_FILE)
    for doc_id, text in rows:
        ids = np.array([*encode(text or ""), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), max_length)):
            chunk = ids[start : start + max_length]
            yield doc_id, piece, start, len(chunk), chunk.tobytes()


def validated_sequence_lengths(packed, capacity):
    """Validate each sequence's offsets and capacity limits, and return its piece lengths."""
    sequences = []
    for _, rows in groupby(
        collect_rows(packed, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        _, offsets, lengths = zip(*rows)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        used = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(amount <= limit for amount, limit in zip(used, capacity.limits))
        sequences.append(lengths)
    return sequences


def test_piece_is_assigned_to_best_fitting_sequence():
    sequence_ids, offsets = pack_best_fit(
        np.array([8, 7, 6, 3, 2]), SequenceCapacity(tokens=10)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 1, 2, 1, 0],
        [0, 0, 0, 7, 8],
    )


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(64), SequenceCapacity(64, 4, 2048, (1, 0.5, 2))]
)
def test_packing_matches_reference_best_fit(capacity):
    lengths = np.random.default_rng(1).integers(1, 45, 300)
    sequences = {}
    expected = []

    def remaining_capacity(members):
        used = sum(members), len(members), sum(length**2 for length in members)
        return [1 - amount / limit for amount, limit in zip(used, capacity.limits)]

    for piece, length in enumerate(lengths):
        residuals = {
            seq_id: remaining_capacity([*members, length])
            for seq_id, members in sequences.items()
        }
        norms = {
            s: np.dot(capacity.weights, np.square(r))
            for s, r in residuals.items()
            if min(r) >= 0
        }
        members = sequences.setdefault(
            seq_id := min(norms, key=norms.get, default=piece), []
        )
        expected.append((seq_id, sum(members)))
        members.append(length)
    assert list(zip(*pack_best_fit(lengths, capacity))) == expected


def test_very_short_documents_pack_densely(spark):
    packed = pack_pieces(make_frame(spark, length=[3] * 20_480), queries.SEQUENCE)
    assert len(validated_sequence_lengths(packed, queries.SEQUENCE)) <= 33


def test_weights_prioritize_capacity_dimensions():
    lengths = np.array([12, 9, 9, 2])
    assert (
        pack_best_fit(lengths, SequenceCapacity(tokens=20, weights=(1, 0, 0)))[0][-1]
        == 1
    )
    assert (
        pack_best_fit(
            np.array([16, 9, 9, 2]), SequenceCapacity(tokens=20, weights=(0, 0, 1))
        )[0][-1]
        == 0
    )


@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(100, documents=3), SequenceCapacity(100, attention=2600)],
)
def test_respects_all_capacity_limits(tight_spark, capacity):
    lengths = np.random.default_rng(0).integers(1, 51, 900)
    packed = pack_pieces(
        make_frame(tight_spark, length=lengths), capacity, pool_size=200
    )
    assert sorted(sum(validated_sequence_lengths(packed, capacity), ())) == sorted(
        lengths
    )


def test_identical_rows_are_distributed_across_pools(spark):
    packed = pack_pieces(
        make_frame(spark, length=[1] * 1000),
        SequenceCapacity(1000, 1000),
        pool_size=100,
    )
    assert len(validated_sequence_lengths(packed, SequenceCapacity(1000, 1000))) == 10


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(make_frame(spark, length=[5, length]))


@pytest.mark.parametrize("word_memory", [0, 1000])
def test_tokens_round_trip_for_edge_case_and_long_texts(spark, word_memory):
    rows = [
        *EDGE_CASE_ROWS,
        *with_doc_ids(["a " * 63, "a " * 64, prose(1, 20_000), "z" * 40_000 + " z"]),
    ]
    docs = with_conflicting_columns(make_docs(spark, rows), "Length", "serial")
    capacity = SequenceCapacity(64)
    pieces = tokenize_and_split(
        docs, TokenizerFile.read(WORD_BPE_FILE), 64, end_id=0, word_memory=word_memory
    )
    packed = pack_pieces(pieces, capacity)
    validated_sequence_lengths(packed, capacity)
    assert_columns_preserved(packed)

    ids = dict(collect_rows(assemble_sequences(packed), "sequence_id", "ids"))
    placements = collect_rows(
        packed, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    unpacked = [
        (*row, n, ids[seq_id][4 * offset : 4 * (offset + n)])
        for *row, n, seq_id, offset in placements
    ]
    assert in_order(unpacked) == in_order(reference_chunks(rows, 64))


def test_word_cache_matches_tokenizer_on_varied_characters():
    tokenizer = TokenizerFile.read(WORD_BPE_FILE).open()
    rng = random.Random(0)
    symbols = [
        *map(chr, range(0x400)),
        *"\u2003\u2028\u3000\ufeff",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    texts = [
        f"J{symbol} {symbol}a Ab{symbol}. a.{symbol} {symbol}" for symbol in symbols
    ]
    texts += [
        "".join(rng.choices([*symbols[:256], *"aJ .'" * 50], k=30)) for _ in range(3000)
    ]
    cache = WordTokenCache(tokenizer, most_words=500)
    for text in texts:
        assert cache.encode_bytes(text) == tokenizer.encode_bytes(text)
    assert len(cache) == 500


def test_word_cache_rejects_whitespace_preserving_tokenizers(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_split(
            make_docs(spark, []), TokenizerFile.read("byte_bpe_50k.json"), 8, 0, 1000
        )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(queries.build_training_pieces(make_docs(spark, []))).collect() == []
    )


def test_query_sequence_count_is_within_one_percent_of_lower_bound(
    spark, medium_tables
):
    packed = queries.packed_pieces(spark, medium_tables)
    rows = read_stored_rows(medium_tables, "documents", "doc_id", "text")
    expected = in_order(
        (*row, zlib.crc32(ids)) for *row, ids in reference_chunks(rows, 2048)
    )
    assert (
        collect_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lower_bound = math.ceil(sum(row[3] for row in expected) / 2048)
    assert (
        len(validated_sequence_lengths(packed, queries.SEQUENCE)) <= 1.01 * lower_bound
    )
