import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointsieve.llm import queries
from pointsieve.llm.substring_dedup import remove_duplicate_substrings
from pointsieve.llm.suffix_arrays import (
    build_lcp_array,
    mark_cross_run_duplicates,
    build_suffix_array,
    find_window_anchors,
)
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
from tests.support import collect_rows

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 255]), min_size=12, max_size=120
).map(bytes)


def reference_dedup(rows, length):
    """Yield each row's id, removed ranges and remaining bytes, found by counting every window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference(spark, rows, length, **limits):
    result = remove_duplicate_substrings(make_docs(spark, rows), length, **limits)
    assert collect_rows(result, "doc_id", "removed", "kept_bytes") == in_order(
        reference_dedup(rows, length)
    )


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 130))
def test_suffix_array_is_sorted_to_requested_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *lcp_lengths]


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 12), st.integers(1, 12))
def test_equal_windows_have_equal_anchors(text, length, width):
    anchor_offsets, hashes = find_window_anchors(
        np.frombuffer(text, np.uint8), length, min(width, length)
    )
    pairs = {
        (text[start : start + length], hashes[offset])
        for start, offset in enumerate(anchor_offsets)
    }
    assert len(anchor_offsets) == len(text) - length + 1
    assert len(pairs) == len({window for window, _ in pairs})


def test_marks_duplicates_across_runs_within_a_group():
    runs = [
        (0, 0, "ab cd"),
        (0, 1, "aa zz"),
        (0, 2, "cd zz"),
        (1, 0, "ab"),
        (2, 0, "x\0 xy"),
    ]
    entries = [
        (group, run, word) for group, run, words in runs for word in words.split()
    ]
    group, run, words = zip(*entries, (2, 1, "x\0"))
    text = np.frombuffer("".join(words).encode(), np.uint8)
    is_duplicate = mark_cross_run_duplicates(
        text, np.arange(0, len(text), 2), np.array(group), np.array(run), 2
    )
    assert is_duplicate.tolist() == [0, 1, 0, 1, 1, 1, 0, 1, 0, 1]


def test_duplicate_substring_boundary_cases(spark):
    texts = [
        "0123456789",
        "x0123456789y",
        "abcdefghi",
        "abcdefghi!",
        "z" * 10,
        "w" * 11,
        "01234",
    ]
    result = remove_duplicate_substrings(
        make_docs(spark, with_doc_ids([*texts, "56789"])), 10
    )
    kept_texts = [text for _, text in collect_rows(result, "doc_id", "kept_text")]
    assert kept_texts == [
        "",
        "xy",
        "abcdefghi",
        "abcdefghi!",
        "z" * 10,
        "",
        "01234",
        "56789",
    ]


def test_splitting_a_multibyte_character_leaves_valid_utf8(spark):
    result = remove_duplicate_substrings(
        make_docs(spark, with_doc_ids(["abcdé", "abcdè"])), 4
    )
    assert collect_rows(result, "kept_bytes", "kept_text") == [
        (b"\xa8", "�"),
        (b"\xa9", "�"),
    ]


def test_edge_case_rows_and_text_spanning_many_shards(either_spark):
    long_text = prose(1, 9000)
    rows = [
        *EDGE_CASE_ROWS,
        *with_doc_ids(
            [long_text + long_text[777:1200], long_text[30_000:30_400], "ab" * 4000]
        ),
    ]
    assert_matches_reference(either_spark, rows, 200, shard_bytes=4096)


def test_skew_from_passage_in_every_document_is_split_to_fit_shards(tight_spark):
    passage = prose(0, 60)
    texts = [
        f"{prose(n, 40)} {passage} {prose(-n - 500, 5 + n % 30)}" for n in range(1, 150)
    ]
    assert_matches_reference(
        tight_spark, with_doc_ids(texts), 200, shard_bytes=2048, merge_runs=3
    )


@pytest.mark.parametrize("length", [1, 2, 13])
def test_two_letter_alphabet_matches_reference(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    assert_matches_reference(
        spark, with_doc_ids([*texts, "c"]), length, shard_bytes=256, merge_runs=8
    )


def test_conflicting_columns_and_empty_table(spark):
    assert_columns_preserved(
        remove_duplicate_substrings(
            with_conflicting_columns(
                make_docs(spark, EDGE_CASE_ROWS), "Removed", "start"
            )
        )
    )
    assert remove_duplicate_substrings(make_docs(spark, [])).count() == 0


def test_query_on_stored_documents(spark, small_tables):
    expected = []
    rows = read_stored_rows(small_tables, "documents", "doc_id", "text")
    for doc_id, spans, kept_bytes in reference_dedup(rows, 200):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert collect_rows(queries.repeated_passages(spark, small_tables)) == in_order(
        expected
    )
