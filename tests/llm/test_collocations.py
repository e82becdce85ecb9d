import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointsieve.llm import phrase_mining
from pointsieve.llm.collocations import find_collocations, rank_collocations
from pointsieve.llm.phrase_mining import MiningConfig, frequent_phrases
from pointsieve.llm.phrases import TextSection, hash_phrases, split_sections
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs,
    with_doc_ids,
    with_conflicting_columns,
)
from tests.support import collect_column, make_frame, collect_rows


def extract_ngrams(text: bytes, max_words: int) -> list[tuple]:
    segments = [
        re.findall(rb"[^ \t]+", segment)
        for segment in re.split(rb"[.,;:!?\n-\r]", text.lower())
    ]
    return [
        tuple(words[start : start + length])
        for words in segments
        for length in range(1, max_words + 1)
        for start in range(len(words) - length + 1)
    ]


def reference_collocations(rows, top_k: int, config: MiningConfig) -> list[tuple]:
    counts_by_lang, result = defaultdict(Counter), []
    for _, text, *lang in rows:
        lang_code = "und" if lang in ([], [None]) else lang[0]
        counts_by_lang[lang_code].update(
            extract_ngrams((text or "").encode(), config.max_words)
        )
    for lang, freq in counts_by_lang.items():
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            p: count
            for p, count in freq.items()
            if len(p) > 1 and count >= config.min_count
        }
        subsumed = {
            subphrase
            for phrase, count in candidates.items()
            for subphrase in extract_ngrams(b" ".join(phrase), len(phrase) - 1)
            if 2 * count >= freq[subphrase]
        }
        scored = []
        for p in candidates.keys() - subsumed:
            split_points = range(1, len(p))
            score, k = min(
                (10**6 * freq[p] ** 2 // (freq[p[:k]] * freq[p[k:]]), k)
                for k in split_points
            )
            scored.append((-score, -freq[p], b" ".join(p), freq[p[:k]], freq[p[k:]]))
        for rank, (score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            result.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left,
                    right,
                    total_words,
                    -score,
                )
            )
    return sorted(result)


def random_text(seed: int) -> str:
    rng = random.Random(seed)
    words = "a B c dé É 😀 ￮ new york x\x00y \xa0 z-z".split(" ")
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\x0b"]
    return "".join(
        rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(90))
    )


@settings(deadline=None)
@given(st.text("aAé \t.\n", max_size=60), st.integers(1, 20), st.integers(1, 4))
def test_sections_count_each_ngram_once_with_matching_hash(
    text, section_bytes, max_words
):
    actual = Counter()
    for section in split_sections(text.encode(), section_bytes, max_words):
        for length, (starts, keys) in enumerate(section.levels(max_words), 1):
            if starts.any():
                phrases, counts, positions = section.count(
                    np.flatnonzero(starts), length
                )
                assert (hash_phrases(phrases) == keys[positions]).all()
                actual.update(dict(zip(phrases.to_pylist(), counts)))
    assert actual == Counter(map(b" ".join, extract_ngrams(text.encode(), max_words)))


@pytest.mark.parametrize(
    ("session", "changes"),
    [
        ("spark", {}),
        ("spark", {"sample": 1, "slack": 1}),
        ("spark", {"sample": 1e-9, "max_words": 4}),
        ("tight_spark", {"filter_bytes": 8, "section_bytes": 2000}),
    ],
    ids=["usual", "whole sample", "no sample", "full filter"],
)
def test_collocations_match_brute_force_regardless_of_sampling(
    request, session, changes
):
    rows = [
        (n, random_text(n % 130), ("en", "und", None, "")[n % 4]) for n in range(200)
    ] + EDGE_CASE_ROWS
    config = replace(MiningConfig(min_count=3), **changes)
    docs = with_conflicting_columns(
        make_docs(request.getfixturevalue(session), rows), "phrase", "key", "n"
    )
    assert collect_rows(find_collocations(docs, 120, config)) == reference_collocations(
        rows, 120, config
    )


@pytest.mark.parametrize(
    ("sample", "passes"), [(1, [1, 1, 1, 1]), (1e-9, [1, 1, 2, 3])]
)
def test_only_frequent_phrases_in_negative_border_trigger_extra_passes(
    spark, sample, passes
):
    docs = make_docs(spark, with_doc_ids(["red hot pepper"] * 10))
    result = frequent_phrases(docs, MiningConfig(sample=sample)).select(
        "n_words", "found_in_pass"
    )
    assert collect_column(result.distinct(), "found_in_pass", "n_words") == passes


def test_phrases_beyond_negative_border_are_not_counted(spark):
    def build_bloom_filter(*phrases):
        keys = [TextSection(p, len(p)).levels(p.count(b" ") + 1) for p in phrases]
        keys = np.concatenate([list(levels)[-1][1] for levels in keys]).view(np.int64)
        return phrase_mining._bloom_add(
            np.zeros(64, np.uint64), make_frame(spark, key=keys)
        )

    def get_counted_phrases(*filters):
        levels = phrase_mining._count_section_phrases(
            TextSection(b"a b c d a b c a", 15), 3, *filters
        )
        return [phrases.to_pylist() for _, phrases, _, _ in levels]

    first_filter = build_bloom_filter(b"a", b"b", b"c", b"a b", b"b c")
    words = [b"a", b"b", b"c", b"d"]
    assert get_counted_phrases(first_filter, None) == [
        [b""],
        words,
        [b"a b", b"b c", b"c a"],
        [b"a b c"],
    ]
    assert get_counted_phrases(
        first_filter | build_bloom_filter(b"d", b"c a"), first_filter
    ) == [[b"c d", b"d a"], [b"b c a"]]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    trigram_count, large_count = 10**15, 4 * 10**15
    counts = {
        "": 9 * large_count,
        "x": large_count,
        "y z": large_count + 1,
        "x y": large_count + 2,
        "z": large_count,
        "x y z": trigram_count,
    }
    counts |= {
        "y": 2 * large_count,
        "p": 40,
        "q": 40,
        "r": 40,
        "p q": 20,
        "q r": 21,
        "p q r": 10,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    phrases = spark.createDataFrame(
        rows, "lang string, phrase string, n_words int, count long"
    )
    ranked = {
        row.phrase: (row.l, row.score)
        for row in rank_collocations(phrases, 9).collect()
    }
    assert ranked["x y z"] == (large_count, 62_499)
    assert "p q" not in ranked and "q r" in ranked


def test_handles_very_long_segment_and_empty_table(spark):
    rows = [(1, "tick tock " * 700_000 + "x" * 3_000_000)]
    result = find_collocations(
        make_docs(spark, rows), 5, MiningConfig(section_bytes=1 << 20)
    )
    expected = [
        (phrase, 699_999, 1_400_001) for phrase in ("tick tock tick", "tock tick tock")
    ]
    assert collect_rows(result, "phrase", "a", "n") == expected
    assert find_collocations(make_docs(spark, []), 5).collect() == []
