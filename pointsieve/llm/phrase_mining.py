"""Exact frequent phrase mining using Toivonen's algorithm (1996).

1. Mine a sample of the documents at a lowered support threshold to generate *candidate* phrases.
2. Run a full pass to count the candidates and their *negative border*: non-candidates whose
   subphrases are all candidates. Together, these cover every word and every longer phrase that is
   a candidate both without its first word and without its last word.
3. A frequent phrase in the negative border is a *failure*, since its extensions were not counted.
   Add the failures to the candidates and run another pass over only the new border phrases.
   A pass with no failures guarantees that all frequent phrases have been found.

Candidates are broadcast as a size-bounded Bloom filter. False positives only cause extra phrases to
be counted, and counts are keyed by phrase bytes rather than hashes, so results are exact at any
filter size. Maximum-length phrases are never extended, so they need not be candidates and cannot
be failures.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import columns_to_numpy
from pointsieve.llm.buffers import release_memory, find_runs
from pointsieve.llm.frames import settle_observed
from pointsieve.llm.phrases import TextSection, hash_phrases, split_sections
from pointsieve.llm.text_sql import sanitize_utf8
from pointsieve.operators.joins import union_all
from pointsieve.parameters import require_count, require_fraction

# Blocked Bloom filter: a key's low bits select three bits within a 64-bit word, and its
# remaining bits select the word.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18

# Distinct phrases compress poorly with the shuffle codec, which does no entropy coding.
_CODEC = "zstd"

_GROUP_KEYS = ("lang", "n_words", "bucket")
_PACKED_COUNTS_SCHEMA = (
    "lang string, n_words int, bucket long, phrases binary, size int, counts array<int>"
)
_COUNTS_SCHEMA = (
    "lang string, n_words int, phrase binary, count long, key long, proposed boolean"
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining phrases of up to ``max_words`` words with at least ``min_count`` occurrences.

    The other fields only affect performance. Candidates are mined from a ``sample`` fraction of the
    documents at a threshold of ``slack * sample * min_count`` and stored in a Bloom filter of at
    most ``filter_bytes``. Each task holds about ``section_bytes`` of text, or the counts derived
    from that much text, at a time.
    """

    min_count: int = 10
    max_words: int = 3
    sample: float = 0.25
    slack: float = 0.8
    filter_bytes: int = 32 << 20
    section_bytes: int = 6 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        require_count("min_count", self.min_count, 1)
        require_count("max_words", self.max_words, 2)
        require_fraction("sample", self.sample)
        require_fraction("slack", self.slack)
        require_count("filter_bytes", self.filter_bytes, 8)
        require_count("section_bytes", self.section_bytes, 1)


def frequent_phrases(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang``, with its ``n_words`` and exact ``count``.

    A-Z is lowercased. Text is split into clauses at ``.,;:!?`` and line breaks, and into words at
    spaces and tabs. A phrase is a sequence of consecutive words within a clause, joined by single
    spaces. Occurrences may overlap. The empty phrase holds the total word count for its language.
    ``found_in_pass`` is the 1-based number of the full pass that counted the phrase.

    Only ``lang`` and ``text`` are read, so other column names cannot conflict. A null language maps
    to ``und``, null and empty texts have no words, and duplicate rows are each counted. Long texts
    are processed in sections without truncation. Empty input returns no rows.
    """
    texts = docs.selectExpr(
        f"""{sanitize_utf8("coalesce(string(lang), 'und')")} AS lang""",
        f"binary({sanitize_utf8('text')}) AS text",
    )
    size = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    match_all_filter = np.full(1, np.iinfo(np.uint64).max)

    sample_min_count = max(
        1, math.floor(config.slack * config.sample * config.min_count)
    )
    sample = texts.sample(fraction=float(config.sample), seed=config.seed)
    candidates, metrics = settle_observed(
        _count_phrases(
            sample,
            size * config.sample,
            config,
            config.max_words - 1,
            sample_min_count,
            match_all_filter,
        )
    )
    # Size the filter at two keys per 64-bit word, leaving capacity for failures added later.
    n_filter_words = min(metrics["rows"] // 2 + 1024, config.filter_bytes // 8)
    candidate_filter = _bloom_add(np.zeros(n_filter_words, np.uint64), candidates)
    previous_filter = None

    pass_results = []
    for pass_number in count(1):
        counts = _count_phrases(
            texts,
            size,
            config,
            config.max_words,
            config.min_count,
            candidate_filter,
            previous_filter,
        )
        is_failure = f"NOT proposed AND n_words BETWEEN 1 AND {config.max_words - 1}"
        counts, metrics = settle_observed(counts, failures=f"count_if({is_failure})")
        pass_results.append(counts.withColumn("found_in_pass", F.lit(pass_number)))
        if not metrics["failures"]:
            break
        candidate_filter, previous_filter = (
            _bloom_add(candidate_filter, counts.filter(is_failure)),
            candidate_filter,
        )
    return union_all(pass_results).selectExpr(
        "lang", "string(phrase) AS phrase", "n_words", "count", "found_in_pass"
    )


def _bloom_add(bits: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """Return a copy of the Bloom filter ``bits`` with each ``key`` in ``phrases`` added."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = F.expr(
        f"shiftrightunsigned(key, {_WORD_SHIFT}) % {len(bits)} AS place"
    )
    words = phrases.groupBy(word_index).agg(F.expr(f"bit_or({mask}) AS word"))
    indices, word_masks = columns_to_numpy(words.toArrow(), "place", "word")
    bits = bits.copy()
    bits[indices] |= word_masks.view(np.uint64)
    return bits


def _bloom_contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bits[((keys >> _WORD_SHIFT) % len(bits)).view(np.int64)]
    matches = np.ones(len(keys), np.uint64)
    for shift in _BIT_SHIFTS:
        matches &= words >> (keys >> shift & 63)
    return matches.astype(bool)


def _count_phrases(
    texts: DataFrame,
    size: float,
    config: MiningConfig,
    max_words: int,
    min_count: int,
    candidate_filter: np.ndarray,
    previous_filter: np.ndarray | None = None,
) -> DataFrame:
    """Count candidates and their negative border, skipping phrases counted with ``previous_filter``.

    Returns the phrases with at least ``min_count`` occurrences. Each text section pre-aggregates
    its counts and packs them by hash bucket, so even the most frequent phrase shuffles only one
    entry per section.
    """
    spark = texts.sparkSession
    filters = spark.sparkContext.broadcast((candidate_filter, previous_filter))
    n_buckets = max(
        math.ceil(size / config.section_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, text in _batch_texts_by_language(batches, config.section_bytes):
            for section in split_sections(text, config.section_bytes, max_words):
                for length, *section_counts in _count_section_phrases(
                    section, max_words, *filters.value
                ):
                    yield _pack_counts_by_bucket(
                        lang, length, *section_counts, n_buckets
                    )
        release_memory()

    def merge_partial_counts(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = _sum_phrase_counts(batches)
        totals = totals.filter(
            pc.greater_equal(totals["count"], min_count)
        ).combine_chunks()
        for frequent in totals.to_batches() if len(totals) else ():
            keys = hash_phrases(frequent["phrase"])
            group_columns = (pa.repeat(value, len(keys)) for value in group_key[:2])
            yield pa.record_batch(
                [
                    *group_columns,
                    *frequent.columns,
                    keys.view(np.int64),
                    _bloom_contains(filters.value[0], keys),
                ],
                names=["lang", "n_words", "phrase", "count", "key", "proposed"],
            )

    partial_counts = texts.mapInArrow(
        emit_partial_counts, _PACKED_COUNTS_SCHEMA
    ).repartition(n_buckets, *_GROUP_KEYS)
    return partial_counts.groupBy(*_GROUP_KEYS).applyInArrow(
        merge_partial_counts, _COUNTS_SCHEMA
    )


def _batch_texts_by_language(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[str, bytes]]:
    """Yield newline-joined texts per language, buffering about ``size`` bytes in total."""
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    for batch in batches:
        for lang, text in zip(*columns_to_numpy(batch, "lang", "text")):
            buffers[lang] += text + b"\n"
            buffered_bytes += len(text) + 1
            if buffered_bytes >= size:
                largest_lang = max(buffers, key=lambda name: len(buffers[name]))
                buffered_bytes -= len(buffers[largest_lang])
                yield largest_lang, bytes(buffers.pop(largest_lang))
    yield from ((lang, bytes(text)) for lang, text in buffers.items())


def _count_section_phrases(
    section: TextSection,
    max_words: int,
    candidate_filter: np.ndarray,
    previous_filter: np.ndarray | None,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(length, phrases, counts, keys)`` for the phrases in ``section`` counted in this pass."""

    def has_subphrases_in(bits: np.ndarray) -> np.ndarray:
        matches = _bloom_contains(bits, subphrase_keys)
        return matches[:-1] & matches[1:]

    if previous_filter is None:
        yield 0, pa.array([b""]), np.array([section.n_words]), np.zeros(1, np.uint64)
    subphrase_keys = None
    for length, (should_count, keys) in enumerate(section.levels(max_words), 1):
        if subphrase_keys is not None:
            should_count = should_count & has_subphrases_in(candidate_filter)
        if previous_filter is not None:
            should_count = should_count & (
                subphrase_keys is not None and ~has_subphrases_in(previous_filter)
            )
        if should_count.any():
            phrases, counts, positions = section.count(
                np.flatnonzero(should_count), length
            )
            yield length, phrases, counts, keys[positions]
        subphrase_keys = keys


def _pack_counts_by_bucket(
    lang: str,
    length: int,
    phrases: pa.Array,
    counts: np.ndarray,
    keys: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Pack counts into one row per bucket, with the many counts of 1 first to improve compression."""
    bucket_ids = (keys % n_buckets).view(np.int64)
    order = np.argsort(2 * bucket_ids + (counts > 1))
    bucket_starts, _ = find_runs(bucket_ids[order])
    offsets = np.append(bucket_starts, len(order)).astype(np.int32)
    payloads = pc.binary_join(
        pa.ListArray.from_arrays(offsets, phrases.take(order)), b"\n"
    )
    codec = pa.Codec(_CODEC)
    columns = {
        "lang": pa.repeat(lang, len(bucket_starts)),
        "n_words": np.full(len(bucket_starts), length, np.int32),
        "bucket": bucket_ids[order[bucket_starts]],
        "phrases": pa.array(
            [codec.compress(payload.as_buffer(), asbytes=True) for payload in payloads]
        ),
        "size": pc.binary_length(payloads),
        "counts": pa.ListArray.from_arrays(offsets, counts[order].astype(np.int32)),
    }
    return pa.record_batch(columns)


def _sum_phrase_counts(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Sum counts by ``phrase``, using memory proportional to the number of distinct phrases."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("phrase", use_threads=False)
        sums = groups.aggregate([("count", "sum")])
        return pa.table({"phrase": sums["phrase"], "count": sums["count_sum"]})

    partials, codec = [], pa.Codec(_CODEC)
    for batch in batches:
        if len(partials) > 1 and sum(map(len, partials)) > 3 * len(partials[0]):
            partials = [merge_counts(partials)]
        packed_rows = zip(*columns_to_numpy(batch, "phrases", "size"))
        payloads = pa.array(
            [codec.decompress(*row, asbytes=True) for row in packed_rows]
        )
        phrases = pc.split_pattern(payloads, b"\n").flatten()
        partials.append(
            pa.table(
                {"phrase": phrases, "count": batch["counts"].flatten().cast("int64")}
            )
        )
    return merge_counts(partials)
