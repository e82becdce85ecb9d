"""Exact substring deduplication across a corpus, using sharded suffix arrays.

1. Equal windows have equal anchors (minimizers), so text whose anchors are unique in the corpus
   cannot be duplicated. It is filtered out before sorting.
2. The remaining text is partitioned into shards, with most copies of a passage in the same shard.
   Each shard's suffix array and longest common prefix (LCP) array find all duplicates within it.
3. For each anchor that also occurs in other shards, a shard emits its distinct windows as runs in
   suffix order. The runs of an anchor are shuffled to one task and merged by binary search.
4. A hot anchor, with too many runs for one task, is first split using longer anchors, up to the
   full window length.

Hashes only determine which windows are compared. Every duplicate is verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import columns_to_numpy
from pointsieve.llm.buffers import (
    binary_array,
    changes,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    find_runs,
)
from pointsieve.llm.frames import (
    ROW_KEY,
    lookup_join,
    row_key_exprs,
    set_aside,
    checkpoint_and_count,
    repartition_by_keys,
)
from pointsieve.llm.hot_keys import skew_aware_join, salted_look_up
from pointsieve.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    mark_cross_run_duplicates,
    build_suffix_array,
    find_window_anchors,
)
from pointsieve.llm.text_sql import replace_spans
from pointsieve.operators.joins import union_all
from pointsieve.parameters import require_count

Batches = Iterator[pa.RecordBatch]

# A span is a sequence of windows that start at consecutive byte offsets in a document.
_SPAN_SCHEMA = "row_id long, row_tag long, start long, windows long"
# A run is a span plus its anchor, its bytes, and its window indices (one byte each) in suffix order.
_RUN_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, data binary, sorted binary"
_SPAN_COLUMNS = [*ROW_KEY, "start", "windows"]

_RUN_WINDOWS = 256
_MAX_MERGE_WINDOWS = 1 << 14
_HASH_CHUNK_BYTES = 1 << 16


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 1 << 20,
    merge_runs: int = 512,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Texts are treated as UTF-8, and matches never cross document boundaries. All occurrences are
    removed, including overlapping ones and those within the same document. Adds the columns
    ``n_bytes``, ``removed`` (maximal byte ranges, as ``start`` and exclusive ``end``),
    ``kept_bytes``, and ``kept_text``, in which partially removed characters become U+FFFD.

    Null text is treated as empty. Duplicate rows count as separate occurrences, and ``doc_id`` may
    be null. Long texts are processed in overlapping chunks, so a task sorts at most ``shard_bytes``
    and merges at most ``merge_runs`` runs per anchor. Neither limit affects the result.
    """
    require_count("length", length, 1)
    require_count("merge_runs", merge_runs, 1)
    if not 2 * length <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"shard_bytes must lie between 2 * length and {MAX_SHARD_BYTES}"
        )
    keyed_docs, passthrough = set_aside(
        docs,
        **row_key_exprs("doc_id", "text"),
        data="CAST(coalesce(text, '') AS binary)",
    )

    width = max(1, length // 3)
    chunks = _split_into_chunks(keyed_docs, length, max(1, shard_bytes // 16))
    candidates = _find_candidate_chunks(chunks, length, width)
    sort_fn = partial(_sort_shards, length=length, shard_bytes=shard_bytes)
    shard_output = checkpoint_and_count(
        candidates.mapInArrow(sort_fn, _RUN_SCHEMA)
    ).frame
    within_shard = shard_output.filter("anchor IS NULL").select(_SPAN_COLUMNS)
    cross_shard = _find_cross_shard_duplicates(
        shard_output.filter("anchor IS NOT NULL"), length, width, merge_runs
    )
    spans = checkpoint_and_count(
        _covered_spans(union_all([within_shard, *cross_shard]), length), "size(removed)"
    )

    result = (
        lookup_join(keyed_docs, spans, ROW_KEY, "left")
        .withColumn("removed", F.expr("coalesce(removed, array())"))
        .withColumn("n_bytes", F.expr("CAST(length(data) AS long)"))
        .withColumn("kept_bytes", F.expr(replace_spans("data", "removed")))
        .withColumn("kept_text", F.expr("make_valid_utf8(CAST(kept_bytes AS string))"))
    )
    return passthrough.restore(result, "n_bytes", "removed", "kept_bytes", "kept_text")


def _split_into_chunks(
    docs: DataFrame, length: int, windows_per_chunk: int
) -> DataFrame:
    """Split texts into overlapping chunks so that each window lies in exactly one chunk."""
    starts_expr = (
        f"explode(sequence(0L, length(data) - {length}, {windows_per_chunk})) AS start"
    )
    return (
        docs.filter(f"length(data) >= {length}")
        .selectExpr(*ROW_KEY, "data", starts_expr)
        .withColumn(
            "data",
            F.expr(f"substring(data, start + 1, {windows_per_chunk + length - 1})"),
        )
    )


def _find_candidate_chunks(chunks: DataFrame, length: int, width: int) -> DataFrame:
    """Return the chunks that contain a repeated anchor, sorted so that copies are adjacent.

    The ``stretches`` column lists each chunk's spans whose anchor occurs more than once.
    """
    chunk_key = [*ROW_KEY, "start"]
    schema = f"{_SPAN_SCHEMA}, offset long, anchor long, own long"
    spans = checkpoint_and_count(
        chunks.mapInArrow(partial(_split_by_anchor, length=length, width=width), schema)
    )
    anchor_counts = (
        spans.frame.groupBy("anchor")
        .agg(F.expr("sum(own) AS total"))
        .filter("total > 1")
    )
    spans_expr = "sort_array(collect_set(struct(offset, windows, anchor, own, total))) AS stretches"
    # Partition by each chunk's lowest anchor to co-locate copies; salt frequent anchors to limit skew.
    partition_expr = "min_by(xxhash64(anchor, pmod(xxhash64(row_id, start), total div 128 + 1)), anchor)"
    # Both joins are between tables that grow with the corpus, so neither side is ever broadcast.
    candidates = checkpoint_and_count(
        salted_look_up(spans.frame, anchor_counts, ["anchor"])
        .repartition(*chunk_key)
        .groupBy(*chunk_key)
        .agg(
            F.expr(spans_expr),
            F.expr(f"{partition_expr} AS family"),
            F.expr("min(offset) AS skipped"),
            F.expr(f"max(offset + windows) + {length - 1} AS needed"),
        )
    )
    trimmed = chunks.join(candidates.frame.hint("merge"), chunk_key).withColumn(
        "data", F.expr("substring(data, skipped + 1, needed - skipped)")
    )
    return repartition_by_keys(trimmed, "family").sortWithinPartitions("family")


def _split_by_anchor(batches: Batches, length: int, width: int) -> Batches:
    """Split chunks into spans that share an ``anchor``, which occurs ``own`` times in the span."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        for row_slice in iter_chunk_slices(offsets, _HASH_CHUNK_BYTES):
            bounds = (
                offsets[row_slice.start : row_slice.stop + 1] - offsets[row_slice.start]
            )
            text = data[offsets[row_slice.start] : offsets[row_slice.stop]]
            anchor_positions, hashes = find_window_anchors(text, length, width)
            starts = concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)
            first_idx, window_counts = find_runs(anchor_positions[starts])
            starts = starts[first_idx]
            chunk_idx = np.searchsorted(bounds, starts, "right") - 1
            anchors = hashes[anchor_positions[starts]]
            first_idx, anchor_counts = find_runs(chunk_idx, anchors)
            chunk_keys = batch.select([*ROW_KEY, "start"]).take(
                row_slice.start + chunk_idx[first_idx]
            )
            yield pa.record_batch(
                {
                    **dict(zip(chunk_keys.column_names, chunk_keys.columns)),
                    "windows": np.add.reduceat(window_counts, first_idx),
                    "offset": (starts - bounds[chunk_idx])[first_idx],
                    "anchor": anchors[first_idx],
                    "own": anchor_counts,
                }
            )


class _Windows:
    """Windows of ``text`` at ascending ``positions``, each mapped to its source document."""

    def __init__(
        self, text, positions, source_rows: pa.RecordBatch, row_idx, start, length: int
    ):
        self.text = text
        self.positions = positions
        self.length = length
        self._owners = source_rows.select(ROW_KEY)
        self._owner = row_idx
        self._start = start

    @classmethod
    def of_runs(
        cls, batch: pa.RecordBatch, length: int
    ) -> tuple["_Windows", np.ndarray]:
        """Return the windows in a batch of runs, and their indices in suffix order within each run."""
        text, offsets = flatten_bytes(batch["data"])
        start, counts = columns_to_numpy(batch, "start", "windows")
        row_idx = np.repeat(np.arange(len(batch)), counts)
        order = lengths_to_offsets(counts)[row_idx] + flatten_bytes(batch["sorted"])[0]
        positions = concat_ranges(offsets[:-1], counts)
        return (
            cls(text, positions, batch, row_idx, concat_ranges(start, counts), length),
            order,
        )

    def stretches(self, indices: np.ndarray) -> dict:
        """Build the ``_SPAN_SCHEMA`` columns for the windows at the ascending ``indices``."""
        return self._columns(indices, *find_runs(*self._breaks(indices)))

    def sorted_runs(
        self, indices: np.ndarray, anchors: np.ndarray, ranks: np.ndarray
    ) -> dict:
        """Build the ``_RUN_SCHEMA`` columns from each selected window's anchor and suffix rank."""
        first_idx, counts = find_runs(*self._breaks(indices), anchors)
        span_start = np.repeat(first_idx, counts)
        first_idx, counts = find_runs(
            span_start, (np.arange(len(indices)) - span_start) // _RUN_WINDOWS
        )
        run_start = np.repeat(first_idx, counts)
        suffix_order = np.sort(
            run_start << 40 | ranks << 8 | np.arange(len(indices)) - run_start
        ).astype(np.uint8)
        sizes = counts + self.length - 1
        data = self.text[concat_ranges(self.positions[indices[first_idx]], sizes)]
        return self._columns(indices, first_idx, counts) | {
            "anchor": anchors[first_idx],
            "data": binary_array(data, lengths_to_offsets(sizes)),
            "sorted": binary_array(suffix_order, lengths_to_offsets(counts)),
        }

    def _breaks(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._owner[indices], self._start[indices] - np.arange(len(indices))

    def _columns(
        self, indices: np.ndarray, first_idx: np.ndarray, counts: np.ndarray
    ) -> dict:
        row_keys = self._owners.take(self._owner[indices[first_idx]])
        span_columns = {"start": self._start[indices[first_idx]], "windows": counts}
        return dict(zip(ROW_KEY, row_keys.columns)) | span_columns


def _sort_shards(batches: Batches, length: int, shard_bytes: int) -> Batches:
    for batch in batches:
        for row_slice in iter_chunk_slices(
            lengths_to_offsets(pc.binary_length(batch["data"])), shard_bytes
        ):
            yield from _sort_shard(batch[row_slice], length)


def _sort_shard(chunks: pa.RecordBatch, length: int) -> Batches:
    """Yield within-shard duplicates (with a null anchor), then runs for the cross-shard merge."""
    spans = pa.RecordBatch.from_struct_array(chunks["stretches"].flatten())
    offset, counts, anchors, anchor_counts, anchor_totals = columns_to_numpy(
        spans, *spans.column_names
    )
    chunk_idx = np.repeat(
        np.arange(len(chunks)), pc.list_value_length(chunks["stretches"])
    )

    # Build the shard's text from the bytes its spans cover, including overlaps only once.
    data, bounds = flatten_bytes(chunks["data"])
    start, skipped = columns_to_numpy(chunks, "start", "skipped")
    span_starts = (bounds[:-1] - skipped)[chunk_idx] + offset
    span_ends = span_starts + counts + length - 1
    new_byte_counts = np.minimum(span_ends - span_starts, np.diff(span_ends, prepend=0))
    text = data[concat_ranges(span_ends - new_byte_counts, new_byte_counts)]
    positions = concat_ranges(
        np.cumsum(new_byte_counts) - (span_ends - span_starts), counts
    )
    doc_offsets = concat_ranges(start[chunk_idx] + offset, counts)
    windows = _Windows(
        text, positions, chunks, np.repeat(chunk_idx, counts), doc_offsets, length
    )

    order = build_suffix_array(text, length)
    content_ids = np.cumsum(build_lcp_array(text, order, length) < length)
    position_to_window = np.full(len(text), -1)
    position_to_window[positions] = np.arange(len(positions))
    order = position_to_window[order]
    content_ids = content_ids[order >= 0]
    order = order[order >= 0]
    first_idx, copy_counts = find_runs(content_ids)

    duplicates = windows.stretches(
        np.sort(order[np.repeat(copy_counts > 1, copy_counts)])
    )
    null_columns = {"anchor": pa.int64(), "data": pa.binary(), "sorted": pa.binary()}
    null_columns = {
        name: pa.nulls(len(duplicates["start"]), dtype)
        for name, dtype in null_columns.items()
    }
    yield pa.record_batch(duplicates | null_columns)

    anchor_idx = np.unique(anchors, return_inverse=True)[1]
    is_cross_shard = np.repeat(
        np.bincount(anchor_idx, anchor_counts)[anchor_idx] < anchor_totals, counts
    )
    distinct_idx = np.minimum.reduceat(order, first_idx)
    emit_idx = distinct_idx[is_cross_shard[distinct_idx]]
    ranks = np.argsort(emit_idx)
    emit_idx = emit_idx[ranks]
    yield pa.record_batch(
        windows.sorted_runs(emit_idx, np.repeat(anchors, counts)[emit_idx], ranks)
    )


def _find_cross_shard_duplicates(
    runs: DataFrame, length: int, width: int, max_runs: int
) -> Iterator[DataFrame]:
    """Yield the spans of windows that occur in more than one run."""
    while True:
        run_counts = runs.groupBy("anchor").count()
        hot_anchors = checkpoint_and_count(
            run_counts.filter(f"count > {max_runs}").select("anchor")
        )
        cold_runs = (
            skew_aware_join(runs, hot_anchors, ["anchor"], "left_anti")
            if hot_anchors.rows
            else runs
        )
        cold_runs = repartition_by_keys(cold_runs, "anchor").sortWithinPartitions(
            "anchor"
        )
        yield cold_runs.mapInArrow(
            partial(_merge_run_batches, length=length), _SPAN_SCHEMA
        )
        if not hot_anchors.rows:
            return
        width = length - (length - width) // 12
        split_fn = partial(_split_runs, length=length, width=width)
        hot_runs = skew_aware_join(runs, hot_anchors, ["anchor"], "left_semi")
        runs = checkpoint_and_count(hot_runs.mapInArrow(split_fn, _RUN_SCHEMA)).frame
        if width == length:
            break
    # Anchors now cover whole windows and cannot be split further, so find duplicates by counting.
    windows = runs.selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS shift"
    ).selectExpr(
        *ROW_KEY,
        "start + shift AS start",
        f"substring(data, shift + 1, {length}) AS data",
    )
    duplicates = checkpoint_and_count(
        windows.groupBy("data").count().filter("count > 1"), str(length // 16 + 1)
    )
    yield skew_aware_join(windows, duplicates, ["data"]).selectExpr(
        *ROW_KEY, "start", "1L AS windows"
    )


def _merge_run_batches(batches: Batches, length: int) -> Batches:
    for batch in _rebatch_by_anchor(batches):
        anchors, counts = columns_to_numpy(batch, "anchor", "windows")
        first_idx, sizes = find_runs(anchors)
        row_offsets = lengths_to_offsets(sizes)
        run_ids = concat_ranges(np.zeros_like(sizes), sizes)
        for part in iter_chunk_slices(
            lengths_to_offsets(np.add.reduceat(counts, first_idx)), _MAX_MERGE_WINDOWS
        ):
            part = slice(row_offsets[part.start], row_offsets[part.stop])
            windows, order = _Windows.of_runs(batch[part], length)
            run_keys = np.repeat(anchors[part], counts[part]), np.repeat(
                run_ids[part], counts[part]
            )
            is_duplicate = mark_cross_run_duplicates(
                windows.text, windows.positions[order], *run_keys, length
            )
            yield pa.record_batch(windows.stretches(np.sort(order[is_duplicate])))


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch input that is sorted by anchor so that all rows of an anchor are in one batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(changes(*columns_to_numpy(batch, "anchor")))[
            -1
        ]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def _split_runs(batches: Batches, length: int, width: int) -> Batches:
    """Split runs into shorter ones using anchors of ``width`` bytes, preserving suffix order."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            lengths_to_offsets(pc.binary_length(batch["data"])), _HASH_CHUNK_BYTES
        ):
            windows, order = _Windows.of_runs(batch[row_slice], length)
            anchor_positions, hashes = find_window_anchors(windows.text, length, width)
            anchors = hashes[anchor_positions[windows.positions]]
            ranks = np.argsort(order)
            yield pa.record_batch(
                windows.sorted_runs(np.arange(len(order)), anchors, ranks)
            )


def _covered_spans(spans: DataFrame, length: int) -> DataFrame:
    """Merge each document's duplicate windows into maximal byte ranges."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.selectExpr(*ROW_KEY, "start", f"start + windows + {length - 1} AS end")
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )
