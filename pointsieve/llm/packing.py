"""Split documents into pieces and pack them into training sequences with vector best-fit."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import columns_to_numpy
from pointsieve.llm.buffers import lengths_to_offsets, iter_chunk_slices, release_memory
from pointsieve.llm.frames import (
    lookup_join,
    set_aside,
    checkpoint_and_count,
    settle_observed,
    repartition_by_keys,
)
from pointsieve.llm.text_sql import sanitize_utf8
from pointsieve.llm.tokenization import TokenizerFile, WordTokenCache
from pointsieve.parameters import require_count

_ENCODE_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weight of unused capacity in each dimension.

    The attention cost of a piece is its squared length, as with a per-document attention mask. By
    default a sequence may hold as many documents as tokens, and cost as much as one full-length
    piece. Those two limits then only affect which sequence is chosen; lower limits balance the load
    across training steps, at the cost of more sequences. ``weights`` apply to tokens, documents and
    attention cost, in that order.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)

    def __post_init__(self) -> None:
        for name, limit in zip(("tokens", "documents", "attention"), self.limits):
            require_count(name, limit, 1)
        if len(self.weights) != 3 or not all(
            0 <= weight < math.inf for weight in self.weights
        ):
            raise ValueError(
                f"weights must be three numbers of at least 0, got {self.weights}"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        """The maximum tokens, documents and attention cost per sequence."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    longest: int,
    end_id: int,
    word_memory: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``longest`` tokens.

    Returns one row per ``piece`` (zero-based), replacing ``text`` with the piece's ``start`` in the
    document, its ``length`` and its ``ids`` as little-endian unsigned 32-bit integers. A null or
    empty text yields one piece containing only ``end_id``. Duplicate rows yield duplicate pieces.

    If ``word_memory`` is set, each worker caches the token ids of that many words, at about 140
    bytes each. This is several times faster, but requires a tokenizer that discards whitespace and
    case.
    """
    require_count("longest", longest, 1)
    require_count("end_id", end_id)
    require_count("word_memory", word_memory)
    if word_memory and not WordTokenCache.suits(tokenizer.open()):
        raise ValueError(
            "word_memory needs a .json tokenizer that drops white space and case"
        )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"file": tuple(tokenizer)}
    )

    @F.arrow_udf("array<binary>")
    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse their copy of a broadcast across tasks, so the word cache persists too.
        if "encode" not in (worker_state := broadcast_state.value):
            model = TokenizerFile(*worker_state["file"]).open()
            encoder = WordTokenCache(model, word_memory) if word_memory else model
            worker_state["encode"] = encoder.encode_bytes
        release_memory()

        # Data mixing emits copies of a document consecutively, so one cache entry is enough.
        @lru_cache(maxsize=1)
        def encode_and_split(text: str) -> list[bytes]:
            ids = worker_state["encode"](text) + end_id.to_bytes(4, "little")
            return [
                ids[start : start + 4 * longest]
                for start in range(0, len(ids), 4 * longest)
            ]

        for texts in batches:
            for chunk in iter_chunk_slices(
                lengths_to_offsets(pc.binary_length(texts)), _ENCODE_BATCH_BYTES
            ):
                yield pa.array(
                    map(encode_and_split, texts[chunk].to_pylist()),
                    pa.list_(pa.binary()),
                )

    rows, passthrough = set_aside(docs, text=sanitize_utf8("text"))
    # Use an outer explode: a plain explode adds a filter that would run the tokenizer again.
    pieces = rows.select(
        "*", F.posexplode_outer(tokenize_batches("text")).alias("piece", "ids")
    ).selectExpr("*", f"piece * {longest}L AS start", "length(ids) div 4 AS length")
    return passthrough.restore(
        pieces, "piece", "start", "length", "ids", without=["text"]
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = 8192,
) -> DataFrame:
    """Assign each row (a piece of ``length`` tokens) a ``sequence_id`` and an ``offset`` within it.

    Pieces are hash-partitioned into pools of about ``pool_size``, so that every pool has the
    corpus's length distribution, and each pool is packed by ``pack_best_fit``. No sequence exceeds
    any limit of ``capacity``, and its pieces are contiguous from offset 0.

    Only ``length`` is read, so duplicate rows are each packed separately. A length that is null,
    below 1 or too long for ``capacity`` raises ``ValueError``. Which pieces share a sequence
    depends on the layout of the input files.
    """
    require_count("pool_size", pool_size, 1)
    rows, passthrough = set_aside(
        pieces, length="CAST(length AS long)", serial="monotonically_increasing_id()"
    )
    rows, metrics = settle_observed(
        rows,
        partial=f"count_if(length < {capacity.tokens})",
        unfit=f"count_if(NOT coalesce(length, 0) BETWEEN 1 AND {capacity.longest_piece})",
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces are not 1 to {capacity.longest_piece} long"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("serial", "ascending")])
        serial, length = columns_to_numpy(pool, "serial", "length")
        first_piece, offset = pack_best_fit(length, capacity)
        return pa.table(
            {"serial": serial, "sequence_id": serial[first_piece], "offset": offset}
        )

    num_pools = max(1, math.ceil(metrics["partial"] / pool_size))
    pooled = rows.filter(f"length < {capacity.tokens}").selectExpr(
        "serial", "length", f"pmod(xxhash64(serial), {num_pools}) AS pool"
    )
    schema = "serial long, sequence_id long, offset long"
    assignments = checkpoint_and_count(
        repartition_by_keys(pooled, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    # A sequence's id is the serial of its first piece. Full-length pieces skip packing.
    output_exprs = {
        "sequence_id": "coalesce(sequence_id, serial)",
        "offset": "coalesce(offset, 0L)",
    }
    packed = lookup_join(rows, assignments, ["serial"], "left")
    packed = packed.withColumns(
        {name: F.expr(sql) for name, sql in output_exprs.items()}
    )
    return passthrough.restore(packed, *output_exprs)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    parts = F.expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.offset AS offsets",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order; return for each the index of its sequence's first piece and its offset.

    Among the sequences with enough tokens, documents and attention cost left, a piece goes to the
    one that minimises the weighted norm of the residual capacity, normalised by the limits. Ties go
    to the oldest sequence. If the piece fits in none, it starts a new sequence.
    """
    limits = np.array(capacity.limits)
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    remaining = np.empty((3, len(lengths)), np.int64)
    sequence_heads = []
    first_piece, offset = np.empty((2, len(lengths)), np.int64)
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, : len(sequence_heads)] >= demand[0])
        residual = remaining[:, candidates] - demand[:, None]
        norms = np.where(
            residual.min(axis=0) >= 0, scale @ np.square(residual, dtype=float), np.inf
        )
        if len(norms) and norms.min() < np.inf:
            chosen = candidates[norms.argmin()]
        else:
            chosen = len(sequence_heads)
            sequence_heads.append(piece)
            remaining[:, chosen] = limits
        first_piece[piece], offset[piece] = (
            sequence_heads[chosen],
            capacity.tokens - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand
    return first_piece, offset
