"""Training a language identification model on labelled documents and applying it to a corpus.

Each text is padded with spaces, ASCII-lowercased and split into overlapping fixed-size byte
windows. A convolutional network classifies each window, and the predictions are averaged per text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.draws import uniform_hash
from pointsieve.llm.buffers import (
    flatten_bytes,
    lengths_to_offsets,
    find_runs,
    struct_array,
)
from pointsieve.llm.byte_network import PADDING, ByteNetwork, fit_byte_network
from pointsieve.llm.frames import set_aside, checkpoint_and_count
from pointsieve.llm.hot_keys import skew_aware_join
from pointsieve.llm.text_sql import sanitize_utf8, sql_string_literal
from pointsieve.parameters import require_count

UNDETERMINED = "und"

_HAS_LETTER = f"text RLIKE {sql_string_literal(r'\p{L}')}"
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WINDOWS_PER_BATCH = 2048


class LanguageModel(NamedTuple):
    """The sorted ``languages`` and a network that classifies inputs of ``window`` bytes."""

    languages: list[str]
    network: ByteNetwork
    window: int

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Average each text's window probabilities, weighted by the bytes each window advances."""
        data, offsets = flatten_bytes(texts)
        stride = _window_stride(self.window, len(self.network.filters))
        lengths = np.diff(offsets) + 1
        window_offsets = lengths_to_offsets(-(-lengths // stride))
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, window_offsets[-1], _WINDOWS_PER_BATCH):
            window_ids = np.arange(
                batch_start, min(batch_start + _WINDOWS_PER_BATCH, window_offsets[-1])
            )
            text_ids = np.searchsorted(window_offsets, window_ids, "right") - 1
            starts = (window_ids - window_offsets[text_ids]) * stride - 1
            ends = lengths[text_ids] - 1
            windows = _extract_windows(
                data, offsets[text_ids], starts, ends, self.window
            )
            weights = np.minimum(ends - starts, stride)
            weighted_probs = self.network.probabilities(windows) * weights[:, None]
            run_starts, _ = find_runs(text_ids)
            totals[text_ids[run_starts]] += np.add.reduceat(weighted_probs, run_starts)
        return totals / lengths[:, None]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. ``path`` must not already exist."""
        row = (
            self.languages,
            *(weights.tolist() for weights in self.network),
            self.window,
        )
        schema = """languages array<string>, filters array<array<array<float>>>,
            output array<array<double>>, window int"""
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        network = ByteNetwork(np.array(row.filters, np.float32), np.array(row.output))
        return cls(row.languages, network, row.window)


def fit_language_model(
    docs: DataFrame,
    max_training_windows: int = 50_000,
    window: int = 64,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict the non-null ``lang`` from ``text``; no other columns are read.

    The network is trained on the driver, on at most ``max_training_windows`` windows. These are
    sampled from all positions in all texts that contain a letter, in equal numbers for each
    language with enough data. Duplicate texts contribute their windows once. With no training
    windows, the model has no languages.
    """
    for name, value in ("max_training_windows", max_training_windows), ("steps", steps):
        require_count(name, value, 1)
    require_count("filters_per_width", filters_per_width, 1)
    require_count("the least width", min(widths), 1)
    require_count("window", window, max(widths))

    sample = _sample_training_windows(
        docs, max_training_windows, window, _window_stride(window, max(widths)), seed
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(sample["bytes"])
    windows = _extract_windows(
        data, offsets[:-1], np.zeros_like(labels), np.diff(offsets), window
    )
    network = fit_byte_network(
        windows, labels, np.repeat(widths, filters_per_width), steps, seed
    )
    return LanguageModel(languages.tolist(), network, window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole ``text``, and a ``score`` in [0, 1].

    For multilingual text, the score approximates the share of the dominant language. Text that is
    null, empty or has no letters is labelled ``und`` with a score of 0, as is all text if the model
    has no languages. Ties are broken by language name.

    Runs in a single scan with no shuffle, processing long texts in batches of windows. Row order is
    preserved and identical texts get identical results. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    df, passthrough = set_aside(docs, text=f"if({_HAS_LETTER}, binary(text), NULL)")
    if not model.languages:
        defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return passthrough.restore(df.withColumns(defaults), *defaults)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*model.languages, UNDETERMINED])
        for texts in batches:
            # Round away floating-point noise, which depends on the other rows in the batch.
            probs = model.shares(texts).round(9)
            is_valid = np.array(texts.is_valid())
            label_indices = np.where(
                is_valid, probs.argmax(axis=1), len(model.languages)
            )
            yield struct_array(
                lang_pred=labels.take(label_indices), score=probs.max(axis=1) * is_valid
            )

    predictions = df.select(*passthrough.columns, predict_udf("text").alias("found"))
    return passthrough.restore(predictions.select("*", "found.*"), "lang_pred", "score")


def _window_stride(window: int, widest: int) -> int:
    """Return the stride at which a filter is applied at every byte position exactly once."""
    return window - widest + 1


def _extract_windows(
    data: np.ndarray,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    text_lengths: np.ndarray,
    window: int,
) -> np.ndarray:
    """Extract padded, lowercased windows from ``data``, with ``starts`` relative to each text."""
    positions = starts[:, None] + np.arange(window)
    in_bounds = (positions >= 0) & (positions < text_lengths[:, None])
    windows = np.full(positions.shape, PADDING, np.uint8)
    windows[in_bounds] = data[(positions + text_offsets[:, None])[in_bounds]]
    return _LOWER_CASE[windows]


def _sample_training_windows(
    docs: DataFrame, max_windows: int, window: int, stride: int, seed: int
) -> pa.Table:
    """Sample up to ``max_windows`` windows (``lang``, ``bytes``), independently of partitioning."""
    labelled = docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        f"{sanitize_utf8('string(lang)')} AS lang",
        "binary(' ' || text) AS data",
        "xxhash64(text) AS digest",
        f"octet_length(text) div {stride} + 1 AS n_windows",
    )
    distinct_docs = labelled.drop("data").distinct()
    window_counts = checkpoint_and_count(
        distinct_docs.groupBy("lang").agg(F.sum("n_windows").alias("supply"))
    )
    uniform_expr = uniform_hash(seed, "window", "digest", "number")
    return (
        skew_aware_join(labelled, window_counts, ["lang"])
        .selectExpr("*", "explode(sequence(0, n_windows - 1)) AS number")
        .selectExpr("*", f"{uniform_expr} * supply AS turn")
        .filter(f"turn < {max_windows / max(window_counts.rows, 1)}D")
        .selectExpr(
            "turn",
            "lang",
            f"substring(data, int(number * {stride} + 1), {window}) bytes",
        )
        .distinct()
        .orderBy("turn", "lang", "bytes")
        .limit(max_windows)
        .toArrow()
    )
