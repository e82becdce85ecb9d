"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.llm.buffers import release_memory
from pointsieve.llm.frames import lookup_join, set_aside, checkpoint_and_count
from pointsieve.llm.network import MLPClassifier, fit_mlp
from pointsieve.llm.word_vectors import fit_word_vectors, pool
from pointsieve.parameters import require_count


class QualityModel(NamedTuple):
    """Word vectors, the MLP trained on them, and the number of training examples per class."""

    vectors: np.ndarray
    network: MLPClassifier
    n_good: int
    n_bad: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. ``path`` must not already exist."""
        fields = self._asdict() | self.network._asdict()
        del fields["network"]
        row = {
            name: [list(value) if np.ndim(value) else value]
            for name, value in fields.items()
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        network = MLPClassifier(
            np.array(row.hidden), np.array(row.output), row.temperature
        )
        return cls(np.array(row.vectors, np.float32), network, row.n_good, row.n_bad)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    dimensions: int = 32,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all ``docs`` and an MLP classifier on the labelled subset.

    ``labels`` maps each ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad). Null ids and other
    values are ignored. Multiple labels for an id are resolved by majority vote, with ties counted
    as good. The MLP is trained on the driver, on at most ``max_training_rows`` distinct documents
    sampled by hash. Features come only from ``text``. If either class is missing from the training
    data, all documents get the same score.
    """
    require_count("max_training_rows", max_training_rows, 1)
    require_count("hidden_units", hidden_units, 1)
    vectors = fit_word_vectors(docs, dimensions=dimensions, seed=seed)
    features, is_good = _collect_training_examples(
        docs, labels, vectors, max_training_rows, seed
    )
    network = fit_mlp(features, is_good, hidden_units, seed)
    del features
    release_memory()
    return QualityModel(vectors, network, int(is_good.sum()), int((~is_good).sum()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the full ``text`` is of good quality.

    Runs in a single scan with no shuffle. Long texts are processed in sections, null and empty
    texts are scored as having no words, and identical texts get identical scores.
    """
    rows, passthrough = set_aside(docs, text="text")
    return passthrough.restore(
        rows.withColumn("score", _score_column(docs, model)), "score"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, or all rows unless trained on both classes."""
    if not model.n_good or not model.n_bad:
        return docs
    return docs.filter(_score_column(docs, model) >= threshold)


def _collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    vectors: np.ndarray,
    max_training_rows: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the training feature matrix and boolean labels (true for good) to the driver."""
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS quality").filter(
        "quality IN (0, 1)"
    )
    docs = docs.select("doc_id", "text")
    sampled_labels = checkpoint_and_count(
        valid_labels.groupBy("doc_id")
        .agg(F.expr("avg(quality) >= 0.5 AS good"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    # An id may have multiple texts, so deduplicate to one feature vector per id.
    examples = lookup_join(docs, sampled_labels, ["doc_id"]).withColumn(
        "features", _map_pooled_features(docs, vectors, "array<double>", list)
    )
    examples = examples.groupBy("doc_id", "good").agg(
        F.min("features").alias("features")
    )
    table = examples.toArrow().sort_by("doc_id")

    n_features = pool(pa.array([""]), vectors).shape[1]
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(len(table), n_features)
    )
    return features, table["good"].to_numpy().astype(bool)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    # Round off floating-point noise: a matrix product's low bits depend on the other rows in the batch.
    return F.round(
        _map_pooled_features(
            docs, model.vectors, "double", model.network.probabilities
        ),
        12,
    )


def _map_pooled_features(
    docs: DataFrame, vectors: np.ndarray, return_type: str, func: Callable
) -> Column:
    """Apply ``func`` to the pooled features of ``text``, broadcasting the fixed-size ``vectors``."""
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf(return_type)
    def pool_and_apply(texts: pa.Array) -> pa.Array:
        return pa.array(func(pool(texts, broadcast_vectors.value)))

    return pool_and_apply("text")
