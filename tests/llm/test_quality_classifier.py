import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pointsieve.llm import queries, word_vectors
from pointsieve.llm.buffers import splitmix64
from pointsieve.llm.network import fit_mlp, fit_temperature
from pointsieve.llm.quality_classifier import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from pointsieve.llm.word_vectors import fit_word_vectors, pool
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_docs,
    with_doc_ids,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows


def make_low_quality_text(seed, n_words=120):
    """Generate degraded prose: uppercase with "!!" for odd seeds, repeated words for even seeds."""
    words = prose(seed, n_words).split()
    if seed % 2:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " ".join(word for word in words[: n_words // 20] for _ in range(20))


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


TEXTS = [make_low_quality_text(n) if n % 3 == 0 else prose(n, 120) for n in range(300)]
LABELS = [(n, int(n % 3 != 0)) for n in range(150)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (-1, None),
        (-2, 7),
        (-4, 0),
        (-4, 1),
        (-5, 1),
        (9999, 0),
    ]
    docs = with_conflicting_columns(
        make_docs(spark, [*with_doc_ids(TEXTS), *EDGE_CASE_ROWS]), "good", "features"
    )
    return fit_quality_model(docs, make_labels(spark, LABELS + edge_case_labels))


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    labels = features[:, 0] * features[:, 1] > 0
    network = fit_mlp(features[:1000], labels[:1000], units=16, seed=0)
    assert (
        np.mean((network.probabilities(features[1000:]) > 0.5) == labels[1000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def reference_word_hashes(text: str, n_slots: int) -> list[int]:
    pair_hashes = splitmix64(np.arange(1, 65_537, dtype=np.uint64)).tolist()
    words = re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|\n+|[^0-9A-Za-z\x80-\xff\s]+", text.encode()
    )
    sums = (
        sum(pair_hashes[256 * a + b] for a, b in zip(b"\0" + word, word))
        for word in words
    )
    return [total % 2**32 * n_slots >> 32 for total in sums]


def test_chunking_long_text_does_not_split_words():
    text = prose(3, 60_000)
    actual = np.concatenate(
        [words for _, words in word_vectors._iter_word_slots(pa.array([text]), 1 << 16)]
    )
    assert actual.tolist() == reference_word_hashes(text, 1 << 16)


def test_word_vectors_match_reference_random_indexing(spark):
    rng, n_slots, context = np.random.default_rng(0), 256, np.zeros((256, 8))
    axes = rng.integers(8, size=(2, n_slots))
    signs = rng.choice([-1, 1], size=(2, n_slots))
    word_counts = np.zeros(n_slots)
    for words in (reference_word_hashes(text, n_slots) for text in TEXTS[:12]):
        for pos, word in enumerate(words):
            word_counts[word] += 1
            for neighbour in words[max(pos - 2, 0) : pos] + words[pos + 1 : pos + 3]:
                np.add.at(context[word], axes[:, neighbour], signs[:, neighbour])
    context -= np.outer(word_counts, context.sum(axis=0) / word_counts.sum())
    expected = [row / (np.linalg.norm(row) or 1) for row in context]
    actual = fit_word_vectors(make_docs(spark, with_doc_ids(TEXTS[:12])), n_slots, 8)
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_scores_match_reference_pooling_and_forward_pass(spark, model):
    def reference_score(text):
        vectors = [
            model.vectors[word]
            for word in reference_word_hashes(text, len(model.vectors))
        ]
        count = len(vectors) + 4
        similarities = [
            sum(a @ b for a, b in zip(vectors, vectors[lag:])) / count for lag in (1, 2)
        ]
        mean = sum(vectors) / count
        mean_square = sum(vector**2 for vector in vectors) / count
        inputs = [*mean, *mean_square, *similarities[::-1], math.hypot(*mean), 1]
        hidden = [
            max(math.sumprod(inputs, weights), 0) for weights in model.network.hidden.T
        ]
        logit = math.sumprod([*hidden, 1], model.network.output)
        return 1 / (1 + math.exp(-logit / model.network.temperature))

    texts = [*TEXTS[200:203], "one", prose(5, 12), make_low_quality_text(7, 6)]
    scores = collect_rows(
        score_quality(make_docs(spark, with_doc_ids(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-4
    )


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [
        "my old cat eats fish",
        "my old dog eats fish",
        "one fast car needs fuel",
    ] * 5
    docs = make_docs(spark, with_doc_ids([*texts, prose(0, 3000)]))
    vectors = fit_word_vectors(docs)
    cat, dog, car = pool(pa.array(["cat", "dog", "car"]), vectors)[
        :, : vectors.shape[1]
    ]
    assert np.allclose(cat, dog) and cat @ car < 0.6 * cat @ dog
    assert np.array_equal(vectors, fit_word_vectors(docs.repartition(5)))


def test_classifies_unlabelled_documents(spark, model):
    assert (model.n_good, model.n_bad) == (102, 50)
    filtered = drop_low_quality(make_docs(spark, with_doc_ids(TEXTS)[150:]), model, 0.7)
    assert collect_rows(filtered, "doc_id") == [(n,) for n in range(150, 300) if n % 3]


def test_long_text_is_scored_without_truncation(spark, model):
    prefix = prose(1, 30_000)
    docs = make_docs(
        spark,
        with_doc_ids(
            [prefix + prose(2, 200_000), prefix + make_low_quality_text(1, 200_000)]
        ),
    )
    [(_, good_score), (_, bad_score)] = collect_rows(
        score_quality(docs, model), "doc_id", "score"
    )
    assert bad_score < 0.3 and good_score > 0.7


def test_edge_case_scores_are_valid_and_unchanged_after_save_load(spark, model, folder):
    docs = with_conflicting_columns(make_docs(spark, EDGE_CASE_ROWS), "Score")
    scored = score_quality(docs, model)
    scores = dict(collect_rows(scored, "text", "score"))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert_columns_preserved(scored)
    model.save(spark, folder)
    rescored = score_quality(docs, QualityModel.load(spark, folder))
    assert dict(collect_rows(rescored, "text", "score")) == scores


def test_training_rows_are_bounded(spark):
    docs = make_docs(spark, with_doc_ids(TEXTS))
    labels = make_labels(spark, LABELS)
    model = fit_quality_model(docs, labels, max_training_rows=40)
    assert model.n_good + model.n_bad == 40


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(-6, 0)])]
)
def test_keeps_all_rows_when_trained_on_fewer_than_two_classes(spark, rows, labels):
    docs = make_docs(spark, rows)
    model = fit_quality_model(docs, make_labels(spark, labels))
    assert len(set(collect_rows(score_quality(docs, model), "score"))) <= 1
    assert drop_low_quality(docs, model, 0.7).count() == len(rows)


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, medium_tables):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in scored.items()
    )
    labels = read_stored_rows(medium_tables, "labels", "doc_id", "quality")
    held_out = [(scored[n], quality) for n, quality in labels if scored[n].held_out]
    assert np.mean([row.predicted == quality for row, quality in held_out]) > 0.97
    assert np.mean([(row.score - quality) ** 2 for row, quality in held_out]) < 0.02
