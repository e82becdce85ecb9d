import math
import random

import numpy as np
import pyarrow as pa
import pytest

from pointsieve.llm import language_id, queries
from pointsieve.llm.byte_network import ByteNetwork
from pointsieve.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_docs,
    with_doc_ids,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_rows

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": "kal mot sen",
    "bb": "lak tom nes",
    "cc": "да нет мир",
    "rare": "xu qo",
}


def make_language_text(lang: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(n_words)
    )


def labelled(count: int) -> list[tuple]:
    langs = ["rare", *["aa", "bb", "cc"] * count]
    return [(n, make_language_text(lang, n), lang) for n, lang in enumerate(langs)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_docs(spark, labelled(40) + EDGE_CASE_ROWS), steps=150
    )


def reference_probabilities(model: LanguageModel, text: str) -> np.ndarray:
    """Run the forward pass with explicit loops over windows, filters, positions and offsets."""
    filters, output = model.network
    data = b" " + text.encode().lower()
    stride = model.window - len(filters) + 1
    total = 0
    for start in range(0, len(data), stride):
        window = data[start : start + model.window].ljust(model.window)
        pooled = [
            max(
                sum(w[byte, f] for w, byte in zip(filters, window[pos:]))
                for pos in range(stride)
            )
            for f in range(filters.shape[2])
        ]
        logits = [
            sum(max(p, 0) * w for p, w in zip(pooled, ws)) + ws[-1] for ws in output.T
        ]
        exp_logits = np.array([math.exp(logit) for logit in logits])
        total = total + exp_logits / exp_logits.sum() * len(
            data[start : start + stride]
        )
    return total / len(data)


def test_batched_inference_matches_reference(model, monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOWS_PER_BATCH", 3)
    texts = [
        "",
        "K",
        *(make_language_text("aa", 1)[:n] for n in (59, 60, 61)),
        make_language_text("cc", 2) + " LAKTOM",
    ]
    expected = [reference_probabilities(model, text) for text in texts]
    np.testing.assert_allclose(model.shares(pa.array(texts)), expected, atol=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(rng.normal(size=(3, 256, 4)), rng.normal(size=(5, 3)))
    windows = rng.integers(0, 40, (6, 9))
    labels = np.array([0, 1, 2, 0, 1, 2])

    def loss(*weights):
        return -np.log(
            ByteNetwork(*weights).probabilities(windows)[range(6), labels]
        ).mean()

    perturbations = [rng.normal(size=weights.shape) * 1e-7 for weights in network]
    loss_delta = loss(*map(np.add, network, perturbations)) - loss(*network)
    expected = sum(map(np.vdot, network.gradients(windows, labels), perturbations))
    assert loss_delta == pytest.approx(expected, rel=1e-4)


def test_training_preserves_filter_widths(model):
    widths = model.network.filters.any(axis=1).sum(axis=0)
    assert widths.tolist() == [2] * 16 + [3] * 16 + [4] * 16


def test_classifies_unseen_texts_including_short_ones(spark, model):
    rows = [
        (n, make_language_text(lang, -n, n % 9 + 2), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    assert (
        identify_languages(make_docs(spark, rows), model)
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_long_text_is_classified_without_truncation(spark, model):
    text = (
        f"{make_language_text('aa', 1, 50_000)} {make_language_text('bb', 2, 150_000)}"
    )
    predictions = identify_languages(make_docs(spark, [(1, text)]), model)
    assert collect_rows(predictions, "lang_pred", "score") == [
        ("bb", pytest.approx(0.75, abs=0.02))
    ]


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark, model):
    rows = EDGE_CASE_ROWS + with_doc_ids(
        [
            "12 + 3 = 15 😀",
            "中",
            make_language_text("aa", 5),
            make_language_text("aa", 5).upper(),
        ]
    )
    predictions = identify_languages(
        with_conflicting_columns(make_docs(spark, rows), "Score", "found"), model
    )
    assert_columns_preserved(predictions)
    results = collect_rows(predictions, "text", "lang_pred", "score")
    assert len(results) == len(rows)
    assert len({r[1:] for r in results if "kalmot" in str(r).lower()}) == 1
    for text, lang, score in results:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 0 < score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert identify_languages(make_docs(spark, []), model).collect() == []


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = model._replace(
        network=model.network._replace(output=0 * model.network.output)
    )
    predictions = identify_languages(make_docs(spark, [(1, "xu")]), uniform_model)
    assert collect_rows(predictions, "lang_pred", "score") == [("aa", 0.25)]


@pytest.mark.parametrize(
    ("rows", "found"), [([], "und"), (EDGE_CASE_ROWS, "und"), (labelled(0), "rare")]
)
def test_handles_fewer_than_two_languages(spark, folder, rows, found):
    fit_language_model(make_docs(spark, rows)).save(spark, folder)
    predictions = identify_languages(
        make_docs(spark, [(1, "a")]), LanguageModel.load(spark, folder)
    )
    assert collect_column(predictions, "lang_pred") == [found]


def test_sample_is_bounded_balanced_and_invariant_to_duplicates_ids_and_partitioning(
    spark, tight_spark
):
    rows = labelled(300)
    sample = language_id._sample_training_windows(
        make_docs(spark, rows), 400, 64, 61, 0
    )
    counts = {
        row["values"]: row["counts"]
        for row in sample["lang"].value_counts().to_pylist()
    }
    assert counts.pop("rare") == 3 and all(
        70 < count < 130 for count in counts.values()
    )
    duplicated_docs = make_docs(
        tight_spark, [(0, text, lang) for _, text, lang in rows * 2]
    ).repartition(5)
    assert (
        language_id._sample_training_windows(
            duplicated_docs, 400, 64, 61, 0
        ).to_pylist()
        == sample.to_pylist()
    )


def test_model_save_load_round_trip(spark, model, folder):
    model.save(spark, folder)
    loaded = LanguageModel.load(spark, folder)
    texts = pa.array([make_language_text("bb", 3)])
    assert loaded.languages == model.languages
    assert (loaded.shares(texts) == model.shares(texts)).all()


def test_query_is_accurate_on_held_out_documents(spark, medium_tables):
    true_langs = dict(read_stored_rows(medium_tables, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, medium_tables).filter("held_out")
    is_correct = [
        true_langs[doc_id] == lang
        for doc_id, lang in collect_rows(predictions, "doc_id", "lang_pred")
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.95
