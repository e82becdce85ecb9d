import os
import random

import pytest
import sentencepiece
import tokenizers

from pointsieve.llm import queries
from pointsieve.llm.token_counts import count_tokens, aggregate_token_counts
from pointsieve.llm.tokenization import TokenizerFile
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    in_order,
    make_docs,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

PIECE_BPE_FILE = "piece_bpe_32k.model"
FRAGMENTS = [
    *"a= \n7é😀𒀀的",
    "ab",
    "the ",
    "it's",
    "é",
    "<s>",
    "<|endoftext|>",
    "\r\n",
    "\t",
]


def library_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text, add_special_tokens=False).ids


def spy_on_encoded_ranges(tokenizer):
    """Patch ``tokenizer`` and return a list that records each range it subsequently encodes."""
    calls, original_marks = [], tokenizer._marks
    tokenizer._marks = lambda text, *bounds: calls.append(bounds) or original_marks(
        text, *bounds
    )
    return calls


@pytest.mark.parametrize(
    "name", [PIECE_BPE_FILE, "word_bpe_49k.json", "byte_bpe_50k.json"]
)
@pytest.mark.parametrize(("chunk_chars", "overlap"), [(1, 1), (200, 2), (500, 64)])
def test_chunked_encoding_matches_single_call(name, chunk_chars, overlap):
    tokenizer = TokenizerFile.read(name).open(chunk_chars, overlap)
    reference_encode = library_encoder(name)
    texts = [prose(1, 2000), *(f"x{fragment * 1501}y" for fragment in FRAGMENTS)]
    for seed in range(40):
        rng = random.Random(seed)
        lengths = rng.choices([1, 1, 1, 2, 3, 17, 120], k=150)
        texts.append("".join(rng.choice(FRAGMENTS) * length for length in lengths))
    for text in texts:
        assert tokenizer.encode(text).tolist() == reference_encode(text)


@pytest.mark.parametrize(
    "text", [prose(2, 20_000), "b" + "a" * 100_001], ids=["prose", "run"]
)
def test_encoded_ranges_stay_close_to_chunk_size(text):
    tokenizer = TokenizerFile.read(PIECE_BPE_FILE).open(chunk_chars=4000)
    calls = spy_on_encoded_ranges(tokenizer)
    assert tokenizer.encode(text).tolist() == library_encoder(PIECE_BPE_FILE)(text)
    assert calls[-1][1] >= len(text) and max(end - start for start, end in calls) < 5000


def test_overlap_is_widened_when_token_boundary_cannot_be_verified():
    tokenizer = TokenizerFile.read(PIECE_BPE_FILE).open(chunk_chars=1000, overlap=1)
    calls = spy_on_encoded_ranges(tokenizer)
    tokenizer.encode(prose(3, 250))
    starts = [start for start, end in calls if end == 2000]
    assert len(starts) > 2 and starts == sorted(starts, reverse=True)


def test_edge_case_rows_long_texts_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, (1, prose(4, 200_000))]
    reference_encode = library_encoder(PIECE_BPE_FILE)
    docs = with_conflicting_columns(make_docs(spark, rows), "N_TOKENS")
    counts_df = count_tokens(docs, TokenizerFile.read(PIECE_BPE_FILE))
    expected = [
        (i, len((text or "").encode()), len(reference_encode(text or "")))
        for i, text in rows
    ]
    assert collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == in_order(
        expected
    )
    assert_columns_preserved(counts_df)
    _, n_bytes, n_tokens = zip(*expected)
    totals = collect_rows(aggregate_token_counts(counts_df, ["lang"], context=4096))
    assert totals == [(None, len(rows), sum(n_bytes), sum(n_tokens), 1)]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    [row] = (
        count_tokens(docs, TokenizerFile.read(PIECE_BPE_FILE))
        .select("n_tokens")
        .collect()
    )
    assert row.n_tokens == len(library_encoder(PIECE_BPE_FILE)("a\ufffdb"))


def test_empty_table(spark):
    assert (
        count_tokens(make_docs(spark, []), TokenizerFile.read(PIECE_BPE_FILE)).collect()
        == []
    )


def test_query_on_stored_documents(spark, medium_tables):
    reference_encode = library_encoder(PIECE_BPE_FILE)
    expected = [
        (doc_id, len(text.encode()), count := len(reference_encode(text)), count > 4096)
        for doc_id, text in read_stored_rows(
            medium_tables, "documents", "doc_id", "text"
        )
    ]
    assert collect_rows(queries.document_tokens(spark, medium_tables)) == in_order(
        expected
    )
