"""Results are joined back to the correct rows, even when document ids are null or duplicated."""

import pytest

from pointsieve.llm.frames import ROW_KEY, row_key_exprs, set_aside
from pointsieve.llm.near_dedup import drop_near_duplicates
from pointsieve.llm.personal_data import mask_personal_data
from pointsieve.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import make_docs
from tests.support import collect_column, collect_rows


@pytest.fixture(scope="module")
def lookalikes(spark):
    """Two texts whose 32-bit hashes collide: one clean, one with a repeated synthetic email."""

    def make_hashed_texts(text_expr):
        texts = spark.range(200_000).selectExpr(f"{text_expr} AS text")
        return texts.selectExpr("hash(true, text) AS hash", "text")

    word_expr = "translate(left(md5(string(id)), 12), '0123456789', 'ghijklmnop')"
    clean_df = make_hashed_texts(f"'a plain note on ' || {word_expr}")
    pii_df = make_hashed_texts(
        f"'write to ' || repeat({word_expr} || '@example.org ', 2)"
    )
    return collect_rows(clean_df.join(pii_df, "hash").toDF("hash", "clean", "private"))[
        0
    ][1:]


@pytest.fixture
def nameless(spark, lookalikes):
    return make_docs(spark, [(None, text) for text in lookalikes])


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_distinct_texts_with_same_id_get_unique_row_keys(spark, doc_id):
    docs = spark.range(300_000).selectExpr(
        f"{doc_id} AS doc_id", "md5(string(id)) AS text"
    )
    keyed_df, _ = set_aside(docs, **row_key_exprs("doc_id", "text"))
    assert keyed_df.select(ROW_KEY).distinct().count() == 300_000


def test_pii_masking_leaves_clean_text_unchanged_on_hash_collision(
    nameless, lookalikes
):
    expected = [lookalikes[0], "write to [EMAIL] [EMAIL] "]
    assert collect_column(mask_personal_data(nameless), "text") == expected


def test_substring_dedup_leaves_clean_text_unchanged_on_hash_collision(
    nameless, lookalikes
):
    kept_texts = collect_column(
        remove_duplicate_substrings(nameless, length=20), "kept_text", "text"
    )
    assert kept_texts == [lookalikes[0], "write to"]


def test_near_dedup_keeps_distinct_texts_on_hash_collision(nameless, lookalikes):
    assert collect_column(
        drop_near_duplicates(nameless.union(nameless)), "text"
    ) == list(lookalikes)
