"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ka lo mi ren tu sha vel dor é ñu bi os gra pe".split()


def prose(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random pseudo-words with punctuation and line breaks."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0])
    return "".join(parts).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_doc_ids(texts, start_id: int = 0) -> list[tuple]:
    return list(enumerate(texts, start_id))


# (id, text) pairs covering nulls, empty texts, duplicate rows, a duplicate id and unusual characters.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (None, None),
    (None, prose(901, 80)),
    (-4, prose(902, 70)),
    (-4, prose(902, 70)),
    (-5, prose(903, 60)),
    (-5, prose(904, 60)),
    (-6, "one"),
    (-(2**63), "😀 a b   İ ΟΔΟΣ é ́ \x00 \x85 <s> <|endoftext|> it's"),
    (2**63 - 1, "x" * 700),
]


def make_docs(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from tuples of id, text and optionally language and source."""
    records = [dict(zip(SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal ones or need quoting."""
    default_names = [
        "row_id",
        "row_tag",
        "_carried0",
        "_group",
        "node",
        "count",
        "data",
        "a.b",
    ]
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*default_names, *names))
    )


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that the ``with_conflicting_columns`` columns are intact and all names are unique."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    actual = result.select("row_id", "_carried0", "`a.b`").distinct().collect()
    assert [tuple(row) for row in actual] == [("row_id", "_carried0", "a.b")]


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def min_component_ids(ids: list, edges) -> list:
    """Return the minimum id in each row's connected component. ``edges`` are row index pairs."""
    min_ids, edges = list(ids), list(edges)
    while pending := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in pending:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids
