"""Exact token counts for documents of any length."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.frames import set_aside
from pointsieve.llm.text_sql import sanitize_utf8
from pointsieve.llm.tokenization import TokenizerFile
from pointsieve.parameters import require_count


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    chunk_chars: int = 32_768,
    overlap: int = 64,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, in one scan and without a shuffle.

    A text longer than ``chunk_chars`` is encoded in chunks that overlap by ``overlap`` tokens and
    are spliced where their tokens match; the overlap is widened if there is no match. Counts equal
    those from encoding the whole text at once, but tokenizer memory scales with the chunk size.

    A null text is treated as empty and has no tokens. No other column is read, so duplicate rows
    and rows with null ids are counted like any other.
    """
    require_count("chunk_chars", chunk_chars, 1)
    require_count("overlap", overlap, 1)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer._asdict())

    @F.arrow_udf("long")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = (
            TokenizerFile(**tokenizer_broadcast.value).open(chunk_chars, overlap).encode
        )
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    text_df, passthrough = set_aside(docs, text=sanitize_utf8("text"))
    count_cols = {
        "n_bytes": F.octet_length("text").cast("long"),
        "n_tokens": token_count_udf("text"),
    }
    return passthrough.restore(text_df.withColumns(count_cols), *count_cols)


def aggregate_token_counts(
    counts_df: DataFrame, by: Sequence[str], context: int
) -> DataFrame:
    """Total documents, bytes and tokens per group, and count documents over ``context`` tokens."""
    return counts_df.groupBy(*by).agg(
        F.count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_tokens").alias("n_tokens"),
        F.count_if(F.col("n_tokens") > context).alias("n_over_context"),
    )
