"""Exactly-once ingestion of lines from growing log files, with line numbers and byte offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.parsing import ITEM
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.scratch import SizedFrame, materialize, materialize_with_metrics
from pointsieve.sources.growing import tail_lines
from pointsieve.sources.state import JobState, TableSpec
from pointsieve.streaming.runner import StreamOptions, run_stream, run_concurrently


def _sum_file_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("file_name").agg(
        F.expr("sum(n_lines) AS n_lines"), F.expr("sum(n_bytes) AS n_bytes")
    )


_TABLES = {
    "lines": TableSpec("file_name string, line_no long, byte_offset long, item long"),
    "files": TableSpec(
        "file_name string, n_lines long, n_bytes long", _sum_file_totals
    ),
}


def tail_item_logs(
    spark: SparkSession,
    path: str,
    folder: str,
    options: StreamOptions = StreamOptions(),
    **source_options: int,
) -> DataFrame:
    """Tail the text files in the directory ``path`` and append their complete lines to a table.

    Columns: ``file_name``; ``line_no``, 1-based within the file; ``byte_offset``, where the line
    starts; and ``item``, the parsed integer, or null if the line is not an integer. A trailing line
    is ingested once its newline arrives. The job fails if a file is truncated or reappears after
    being moved away. ``source_options`` are forwarded to ``tail_lines``.
    """
    state = JobState(spark, folder, _TABLES)

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = batch_df.selectExpr(
            "*", f"{ITEM} AS item", "octet_length(line) + 1L AS n_bytes"
        )
        lines_df = materialize(parsed_df.drop("line"))
        splits = _compute_split_offsets(lines_df, state.read("files"))
        line_offsets = SizedFrame(
            splits.frame.select("file_name", "split_start", "before"), splits.rows
        )
        numbered_df = sized_join(
            lines_df, line_offsets, ["file_name", "split_start"], side_is_even=True
        )
        numbered_df = numbered_df.selectExpr("*", "before + line_in_split AS line_no")
        run_concurrently(
            batch_df.sparkSession,
            lambda: state.append("lines", numbered_df),
            lambda: state.append("files", _sum_file_totals(splits.frame)),
        )

    run_stream(tail_lines(spark, path, **source_options), state, process_batch, options)
    return state.read("lines")


def read_tailed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines ``tail_item_logs`` has stored in ``folder``. Safe to call while it runs."""
    return JobState(spark, folder, _TABLES).read("lines")


def _compute_split_offsets(
    lines_df: DataFrame, file_totals_df: DataFrame
) -> SizedFrame:
    """Return each split in a batch with ``before``, the number of preceding lines in its file.

    Only one row per split is shuffled, regardless of file size.
    """
    splits_df = lines_df.groupBy("file_name", "split_start").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("min(byte_offset) AS first"),
    )
    window_sql = "OVER (PARTITION BY file_name ORDER BY split_start NULLS FIRST)"
    offsets_df = union_all([splits_df, file_totals_df]).selectExpr(
        "*",
        f"sum(n_lines) {window_sql} - n_lines AS before",
        f"sum(n_bytes) {window_sql} - n_bytes = first AS continues",
    )
    offsets_df, metrics = materialize_with_metrics(
        offsets_df.filter("split_start IS NOT NULL"),
        broken="min(if(continues, NULL, file_name))",
    )
    if metrics["broken"] is not None:
        raise ValueError(
            f"{metrics['broken']} does not continue where its stored lines end"
        )
    return SizedFrame(offsets_df, metrics["rows"])
