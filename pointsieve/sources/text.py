"""Headerless text I/O: files of ``x,y`` points and streams with one integer per line."""

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pointsieve.operators.lines import parse_items, parse_points
from pointsieve.operators.ordering import add_row_number_from_runs
from pointsieve.parameters import require_choice, require_path
from pointsieve.sources.growing import tail_lines
from pointsieve.sources.results import current_version, write_result

_RESULT_FILE_PATTERN = re.compile(r"(.+)/(v\d+-[0-9a-f]{8}|_versions)/[^/]+")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` and its file ``split`` from a file, directory, glob or exported result.

    Only the current version of an export is read, even if a glob also matches earlier versions.
    """
    require_path("path", path)
    export_version = current_version(spark, path)
    try:
        text_df = spark.read.text(export_version["path"] if export_version else path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no such file or folder: {path}") from error
        raise
    matches = filter(
        None,
        map(
            _RESULT_FILE_PATTERN.fullmatch,
            [] if export_version else text_df.inputFiles(),
        ),
    )
    for result_dir, version_dir in {match.groups() for match in matches}:
        current = current_version(spark, unquote(result_dir))
        if current and version_dir != current["folder"]:
            text_df = text_df.filter(
                f"NOT contains(_metadata.file_path, '/{version_dir}/')"
            )
    return text_df.selectExpr(
        "value AS line",
        "struct(_metadata.file_path, _metadata.file_block_start) AS split",
    )


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line``, numbering lines from 1 in file name order."""
    lines_df = read_lines(spark, path).selectExpr("split.file_path AS file_name", "*")
    return add_row_number_from_runs(lines_df, "split", "line_id").select(
        "line_id", "file_name", "line"
    )


def parse_line_points(lines_df: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Parse a line table into points, using ``line_id`` as ``point_id``."""
    return parse_points(lines_df.selectExpr("line_id AS point_id", "line"), on_bad)


def read_points(spark: SparkSession, path: str, on_bad: str = "fail") -> DataFrame:
    """Read points from text files. Point IDs do not depend on how Spark splits the files."""
    return parse_line_points(read_line_table(spark, path), on_bad)


def export_points(points_df: DataFrame, output: str, name: str) -> DataFrame:
    """Write points to the result ``<output>/<name>`` as ``x,y,point_id`` lines.

    That path is valid input for ``read_points``. Coordinates are written with enough precision to
    round-trip exactly. Returns the points parsed back from the written lines.
    """
    lines_df = points_df.selectExpr("concat_ws(',', x, y, point_id) AS line")
    stored_df = write_result(lines_df, output, name, "text")
    return parse_points(
        stored_df.selectExpr("bigint(split_part(line, ',', 3)) AS point_id", "line")
    )


def read_item_stream(
    spark: SparkSession,
    source: str,
    on_bad: str = "fail",
    by_name: bool = False,
    **options: str | int,
) -> DataFrame:
    """Stream ``item`` rows from a ``"socket"`` (``host``, ``port``) or from the files in ``path``.

    Use ``"text"`` for complete files and ``"growing"`` for files still being appended to. Items
    have no ``seq``; they carry their source ``split``, which ``streaming.sequence`` uses to assign
    sequence numbers. A socket is not replayable, so in-flight data is lost when a job stops; file
    sources lose nothing. Within a batch, growing files are ordered by name, and complete files by
    modification time, or by name if ``by_name`` is set.
    """
    require_choice("source", source, "socket", "text", "growing")
    if source == "growing":
        split_expr = "struct(file_name, split_start) AS split"
        return parse_items(
            tail_lines(spark, **options).selectExpr("line", split_expr), on_bad
        )
    reader = spark.readStream.format(source).options(**options)
    if source == "socket":
        # Multiple partitions would distribute a batch's lines round-robin and lose their order.
        lines_df = (
            reader.option("numPartitions", 1)
            .load()
            .selectExpr("value AS line", "0 AS split")
        )
    else:
        fields = ("file_modification_time", "file_path", "file_block_start")[by_name:]
        split_expr = (
            f"struct({', '.join(f'_metadata.{field}' for field in fields)}) AS split"
        )
        lines_df = reader.load().selectExpr("value AS line", split_expr)
    return parse_items(lines_df, on_bad)
