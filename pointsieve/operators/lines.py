"""Parse the raw text column ``line`` into points and items, and report why lines are rejected.

Set ``on_bad`` to ``"fail"`` to fail the job on a malformed line or ``"drop"`` to skip it. The
parsers support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.parsing import (
    IS_POINT,
    ITEM,
    ITEM_REJECT_REASON,
    POINT_REJECT_REASON,
    POINT_X,
    POINT_Y,
)
from pointsieve.operators.joins import sized_join
from pointsieve.parameters import require_choice
from pointsieve.scratch import SizedFrame, materialize_sized

ON_BAD_CHOICES = ("fail", "drop")


def parse_points(lines: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Replace ``line`` with ``x`` and ``y``, parsed from its first two comma-separated fields."""
    valid_lines = _validate_lines(lines, IS_POINT, on_bad, "an x,y point")
    return valid_lines.selectExpr("*", f"{POINT_X} AS x", f"{POINT_Y} AS y").drop(
        "line"
    )


def parse_items(lines: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Replace ``line`` with ``item``, its value parsed as a 64-bit integer."""
    valid_lines = _validate_lines(
        lines, f"{ITEM} IS NOT NULL", on_bad, "a 64-bit integer"
    )
    return valid_lines.selectExpr("*", "try_cast(line AS BIGINT) AS item").drop("line")


def find_invalid_point_lines(lines: DataFrame) -> DataFrame:
    """Return invalid point lines with a ``reason``: ``blank``, ``short`` or ``bad_number``."""
    return lines.filter(f"NOT {IS_POINT}").selectExpr(
        "*", f"{POINT_REJECT_REASON} AS reason"
    )


def find_invalid_item_lines(lines: DataFrame) -> DataFrame:
    """Return invalid item lines with a ``reason``: ``blank``, ``not_integer``, ``out_of_range``."""
    return lines.filter(f"{ITEM} IS NULL").selectExpr(
        "*", f"{ITEM_REJECT_REASON} AS reason"
    )


def audit_point_files(lines: DataFrame) -> DataFrame:
    """Count valid and rejected lines per ``file_name`` and locate each file's first malformed line.

    ``first_bad_line`` is 1-based in ``line_id`` order and null for a clean file. It is computed by
    counting the lines up to the first malformed one, which avoids sorting large files.
    """
    file_stats, n_files = materialize_sized(
        lines.selectExpr("file_name", "line_id", f"{POINT_REJECT_REASON} AS defect")
        .groupBy("file_name", "defect")
        .agg(F.expr("count(*) AS n"), F.expr("min(line_id) AS first_id"))
        .groupBy("file_name")
        .agg(
            F.expr("sum(n) AS n_lines"),
            F.expr("sum(if(defect = 'blank', n, 0)) AS n_blank"),
            F.expr("sum(if(defect = 'short', n, 0)) AS n_short"),
            F.expr("sum(if(defect = 'bad_number', n, 0)) AS n_bad_number"),
            F.expr("sum(if(defect IS NULL, n, 0)) AS n_points"),
            F.expr("min(if(defect IS NULL, NULL, first_id)) AS first_bad_id"),
        )
    )
    first_bad_ids = SizedFrame(file_stats.select("file_name", "first_bad_id"), n_files)
    first_bad_lines = (
        sized_join(lines.select("file_name", "line_id"), first_bad_ids, ["file_name"])
        .filter("line_id <= first_bad_id")
        .groupBy("file_name")
        .agg(F.expr("count(*) AS first_bad_line"))
    )
    return file_stats.drop("first_bad_id").join(first_bad_lines, "file_name", "left")


def _validate_lines(
    lines: DataFrame, is_valid_sql: str, on_bad: str, expected_format: str
) -> DataFrame:
    require_choice("on_bad", on_bad, *ON_BAD_CHOICES)
    if on_bad == "drop":
        return lines.filter(is_valid_sql)
    raise_error_sql = f"raise_error(concat('line is not {expected_format}: ', coalesce(line, '(unreadable)')))"
    return lines.filter(f"if({is_valid_sql}, true, {raise_error_sql})")
