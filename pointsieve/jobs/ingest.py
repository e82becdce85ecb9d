"""Ingest raw lines and quarantine the malformed ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.joins import sized_join
from pointsieve.operators.lines import (
    find_invalid_item_lines,
    find_invalid_point_lines,
    parse_points,
)
from pointsieve.scratch import materialize_sized
from pointsieve.sources.results import write_result
from pointsieve.sources.state import JobState, TableSpec

# Within a file, a line is identified by ``place``: its id's offset from the file's first line id.
_FINGERPRINT = "struct(max(place) AS last, count(*) AS lines, bit_xor(xxhash64(place, line)) AS digest)"


def _latest_file_versions(files: DataFrame) -> DataFrame:
    return files.groupBy("file_name").agg(F.max("loaded").alias("loaded"))


class PointTable:
    """A typed point table loaded from ``x,y`` files, with a quarantine table for malformed lines."""

    _TABLES = {
        "points": TableSpec("point_id long, file_name string, x double, y double"),
        "quarantine": TableSpec(
            "line_id long, file_name string, line string, reason string"
        ),
        "files": TableSpec(
            "file_name string, loaded struct<last: long, lines: long, digest: long>",
            _latest_file_versions,
        ),
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._state = JobState(spark, folder, self._TABLES)

    def load(self, lines: DataFrame) -> None:
        """Incrementally load complete files, given as ``line_id``, ``file_name`` and ``line``.

        Each line goes to either the point table or the quarantine table. For a previously loaded
        file, only newly appended lines are ingested. Any other change to such a file fails the
        entire load.
        """
        state = self._state
        first_line_ids = lines.groupBy("file_name").agg(
            F.min("line_id").alias("first_id")
        )
        files = materialize_sized(
            first_line_ids.join(state.read("files"), "file_name", "left")
        )
        lines = sized_join(lines, files, ["file_name"]).selectExpr(
            "*", "line_id - first_id place"
        )
        if state.version:
            _check_files_unchanged(lines.filter("place <= loaded.last"))
        new_lines = lines.filter("loaded IS NULL OR place > loaded.last")
        with state.commit():
            state.append(
                "points",
                parse_points(new_lines, "drop").selectExpr("*", "line_id point_id"),
            )
            state.append("quarantine", find_invalid_point_lines(new_lines))
            state.append(
                "files",
                lines.groupBy("file_name").agg(F.expr(f"{_FINGERPRINT} loaded")),
            )

    def points(self) -> DataFrame:
        """Return the points, with ``point_id`` (the line id), ``file_name``, ``x`` and ``y``."""
        return self._state.read("points")

    def quarantine(self) -> DataFrame:
        """Return the raw malformed lines, with ``line_id``, ``file_name`` and ``reason``."""
        return self._state.read("quarantine")


def quarantine_item_lines(lines: DataFrame, output: str) -> DataFrame:
    """Deduplicate the stream's invalid item lines and write them to ``<output>/quarantine``."""
    return write_result(find_invalid_item_lines(lines).distinct(), output, "quarantine")


def _check_files_unchanged(loaded_lines: DataFrame) -> None:
    fingerprints = loaded_lines.groupBy("file_name", "loaded").agg(
        F.expr(f"{_FINGERPRINT} AS now")
    )
    if (
        changed_file := fingerprints.filter("now != loaded")
        .orderBy("file_name")
        .first()
    ):
        raise ValueError(f"{changed_file.file_name} has changed since it was loaded")
