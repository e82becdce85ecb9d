"""Versioned storage for job results.

A result is stored under ``<output>/<name>``. Each run writes a new version and commits it as the
current one only after the write completes. Readers therefore see either the old or the new result,
a failed run has no effect, and jobs never delete existing data in the output directory. Superseded
versions can be cleaned up later.

Each version is a plain directory of files. Its path is logged, and ``result_path`` returns the
current one for external readers.
"""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointsieve.jobs.timing import logger
from pointsieve.parameters import require_choice, require_path
from pointsieve.sources.files import Folder

# Options each format needs to round-trip every value, including blank and multi-line strings.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "text": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_result(
    df: DataFrame, output: str, name: str, format: str = "parquet"
) -> DataFrame:
    """Write ``df`` as the new current version of ``<output>/<name>`` and read it back."""
    require_choice("format", format, *FORMAT_OPTIONS)
    spark = df.sparkSession
    writer = df.write.format(format).options(**FORMAT_OPTIONS[format])
    version = publish_version(
        spark, output, name, writer.save, format=format, schema=df.schema.json()
    )
    return _load_version(spark, version)


def read_result(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the current version of ``<output>/<name>``."""
    return _load_version(spark, require_version(spark, f"{output}/{name}"))


def result_path(spark: SparkSession, output: str, name: str) -> str:
    """Return the directory containing only the current version of ``<output>/<name>``."""
    return require_version(spark, f"{output}/{name}")["path"]


def publish_version(
    spark: SparkSession,
    output: str,
    name: str,
    write_fn: Callable[[str], None],
    **metadata: str,
) -> dict[str, Any]:
    """Call ``write_fn`` with a new directory, then commit it as the result's current version."""
    require_path("output", output)
    if not name.isidentifier():
        raise ValueError(f"name must be a plain identifier, got {name!r}")
    path = f"{output}/{name}"
    next_version = (current_version(spark, path) or {"number": 0})["number"] + 1
    manifest = {
        "number": next_version,
        "folder": f"v{next_version}-{uuid.uuid4().hex[:8]}",
        **metadata,
    }
    write_fn(f"{path}/{manifest['folder']}")
    _versions_folder(spark, path).publish_text(
        f"{next_version:012d}.json", json.dumps(manifest)
    )
    logger.info("%s is now in %s/%s", name, path, manifest["folder"])
    return {**manifest, "path": f"{path}/{manifest['folder']}"}


def current_version(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the ``path`` and metadata of a result's current version, or None if there is none."""
    versions_dir = _versions_folder(spark, path)
    if not (manifest_files := versions_dir.names()):
        return None
    manifest = json.loads(versions_dir.read_text(manifest_files[-1]))
    return {**manifest, "path": f"{path}/{manifest['folder']}"}


def require_version(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return ``current_version``, raising ``FileNotFoundError`` if the result does not exist."""
    if version := current_version(spark, path):
        return version
    raise FileNotFoundError(f"no result has been stored in {path}")


def _versions_folder(spark: SparkSession, path: str) -> Folder:
    return Folder(spark, f"{path}/_versions")


def _load_version(spark: SparkSession, version: dict[str, Any]) -> DataFrame:
    schema = StructType.fromJson(json.loads(version["schema"]))
    format = version["format"]
    return spark.read.load(version["path"], format, schema, **FORMAT_OPTIONS[format])
