"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Whatever is read more than once, or would drag a growing lineage through a loop, is checkpointed
there, so losing an executor never loses data. Checkpointing can measure the rows on the way, which
is how later steps learn, at no extra cost, whether a table is small enough to broadcast.
"""

import atexit
import shutil
import tempfile
import uuid
from posixpath import normpath
from typing import Any, NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pointsieve.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class SizedFrame(NamedTuple):
    """A DataFrame paired with ``rows``, an upper bound on its row count."""

    frame: DataFrame
    rows: int


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or normpath(urlparse(configured_dir).path) not in unquote(
            current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="pointsieve-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(frame: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Observe the row count (as ``rows``) and the given SQL aggregates during the next action."""
    observation = Observation()
    columns = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(*)", **metrics}.items()
    ]
    return frame.observe(observation, *columns), observation


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute ``frame`` and return a reliable checkpoint of it."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame``; also return its count as ``rows`` and the given SQL aggregates."""
    frame, observation = observe_metrics(frame, **metrics)
    return materialize(frame), observation.get


def materialize_sized(frame: DataFrame) -> SizedFrame:
    """Checkpoint ``frame`` and count its rows in the same pass."""
    frame, metrics = materialize_with_metrics(frame)
    return SizedFrame(frame, metrics["rows"])


def store(frame: DataFrame) -> SizedFrame:
    """Write ``frame`` to the scratch directory as Parquet and read it back.

    Use this in loops that join a table with a DataFrame derived from it. A checkpoint preserves
    Spark's size estimate, and a join multiplies the estimates of its inputs, so the number of
    digits would double each iteration until planning took longer than execution. Reading from
    Parquet resets the estimate to the actual size.
    """
    return _write_table(frame, new_scratch_path(frame.sparkSession, "table"))


class IterationTable:
    """A scratch table that is replaced on each iteration, keeping at most two versions on disk."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, new_scratch_path(spark, "loop"))
        self._steps = 0

    def store(self, frame: DataFrame) -> SizedFrame:
        """Write and reload ``frame``, then delete the previous version, which it may depend on."""
        table = _write_table(frame, f"{self._folder.path}/{self._steps}")
        if self._steps:
            self._folder.remove(str(self._steps - 1))
        self._steps += 1
        return table


def _write_table(frame: DataFrame, path: str) -> SizedFrame:
    frame.write.parquet(path)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return SizedFrame(stored_df, stored_df.count())
