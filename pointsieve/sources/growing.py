"""A streaming source that tails text files while they are being appended to.

Spark's built-in file source reads each file once, so it misses later appends. Here an offset holds
the size of every file, and a micro-batch is the byte range between two offsets, divided into splits
that tasks read independently. A line belongs to the split that contains its line feed. As a result,
incomplete lines are deferred, the driver never opens a file, and batch replay is deterministic.

Files must be append-only and must stay in place until their batch completes. Every offset has one
entry per file, so archive completed files once there are tens of thousands. Paths are opened with
``pyarrow.fs``.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from pointsieve.parameters import require_count, require_path

_LINE_FEED = b"\n"
_LOOK_BACK_BYTES = 1 << 16
_LINES_PER_ARROW_BATCH = 1 << 16


def tail_lines(spark: SparkSession, path: str, split_bytes: int = 8 << 20) -> DataFrame:
    """Stream every complete line from new and appended files in the directory ``path``.

    Each row has the ``line`` without its line feed, its ``file_name`` and ``byte_offset``, and its
    1-based position ``line_in_split`` in the split that begins at byte ``split_start``.
    Subdirectories and names that start with ``_`` or ``.`` are ignored.
    """
    require_path("path", path)
    require_count("split_bytes", split_bytes, at_least=1)
    # Spark looks up Python data sources in the thread's active session; this activates ``spark``.
    spark.createDataFrame([], "line string")
    spark.dataSource.register(GrowingText)
    reader = spark.readStream.format(GrowingText.name()).option(
        "split_bytes", split_bytes
    )
    lines_df = reader.load(path if ":" in path else os.path.abspath(path))
    return lines_df.withColumn("line", lines_df["line"].cast("string"))


@dataclass
class _FileSplit(InputPartition):
    file_name: str
    start: int
    end: int


class GrowingText(DataSource):
    """The Python data source used by ``tail_lines``."""

    @classmethod
    def name(cls) -> str:
        return "growing_text"

    def schema(self) -> str:
        return "file_name string, split_start long, line_in_split long, byte_offset long, line binary"

    def streamReader(self, schema: StructType) -> "GrowingTextReader":
        return GrowingTextReader(self.options["path"], int(self.options["split_bytes"]))


class GrowingTextReader(DataSourceStreamReader):
    """A stream reader whose offsets map each file name to the number of bytes read so far."""

    def __init__(self, uri: str, split_bytes: int) -> None:
        self._uri, self._split_bytes = uri, split_bytes

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        filesystem, directory = fs.FileSystem.from_uri(self._uri)
        entries = filesystem.get_file_info(fs.FileSelector(directory))
        sizes = ((entry.base_name, entry.size) for entry in entries if entry.is_file)
        return {
            name: size
            for name, size in sorted(sizes)
            if not name.startswith(("_", "."))
        }

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[_FileSplit]:
        splits = []
        for name, size in end.items():
            if size < (bytes_read := start.get(name, 0)):
                raise ValueError(f"{name} has shrunk from {bytes_read} to {size} bytes")
            split_starts = range(bytes_read, size, self._split_bytes)
            splits += [
                _FileSplit(name, pos, min(pos + self._split_bytes, size))
                for pos in split_starts
            ]
        return splits

    def read(self, partition: _FileSplit) -> Iterator[pa.RecordBatch]:
        filesystem, directory = fs.FileSystem.from_uri(self._uri)
        with filesystem.open_input_file(f"{directory}/{partition.file_name}") as file:
            chunk = file.read_at(partition.end - partition.start, partition.start)
            if partition.start + len(chunk) < partition.end:
                raise ValueError(
                    f"{partition.file_name} has shrunk below {partition.end} bytes"
                )
            if _LINE_FEED not in chunk:
                return
            base_offset = _find_line_start(file, partition.start)
            data = np.frombuffer(
                file.read_at(partition.start - base_offset, base_offset) + chunk,
                np.uint8,
            )

        is_line_feed = data == ord(_LINE_FEED)
        line_starts = np.concatenate([[0], np.flatnonzero(is_line_feed) + 1])
        line_indices = np.arange(len(line_starts))
        buffers = [
            None,
            pa.py_buffer(line_starts - line_indices),
            pa.py_buffer(data[~is_line_feed]),
        ]
        lines = pa.Array.from_buffers(pa.large_binary(), len(line_starts) - 1, buffers)
        columns = {
            "file_name": pa.repeat(partition.file_name, len(lines)),
            "split_start": np.full(len(lines), partition.start),
            "line_in_split": line_indices[1:],
            "byte_offset": base_offset + line_starts[:-1],
            "line": lines.cast(pa.binary()),
        }
        yield from pa.table(columns).to_batches(_LINES_PER_ARROW_BATCH)


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the start offset of the line that contains the byte at ``position``."""
    while position > 0:
        block_start = max(position - _LOOK_BACK_BYTES, 0)
        if (
            line_feed_index := file.read_at(position - block_start, block_start).rfind(
                _LINE_FEED
            )
        ) >= 0:
            return block_start + line_feed_index + 1
        position = block_start
    return 0
