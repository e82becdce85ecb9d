"""State tables that an incremental job persists across loads, batches and runs.

Every write creates a new Parquet directory, called a *part*. A commit then publishes a small JSON
manifest that lists the current parts of all of the job's tables, along with metadata (``facts``)
such as the input offset. Tables and progress are therefore updated atomically, and the last commit
stays readable if a job crashes. Each state directory supports only one writer at a time.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointsieve.parameters import require_path
from pointsieve.sources.files import Folder

# Tiered compaction: this many parts in one tier are merged into one part in the next. This keeps
# both the part count and the write amplification logarithmic in the number of appends.
_PARTS_PER_TIER = 8

# Parts are retained for this many commits after their last use, to protect in-flight readers.
_RETAINED_COMMITS = 32


class TableSpec(NamedTuple):
    """A table's schema and, for keyed updates, the function that merges rows with the same key.

    With ``combine``, updates are merge-on-read and write only the changed rows. If ``order`` names
    a column, parts are sorted by it so that filters on that column can skip most of the data.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    order: str | None = None


class JobState:
    """The latest committed tables and metadata (``facts``) in ``folder``.

    ``settings`` are the parameters the tables were built with; resuming with different settings
    raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, TableSpec],
        **settings: Any,
    ) -> None:
        require_path("folder", folder)
        self.path = folder
        self._spark = spark
        self._tables = tables
        self._settings = settings
        self._folder = Folder(spark, folder)
        self._commits = Folder(spark, f"{folder}/commits")
        self._parts: dict[str, list[str]] = {name: [] for name in tables}
        self._written: set[str] = set()
        self._recent: deque[set[str]] = deque(maxlen=_RETAINED_COMMITS)
        self.facts: dict[str, Any] = {}
        self.version = 0
        if commit_files := self._commits.names():
            manifest = json.loads(self._commits.read_text(commit_files[-1]))
            if manifest["settings"] != settings:
                raise ValueError(
                    f"{folder} was built with {manifest['settings']}, not {settings}"
                )
            self._parts = manifest["parts"]
            self.facts = manifest["facts"]
            self.version = manifest["version"]

    def read(self, name: str, where: str = "true") -> DataFrame:
        """Read a table's current rows. ``where`` is pushed down and may only use key columns."""
        return self._tables[name].combine(
            self._scan(name, self._parts[name]).filter(where)
        )

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Atomically commit the block's writes and ``facts`` updates, rolling back on error."""
        snapshot = deepcopy((self._parts, self.facts))
        try:
            yield
            manifest = {
                "version": self.version + 1,
                "parts": self._parts,
                "facts": self.facts,
            }
            file_name = f"{self.version + 1:012d}.json"
            self._commits.publish_text(
                file_name, json.dumps({**manifest, "settings": self._settings})
            )
        except BaseException:
            self._parts, self.facts = snapshot
            raise
        self.version += 1
        self._drop_unused(f"commits/{file_name}")

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table and return them as stored. Call within ``commit``."""
        parts = self._parts[name]
        parts.append(new_part := self._write(name, rows))
        while len(latest_parts := parts[-_PARTS_PER_TIER:]) == _PARTS_PER_TIER:
            if _parse_tier(latest_parts[0]) != _parse_tier(latest_parts[-1]):
                break
            compacted_df = self._tables[name].combine(self._scan(name, latest_parts))
            parts[-_PARTS_PER_TIER:] = [
                self._write(name, compacted_df, _parse_tier(latest_parts[0]) + 1)
            ]
        return self._scan(name, [new_part])

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``, which may be derived from it. Call within ``commit``."""
        self._parts[name] = [self._write(name, rows)]

    def _write(self, name: str, rows: DataFrame, tier: int = 0) -> str:
        part = f"{name}/{uuid.uuid4().hex}-{tier}"
        rows = rows.to(StructType.fromDDL(self._tables[name].schema))
        if sort_col := self._tables[name].order:
            rows = rows.sortWithinPartitions(sort_col)
        rows.write.option("parquet.page.row.count.limit", 2000).parquet(
            f"{self.path}/{part}"
        )
        self._written.add(part)
        return part

    def _scan(self, name: str, parts: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._tables[name].schema)
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))

    def _drop_unused(self, commit_file: str) -> None:
        """Delete files that no retained commit references, but only if this instance wrote them."""
        self._written.add(commit_file)
        self._recent.append({commit_file}.union(*self._parts.values()))
        for entry in self._written.difference(*self._recent):
            self._folder.remove(entry)
            self._written.remove(entry)


def _parse_tier(part: str) -> int:
    return int(part.rpartition("-")[2])
