"""A reorder buffer that holds rows until a watermark shows that no earlier rows can still arrive.

The watermark never decreases. Rows at or below it have been emitted, so a new row in that range is
*late*. Each row is written to the buffer once and stored in key order, and a batch reads only the
key range that its watermark advanced over. The cost of a batch is therefore independent of how many
rows remain buffered.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pointsieve.jobs.timing import logger
from pointsieve.scratch import SizedFrame, materialize_sized
from pointsieve.sources.state import JobState, TableSpec
from pointsieve.streaming.replays import SEEN_TABLE
from pointsieve.streaming.runner import StreamOptions, run_concurrently


class ReorderBuffer:
    """Buffers rows of ``schema`` in job state until the watermark reaches their integer ``key``.

    Rows with the same key are always emitted together.
    """

    def __init__(self, state: JobState, schema: str, key: str) -> None:
        self.key = key
        self.name = f"waiting_{key}"
        self._state = state
        self.table = TableSpec(schema, self._ahead_of_mark, order=key)

    @property
    def mark(self) -> int | None:
        """The watermark: the key up to which all rows have been emitted, or None if not yet set."""
        return self._facts["mark"]

    @property
    def n_waiting(self) -> int:
        """The number of rows in the buffer."""
        return self._facts["rows"]

    @property
    def is_behind(self) -> str:
        """A SQL predicate that matches rows at or below the watermark."""
        return "false" if self.mark is None else f"({self.key} <= {self.mark})"

    @property
    def highest(self) -> str:
        """A SQL aggregate for the maximum key. It fails on null keys, which cannot be ordered."""
        return f"max(coalesce({self.key}, raise_error('a row has no {self.key}')))"

    def exchange(self, batch: SizedFrame, max_key: int, watermark: int) -> SizedFrame:
        """Buffer ``batch``, advance the watermark, and return a checkpoint of the rows now ready.

        ``batch`` must be checkpointed, with keys of at most ``max_key``. Late rows are returned
        immediately.
        """
        if self.mark is not None:
            watermark = max(watermark, self.mark)
            max_key = max(max_key, self._facts["highest"])
        is_ready = f"{self.key} <= {watermark}"
        ready = batch
        if self.n_waiting or max_key > watermark:
            ready_df = self._state.read(self.name, is_ready).unionByName(
                batch.frame.filter(is_ready)
            )
            tasks = [partial(materialize_sized, ready_df)]
            if batch.rows and max_key > watermark:
                pending_df = batch.frame.filter(f"NOT {is_ready}")
                tasks.append(partial(self._state.append, self.name, pending_df))
            ready = run_concurrently(ready_df.sparkSession, *tasks)[0]
        self._facts.update(
            mark=watermark,
            highest=max_key,
            rows=self.n_waiting + batch.rows - ready.rows,
        )
        return ready

    def drain(self) -> SizedFrame:
        """Return all buffered rows and advance the watermark, once the source ends or pauses."""
        buffered = SizedFrame(self._state.read(self.name), self.n_waiting)
        self._facts.update(mark=self._facts["highest"], rows=0)
        return buffered

    @property
    def _facts(self) -> dict[str, Any]:
        return self._state.facts.setdefault(
            self.name, {"mark": None, "highest": None, "rows": 0}
        )

    def _ahead_of_mark(self, df: DataFrame) -> DataFrame:
        """Keep rows above the watermark. Also runs during compaction, which evicts emitted rows."""
        return df.filter(f"NOT {self.is_behind}")


class BufferedState(JobState):
    """Job state with ``tables`` plus a reorder buffer for each key and schema in ``buffer_schemas``.

    The buffers, their watermarks and the job's own tables are updated in the same commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, TableSpec],
        buffer_schemas: Mapping[str, str],
        **settings: Any,
    ) -> None:
        self.buffers = [
            ReorderBuffer(self, schema, key) for key, schema in buffer_schemas.items()
        ]
        tables = {
            **tables,
            **SEEN_TABLE,
            **{buffer.name: buffer.table for buffer in self.buffers},
        }
        super().__init__(spark, folder, tables, order=list(buffer_schemas), **settings)

    @property
    def n_waiting(self) -> int:
        """The total number of rows across all buffers."""
        return sum(buffer.n_waiting for buffer in self.buffers)

    def count_late(self, count: int, options: StreamOptions) -> None:
        """Record ``count`` late rows, or raise ``ValueError`` if ``on_late`` is ``"fail"``."""
        message = f"{count} new rows cannot be put in order any more"
        if options.on_late == "fail":
            raise ValueError(
                f"{message}; allow a longer lag, or use on_late='set_aside'"
            )
        self.tally(n_late=count)
        logger.warning(
            "%s; %d are set aside in %s", message, self.facts["n_late"], self.path
        )

    def tally(self, **counts: int) -> None:
        """Increment the named counters in ``facts``."""
        self.facts.update(
            {name: self.facts.get(name, 0) + count for name, count in counts.items()}
        )
