"""Sticky sampling (Manku and Motwani, 2002) at a fixed rate and without eviction.

Each occurrence of an untracked item admits it to the table with some probability, and it is counted
from then on. An item is admitted at its first occurrence with a random key below the sampling rate,
so no sequential pass is needed: a filter finds the admissions, and that small table is joined back
to the items to compute the counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.draws import uniform_hash
from pointsieve.functions.geometry import Operand, operand
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.parameters import FrequentItemParams
from pointsieve.scratch import SizedFrame, materialize, materialize_sized

STICKY_SCHEMA = "item long, admit_seq long, cnt long"


def stream_sampling_rate(params: FrequentItemParams, length: int) -> float:
    """Return the sampling rate that satisfies ``params`` for a stream of ``length`` items."""
    return min(1.0, params.stream_admissions / max(length, 1))


def batch_sampling_rate(params: FrequentItemParams, batch_size: int) -> float:
    """The admission probability within one batch, for a stream of unknown length."""
    return min(1.0, params.batch_admissions / max(batch_size, 1))


def sample_admissions(
    items: DataFrame, rate: Operand, seed: int, trial_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``admit_seq`` of each ``item`` admitted at ``rate``, a number or SQL expression.

    Each value of ``trial_cols`` is sampled independently and has its own admissions.
    """
    sampled = items.filter(
        f"{uniform_hash(seed, 'sticky', *trial_cols, 'seq')} < {operand(rate)}"
    )
    return sampled.groupBy(*trial_cols, "item").agg(F.expr("min(seq) AS admit_seq"))


def count_since_admission(items: DataFrame, admissions: DataFrame) -> DataFrame:
    """Add ``cnt`` to each admission: the occurrences of its item at or after ``admit_seq``."""
    return (
        sized_join(items.select("seq", "item"), materialize_sized(admissions), ["item"])
        .filter("seq >= admit_seq")
        .groupBy(*admissions.columns)
        .agg(F.expr("count(*) AS cnt"))
    )


def sticky_sample(
    items: DataFrame, length: int, params: FrequentItemParams, seed: int
) -> DataFrame:
    """Build the sticky table (``item``, ``admit_seq``, ``cnt``) for a stream of ``length`` items.

    Its expected size depends only on ``params``, and ``cnt`` never exceeds the true count.
    """
    return count_since_admission(
        items, sample_admissions(items, stream_sampling_rate(params, length), seed)
    )


def sticky_sample_batch_rate(
    items: DataFrame, params: FrequentItemParams, seed: int
) -> DataFrame:
    """Build the sticky table with a sampling rate per ``batch_id``, derived from the batch size.

    This does not require the stream length, but the table grows with the number of batches.
    """
    items = materialize(items)
    return count_since_admission(
        items, sample_admissions(with_batch_rates(items, params), "rate", seed)
    )


def with_batch_rates(items: DataFrame, params: FrequentItemParams) -> DataFrame:
    """Add a sampling ``rate`` column derived from the row count of each ``batch_id``."""
    rate = F.expr(f"{operand(params.batch_admissions)} / count(*) AS rate")
    return sized_join(
        items, materialize_sized(items.groupBy("batch_id").agg(rate)), ["batch_id"]
    )


def aggregate_batch_counts(items: DataFrame, rate: Operand, seed: int) -> DataFrame:
    """Aggregate a batch to one row per ``item``, with the counts needed to update a sticky table.

    A tracked item is incremented by ``cnt``. An untracked item is admitted if it has an
    ``admit_seq``, with an initial count of ``admitted_cnt``.
    """
    admissions = materialize_sized(sample_admissions(items, rate, seed))
    return (
        sized_join(items.select("seq", "item"), admissions, ["item"], "left")
        .groupBy("item", "admit_seq")
        .agg(
            F.expr("count(*) AS cnt"),
            F.expr("count_if(seq >= admit_seq) AS admitted_cnt"),
        )
    )


def compute_sticky_increments(table: DataFrame, batch_counts: SizedFrame) -> DataFrame:
    """Return a later batch's increments to a sticky ``table``, one row per new or updated entry."""
    # Spark pushes a broadcast semi-join below any aggregate in ``table``, so only the entries for
    # items in this batch are shuffled.
    tracked = sized_join(table, batch_counts, ["item"], "left_semi")
    return (
        union_all(
            [tracked.selectExpr("item", "admit_seq AS since"), batch_counts.frame]
        )
        .groupBy("item")
        .agg(
            F.expr("coalesce(min(since), min(admit_seq)) AS admit_seq"),
            F.expr("if(min(since) IS NULL, min(admitted_cnt), min(cnt)) AS cnt"),
        )
        .filter("admit_seq IS NOT NULL")
    )


def add_sticky_increments(increments: DataFrame) -> DataFrame:
    """Sum a union of increments into a sticky table."""
    return increments.groupBy("item", "admit_seq").agg(F.expr("sum(cnt) AS cnt"))


def sticky_frequent_items(
    table: DataFrame, length: int, params: FrequentItemParams
) -> DataFrame:
    """Return the rows of a sticky table whose count meets the frequent-item threshold."""
    return table.filter(f"cnt >= {operand(params.sticky_threshold(length))}")
