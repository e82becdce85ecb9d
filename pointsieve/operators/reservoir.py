"""Fixed-size uniform sampling (bottom-k reservoir sampling).

Each row gets a random key, ``draw``, hashed from its ``seq``, and the rows with the lowest keys
form the sample. This has the same distribution as classic reservoir sampling but is independent of
row order: tasks sample their own partitions, partial samples merge into a global sample, and a
replayed row gets the same key as the original.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.draws import uniform_hash
from pointsieve.operators.frequency import is_frequent, item_counts
from pointsieve.operators.joins import sized_join
from pointsieve.operators.ordering import top_rows_per_group
from pointsieve.parameters import require_count
from pointsieve.scratch import materialize, materialize_sized


def with_random_keys(items: DataFrame, seed: int, *trial_cols: str) -> DataFrame:
    """Add the random key ``draw``, generated independently for each value of ``trial_cols``."""
    return items.selectExpr(
        "*", f"{uniform_hash(seed, 'reservoir', *trial_cols, 'seq')} AS draw"
    )


def sample_by_lowest_keys(
    keyed_items: DataFrame, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``size`` rows with the lowest ``draw`` per group, with their rank as ``slot``.

    Input rows must be distinct. Apply this to a union of samples, each of at least ``size`` rows,
    to merge them.
    """
    require_count("size", size, at_least=1)
    keyed_items = keyed_items.drop("slot")
    sample = top_rows_per_group(keyed_items, by, ["draw", "seq"], size, "slot")
    return sample.select(*keyed_items.columns, "slot")


def reservoir_sample(
    items: DataFrame, size: int, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``size`` rows uniformly, optionally per group, adding ``draw`` and ``slot``."""
    return sample_by_lowest_keys(with_random_keys(items, seed), size, by)


def filter_sample_candidates(keyed_items: DataFrame, size: int) -> DataFrame:
    """Keep the rows that could be sampled, without a full shuffle. Input may contain duplicates.

    If the lowest ``4 * size`` keys include ``size`` distinct values, no higher key can be sampled.
    If duplicates leave fewer distinct values than that, all rows are kept.
    """
    lowest_keys = keyed_items.select("draw").orderBy("draw").limit(4 * size).distinct()
    cutoff = lowest_keys.selectExpr(f"if(count(*) >= {size}, max(draw), 1D)").scalar()
    return keyed_items.filter(F.col("draw") <= cutoff)


def reservoir_sample_arrivals(raw_items: DataFrame, size: int, seed: int) -> DataFrame:
    """Compute ``reservoir_sample`` on raw input, deduplicating only the candidate rows."""
    keyed_items = with_random_keys(
        raw_items.filter("item IS NOT NULL").select("seq", "item"), seed
    )
    return sample_by_lowest_keys(
        filter_sample_candidates(keyed_items, size).distinct(), size
    )


def reservoir_frequent_items(sample: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the frequent items as every distinct ``item`` in the sample, regardless of count."""
    return sample.select(*by, "item").distinct()


def reservoir_estimates_per_group(
    items: DataFrame, by: Sequence[str], phi: float, size: int, seed: int
) -> DataFrame:
    """Return each group's sampled items with ``sample_cnt``, ``true_cnt`` and ``flag``.

    ``flag`` is ``+`` if the item's relative frequency in its group reaches ``phi``, else ``-``.
    """
    items = materialize(items)
    sample_counts = materialize_sized(
        item_counts(reservoir_sample(items, size, seed, by), by).withColumnRenamed(
            "cnt", "sample_cnt"
        )
    )
    # Unsampled items only contribute to the group total, so aggregate them under one null item.
    true_counts = (
        sized_join(items, sample_counts, [*by, "item"], "left")
        .groupBy(
            *by, F.expr("if(sample_cnt IS NULL, NULL, item) AS item"), "sample_cnt"
        )
        .agg(F.expr("count(*) AS true_cnt"))
    )
    group_total = f"sum(true_cnt) OVER (PARTITION BY {', '.join(by)})"
    flag = f"if({is_frequent('true_cnt', group_total, phi)}, '+', '-') AS flag"
    return true_counts.selectExpr("*", flag).filter("sample_cnt IS NOT NULL")
