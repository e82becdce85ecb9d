"""Prefix filtering (Chaudhuri et al., 2006): similar sets share one of their rarest elements."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import columns_to_numpy
from pointsieve.limits import INLINE_ROWS
from pointsieve.llm.buffers import list_array, struct_array
from pointsieve.llm.frames import lookup_join, checkpoint_and_count


def select_prefix_shingles(
    shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Select enough of each ``node``'s rarest ``shingles`` that any similar set must contain one.

    Returns one row per prefix shingle, with the shingle as ``bucket``, the set's ``size``, and the
    number of rarer shingles as ``skipped``. Shingles unique to one set are omitted. The most
    frequent shingles would be hot keys in a join, so they are ranked map-side instead.
    """
    shingle_sets = checkpoint_and_count(shingle_sets).frame
    counts = shingle_sets.select("shingles").mapInArrow(
        _count_shingles, "bucket long, count long"
    )
    shared_counts = checkpoint_and_count(
        counts.groupBy("bucket").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    hot_shingles = shared_counts.frame.orderBy(F.desc("count"), F.desc("bucket")).limit(
        INLINE_ROWS.of(shingle_sets)
    )
    split_sets = shingle_sets.select(
        "node",
        F.size("shingles").alias("size"),
        _split_by_frequency(hot_shingles.toArrow()),
    )
    split_sets = checkpoint_and_count(
        split_sets.selectExpr("node", "CAST(size AS long) AS size", "split.*")
    ).frame

    ranked_cold_shingles = (
        lookup_join(
            split_sets.selectExpr("node", "explode(ordinary) AS bucket"),
            shared_counts,
            ["bucket"],
        )
        .groupBy("node")
        .agg(F.expr("sort_array(collect_list(struct(count, bucket))).bucket AS shared"))
    )
    prefix_length = f"size - ({threshold_percent} * size + 99) div 100 + 1"
    return checkpoint_and_count(
        split_sets.join(ranked_cold_shingles, "node", "left")
        .selectExpr(
            "node", "size", "concat(coalesce(shared, array()), common) AS shared"
        )
        .selectExpr("*", "size - size(shared) AS own")
        .selectExpr(
            "*",
            f"posexplode(slice(shared, 1, int(greatest({prefix_length} - own, 0))))",
        )
        .selectExpr("col AS bucket", "node", "size", "own + pos AS skipped")
    ).frame


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["shingles"].flatten().value_counts()
        yield pa.record_batch(counts.flatten(), names=["bucket", "count"])


def _split_by_frequency(hot_shingles: pa.Table) -> Column:
    """Split ``shingles`` into cold (``ordinary``) and hot (``common``, sorted rarest first) arrays."""
    hot_keys, counts = columns_to_numpy(
        hot_shingles.sort_by("bucket"), "bucket", "count"
    )

    @F.arrow_udf("struct<ordinary: array<long>, common: array<long>>")
    def split_shingles(shingle_sets: pa.Array) -> pa.Array:
        cold, hot = [], []
        for shingles in (row.values.to_numpy() for row in shingle_sets):
            _, shingle_indices, hot_indices = np.intersect1d(
                shingles, hot_keys, True, return_indices=True
            )
            cold.append(np.delete(shingles, shingle_indices))
            hot.append(
                hot_keys[hot_indices[np.argsort(counts[hot_indices], kind="stable")]]
            )
        return struct_array(ordinary=list_array(cold), common=list_array(hot))

    return split_shingles("shingles").alias("split")
