"""Bloom filter pre-filtering, which drops rows with no join match before they are shuffled.

Used when the build side has too many keys to broadcast, but a Bloom filter of them is small enough.
This is a blocked Bloom filter (Putze et al., 2007): a table of 512-bit blocks, with all bits of a
key in the same block. It is built with one aggregation and probed with one broadcast join, and each
row represents up to 512 keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.limits import BROADCAST_ROWS
from pointsieve.scratch import SizedFrame, materialize

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK

# This many keys per block gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


def apply_bloom_filter(
    df: DataFrame, build_side: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``build_side``, plus some false positives.

    ``build_side.rows`` is its distinct key count, which may be an estimate. The number of blocks is
    capped at the broadcast limit, so the false positive rate rises as the filter fills: 1% at 50
    keys per block, 15% at 130. If most non-matching rows would pass, ``df`` is returned unchanged.
    """
    n_blocks = min(
        math.ceil(max(build_side.rows, 1) / _KEYS_PER_BLOCK), BROADCAST_ROWS.of(df)
    )
    if build_side.rows >= n_blocks * _BLOCK_BITS:
        return df
    optimal_n_hashes = math.log(2) * n_blocks * _BLOCK_BITS / max(build_side.rows, 1)
    n_lanes = min(
        2 ** max(round(math.log2(_WORDS_PER_BLOCK / optimal_n_hashes)), 0),
        _WORDS_PER_BLOCK,
    )

    # Cast both sides to the same key types, since equal values of different types hash differently.
    cast_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        return input_df.select("*", F.xxhash64(*cast_keys).alias("_hash")).selectExpr(
            "*", f"pmod(xxhash64(_hash), {n_blocks}) AS _block"
        )

    # The words of a block are split into lanes, and a key sets one bit in each word of its lane.
    # A fuller filter uses more lanes with fewer words each, so it sets fewer bits per key.
    masks = {
        f"_word{word}": f"""if(pmod(shiftright(_hash, {6 * _WORDS_PER_BLOCK}), {n_lanes}) = {word % n_lanes},
            shiftleft(1L, int(shiftright(_hash, {6 * word}) & 63)), 0L)"""
        for word in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_df = (
        add_hash_columns(build_side.frame)
        .groupBy(F.col("_block").alias("_filled"))
        .agg(*word_aggs)
    )
    conditions = [
        "_block = _filled",
        *(f"{mask} & ~{word} = 0" for word, mask in masks.items()),
    ]
    filtered_df = add_hash_columns(df).join(
        F.broadcast(bloom_df), F.expr(" AND ".join(conditions)), "left_semi"
    )
    return materialize(filtered_df.drop("_hash", "_block"))
