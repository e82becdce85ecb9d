"""Ranking, row numbering and sorting without moving a whole table or group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.functions.geometry import COORDINATE_LIMIT, operand
from pointsieve.operators.joins import sized_join
from pointsieve.parameters import require_count
from pointsieve.scratch import SizedFrame, materialize, materialize_sized

SortOrder = Sequence[str | Column]

# A window partition in ``rank_selected_rows`` covers up to 2**_BLOCK_BITS bitmap words.
_BLOCK_BITS = 14

# Coordinates are encoded as 61-bit fixed-point integers with this many fractional bits.
_FRACTION_BITS = 30

# Shifts and masks that move bit k of a 32-bit integer to bit 2k.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def top_rows(
    df: DataFrame, order: SortOrder, top: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``top`` rows in ``order``, with a 1-based ``rank_col`` as the first column."""
    require_count("top", top)
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(top).select(row_number.alias(rank_col), "*")


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, top: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``top`` rows per group, with a 1-based ``rank_col`` as the first column.

    Spark limits each group to ``top`` rows before the shuffle, but only up to its window group limit
    threshold. Above that, a preliminary ranking over salted groups has the same effect.
    """
    if not by:
        return top_rows(df, order, top, rank_col)
    require_count("top", top)

    def rank_and_limit(input_df: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*by, *salt_cols).orderBy(*order)
        )
        return input_df.select(row_number.alias(rank_col), "*").filter(
            f"{rank_col} <= {top}"
        )

    conf = df.sparkSession.conf
    if top > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salts = F.lit(int(conf.get("spark.sql.shuffle.partitions")))
        df = rank_and_limit(df, F.pmod(F.xxhash64(*df.columns), n_salts)).drop(rank_col)
    return rank_and_limit(df)


def add_global_row_number(
    df: DataFrame, order: SortOrder, position_col: str = "position"
) -> DataFrame:
    """Add a consecutive 1-based row number in ``order``.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding ones. ``order`` must be a unique key, so that the partitions are balanced.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return add_row_number_from_runs(
        sorted_df.withColumn("_range", F.spark_partition_id()), "_range", position_col
    )


def add_row_number_from_runs(
    df: DataFrame, run_col: str, position_col: str = "position"
) -> DataFrame:
    """Replace ``run_col`` with a consecutive 1-based row number.

    Rows with the same ``run_col`` value must be contiguous within one partition, like the lines of a
    file split. Runs are numbered in ascending order, and row order within a run is preserved. No
    data rows are shuffled.
    """
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    offsets = materialize_sized(
        indexed_df.groupBy(run_col)
        .agg(F.expr("count(*) AS size"), F.expr("max(_row) AS last_row"))
        .selectExpr(
            run_col, f"sum(size) OVER (ORDER BY {run_col}) - last_row AS _shift"
        )
    )
    output_cols = [name for name in df.columns if name != run_col]
    return sized_join(indexed_df, offsets, [run_col]).selectExpr(
        *output_cols, f"_row + _shift AS {position_col}"
    )


def rank_selected_rows(
    df: DataFrame, selected: SizedFrame, group_col: str, key_col: str, rank_col: str
) -> DataFrame:
    """Add each ``selected`` row's group and its rank in that group, by the unique ``key_col``.

    The integer keys of ``df`` are packed into 64-bit bitmap words, and only the words are shuffled.
    Ranks come from a two-level prefix sum: within each block of words, and over the earlier blocks.
    """
    bit_mask_sql = f"shiftleft(1L, int({key_col} & 63))"
    bitmap_words = materialize(
        df.groupBy(group_col, F.shiftright(key_col, 6).alias("_word"))
        .agg(F.expr(f"bit_or({bit_mask_sql}) AS _bits"), F.expr("count(*) AS _size"))
        .withColumn("_block", F.shiftright("_word", _BLOCK_BITS))
    )
    blocks = bitmap_words.groupBy(group_col, "_block").agg(
        F.sum("_size").alias("_size")
    )
    block_start_sql = (
        f"sum(_size) OVER (PARTITION BY {group_col} ORDER BY _block) - _size AS _start"
    )
    blocks = materialize_sized(blocks.selectExpr(group_col, "_block", block_start_sql))
    word_end_sql = f"_start + sum(_size) OVER (PARTITION BY {group_col}, _block ORDER BY _word) AS _end"
    bitmap_words = sized_join(
        bitmap_words, blocks, ["_block"], by=[group_col], side_is_even=True
    )
    selected_with_word = SizedFrame(
        selected.frame.withColumn("_word", F.shiftright(key_col, 6)), selected.rows
    )
    suffix_count_sql = f"bit_count(shiftrightunsigned(_bits, int({key_col} & 63)))"
    return (
        sized_join(
            materialize(bitmap_words.selectExpr("*", word_end_sql)),
            selected_with_word,
            ["_word"],
            side_is_even=True,
        )
        .filter(f"_bits & {bit_mask_sql} != 0")
        .selectExpr(
            *selected.frame.columns,
            group_col,
            f"_end - {suffix_count_sql} + 1 AS {rank_col}",
        )
    )


def exact_percentile(
    df: DataFrame, group_col: str, value_col: str, percent: int, unique: str
) -> DataFrame:
    """Return the nearest-rank ``percent``-th percentile of ``value_col`` for each group.

    Spark's built-in exact percentiles buffer a whole group in memory. This range-partitions and
    sorts the table instead, then selects rows by position. ``unique`` names a tie-breaker column.
    """
    percentile_positions = materialize_sized(
        df.groupBy(group_col)
        .agg(F.expr("count(*) AS size"))
        .selectExpr(
            f"sum(size) OVER (ORDER BY {group_col}) - size + ({percent} * size + 99) div 100"
            " AS position"
        )
    )
    numbered_df = add_global_row_number(
        df.select(group_col, value_col, unique), [group_col, value_col, unique]
    )
    return sized_join(
        numbered_df, percentile_positions, ["position"], "left_semi"
    ).select(group_col, value_col)


def limit_ordered_rows(sized_df: SizedFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the first ``count`` rows in ``order``, for counts too large for ``DataFrame.limit``."""
    if sized_df.rows <= count:
        return sized_df.frame
    numbered_df = add_global_row_number(sized_df.frame, order, "_position")
    return numbered_df.filter(f"_position <= {count}").drop("_position")


def fixed_point_sql(coordinate: str) -> str:
    """Return SQL that encodes a coordinate as an order-preserving, non-negative 61-bit integer."""
    limit = operand(COORDINATE_LIMIT)
    clamped = f"least(greatest({coordinate}, -{limit}), {limit})"
    return f"(floor({clamped} * {2**_FRACTION_BITS}D) + {2**60}L)"


def sort_by_z_order(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort rows by the Z-order of ``x`` and ``y``, and add ``fixed_x`` and ``fixed_y``.

    Z-ordering preserves spatial locality, and range partitioning keeps the partitions balanced even
    when the point density is skewed. Each ``by`` group is Z-ordered separately.
    """
    input_cols = df.columns
    fixed_point_exprs = [f"{fixed_point_sql(axis)} AS fixed_{axis}" for axis in "xy"]
    word_exprs = {
        "_high_x": f"shiftright(fixed_x, {_FRACTION_BITS})",
        "_high_y": f"shiftright(fixed_y, {_FRACTION_BITS})",
        "_low_x": f"fixed_x & {2**_FRACTION_BITS - 1}",
        "_low_y": f"fixed_y & {2**_FRACTION_BITS - 1}",
    }
    df = df.selectExpr("*", *fixed_point_exprs)
    df = df.selectExpr(
        *input_cols, *(f"{sql} AS {word}" for word, sql in word_exprs.items())
    )
    for shift, mask in _BIT_INTERLEAVE_STEPS:
        interleave_exprs = (
            f"({word} | shiftleft({word}, {shift})) & {mask}L AS {word}"
            for word in word_exprs
        )
        df = df.selectExpr(*input_cols, *interleave_exprs)
    keyed_df = df.selectExpr(
        *input_cols,
        "shiftleft(_high_x, 1) | _high_y AS _high",
        "shiftleft(_low_x, 1) | _low_y AS _low",
    )
    order = [*by, "_high", "_low", "x", "y"]
    # The fixed-point coordinates are cheaper to recompute than to shuffle.
    return (
        keyed_df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(*input_cols, *fixed_point_exprs)
    )
