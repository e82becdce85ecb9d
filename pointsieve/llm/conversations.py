"""Represents conversations as paths of prefix keys, split into segments of bounded length.

A prefix key is the XOR of the 128-bit hashes of the prefix's turns and their depths. Because this
is a running aggregate, even a conversation that contains a large fraction of all turns can be
processed in parallel across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.frames import lookup_join, checkpoint_and_count

# SQL literal for the key of the empty prefix.
ROOT_KEY = f"X'{'00' * 16}'"

_TURNS_PER_BLOCK = 4096
_OPERATORS = {"sum": "+", "bit_xor": "^"}


def number_turns(conversations: DataFrame) -> DataFrame:
    """Number the turns of each conversation and checkpoint the result.

    Returns ``conv_id``, ``turn``, ``depth`` (1-based), ``symbol`` (a hash of the role and text) and
    ``size`` (the text length in UTF-8 bytes). Turns are ordered by ``turn`` ascending, nulls first,
    with ties broken by ``role`` and ``text``. A null role or text is treated as empty. Duplicate
    rows count as separate turns. Rows with a null ``conv_id`` and all other columns are dropped.
    """
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"coalesce(turn div {_TURNS_PER_BLOCK}, {-(2**63)}L) AS block",
        "1L AS depth",
    )
    hash_expr = "substring(unhex(sha2(concat_ws(' ', octet_length(role), role, text), 256)), 1, 16)"
    numbered = _running_aggregates(
        turns, "turn NULLS FIRST, role, text", depth="sum"
    ).selectExpr(
        "conv_id",
        "turn",
        "depth",
        f"{hash_expr} AS symbol",
        "bigint(octet_length(text)) AS size",
    )
    return checkpoint_and_count(numbered).frame


def split_path_segments(turns: DataFrame, length: int) -> DataFrame:
    """Split each conversation from ``number_turns`` into segments of at most ``length`` turns.

    A segment starts at depth ``top`` and lists the prefix ``keys`` and cumulative ``sizes`` from
    that depth on. Rows of depth 0 only mark that a conversation exists and produce no segment.
    """
    hashed_turns = turns.filter("depth > 0").selectExpr(
        "conv_id",
        "depth",
        f"(depth - 1) div {length} AS block",
        "xxhash64(0, depth, symbol) AS high",
        "xxhash64(1, depth, symbol) AS low",
        "size",
    )
    hashed_turns = hashed_turns.selectExpr("*", "(high, low, size) AS step")
    prefixes = _running_aggregates(
        hashed_turns, "depth", high="bit_xor", low="bit_xor", size="sum"
    )
    prefix_expr = f"""(depth, {_key("high", "low")} AS key, size,
        {_key("high ^ step.high", "low ^ step.low")} AS parent, size - step.size AS before)"""
    return (
        prefixes.groupBy("conv_id", "block")
        .agg(F.expr(f"sort_array(collect_list({prefix_expr})) AS path"))
        .selectExpr(
            "conv_id",
            f"block * {length} AS top",
            "array_prepend(path.key, path[0].parent) AS keys",
            "array_prepend(path.size, path[0].before) AS sizes",
        )
    )


def _key(*hash_exprs: str) -> str:
    return f"""unhex({" || ".join(f"lpad(hex({expr}), 16, '0')" for expr in hash_exprs)})"""


def _running_aggregates(
    turns: DataFrame, order_by: str, **aggregates: str
) -> DataFrame:
    """Replace the given columns with their running aggregates within each conversation.

    Rows are ordered by ``block`` and then ``order_by``. To limit skew, each window partition holds
    either a single block of a conversation or one row per block.
    """
    block_aggs = (
        F.expr(f"{func}({name}) AS {name}") for name, func in aggregates.items()
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND"
    prior_window = (
        f"OVER (PARTITION BY conv_id ORDER BY block {window_frame} 1 PRECEDING)"
    )
    carry_exprs = ", ".join(
        f"{func}({name}) {prior_window} AS {name}" for name, func in aggregates.items()
    )
    block_carries = (
        turns.groupBy("conv_id", "block")
        .agg(*block_aggs)
        .selectExpr(
            "conv_id",
            "block",
            f"struct({carry_exprs}, count(*) {prior_window} AS blocks) AS carry",
        )
    )
    turns = lookup_join(
        turns,
        checkpoint_and_count(block_carries.filter("carry.blocks > 0")),
        ["conv_id", "block"],
        "left",
    )
    running_window = f"OVER (PARTITION BY conv_id, block ORDER BY {order_by} {window_frame} CURRENT ROW)"
    running_cols = {
        name: F.expr(
            f"{func}({name}) {running_window} {_OPERATORS[func]} coalesce(carry.{name}, 0)"
        )
        for name, func in aggregates.items()
    }
    return turns.withColumns(running_cols).drop("carry")
