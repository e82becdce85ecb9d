"""Mixing sources to target weights by hash-threshold sampling, without sorting documents.

Each document has a deterministic hash, ``draw``. To upsample a source by 1.4, all its documents are
included once, and those whose hash is below a threshold are included a second time. The threshold
is found from a histogram of document sizes, bucketed by the leading bits of the hash. Only the
bucket in which the budget runs out is refined, using the next bits, until it holds a single hash.

Samples are nested: the mix for a larger budget contains the mix for a smaller one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.llm.frames import set_aside, checkpoint_and_count
from pointsieve.llm.hot_keys import null_safe_join
from pointsieve.llm.text_sql import words
from pointsieve.operators.joins import union_all
from pointsieve.operators.ordering import add_global_row_number
from pointsieve.parameters import require_count, require_positive
from pointsieve.scratch import SizedFrame, store

Weights = Mapping[str | None, float] | Sequence[float]

WORD_COUNT = f"size({words('text')})"

_HASH_BITS = 62


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    size: str = WORD_COUNT,
    seed: int = 0,
    bucket_bits: int = 10,
) -> DataFrame:
    """Compute the ``copies`` of each document for a mix of ``budget`` times the corpus size.

    ``weights`` is either a mapping from ``source`` to weight, which excludes unlisted sources, or a
    list assigned round-robin to the sources in code point order, nulls last. The budget is split
    between sources by weight. Each is capped at ``max_repeats`` times its size, and any excess is
    redistributed to the others. ``size`` is a SQL expression for document size, e.g. a token count.

    Adds ``size``, ``source_size``, the source's ``target``, ``copies`` and ``taken`` (copies times
    size). Documents are never split, so a source can miss its target by up to half the size of the
    document at its threshold. Null is treated as a separate source, and a null text or size counts
    as 0. Rows with the same ``doc_id`` and ``text`` have the same hash and are sampled together.
    The result depends on ``seed`` but not on row order or partitioning. Very long texts are counted
    in full, existing columns with the output names are overwritten, and empty input produces empty
    output.
    """
    require_positive("budget", budget)
    require_count("max_repeats", max_repeats, 1)
    require_count("bucket_bits", bucket_bits, 1)
    require_count("the number of weights", len(weights), 1)
    for weight in weights.values() if isinstance(weights, Mapping) else weights:
        require_positive("a weight", weight)
    df, passthrough = set_aside(
        docs,
        source="CAST(source AS string)",
        size=f"greatest(CAST({size} AS long), 0L)",
        draw=f"shiftrightunsigned(xxhash64({seed}L, doc_id, text), {64 - _HASH_BITS})",
    )
    doc_stats = checkpoint_and_count(df.select("source", "size", "draw")).frame
    source_sizes = checkpoint_and_count(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _compute_source_targets(
        _assign_source_weights(source_sizes.frame, weights), budget, max_repeats
    )
    thresholds = _add_sampling_thresholds(doc_stats, sources, bucket_bits)
    plan = null_safe_join(df, thresholds, ["source"]).selectExpr(
        "*", "CAST(rounds + int(draw < threshold) AS int) AS copies"
    )
    plan = plan.withColumn("taken", F.expr("copies * size"))
    return passthrough.restore(plan, "size", "source_size", "target", "copies", "taken")


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row of a ``plan_mix`` result ``copies`` times, with a 0-based ``copy`` index."""
    df, passthrough = set_aside(plan, copies="copies")
    repeated = df.filter("copies > 0").selectExpr(
        "*", "explode(sequence(0, copies - 1)) AS copy"
    )
    return passthrough.restore(repeated, "copy")


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())).cast("array<double>"),
        )
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
        )
        return sources.withColumn("weight", weight)
    ranked = add_global_row_number(sources, [F.col("source").asc_nulls_last()])
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(F.col("position") - 1) % len(weights)]
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target`` as full epochs (``rounds``) plus a remainder (``wanted``).

    Uses water-filling: the size per unit of weight is raised until no more sources reach their cap.
    """
    sources = sources.withColumn("most", F.col("source_size") * max_repeats)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("most") <= F.col("weight") * size_per_weight
        )
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (budget * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped
    return (
        sources.withColumn("target", F.least("most", F.col("weight") * size_per_weight))
        .withColumn(
            "rounds", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .selectExpr(
            "source",
            "source_size",
            "target",
            "rounds",
            "target - rounds * source_size AS wanted",
        )
    )


def _add_sampling_thresholds(
    doc_stats: DataFrame, sources: DataFrame, bucket_bits: int
) -> SizedFrame:
    """Add each source's hash ``threshold``, chosen so the sampled size is closest to ``wanted``."""
    sources = checkpoint_and_count(sources)
    unresolved = sources.frame.filter("wanted > 0").selectExpr(
        "source", "wanted", "0L AS prefix"
    )
    cumulative_window = Window.partitionBy("source").orderBy("bucket")
    resolved, shift = [], _HASH_BITS
    while True:
        candidates = doc_stats.withColumn("prefix", F.shiftright("draw", shift))
        candidates = null_safe_join(
            candidates,
            SizedFrame(unresolved, sources.rows),
            ["source", "prefix"],
            "inner",
        )
        if resolved:
            candidates = checkpoint_and_count(candidates).frame
            doc_stats = candidates.select(doc_stats.columns)
        shift = max(0, shift - bucket_bits)
        boundary_buckets = store(
            candidates.groupBy(
                "source", "wanted", F.shiftright("draw", shift).alias("bucket")
            )
            .agg(
                *map(
                    F.expr,
                    ("sum(size) AS size", "min(draw) AS low", "max(draw) AS high"),
                )
            )
            .withColumn(
                "wanted",
                F.col("wanted")
                - (F.sum("size").over(cumulative_window) - F.col("size")),
            )
            .filter("wanted >= 0 AND wanted < size")
        ).frame
        converged = boundary_buckets.filter("low = high")
        resolved.append(
            converged.selectExpr("source", "low + int(2 * wanted >= size) AS threshold")
        )
        unresolved = boundary_buckets.filter("low < high").selectExpr(
            "source", "wanted", "bucket AS prefix"
        )
        if unresolved.isEmpty():
            break
    thresholds = SizedFrame(union_all(resolved), sources.rows)
    return checkpoint_and_count(
        null_safe_join(sources.frame, thresholds, ["source"]).fillna(0, ["threshold"])
    )
