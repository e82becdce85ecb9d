"""Collocation extraction: finds phrases whose parts rarely occur separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.frames import lookup_join, checkpoint_and_count
from pointsieve.llm.hot_keys import skew_aware_join
from pointsieve.llm.phrase_mining import MiningConfig, frequent_phrases
from pointsieve.operators.joins import union_all
from pointsieve.operators.ordering import add_global_row_number
from pointsieve.parameters import require_count
from pointsieve.scratch import SizedFrame

_SCORE_SCALE = 1_000_000


def find_collocations(
    docs: DataFrame,
    top_k: int,
    config: MiningConfig = MiningConfig(),
    absorbing_percent: int = 50,
) -> DataFrame:
    """Mine frequent phrases from ``docs`` and return the ``top_k`` collocations per language.

    See ``frequent_phrases`` for how phrases are counted. Null languages map to ``und``, null and
    empty texts are skipped, long texts are not truncated, and duplicate rows are each counted.
    Other columns are ignored, and empty input produces empty output. See ``rank_collocations``
    for the output and tie-breaking rules.
    """
    return rank_collocations(frequent_phrases(docs, config), top_k, absorbing_percent)


def rank_collocations(
    phrases: DataFrame, top_k: int, absorbing_percent: int = 50
) -> DataFrame:
    """Return the ``top_k`` collocations per ``lang``, with their ``rank`` and ``score``.

    ``phrases`` is the output of ``frequent_phrases``. A phrase of two or more words occurs ``a``
    times among the ``n`` words of its language. Each split into a left and a right part, with
    counts ``l`` and ``r``, scores ``floor(10^6 * a * a / (l * r))`` in exact arithmetic. The
    lowest-scoring split is used, with ties going to the leftmost. A phrase is excluded if a longer
    frequent phrase contains it and has at least ``absorbing_percent`` percent of its count.
    Phrases are ranked by score descending, then ``a`` descending, then phrase in byte order.
    """
    require_count("top", top_k)
    require_count("absorbing_percent", absorbing_percent)
    counts = SizedFrame(phrases.select("lang", "phrase", "count"), phrases.count())
    candidates = phrases.filter("n_words > 1").selectExpr(
        "lang", "phrase", "n_words", "count AS a"
    )
    eligible = lookup_join(
        candidates, _max_superphrase_counts(candidates), ["lang", "phrase"], "left"
    )
    eligible = eligible.filter(
        f"coalesce(100BD * container < {absorbing_percent}BD * a, true)"
    )

    def explode_splits(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", "explode(sequence(1, n_words - 1)) AS cut"
        ).selectExpr(
            "*",
            "substring_index(phrase, ' ', cut) AS l_part",
            "substring_index(phrase, ' ', cut - n_words) AS r_part",
        )

    # Common words appear in many phrases, so these join keys are skewed.
    splits = explode_splits(eligible)
    for side in ("l", "r"):
        part_counts = SizedFrame(
            counts.frame.toDF("lang", f"{side}_part", side), counts.rows
        )
        splits = skew_aware_join(
            splits,
            part_counts,
            ["lang", f"{side}_part"],
            census=explode_splits(candidates),
        )
    score_expr = f"({_SCORE_SCALE}BD * a * a) div (CAST(l AS decimal(19)) * r) AS score"
    scored = splits.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(({score_expr}, cut, l, r)) weakest")
    )

    # One language may have most of the phrases, so use a range-partitioned sort, not a window.
    sort_keys = ["lang", F.desc("score"), F.desc("a"), "phrase"]
    numbered = add_global_row_number(
        checkpoint_and_count(scored.select("lang", "phrase", "a", "weakest.*")).frame,
        sort_keys,
    )
    word_totals = phrases.filter("n_words = 0").selectExpr("lang", "count AS n")
    lang_stats = union_all([numbered.select("lang", "position"), word_totals]).groupBy(
        "lang"
    )
    lang_stats = checkpoint_and_count(
        lang_stats.agg(F.min("position").alias("first"), F.max("n").alias("n"))
    )
    return (
        skew_aware_join(numbered, lang_stats, ["lang"])
        .selectExpr(
            "lang",
            "position - first + 1 AS rank",
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        )
        .filter(f"rank <= {top_k}")
    )


def _max_superphrase_counts(candidates: DataFrame) -> SizedFrame:
    """For each subphrase, return the count of its most frequent superphrase as ``container``."""
    spans = (
        candidates.filter("n_words > 2")
        .selectExpr("*", "explode(sequence(2, n_words - 1)) AS length")
        .selectExpr("*", "explode(sequence(length, n_words)) AS last")
    )
    subphrase = F.expr(
        "substring_index(substring_index(phrase, ' ', last), ' ', -length) AS phrase"
    )
    return checkpoint_and_count(
        spans.groupBy("lang", subphrase).agg(F.max("a").alias("container"))
    )
