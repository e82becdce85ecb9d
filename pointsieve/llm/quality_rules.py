"""Quality rules whose cutoffs follow each language and source, in SQL functions only.

Documents are measured once. The measures of each language and source are summarised in quantile
sketches, cutoffs are placed well outside the bulk of each sketch, and a join applies them. Unlike a
fixed percentile, such a cutoff rejects nothing in a source that holds no junk.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.llm.frames import set_aside, checkpoint_and_count
from pointsieve.llm.hot_keys import null_safe_join
from pointsieve.llm.text_sql import WORD_PATTERN, sql_let, sql_string_literal, words
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.parameters import require_count, require_positive

_WINDOW_WORDS = 5

# A sketch counts values in buckets that grow by this factor, from the smallest value on.
_BUCKET_GROWTH_FACTOR = 1.02
_MIN_BUCKET_VALUE = 1e-3

# A group with few documents borrows the sketch of its language, or else that of the corpus.
_SCOPES = ("corpus", "language", "source")


@dataclass(frozen=True)
class QualityRule:
    """A ``measure``, as SQL over the columns of ``measure_documents``, that junk drives up.

    ``least_spread`` stands in for the interquartile range where nearly all documents have the same
    value. A ``two_sided`` rule also rejects unusually low values.
    """

    name: str
    measure: str
    least_spread: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.6, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, word_chars)", 0.01),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.125),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    tolerance: float = 4.0,
    min_documents: int = 50,
    keep_text: bool = True,
) -> DataFrame:
    """Measure ``docs``, fit cutoffs to them per ``lang`` and ``source``, and apply those.

    Adds the columns of ``measure_documents`` and ``apply_cutoffs``. A null ``lang`` or ``source``
    is a group of its own. Null and empty texts have no words and are rejected. Repeated rows each
    count and get the same verdict; a value exactly at a cutoff passes. The measured rows are
    checkpointed, which is far cheaper if the result need not ``keep_text``.
    """
    measured = compute_document_metrics(docs)
    measured = checkpoint_and_count(
        measured if keep_text else measured.drop("text")
    ).frame
    cutoffs = fit_cutoffs(
        build_metric_sketches(measured, rules), rules, tolerance, min_documents
    )
    return apply_cutoffs(measured, cutoffs, rules)


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Add counts over each whole text, whose words are the runs between ASCII white space.

    * ``n_words``, and ``word_chars``, the code points in them.
    * ``n_symbols``, the characters among ``#*$%&|<>``, and ``n_capitals``, the upper-case letters.
    * ``n_lines`` that hold a word, and ``n_dup_lines`` of those that equal an earlier line.
    * ``n_repeat_words`` that lie in a window of five words which the text holds more than once.
    * ``base_failed``: fewer than ten words, or more than a fifth of them repeated.
    """
    rows, carried = set_aside(docs, text="coalesce(text, '')")
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {sql_string_literal(WORD_PATTERN)})"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": _count_characters_sql("[#*$%&|<>]"),
        "n_capitals": _count_characters_sql(r"\p{Lu}"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words_sql("words"),
    }
    fields = ", ".join(f"CAST({sql} AS long) AS {name}" for name, sql in counts.items())
    together = sql_let(
        "words", words("text"), sql_let("lines", lines, f"struct({fields})")
    )
    measured = rows.selectExpr("*", f"inline(array({together}))").selectExpr(
        "*", "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    )
    return carried.restore(measured, *counts, "base_failed")


def build_metric_sketches(
    measured: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Quantile sketches of the documents that pass the base test, as a table that can be stored.

    A row gives the ``count`` of one ``bucket`` of one ``rule``, ``lang`` and ``source``. This is
    DDSketch (Masson et al., 2019): quantiles are right to within 1%, a sketch has a few hundred
    buckets at any corpus size, and it does not depend on the order of the rows.
    """
    rows, _ = set_aside(
        measured.filter("NOT base_failed"),
        lang="lang",
        source="source",
        measures=_metrics_map_sql(rules),
    )
    bucket = f"ceil(ln(greatest(value / {_MIN_BUCKET_VALUE}D, 1D)) / {math.log(_BUCKET_GROWTH_FACTOR)}D) AS bucket"
    return (
        rows.selectExpr("lang", "source", "explode(measures) AS (rule, value)")
        .filter("value IS NOT NULL")
        .groupBy("lang", "source", "rule", F.expr(bucket))
        .count()
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """The sketches of several corpora together, exactly as if they had been one."""
    buckets = union_all(sketches).groupBy("lang", "source", "rule", "bucket")
    return buckets.agg(F.sum("count").alias("count"))


def fit_cutoffs(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    tolerance: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Per ``lang`` and ``source``, a map of ``cutoffs`` from rule to ``low``, ``high``, ``scope``.

    Cutoffs lie ``tolerance`` interquartile ranges outside the quartiles, so junk does not move them
    until it makes up a quarter of a group. A group of fewer than ``min_documents`` uses the merged
    sketches of its language, or of the corpus, as ``scope`` tells.
    """
    require_positive("tolerance", tolerance)
    require_count("min_documents", min_documents, 1)
    scopes = """explode(array(
        struct(0 AS depth, string(NULL) AS lang, string(NULL) AS source),
        struct(1 AS depth, string(lang) AS lang, string(NULL) AS source),
        struct(2 AS depth, string(lang) AS lang, string(source) AS source))) AS scope"""
    scoped = checkpoint_and_count(sketches).frame.selectExpr("*", scopes)

    sketch = Window.partitionBy("scope", "rule")
    value = f"if(bucket = 0, 0D, {_MIN_BUCKET_VALUE}D * pow({_BUCKET_GROWTH_FACTOR}D, bucket - 0.5D))"
    quartiles = checkpoint_and_count(
        scoped.groupBy("scope", "rule", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("reached", F.sum("count").over(sketch.orderBy("bucket")))
        .withColumn("total", F.sum("count").over(sketch))
        .filter(f"total >= {min_documents} OR scope.depth = 0")
        .groupBy("scope", "rule")
        .agg(
            F.expr(f"min({value}) FILTER (WHERE 4 * reached >= total) AS lower"),
            F.expr(f"min({value}) FILTER (WHERE 4 * reached >= 3 * total) AS upper"),
        )
    )

    least_spread = _rule_map_sql(rules, [f"{rule.least_spread}D" for rule in rules])
    two_sided = _rule_map_sql(rules, [str(rule.two_sided) for rule in rules])
    margin = f"{tolerance}D * greatest(upper - lower, {least_spread}[rule])"
    cutoff = f"""struct(
        if({two_sided}[rule], lower - {margin}, double('-inf')) AS low,
        upper + {margin} AS high,
        array{_SCOPES}[scope.depth] AS scope)"""
    choices = scoped.select("lang", "source", "rule", "scope").distinct()
    return (
        sized_join(choices, quartiles, ["scope", "rule"], side_is_even=True)
        .groupBy("lang", "source", "rule")
        .agg(F.expr(f"max_by({cutoff}, scope.depth) AS cutoff"))
        .groupBy("lang", "source")
        .agg(F.expr("map_from_entries(collect_list(struct(rule, cutoff))) AS cutoffs"))
    )


def apply_cutoffs(
    measured: DataFrame,
    cutoffs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add ``failed_rules``, and ``kept``: neither the base test nor any rule has failed.

    Documents of a language and source without cutoffs face the base test alone.
    """
    rows, carried = set_aside(
        measured,
        lang="lang",
        source="source",
        failed="base_failed",
        measures=_metrics_map_sql(rules),
    )
    side = checkpoint_and_count(
        cutoffs.select("lang", "source", "cutoffs"), "size(cutoffs)"
    )
    outside = "(rule, value) -> value < cutoffs[rule].low OR value > cutoffs[rule].high"
    judged = (
        null_safe_join(rows, side, ["lang", "source"])
        .withColumn(
            "failed_rules", F.expr(f"map_keys(map_filter(measures, {outside}))")
        )
        .withColumn("kept", F.expr("NOT failed AND size(failed_rules) = 0"))
    )
    return carried.restore(judged, "failed_rules", "kept")


def _metrics_map_sql(rules: Sequence[QualityRule]) -> str:
    return _rule_map_sql(rules, [f"double({rule.measure})" for rule in rules])


def _rule_map_sql(rules: Sequence[QualityRule], values: Sequence[str]) -> str:
    require_count("the number of rules", len(rules), 1)
    return f"map({', '.join(f'{sql_string_literal(rule.name)}, {sql}' for rule, sql in zip(rules, values))})"


def _count_characters_sql(character_class: str) -> str:
    return f"length(concat_ws('', regexp_extract_all(text, {sql_string_literal(character_class + '+')}, 0)))"


def _count_repeated_words_sql(words_array: str) -> str:
    """SQL for the number of words in repeated windows, in O(n log n) for a text of n words.

    Most texts have no such window, which distinct hashes prove. In the others, sorting makes equal
    windows adjacent, and each repeated one adds the words that the one before it did not cover.
    The windows that the text's end cuts short all differ in length, so they equal no other.
    """
    window = ", ".join(
        f"get({words_array}, place + {step})" for step in range(_WINDOW_WORDS)
    )
    hashes = f"transform({words_array}, (word, place) -> xxhash64({window}))"
    in_order = f"""sort_array(transform({words_array},
        (word, place) -> struct(concat_ws(' ', {window}) AS content, place)))"""
    repeated = """sort_array(filter(in_order, (entry, rank) ->
        entry.content = get(in_order, rank - 1).content
        OR entry.content = get(in_order, rank + 1).content).place)"""
    covered = f"""aggregate(
        transform(places, (place, rank) -> least({_WINDOW_WORDS}, place - get(places, rank - 1))),
        0, (total, added) -> total + added)"""
    counted = sql_let("in_order", in_order, sql_let("places", repeated, covered))
    return f"if(size(array_distinct({hashes})) = size({words_array}), 0, {counted})"
