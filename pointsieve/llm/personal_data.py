"""Finding and masking personal data by weak supervision, in SQL functions only.

Loose patterns propose candidates. Labelers vote on each by its shape, its checksum, gazetteers and
the words before it. Expectation-maximisation over all candidates estimates how far each labeler can
be trusted, and a span classifier trained on the resulting labels has the last word.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.llm.frames import (
    ROW_KEY,
    lookup_join,
    row_key_exprs,
    set_aside,
    checkpoint_and_count,
)
from pointsieve.llm.personal_data_kinds import ENTITY_TYPES, LABELERS, EntityType
from pointsieve.llm.text_sql import sql_let, sql_string_literal, replace_spans
from pointsieve.llm.weak_supervision import (
    fit_label_model,
    fit_span_classifier,
    vote_features,
)
from pointsieve.parameters import require_fraction

# How often each labeler is expected to be right before any data is seen, and the weight of that.
_LABELER_PRIORS = {"shape": 0.92, "checksum": 0.97, "gazetteer": 0.7, "context": 0.85}
_PRIOR_STRENGTH = 0.5

_CONTEXT_CHARS = 48

# What the classifier sees of a candidate besides the votes. Each has only a few values.
_FEATURE_EXPRS = {
    "length": "least(ceil(log2(length(value))), 8)",
    "digits": "4 * length(regexp_replace(value, '[^0-9]', '')) div length(value)",
    "grouped": "value RLIKE '[ ./-]'",
    "assigned": f"before RLIKE {sql_string_literal('[:=][^a-z0-9]{0,3}$')}",
}


def find_personal_data(
    docs: DataFrame, kinds: Sequence[EntityType] = ENTITY_TYPES, threshold: float = 0.5
) -> DataFrame:
    """Add ``spans``: the personal data in each ``text``, by start and then in order of ``kinds``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the classifier's
    ``probability``, and whether it is ``certain``. Certain spans, such as card numbers that pass
    the Luhn check, are always reported and may overlap each other. Any other span needs a vote in
    its favour and a probability above ``threshold``, and overlaps no certain one.

    Null and empty texts have no spans. Texts of any length are searched whole, in linear time.
    Repeated rows get the same spans and count once in training, and ``doc_id`` may be null.
    """
    rows, carried = set_aside(docs, **row_key_exprs("doc_id", "text"), text="text")
    span = "struct(start, rank, struct(kind, start, end, certain, probability) AS span)"
    lists = _classify_candidates(rows, kinds, threshold).groupBy(*ROW_KEY)
    lists = lists.agg(F.expr(f"sort_array(collect_list({span})).span AS spans"))
    found = lookup_join(
        rows, checkpoint_and_count(lists, "size(spans)"), ROW_KEY, "left"
    )
    return carried.restore(
        found.withColumn("spans", F.expr("coalesce(spans, array())")), "spans"
    )


def mask_personal_data(
    docs: DataFrame, kinds: Sequence[EntityType] = ENTITY_TYPES, threshold: float = 0.5
) -> DataFrame:
    """Replace what ``find_personal_data`` finds in ``text`` by marks such as ``[EMAIL]``.

    Overlapping spans become one mark, named after the first. Adds their number as ``n_masked``.
    Texts without personal data, null ones included, stay exactly as they are.
    """
    rows, carried = set_aside(docs, **row_key_exprs("doc_id", "text"), text="text")
    in_order = Window.partitionBy(*ROW_KEY).orderBy("start", "rank")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    mark = """struct(min(byte_start) AS start, max(byte_end) AS end,
        min_by(kind, struct(start, rank)) AS kind) AS mark"""
    marks = (
        _classify_candidates(rows, kinds, threshold)
        .withColumn("apart", F.col("start") >= reached)
        .withColumn("cluster", F.count_if("apart").over(in_order))
        .groupBy(*ROW_KEY, "cluster")
        .agg(F.expr(mark))
        .groupBy(*ROW_KEY)
        .agg(F.expr("sort_array(collect_list(mark)) AS marks"))
    )
    masked = replace_spans(
        "CAST(text AS binary)", "marks", "'[' || upper(span.kind) || ']'"
    )
    results = {
        "text": F.expr(f"if(marks IS NULL, text, CAST({masked} AS string))"),
        "n_masked": F.expr("if(marks IS NULL, 0, size(marks))"),
    }
    marked = lookup_join(
        rows, checkpoint_and_count(marks, "size(marks)"), ROW_KEY, "left"
    )
    return carried.restore(marked.withColumns(results), *results)


def _classify_candidates(
    rows: DataFrame, kinds: Sequence[EntityType], threshold: float
) -> DataFrame:
    """Train on the candidates of ``rows``, and return those that are personal data."""
    require_fraction("threshold", threshold)
    candidates = checkpoint_and_count(
        _apply_labelers(_extract_candidates(rows, kinds), kinds)
    ).frame
    candidates = candidates.withColumn("features", F.concat(vote_features(), "traits"))
    tally = checkpoint_and_count(
        candidates.groupBy("kind", "votes", "features").count().repartition(1)
    ).frame
    tally = tally.coalesce(1)
    classifier = fit_span_classifier(
        tally, fit_label_model(tally, _LABELER_PRIORS, _PRIOR_STRENGTH)
    )

    document = Window.partitionBy(*ROW_KEY)
    covered_to = F.max(F.expr("if(certain, end, NULL)")).over(document.orderBy("start"))
    next_start = F.min(F.expr("if(certain, start, NULL)")).over(
        document.orderBy(F.desc("start"))
    )
    return (
        candidates.withColumn("probability", classifier.probability())
        .filter(
            f"certain OR probability > {threshold}D AND array_contains(votes.vote, true)"
        )
        .drop("votes", "traits", "features")
        .withColumn(
            "overlaps", (covered_to > F.col("start")) | (next_start < F.col("end"))
        )
        .filter("certain OR `overlaps` IS NOT TRUE")
    )


def _extract_candidates(rows: DataFrame, kinds: Sequence[EntityType]) -> DataFrame:
    """One row per match, with its place in code points and bytes and the text ``before`` it.

    SQL has no function for the places of all matches. But the gaps between them are what ``split``
    returns, so the places are running sums of the lengths of gaps and matches.
    """
    tails = f"transform(found, (value, place) -> right(gaps[place] || value, {_CONTEXT_CHARS}))"
    # Behind a short gap, the context goes on through the matches before it.
    count = f"least(place, {_CONTEXT_CHARS})"
    earlier = f"slice(tails, place - {count} + 1, {count})"
    described = f"""(value, place) -> struct(
        place,
        value,
        lower(right(concat_ws('', {earlier}, gaps[place]), {_CONTEXT_CHARS})) AS before,
        length(gaps[place]) + length(value) AS chars,
        octet_length(gaps[place]) + octet_length(value) AS bytes)"""

    def matches(kind: EntityType) -> str:
        pattern = sql_string_literal(kind.pattern)
        found = f"if(triggered[{triggers.index(kind.trigger)}], text, '')"
        gaps = f"split(if(size(found) > 0, text, NULL), {pattern})"
        body = sql_let(
            "gaps", gaps, sql_let("tails", tails, f"transform(found, {described})")
        )
        return sql_let("found", f"regexp_extract_all({found}, {pattern}, 0)", body)

    triggers = list(dict.fromkeys(kind.trigger for kind in kinds))
    triggered = ", ".join(
        f"text RLIKE {sql_string_literal(trigger)}" for trigger in triggers
    )
    per_kind = sql_let(
        "triggered", f"array({triggered})", f"array({', '.join(map(matches, kinds))})"
    )
    so_far = Window.partitionBy(*ROW_KEY, "rank").orderBy("place")
    return (
        rows.filter("text IS NOT NULL")
        .selectExpr(*ROW_KEY, f"posexplode({per_kind}) AS (rank, matches)")
        .selectExpr(*ROW_KEY, "rank", "inline(matches)")
        .distinct()
        .withColumns(
            {
                "end": F.sum("chars").over(so_far),
                "byte_end": F.sum("bytes").over(so_far),
            }
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("byte_start", F.col("byte_end") - F.octet_length("value"))
    )


def _apply_labelers(candidates: DataFrame, kinds: Sequence[EntityType]) -> DataFrame:
    """Replace the text of each candidate by its ``kind``, ``certain``, ``votes`` and ``traits``."""

    def by_kind(attribute: str) -> str:
        cases = (
            f"WHEN {rank} THEN {getattr(kind, attribute)}"
            for rank, kind in enumerate(kinds)
        )
        return f"boolean(CASE rank {' '.join(cases)} END)"

    names = ", ".join(sql_string_literal(kind.name) for kind in kinds)
    votes = ", ".join(
        f"struct('{name}' AS labeler, {by_kind(name)} AS vote)" for name in LABELERS
    )
    traits = ", ".join(
        f"kind || '/{name}=' || string({sql})" for name, sql in _FEATURE_EXPRS.items()
    )
    return candidates.withColumn("kind", F.expr(f"array({names})[rank]")).select(
        *ROW_KEY,
        *("rank", "kind", "start", "end", "byte_start", "byte_end"),
        F.expr(f"{by_kind('certain')} AS certain"),
        F.expr(f"filter(array({votes}), ballot -> ballot.vote IS NOT NULL) AS votes"),
        F.expr(f"array({traits}) AS traits"),
    )
