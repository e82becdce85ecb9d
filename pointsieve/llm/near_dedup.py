"""Near-duplicate detection by Jaccard similarity of word shingle sets.

Documents with identical sets collapse into one node. Nodes whose sketches match on a whole band
share an LSH bucket, and every edge is verified against the full sets. Only the connected components
are needed, so most pairs in a bucket are never generated:

1. Each member is compared only with the bucket's hub (its representative node). This connects most
   clusters, regardless of size.
2. If a bucket still spans several components, the members outside its largest component
   ("outsiders") are compared with the members of the other components.
3. If that would generate too many pairs, as when unrelated documents share boilerplate, the members
   are first rebucketed by their rarest shingles (prefix filtering). Similar sets must share one of
   those, so no edge is lost, and documents that share only the boilerplate are no longer paired.
4. While those buckets remain oversized, each member is first compared with a small random sample,
   which grows each round. The resulting edges merge components, leaving few outsiders for the final
   round, which compares them exhaustively.

The cost is still quadratic for a large cluster whose pairwise similarities are all just below the
threshold, with no intermediate documents to connect them. Only comparing every pair can rule out
an edge.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pointsieve.llm.buffers import (
    list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    release_memory,
    struct_array,
)
from pointsieve.llm.frames import (
    ROW_KEY,
    lookup_join,
    row_key_exprs,
    set_aside,
    checkpoint_and_count,
    settle_observed,
)
from pointsieve.llm.graph import connected_components
from pointsieve.llm.hot_keys import skew_aware_join, salted_look_up
from pointsieve.llm.prefix_filter import select_prefix_shingles
from pointsieve.llm.similarity_sketch import (
    bits_per_bin,
    min_matching_bins,
    pack_bands,
    hash_shingles,
    sketch_sets,
)
from pointsieve.operators.joins import salted_join, union_all
from pointsieve.parameters import require_count
from pointsieve.scratch import IterationTable, SizedFrame

_SKETCHED_BYTES = 1 << 20
_PARTNER_GROWTH = 4

# Probability that the sketch filter wrongly rejects a pair at the threshold (a false negative).
_DISMISSAL_RISK = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``words``), Jaccard threshold (``percent``) and LSH parameters.

    Sketches have ``bands`` bands of ``rows`` bins. With the defaults, a pair exactly at the
    threshold shares no band with probability about 3e-6, and more similar pairs far less often.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        for name in ("words", "percent", "bands", "rows"):
            require_count(name, getattr(self, name), 1)
        if self.percent > 100 or self.rows > 16 or self.bands > 1024:
            raise ValueError(
                "percent must be at most 100, rows at most 16, bands at most 1024"
            )

    def reached(self, shared: str, size: str, other_size: str) -> str:
        """Return a SQL predicate: two sets with ``shared`` common elements meet the threshold."""
        return f"{100 + self.percent}L * ({shared}) >= {self.percent}L * ({size} + {other_size})"


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bucket_pairs: int = 4096,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle counts as a single shingle. Null texts and texts without words match nothing. Neither do
    rows with a null ``doc_id``, which get a null component and are kept. All rows that share a
    component's minimum id are marked as kept. ``bucket_pairs`` is the pair count above which a
    bucket is split by rare shingles. Long texts are not truncated, and the threshold is inclusive.
    Existing columns with the output names are overwritten; empty input gives empty output.
    """
    rows, passthrough = set_aside(
        docs, **row_key_exprs("doc_id", "text"), doc_id="doc_id", text="text"
    )
    results, _ = _compute_dedup_results(rows, similarity, bucket_pairs)
    return passthrough.restore(
        lookup_join(rows, results, ROW_KEY), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bucket_pairs: int = 4096,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, deduplicated by id and text."""
    rows, passthrough = set_aside(
        docs, **row_key_exprs("doc_id", "text"), doc_id="doc_id", text="text"
    )
    results, has_duplicate_rows = _compute_dedup_results(rows, similarity, bucket_pairs)
    dropped_keys = checkpoint_and_count(
        results.frame.filter("NOT kept").select(ROW_KEY)
    )
    kept_df = lookup_join(rows, dropped_keys, ROW_KEY, "left_anti")
    return passthrough.restore(
        kept_df.dropDuplicates(ROW_KEY) if has_duplicate_rows else kept_df
    )


def _compute_dedup_results(
    rows: DataFrame, similarity: SimilarityConfig, bucket_pairs: int
) -> tuple[SizedFrame, bool]:
    """Return the output columns for each distinct row, and whether any row is duplicated."""
    require_count("bucket_pairs", bucket_pairs)
    sketched = rows.select(*ROW_KEY, "doc_id", _sketches(similarity).alias("sketch"))
    sketched = checkpoint_and_count(
        sketched.selectExpr(
            *ROW_KEY,
            "CAST(doc_id AS long) AS doc_id",
            "sketch.size",
            "if(doc_id IS NOT NULL AND sketch.size > 0, sketch.digest, NULL) AS digest",
            "sketch.bands",
            "monotonically_increasing_id() AS serial",
        )
    ).frame
    duplicate_sets = checkpoint_and_count(
        sketched.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("serial").alias("node"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    sketched = skew_aware_join(sketched, duplicate_sets, ["digest"], "left")
    sketched = sketched.withColumn("node", F.coalesce("node", "serial"))
    nodes = sketched.filter("digest IS NOT NULL AND node = serial")
    labels = _BucketLinker(rows, nodes, similarity, bucket_pairs).run()

    grouped = _with_components(sketched, labels)
    grouped = checkpoint_and_count(
        grouped.select(*ROW_KEY, "doc_id", "size", "component")
    ).frame
    min_doc_ids = checkpoint_and_count(
        grouped.groupBy("component")
        .agg(F.min("doc_id").alias("lowest"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    results, metrics = settle_observed(
        skew_aware_join(grouped, min_doc_ids, ["component"], "left")
        .groupBy(
            *ROW_KEY,
            F.expr("size AS n_shingles"),
            F.expr("coalesce(lowest, doc_id) AS component_id"),
            F.expr("coalesce(lowest = doc_id, true) AS kept"),
        )
        .count(),
        repeats="count_if(count > 1)",
    )
    return SizedFrame(results, metrics["rows"]), metrics["repeats"] > 0


class _BucketLinker:
    """Finds enough verified edges to connect all similar ``nodes`` that share a bucket."""

    def __init__(
        self,
        rows: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        bucket_pairs: int,
    ) -> None:
        self._similarity = similarity
        self._crowded = f"(outsiders * members > {bucket_pairs})"
        entries = nodes.selectExpr("node", "size", "posexplode(bands)").selectExpr(
            "xxhash64(pos, col) AS bucket", "node", "size", "0L AS skipped"
        )
        self._members = self._shared_buckets(entries)
        candidates = lookup_join(
            nodes,
            checkpoint_and_count(self._members.select("node").distinct()),
            ["node"],
        )
        candidates = checkpoint_and_count(
            candidates.select(*ROW_KEY, "node", "size", "bands")
        )
        self._sketches = SizedFrame(
            candidates.frame.drop(*ROW_KEY), candidates.rows * similarity.bands
        )
        keys = SizedFrame(candidates.frame.select(*ROW_KEY, "node"), candidates.rows)
        texts = (
            lookup_join(rows, keys, ROW_KEY)
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        self._sets = checkpoint_and_count(
            texts.select("node", _sets(similarity).alias("shingles"))
        ).frame
        self._links: list[SizedFrame] = []
        self._label_table = IterationTable(rows.sparkSession)

    def run(self) -> SizedFrame:
        """Return the ``component`` of every ``node`` that has an edge."""
        self._confirm(self._members.selectExpr("node AS a", "hub AS b"))
        mixed = self._mixed_buckets(self._members)
        deferred_nodes = checkpoint_and_count(
            mixed.filter(self._crowded)
            .selectExpr("node", "true AS deferred")
            .distinct()
        )
        small_buckets = lookup_join(
            mixed.filter(f"NOT {self._crowded}"), deferred_nodes, ["node"], "left"
        )
        pairs = _cross_pairs(
            small_buckets, self._similarity, deferred="deferred IS TRUE"
        )
        if deferred_nodes.rows:
            sets = lookup_join(self._sets, deferred_nodes, ["node"], "left_semi")
            members = self._shared_buckets(
                select_prefix_shingles(sets, self._similarity.percent)
            )
            self._confirm(pairs.union(members.selectExpr("node", "hub")))
            self._exhaust(members)
        else:
            self._confirm(pairs)
        return self._labels

    def _exhaust(self, members: DataFrame) -> None:
        """Compare each bucket's unconnected members, in random sub-buckets while far cheaper.

        A sub-bucket has about ``fanout`` outsiders, so a round generates that many pairs per member.
        """
        fanout = _PARTNER_GROWTH
        mixed = self._mixed_buckets(members)
        table = IterationTable(members.sparkSession)
        while (
            mixed.selectExpr("avg(outsiders)").first()[0] or 0
        ) > _PARTNER_GROWTH * fanout:
            salt = f"pmod(xxhash64({fanout}, bucket, node), ceil(outsiders / {fanout}))"
            sub_buckets = mixed.withColumn(
                "bucket", F.expr(f"xxhash64(bucket, {salt})")
            )
            self._confirm(_cross_pairs(sub_buckets, self._similarity))
            remaining = table.store(
                mixed.filter(f"outsiders > {fanout}").select(members.columns)
            )
            fanout = fanout * _PARTNER_GROWTH
            mixed = self._mixed_buckets(remaining.frame)
        self._confirm(_cross_pairs(mixed, self._similarity))

    def _shared_buckets(self, entries: DataFrame) -> DataFrame:
        """Return the entries of buckets with at least two nodes, each with its bucket's ``hub``.

        ``skipped`` counts a node's elements known not to be shared with the nodes it first collides
        with in this bucket. The hub has the fewest of those and the smallest set, which makes it
        the most likely match.
        """
        hub_order = (
            "skipped * 4294967296D + size + pmod(xxhash64(node), 1048576) / 1048576"
        )
        hubs = (
            entries.groupBy("bucket")
            .agg(
                F.expr("count(*) AS members"),
                F.expr(f"min_by(node, {hub_order}) AS hub"),
                F.expr("min(size) AS smallest"),
            )
            .filter("members > 1")
        )
        members = skew_aware_join(
            entries, checkpoint_and_count(hubs, weight="4"), ["bucket"]
        )
        members = members.filter(
            self._similarity.reached("size - skipped", "size", "smallest")
        )
        return checkpoint_and_count(members.drop("members", "smallest")).frame

    def _mixed_buckets(self, members: DataFrame) -> DataFrame:
        """Return the non-hub members of buckets that still span multiple components."""
        labelled = _with_components(members.filter("node != hub"), self._labels)
        bucket_stats = (
            labelled.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.expr("max_by(component, count) AS largest"),
                F.expr("double(sum(count)) AS members"),
                F.expr("sum(count) - max(count) AS outsiders"),
            )
            .filter("outsiders > 0")
        )
        return checkpoint_and_count(
            skew_aware_join(
                labelled, checkpoint_and_count(bucket_stats), ["bucket"], census=members
            )
        ).frame

    def _confirm(self, pairs: DataFrame) -> None:
        """Verify ``pairs`` on their full sets, add matches as edges, and update the labels."""
        pairs = distinct_pairs = checkpoint_and_count(
            pairs.filter("a != b").distinct()
        ).frame
        for side in ("a", "b"):
            sketches = self._sketches.frame.toDF(side, f"{side}_size", f"{side}_bands")
            pairs = skew_aware_join(
                pairs,
                SizedFrame(sketches, self._sketches.rows),
                [side],
                census=distinct_pairs,
            )
        candidates = checkpoint_and_count(
            pairs.filter(_candidate_filter_sql(self._similarity)).drop(
                "a_bands", "b_bands"
            )
        )
        if self._links and not candidates.rows:
            return

        endpoints = checkpoint_and_count(
            candidates.frame.selectExpr("explode(array(a, b)) AS node").distinct()
        )
        sets = lookup_join(self._sets, endpoints, ["node"])
        pairs = candidates.frame
        for side in ("b", "a"):
            pairs = salted_look_up(
                pairs, sets.toDF(side, f"{side}_set"), [side], census=candidates.frame
            )
        intersection_size = "size(array_intersect(a_set, b_set))"
        edges = pairs.filter(
            self._similarity.reached(intersection_size, "a_size", "b_size")
        )
        self._links.append(checkpoint_and_count(edges.select("a", "b")))
        frames, counts = zip(*self._links)
        self._labels = connected_components(
            SizedFrame(union_all(frames), sum(counts)), self._label_table
        )


def _with_components(df: DataFrame, labels: SizedFrame) -> DataFrame:
    labelled = skew_aware_join(df, labels, ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _cross_pairs(
    members: DataFrame, similarity: SimilarityConfig, deferred: str = "false"
) -> DataFrame:
    """Return same-bucket pairs from different components whose set sizes allow a match.

    Pairs of two ``deferred`` members are skipped: if similar, they are found by prefix filtering.
    """
    member_struct = f"""struct(node, component, size, size - skipped AS rest,
        component != largest AS outside, {deferred} AS deferred)"""
    outsiders = members.selectExpr("bucket", f"{member_struct} AS a").filter(
        "a.outside"
    )
    return (
        salted_join(
            outsiders, members.selectExpr("bucket", f"{member_struct} AS b"), ["bucket"]
        )
        .filter("a.component != b.component AND (a.node < b.node OR NOT b.outside)")
        .filter("NOT (a.deferred AND b.deferred)")
        .filter(similarity.reached("least(a.rest, b.rest)", "a.size", "b.size"))
        .selectExpr("a.node AS a", "b.node AS b")
    )


def _candidate_filter_sql(similarity: SimilarityConfig) -> str:
    """Return a SQL predicate that keeps pairs whose set sizes and sketches allow a match."""
    bits = bits_per_bin(similarity.rows)
    bins = similarity.bands * similarity.rows
    masks = [((1 << bits) - 1) << lane * bits for lane in range(similarity.rows)]
    matches_per_band = " + ".join(f"int(differing & {mask}L = 0)" for mask in masks)
    matching_bins = f"""aggregate(zip_with(a_bands, b_bands, (x, y) -> x ^ y), 0,
        (total, differing) -> total + {matches_per_band})"""
    min_matches = min_matching_bins(similarity.percent / 100, bins, _DISMISSAL_RISK)
    size_filter = similarity.reached("least(a_size, b_size)", "a_size", "b_size")
    return f"{size_filter} AND {matching_bins} >= {min_matches}"


def _shingle_sets(
    batches: Iterator[pa.Array], width: int
) -> Iterator[list[np.ndarray]]:
    for texts in batches:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        for chunk in iter_chunk_slices(
            lengths_to_offsets(pc.binary_length(texts)), _SKETCHED_BYTES
        ):
            yield [hash_shingles(text, width) for text in texts[chunk].to_pylist()]
    release_memory()


def _sketches(similarity: SimilarityConfig) -> Column:
    """Return the ``size``, 128-bit ``digest`` and LSH ``bands`` of the shingle set of ``text``."""

    @F.arrow_udf("struct<size: long, digest: binary, bands: array<long>>")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in _shingle_sets(batches, similarity.words):
            sketches = sketch_sets(
                sets, similarity.bands * similarity.rows, similarity.seed
            )
            yield struct_array(
                size=pa.array([len(shingles) for shingles in sets], pa.int64()),
                digest=pa.array(
                    [xxh3_128_digest(shingles) for shingles in sets], pa.binary()
                ),
                bands=list_array(pack_bands(sketches, similarity.rows)),
            )

    return compute_sketches("text")


def _sets(similarity: SimilarityConfig) -> Column:
    """Return the hashed shingle set of ``text``."""

    @F.arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(list_array, _shingle_sets(batches, similarity.words))

    return compute_shingles("text")
