import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pointsieve.llm import zfast_trie
from pointsieve.llm.conversations import number_turns
from pointsieve.llm.prefix_trie import (
    build_trie,
    find_longest_prefixes,
    expand_trie_nodes,
    with_end_digests,
)
from tests.llm.corpora import in_order, with_conflicting_columns
from tests.support import collect_rows

# All conversations in these tests are synthetic.

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256".split()


def make_turns(spark, rows):
    conversations = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return number_turns(
        with_conflicting_columns(conversations, "depth", "block", "size")
    )


def to_turn_rows(conversations: dict) -> list[tuple]:
    numbered = (
        (c, turn) for c, turns in conversations.items() for turn in enumerate(turns)
    )
    return [
        (conv_id, 3000 * index - 7000, *turn) for conv_id, (index, turn) in numbered
    ]


def random_conversations(seed: int, count: int, max_turns: int) -> dict:
    rng = random.Random(seed)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "héllo")]
    lengths = {5000 * n - 9999: rng.randint(1, max_turns) for n in range(count)}
    return {
        c: tuple(rng.choices(turns, [12, 1, 1], k=length))
        for c, length in lengths.items()
    }


def digest(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def reference_nodes(conversations: dict) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        n_leaves = sum(not children[node] for node in subtree)
        saved_bytes = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        terminal_ids = [conv_id for conv_id in ids if conversations[conv_id] == prefix]
        counts = len(ids), len(children[prefix]), n_leaves, saved_bytes
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows.append((ids[0], len(prefix), parent_id, *counts, digest(terminal_ids)))
    return in_order(rows)


def collect_nodes(trie) -> list[tuple]:
    return collect_rows(with_end_digests(expand_trie_nodes(trie), trie), *COLUMNS)


def test_two_fattest_matches_brute_force(spark):
    pairs = (
        spark.range(40 * 40)
        .selectExpr("id div 40 AS a", "id % 40 AS b")
        .filter("a < b")
    )
    for a, b, fattest in pairs.selectExpr(
        "*", zfast_trie.two_fattest("a", "b")
    ).collect():
        assert fattest == max(range(a + 1, b + 1), key=lambda number: number & -number)


@pytest.mark.parametrize(
    ("session", "longest", "options"),
    [
        ("spark", 20, {"growth": 5}),
        ("spark", 14, {"segment": 3}),
        ("tight_spark", 5, {"segment": 4}),
    ],
)
def test_nodes_match_brute_force(request, session, longest, options):
    conversations = random_conversations(longest, 150, longest)
    turns = make_turns(request.getfixturevalue(session), to_turn_rows(conversations))
    assert collect_nodes(build_trie(turns, **options)) == reference_nodes(conversations)


def test_trie_is_compacted_and_search_iterations_are_bounded(spark, monkeypatch):
    indexed = random_conversations(1, 30, 60)
    probes = random_conversations(2, 200, 60) | {1: (("tool", "new"),)}
    trie = build_trie(make_turns(spark, to_turn_rows(indexed)))
    explicit_nodes = [
        row for row in reference_nodes(indexed) if row[4] > 1 or row[7] != digest([])
    ]
    assert trie.edges.frame.count() == sum(row[1] > 0 for row in explicit_nodes)

    calls = []
    original_fn = zfast_trie.settle_observed
    monkeypatch.setattr(
        zfast_trie,
        "settle_observed",
        lambda *a, **k: calls.append(1) or original_fn(*a, **k),
    )
    prefixes = {turns[:depth] for turns in indexed.values() for depth in range(61)}
    longest_matches = {
        c: max(prefixes & {t[:d] for d in range(61)}, key=len)
        for c, t in probes.items()
    }
    expected = [
        (c, len(p), sum(len(text.encode()) for _, text in p))
        for c, p in longest_matches.items()
    ]
    assert collect_rows(
        find_longest_prefixes(trie, make_turns(spark, to_turn_rows(probes)))
    ) == sorted(expected)
    assert len(calls) <= 6


def test_hot_prefix_and_many_duplicates_do_not_cause_skew(spark, monkeypatch):
    conversations = spark.range(18_000).selectExpr(
        "id div 3 AS conv_id",
        "id % 3 AS turn",
        "'user' AS role",
        "if(id % 3 < 2 OR id < 6000, 'same', string(id)) AS text",
    )
    group_sizes, original_fn = [], zfast_trie._stretch

    def record_group_sizes(paths, start, end):
        subpaths = original_fn(paths, start, end)
        if start == "exit":
            group_sizes.extend(
                row["count"]
                for row in subpaths.groupBy(F.expr("keys[1]")).count().collect()
            )
        return subpaths

    monkeypatch.setattr(zfast_trie, "_stretch", record_group_sizes)
    nodes = collect_nodes(build_trie(number_turns(conversations)))
    assert nodes[2][:7] == (0, 2, 0, 6000, 4001, 4001, 4 * (5999 + 1999))
    assert (
        nodes[3] == (0, 3, 0, 2000, 0, 1, 4 * 1999, digest(range(2000)))
        and max(group_sizes) < 32
    )


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(spark):
    long_text = "x" * 2_000_000
    rows = [(1, 5, "b", "y"), (1, 5, "a", "z"), (1, None, None, None), (1, 5, "a", "y")]
    rows += [
        (2, 0, "", ""),
        (2, 0, "", ""),
        (None, 0, "a", "a"),
        (2**63 - 1, -(2**63), "a", "bc"),
    ]
    rows += [
        (3, 2**63 - 1, "ab", "c"),
        (4, 0, "a", long_text + "1"),
        (-(2**63), 0, "a", long_text + "2"),
    ]
    conversations = {
        1: (("", ""), ("a", "y"), ("a", "z"), ("b", "y")),
        2: (("", ""), ("", "")),
        9: (),
        **{conv_id: ((role, text),) for conv_id, _, role, text in rows[7:]},
    }
    empty_conversation = spark.sql("SELECT 9L AS conv_id, 0L AS depth")
    turns = make_turns(spark, rows).unionByName(
        empty_conversation, allowMissingColumns=True
    )
    assert collect_nodes(build_trie(turns)) == reference_nodes(conversations)
    assert collect_nodes(build_trie(turns.filter("depth = 0"))) == reference_nodes(
        {9: ()}
    )
    assert collect_nodes(build_trie(make_turns(spark, []))) == []


def test_row_size_is_bounded_for_very_long_conversations(spark):
    conversations = spark.range(20_001).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", "'ab' text"
    )
    trie = build_trie(number_turns(conversations), growth=64)
    assert trie.edges.frame.selectExpr("max(size(keys))").first()[0] == 257
    nodes = collect_rows(expand_trie_nodes(trie), "depth", "n_convs", "saved_bytes")
    assert nodes[1:] == [
        (d, 1 + (d <= 10_000), 2 * (10_001 - d)) for d in range(1, 10_002)
    ]
