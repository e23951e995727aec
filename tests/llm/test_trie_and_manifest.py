"""The prefix trie and the Merkle manifest against brute-force versions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from kwhouse.llm import merkle, trie
from pyspark.sql import functions as F

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def expected_nodes(conversations):
    """One row for each distinct opening, by comparing all openings."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * (len(path[-1][1]) if path else 0)
    rows = []
    for path, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if conversations[c] == path)))
        above = min(members[path[:-1]]) if path else None
        rows.append((min(convs), len(path), above, len(convs), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def test_trie_equals_brute_force(spark):
    # Made-up turns from few texts, so that openings are shared at all depths.
    rng = random.Random(3)
    said = [("user", "a"), ("user", ""), ("assistant", "é😀"), ("assistant", "long " * 9)]
    conversations = {k: tuple(rng.choice(said[: 1 + k % 4]) for _ in range(rng.randint(1, 14))) for k in range(-30, 300)}
    conversations |= {k: conversations[5] for k in range(300, 360)}  # copies
    conversations |= {k: () for k in (-99, 5_000, 9_000)}  # without turns
    conversations[10_000] = tuple(rng.choice(said) for _ in range(120))
    rows = [(k, n, r or None, t or None, "x", "x") for k, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", None, None)], TURNS)
    listed = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    found = Counter(map(tuple, trie.trie_report(turns.repartition(7), listed).collect()))
    assert found == expected_nodes(conversations)


def test_trie_orders_turns_and_takes_odd_rows(spark):
    # Made-up rows: null and equal turn numbers, null role and text, repeated rows.
    rows = [
        (1, 2, "user", "c"), (1, None, "user", "a"), (1, 2, "user", "b"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 5, "user", "c"),
        (3, 0, None, None), (3, 0, None, None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    said = {1: "abc", 2: "abc"}
    conversations = {k: tuple(("user", t) for t in x) for k, x in said.items()} | {3: (("", ""), ("", ""))}
    assert Counter(map(tuple, trie.trie_report(turns).collect())) == expected_nodes(conversations)
    assert trie.trie_report(turns.limit(0)).count() == 0
    nodes, ends = trie.prefix_trie(turns)
    assert ends.join(nodes, "node").where("depth > 0").count() == 3


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def expected_tree(nodes):
    """The root, and for each node the hashes left and right of its way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(places):
            start = place - place % 3
            paths[k].append((nodes[start:place], nodes[place + 1 : start + 3]))
            places[k] = place // 3
        nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("part_levels", [1, 2, 8])
def test_manifest_equals_brute_force(spark, part_levels):
    # Made-up rows: sources of 1 to 90 rows, a null source, null and repeated ids.
    sizes = {None: 4, "": 1, "a": 27, "b": 28, "é": 2, "hot": 90, "z": 9, **{f"s{k}": 1 for k in range(8)}}
    rows = [(k if k % 13 else None, source, digest(source or "", str(k))) for source, n in sizes.items() for k in range(n)]
    leaves = [(k, source, leaf, leaf if n % 3 else digest("changed", str(n))) for n, (k, source, leaf) in enumerate([*rows, rows[-1]])]
    found = merkle.manifest(spark.createDataFrame(leaves, "doc_id long, source string, leaf string, claim string"), part_levels)
    found = Counter(map(tuple, found.select("doc_id", "leaf", "subroot", "root", merkle.proof_hash(), "folded_root").collect()))

    groups = defaultdict(list)
    for doc_id, source, leaf, claim in leaves:
        groups[source].append((doc_id is not None, doc_id or 0, leaf, claim))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: expected_tree([row[2] for row in sorted(groups[x])]) for x in names}
    root, tops = expected_tree([trees[x][0] for x in names])
    wanted = Counter()
    for name, top in zip(names, tops, strict=True):
        for (known, doc_id, leaf, node), path in zip(sorted(groups[name]), trees[name][1], strict=True):
            for left, right in path + top:
                node = digest(*left, node, *right)
            proof = digest(*(x for pair in path + top for side in pair for x in side))
            wanted[(doc_id if known else None, leaf, trees[name][0], root, proof, node)] += 1
    assert found == wanted


def test_changed_rows_do_not_lead_to_the_root(spark):
    rows = [(k, "a", None, k, f"text {k}\n") for k in range(40)] + [(40, None, "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    text = F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    claim = merkle.leaf_hash(["doc_id", "source", "lang", "n_chars", text])
    found = merkle.manifest(docs.select("*", merkle.leaf_hash().alias("leaf"), claim.alias("claim"))).collect()
    assert {r.doc_id for r in found if r.folded_root != r.root} == set(range(0, 40, 4))
    assert {r.leaf for r in found if r.doc_id in (5, 40)} == {digest("1:5", "1:a", "-", "1:5", "7:text 5\n"), digest("2:40", "-", "2:en", "-", "-")}
    assert merkle.manifest(docs.limit(0).select("*", F.lit("").alias("leaf"), F.lit("").alias("claim"))).count() == 0
