"""Conversations, pages and vectors."""

import json
import random

import numpy as np
from kwhouse.llm import chat, neighbours, urls


def test_turns_are_read_back_exactly():
    rng = random.Random(1)
    # Made-up turns that hold the marks of the format.
    parts = ["<", "|", "\\", chat.END, chat.START, "\n", "a", "n", "<\\|", "assistant"]
    for _ in range(5_000):
        said = lambda n: "".join(rng.choice(parts) for _ in range(rng.randint(0, n)))
        turns = [(rng.choice(["assistant", said(4)]), said(8)) for _ in range(rng.randint(0, 4))]
        text, mask = chat.write_turns(turns)
        assert chat.read_turns(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant"]


def test_layouts_give_the_same_turns(spark):
    # Made-up records.
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"instruction": "q", "output": "a"}, {"completion": "a", "prompt": "q"}, {"question": "q", "answer": "a"},
    ]
    rows = [(k, json.dumps(r)) for k, r in enumerate(records)] + [(8, '{"other": 1}'), (9, "no json"), (10, None)]
    found = chat.format_records(spark.createDataFrame(rows, "conv_id long, record string")).collect()
    assert len({r.formatted for r in found if r.conv_id < 8}) == 1
    assert all(r.formatted is None and r.layout is None for r in found if r.conv_id >= 8)


def test_further_fields_do_not_matter(spark):
    # Made-up records: fields that no layout names, and lists without messages.
    turns = [("user", "q"), ("assistant", "a")]
    records = [
        {"id": 1, "conversations": [{"from": "human", "value": "q", "lang": "en"}, {"from": "gpt", "value": "a"}]},
        {"source": {"url": "x"}, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a", "name": None}]},
        {"instruction": "q", "response": "a", "category": "qa"}, {"instruction": "q", "output": "a", "text": "q a"},
    ]
    assert all(chat.canonical_turns(r)[1] == turns for r in records)
    assert chat.canonical_turns({"id": 2, "messages": []}) == ("messages", [])
    assert [chat.canonical_turns(x) for x in ({}, [], None, 3, {"text": "q"}, {"prompt": "q"})] == [(None, [])] * 6
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, record string, turns string")
    assert chat.formatting_digests(empty).count() == 0
    odd = empty.union(spark.createDataFrame([(1, None, None, None, "x", "y"), (None, 1, "user", "t", "x", "y")], empty.schema))
    assert sorted((r.conv_id or 0, r.n_turns) for r in chat.formatting_digests(odd).collect()) == [(0, 1), (1, 1)]


def test_rules_and_links_judge_pages(spark):
    pages = [
        (1, "http://a.NET/x", ""), (2, "http://b.com/", '<a href="http://a.net/q">'), (3, "http://c.com/", '<a href="http://d.com/">'),
        (4, "http://x.example.net/en/1?q", None), (5, None, None), (6, "no url", ""), (7, "http://e.org/fr/", "<a href=//f.com>"),
        (8, "http://f.com#t", '<a href="http://a.net">'),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("a.net", "/x", "net/", "block"), 2: ("b.com", "/", None, "block"), 3: ("c.com", "/", None, "allow"),
        4: ("x.example.net", "/en/1", "example.net/en/", "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("e.org", "/fr/", "org/fr/", "allow"), 8: ("f.com", "", None, "allow"),
    }


PAGES = "page_id long, url string, html string"
link = '<a href="http://{}/">'.format


def test_distrust_reaches_all_linking_hosts_and_fades_along_chains(spark):
    pages = [(0, "http://spam.net/", "")] + [(k, f"http://h{k}.com/", link("spam.net")) for k in range(1, 121)]
    pages += [(200 + k, f"http://c{k}.com/", link(f"c{k - 1}.com" if k else "bad.net")) for k in range(14)] + [(300, "http://bad.net/", "")]
    pages += [(400, "http://x.com/", link("y.com")), (401, "http://y.com/", link("x.com"))]  # a circle
    found = urls.judge_pages(spark.createDataFrame(pages, PAGES))
    assert {r.page_id for r in found.where("verdict = 'allow'").collect()} == {*range(201, 214), 400, 401}


def test_a_link_farm_is_blocked_and_other_hosts_are_not(spark):
    rng = random.Random(6)
    # One in twenty hosts is blocked; all link at random but the farm, whose
    # hosts link to blocked ones and to each other.
    names = [f"h{k}.{'net' if k % 20 == 0 else 'com'}" for k in range(400)]
    blocked, farm = names[::20], [f"farm{k}.com" for k in range(15)]
    pages = [(k, f"http://{x}/", "".join(map(link, rng.sample(names, 6)))) for k, x in enumerate(names)]
    pages += [(1_000 + k, f"http://{x}/", "".join(map(link, rng.sample(blocked, 5) + rng.sample(farm, 2)))) for k, x in enumerate(farm)]
    verdicts = {r.page_id: r.verdict for r in urls.judge_pages(spark.createDataFrame(pages, PAGES)).collect()}
    assert all(verdicts[1_000 + k] == "block" for k in range(15))
    assert sum(verdicts[k] == "allow" for k in range(400) if k % 20) > 0.95 * 380


def test_ranks_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    there = rng.random((30, 30)) < 0.15
    np.fill_diagonal(there, False)
    seeds = np.where(rng.random(30) < 0.3, rng.random(30), 0)
    links = spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in zip(*np.nonzero(there))], "a string, b string")
    found = urls.received(links, spark.createDataFrame([(f"h{k}", float(x)) for k, x in enumerate(seeds) if x], "host string, seed double"))
    share = urls.DAMPING * there / np.maximum(there.sum(axis=1, keepdims=True), 1)
    rank, full = (np.linalg.solve(np.eye(30) - share.T, share.T @ x) for x in (seeds, np.ones(30)))
    assert {r.host: True for r in found.collect()} == {f"h{k}": True for k in range(30) if full[k] > 0}
    assert all(abs(r.part - (rank / np.maximum(full, 1e-9))[int(r.host[1:])]) < 0.01 for r in found.collect())


def test_pages_with_odd_columns(spark):
    odd = spark.createDataFrame([(1, None, None), (1, "http://a.net/", "x"), (None, "://", "")], PAGES)
    odd = odd.selectExpr("*", "1 as host", "2 as path", "3 as verdict", "4 as rule", "5 as rule_verdict")
    assert sorted(r.verdict for r in urls.judge_pages(odd).collect()) == ["allow", "allow", "block"]
    assert urls.judge_pages(odd.limit(0)).count() == 0


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(20, 8))[rng.integers(0, 20, 3_000)] + 0.3 * rng.normal(size=(3_000, 8))).astype(np.float32)
    rows[1000:1040] = rows[100]  # copies: ties go to the smaller id
    data = [(k, x.tolist()) for k, x in enumerate(rows)] + [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [1.0, None])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 3_000, 100):
        away = np.sqrt(((rows.astype(float) - rows[query].astype(float)) ** 2).sum(1))
        away[query] = np.inf
        hits += len(set(found[query]) & set(np.lexsort((np.arange(3_000), away))[:10].tolist()))
    assert sorted(found) == list(range(0, 3_000, 100)) and hits >= 0.9 * 300
    assert found[100] == list(range(1000, 1010))
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_vectors_far_from_all_others_have_neighbours(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(2_000, 8))
    rows[:60] *= 1_000 / np.linalg.norm(rows[:60], axis=1, keepdims=True)  # each alone
    rows[60:65] = 5_000 + rng.normal(size=(5, 8))  # a small group
    vectors = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(rows)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id < 65")).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(65), 10)
    # Shorter vectors are neighbours of each other alone.
    short = spark.createDataFrame([(9_000 + k, [float(k + 1), 0.0]) for k in range(3)], vectors.schema)
    mixed = neighbours.nearest(vectors.limit(20).union(short), short.union(vectors.limit(1)))
    near = {(r.query_id, r["rank"]): r.vec_id for r in mixed.collect()}
    assert len(near) == 16 and [near[9_000, k] for k in (1, 2)] == [9_001, 9_002] and near[0, 10] < 20
    few = neighbours.nearest(vectors.limit(4), vectors.limit(4)).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [3] * 4
