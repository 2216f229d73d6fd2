"""Lexical search, exact duplicates and the Merkle manifest on small tables with odd rows, against brute-force versions."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starframe.llm import exact_dedup, lexical_search, manifest

SCHEMA = "doc_id long, text string, source string, lang string, kept string, score long"
ALIKE = "the same beginning " * 20


@pytest.fixture(scope="module")
def rows():
    """Made up for the tests: null, empty, blank, very long, repeated and nearly equal texts; sources of 1 to 300 rows."""
    texts = [
        None, "", " \n", "one Two, two;TWO", "one two", "one two", "Ünder über ÜBER", "x" * 5000, "ab-cd ab cd", "a\x00b\x7fc",
        ALIKE + "x", ALIKE + "y", ALIKE + "x", "two " * 3000, "one é two", "one two",
    ]
    found = [(n, t, ("b", None, "é", "a")[n % 4], "en" if n % 3 else None, "clash", 5) for n, t in enumerate(texts)]
    return found + [(n, "two copies" if n % 3 else f"text {n}", "hot" if n < 400 else "b", "de", None, None) for n in range(100, 430)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_equal_texts_form_groups(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    found = {r.doc_id: r for r in exact_dedup.equal_texts(docs, keep=["lang"]).collect()}
    assert len(found) == len(rows)
    for n, text, _, lang, *_ in rows:
        ids = groups[text or ""]
        assert tuple(found[n]) == (n, max(ids), len(ids), n == max(ids), lang)


def test_one_row_stays_of_repeated_and_unnamed_rows(spark):
    ids = [1, 2, 2, None, None, None]
    pairs = [(i, "same") for i in ids] + [(None, "other"), (None, "other"), (None, "alone")]
    found = exact_dedup.equal_texts(spark.createDataFrame(pairs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.keep_id) for r in found if r.kept and r.group_size == 6] == [(2, 2)]
    assert Counter((r.group_size, r.kept) for r in found) == {(6, True): 1, (6, False): 5, (2, True): 1, (2, False): 1, (1, True): 1}


def test_large_groups_by_broadcast_or_not_give_the_same(docs, monkeypatch):
    usual = sorted(map(tuple, exact_dedup.equal_texts(docs).collect()))
    monkeypatch.setattr(exact_dedup, "LARGE_GROUPS", 1)
    assert sorted(map(tuple, exact_dedup.equal_texts(docs).collect())) == usual


def test_marks_hold_exactly_the_given_numbers(spark):
    marks = [0, 1, 7, 8, 32767, 32768, 100_000, exact_dedup.MARKS - 1]
    table = exact_dedup._marks(spark.createDataFrame([(m,) for m in marks], "m long"), F.col("m"))
    asked = sorted({*marks, *(m + 1 for m in marks), *range(0, 200_000, 997)})
    looked_up = spark.createDataFrame([(m,) for m in asked], "m long").withColumn("_row", F.expr("m div 32768"))
    found = looked_up.join(table, "_row", "left").filter(exact_dedup._marked(F.col("m")))
    assert sorted(r.m for r in found.collect()) == marks


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(rows, items, top):
    counts = {r[0]: Counter(terms(r[1])) for r in rows}
    length = {n: sum(c.values()) for n, c in counts.items()}
    n_docs, n_terms = sum(map(bool, length.values())), sum(length.values())
    holding = Counter(t for c in counts.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for t, d in holding.items()}
    for item, text in items:
        scores = []
        for n, c in counts.items():
            m = 25 + 75 * length[n] * n_docs // n_terms
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, n))
        for rank, (score, n) in enumerate(sorted(scores)[:top], 1):
            yield item, rank, n, -score


ITEMS = [(1, "Two, one two! unseen"), (2, "copies"), (3, None), (4, "—"), (5, "ÜBER über b"), (None, "cd text 100"), (7, "one two b")]


@pytest.mark.parametrize("cells", [lexical_search.BLOCK_CELLS, 6])
def test_search_equals_brute_force(spark, docs, rows, cells):
    items = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id long, text string")
    found = lexical_search.rank_documents(docs, items, top=5, cells=cells).collect()
    assert set(map(tuple, found)) == set(ranked(rows, ITEMS, 5)) and len(found) == len(set(found))


def test_search_takes_repeated_ids_and_empty_tables(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    same = spark.createDataFrame([(None, "one"), (3, "one"), (3, "one"), (4, "b")], "doc_id long, text string")
    found = lexical_search.rank_documents(same, items.filter("item_id = 1")).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 3), (2, 3), (3, None)]
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run = nodes[i // 16 * 16 :][:16]
            proof.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes, at = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], proofs


def test_manifest_equals_brute_force(docs, rows):
    leaf = lambda *values: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    sources = defaultdict(list)
    for n, text, source, *_ in rows:
        sources[source].append((n, leaf(n, text, source)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([h for _, h in sorted(sources[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    want = {
        n: (h, trees[s][0], root, proof + top)
        for s, top in zip(order, above) for (n, h), proof in zip(sorted(sources[s]), trees[s][1])
    }
    found = manifest.merkle_manifest(docs, ["doc_id", "text", "source"], keep=["lang"]).withColumns(
        {"again": manifest.folded("leaf", "proof"), "other": manifest.folded(F.sha2("leaf", 256), "proof")}
    ).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found} == want
    assert all(r.again == root != r.other for r in found)


def test_manifest_of_repeated_and_no_rows(spark, docs):
    one = spark.createDataFrame([(1, "only", None)], "doc_id long, text string, source string")
    alone = manifest.merkle_manifest(one, ["text"]).first()
    assert alone.leaf == alone.subroot == alone.root == sha("4:only") and alone.proof == []
    found = manifest.merkle_manifest(one.union(one).union(one), ["text"]).collect()
    assert {r.root for r in found} == {sha(*[sha("4:only")] * 3)} and len(found) == 3
    assert manifest.merkle_manifest(docs.limit(0), ["text"]).count() == 0
