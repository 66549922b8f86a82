"""Exact and near copies, against plain Python on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from claimlens.llm import exact_dedup, simhash
from claimlens.llm.components import connected_components
from claimlens.llm.tables import spread_lookup

SCHEMA = "doc_id long, text string, id string, digest string, component_id int"


def documents(spark, rows, parts=3):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 7) for i, t in rows], SCHEMA).repartition(parts)


def test_exact_groups(spark):
    rows = [(5, "a b"), (3, "ab"), (4, "a  b"), (9, "a \n b"), (1, None), (2, ""), (7, " \t"), (8, "é b"), (None, "q"),
            (6, "q"), (11, "same"), (11, "same")]
    got = exact_dedup.duplicate_groups(documents(spark, rows), fan_in=2, rounds=3).collect()
    found = defaultdict(set)
    for r in got:
        found[r["digest"]].add((r["id"], r["keep_id"], r["group_size"], r["kept"]))
    groups = {frozenset(g) for g in found.values()}
    assert frozenset({(5, 9, 4, False), (3, 9, 4, False), (4, 9, 4, False), (9, 9, 4, True)}) in groups
    assert frozenset({(1, 7, 3, False), (2, 7, 3, False), (7, 7, 3, True)}) in groups
    assert frozenset({(None, 6, 2, False), (6, 6, 2, True)}) in groups
    assert len(got) == len(rows) and sum(r["kept"] for r in got) == 5


def test_exact_copies_go_and_columns_stay(spark):
    docs = documents(spark, [(1, "a"), (2, "a "), (3, "b"), (3, "b"), (3, "c"), (None, "d"), (4, "d")])
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(2, "a "), (3, "b"), (3, "c"), (4, "d")]
    assert exact_dedup.without_exact_copies(docs.limit(0)).count() == 0


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "one", "One TWO three", "É a b c d e F g", "w " * 70_000, "a b c d e"])
def test_fingerprint(text):
    assert simhash.fingerprint(None if text is None else text.encode(), 4) == plain_fingerprint(text, 4)


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(350):  # near ones, in chains
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    values = np.array(sorted(set(values) | {0, 1, 2 ** 64 - 1}), np.uint64)
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[i] ^ values) <= 4):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    monkeypatch.setattr(simhash, "SHARE", 2)  # crowded subtrees are dealt out
    monkeypatch.setattr(simhash, "FRONT", 16)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    labels = {r["node"]: r["root"] for r in connected_components(simhash.fingerprint_links(prints, 4)).collect()}
    groups, expected = defaultdict(set), defaultdict(set)
    for k, v in enumerate(values.view(np.int64)):
        groups[labels.get(int(v), int(v))].add(k)
        expected[root[k]].add(k)
    assert {frozenset(g) for g in groups.values()} == {frozenset(g) for g in expected.values()}


def test_near_copies(spark):
    base = " ".join(f"w{k}" for k in range(400))
    rows = [(4, base), (2, base + " end"), (8, base.upper()), (5, None), (6, " "), (7, "alone in the world"), (7, "alone in the world")]
    docs = documents(spark, rows)
    got = {r["id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs, shingle=4, max_bits=4).collect()}
    assert got == {4: 2, 2: 2, 8: 2, 5: 5, 6: 5, 7: 7}
    kept = simhash.without_near_copies(docs, shingle=4, max_bits=4)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 7]
    assert simhash.without_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(500, 500)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}


def test_spread_lookup_keeps_every_row(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), "id").union(spark.createDataFrame([(None, 5000)], "k long, id long"))
    table = spark.createDataFrame([(0, "zero"), (1, "one")], "k long, name string")
    got = {r["name"]: r["count"] for r in spread_lookup(rows, table, "k", "id").groupBy("name").count().collect()}
    assert got == {"zero": 334, "one": 333, None: 334}
