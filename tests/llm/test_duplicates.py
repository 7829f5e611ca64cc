"""Exact and near duplicates against plain Python over the same small rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from feedlens.llm import exact_dedup, groups, simhash


def components(nodes, linked):
    """Smallest reachable node of each node, by brute force."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if lowest[b] < lowest[a] and linked(a, b):
                    lowest[a] = lowest[b]
                    changed = True
    return lowest


def test_connected_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in groups.connected_components(frame).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)} | {200: 200, 300: 200}


@pytest.mark.parametrize("most_common", [0, 1, 50])
def test_rows_are_looked_up_whether_their_key_is_common_or_not(spark, most_common):
    rows = spark.range(100).selectExpr("if(id < 60, 7, id) as k", "id")
    found = rows.where("id % 3 = 0").groupBy("k").count().withColumnRenamed("count", "n")
    for how in ("inner", "left"):
        joined = groups.look_up(rows, found, ["k"], "n", how, most_common)
        assert sorted(joined.collect(), key=str) == sorted(rows.join(found, "k", how).select(*joined.columns).collect(), key=str)


def test_large_groups_meet_in_bounded_cells(spark):
    rows = spark.range(50).selectExpr("id % 2 as g", "id").union(spark.range(90, 91).selectExpr("id as g", "id"))
    cells = groups.into_cells(rows, ["g"], "id", limit=4).collect()
    together = {}
    for r in cells:
        together.setdefault((r.g, r.low, r.high), set()).add(r.id)
    pairs = {(a, b) for ids in together.values() for a in ids for b in ids}
    assert pairs == {(a, b) for a in range(50) for b in range(50) if a % 2 == b % 2}
    assert max(map(len, together.values())) < 25


@pytest.mark.parametrize("map_bits", [16, 3])
def test_exact_duplicates_match_brute_force(documents, map_bits):
    rows = exact_dedup.exact_duplicates(documents, run_rows=2, map_bits=map_bits).collect()
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    texts = [(r.doc_id, r.text or "") for r in documents.collect()]
    expected = []
    for i, t in texts:
        same = [(j, u) for j, u in texts if bare(u) == bare(t)]
        keep = min((j for j, u in same if len(u) == max(len(v) for _, v in same) and j is not None), default=None)
        expected.append((i, keep, len(same), i == keep, hashlib.sha256(bare(t).encode()).hexdigest()))
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, rows), key=order) == sorted(expected, key=order)


def test_quotient_filters_merge_without_loss(spark):
    draw = random.Random(1)
    values = [draw.randrange(-(2**63), 2**63) for _ in range(500)]
    values += values[:50] * 3
    frame = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    for bits in (0, 5):
        merged = exact_dedup.quotient_filter(frame, bits)
        rows = merged.collect()
        assert len({r.quotient for r in rows}) == len(rows)
        assert all(r.remainders == sorted(r.remainders) for r in rows if bits)
        assert sum(sum(r.counts) for r in rows) == len(values)
        repeated = [r.fingerprint for r in exact_dedup.repeated_fingerprints(merged, bits).collect()]
        assert sorted(repeated) == sorted(values[:50])


def plain_simhash(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_is_a_majority_of_shingle_hashes(documents):
    for row in documents.collect():
        assert simhash.simhash(row.text, 4) == plain_simhash(row.text, 4)
    long = " ".join(f"w{i % 1000}" for i in range(3000))
    assert simhash.simhash(long, 4) == plain_simhash(long, 4)


@pytest.mark.parametrize("bands,cell_rows", [(2, 4096), (2, 8), (1, 4096)])
def test_simhash_groups_match_brute_force(spark, bands, cell_rows):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(12)]
    prints = {}
    for i in range(60 if bands == 1 else 150):
        value = draw.choice(centres)
        for bit in draw.sample(range(64), draw.randrange(5)):
            value ^= 1 << bit
        prints[i] = value
    rows = [(i, int(np.uint64(v).view(np.int64))) for i, v in prints.items()] + [(None, 0)]
    found = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, simhash long"), 4, bands, cell_rows)
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in found.collect()} == expected | {None: None}


def test_near_duplicates_of_odd_rows(documents):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert found[4] == found[5] == found[6] == 4 and found[9] == 7 and found[None] is None


def test_no_documents(spark, documents):
    none = documents.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
