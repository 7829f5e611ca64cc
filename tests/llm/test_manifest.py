import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedlens.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of some digests, and for each the siblings on its way there."""
    siblings, level, below = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf] += [level[j] for j in run if j != i]
        level, below = [digest(*[level[i] for i in run]) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return level[0], siblings


def plain_manifest(docs):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source = defaultdict(list)
    for doc in docs:
        by_source[doc[1]].append((doc[0], digest(*map(field, doc))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf for _, leaf in sorted(by_source[name])]) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names])
    return {
        i: (leaf, trees[name][0], root, digest(*siblings, *upper[n]))
        for n, name in enumerate(names)
        for (i, leaf), siblings in zip(sorted(by_source[name]), trees[name][1])
    }


@pytest.mark.parametrize("levels,rows", [(1, 120), (2, 700), (7, 700), (3, 1)])
def test_equals_a_plain_tree(spark, levels, rows):
    draw = random.Random(rows)
    sources = ["big"] * 6 + ["ä", "z", "Z", "", None, "one of few"]
    docs = [(i * 3 - 50, draw.choice(sources), draw.choice(["en", None]), i, draw.choice([f"text\n{i}", "", None, "ß\n\n"])) for i in range(rows)]
    docs += [(9000 + i, f"alone {i}", None, None, "x") for i in range(min(rows, 10) - 1)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars int, text string")
    frame = frame.withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    found = manifest.checked_copies(frame.withColumn("tree", F.lit(1)), "copy", levels=levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == plain_manifest(docs)
    damaged = {d[0] for d in docs if d[0] % 2 == 0 and "\n" in (d[4] or "")}
    assert {r.doc_id for r in found if not r.verified} == damaged
    assert all((r.folded_root == r.root) == r.verified for r in found) and len(found) == len(docs)


def test_open_subtrees_extend_witnesses_as_siblings_complete():
    tree = manifest.OpenSubtrees(2)
    leaves = [bytes([i]) * 32 for i in range(5)]
    for leaf in leaves[:3]:
        tree.append(leaf)
    assert [len(w) for w in tree.witnesses] == [1, 1, 1]
    for leaf in leaves[3:]:
        tree.append(leaf)
    assert [len(w) for w in tree.witnesses] == [1, 1, 1, 0, 0]
    root = tree.finish()
    assert [len(w) for w in tree.witnesses] == [2] * 5
    assert all(manifest.folded(leaf, b"".join(w)) == root for leaf, w in zip(leaves, tree.witnesses))
    assert manifest.folded(b"\0" * 31 + b"\1", b"".join(tree.witnesses[0])) != root


def test_odd_rows_have_stated_results(spark, documents):
    docs = documents.withColumn("n_chars", F.length("text"))
    found = manifest.checked_copies(docs.withColumn("copy", F.col("text")), "copy").collect()
    assert len(found) == documents.count()
    assert all(r.verified for r in found) and len({r.root for r in found}) == 1
    # Repeated rows have equal leaves, and each has its own place.
    twice = [r for r in found if r.doc_id == 10]
    assert len(twice) == 2 and len({r.leaf for r in twice}) == 1
    assert manifest.merkle_manifest(docs.where("false")).count() == 0
