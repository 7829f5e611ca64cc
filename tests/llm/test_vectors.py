
import numpy as np

from feedlens.llm import vectors
from tests.llm.test_duplicates import components


def test_near_duplicate_vectors_match_brute_force(spark):
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((500, 16))
    rows = [(i, (centres[i % 500] + 0.06 * draw.standard_normal(16)).tolist()) for i in range(900)]
    rows += [(900 + i, (3 * centres[0] + 0.2 * draw.standard_normal(16)).tolist()) for i in range(60)]
    rows += [(1000 + i, rows[5][1]) for i in range(30)] + [(1100, (7 * np.array(rows[5][1])).tolist())]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] + [1.0] * 15), (2004, [None] + [1.0] * 15),
           (2005, [float("inf")] * 16), (2006, [1.0] * 3), (None, rows[5][1])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, vector string")
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    ids = [i for i, _ in rows]
    at = {i: k for k, i in enumerate(ids)}
    component = components(ids, lambda a, b: near[at[a], at[b]])
    expected = {i: (int(near[at[i]].sum()) - 1, component[i], component[i] == i) for i in ids}
    expected |= {i: (0, i, i is not None) for i, _ in odd}
    for cell_rows in (2000, 20):
        found = vectors.near_duplicate_vectors(frame, leaf_rows=100, cell_rows=cell_rows)
        assert {r.vec_id: (r.n_links, r.component_id, bool(r.kept)) for r in found.collect()} == expected
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0
    assert vectors.near_duplicate_vectors(frame.where("vec_id > 2001")).count() == 5


def test_leaves_hold_most_near_pairs():
    draw = np.random.default_rng(9)
    first = draw.standard_normal((4000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = draw.standard_normal((4000, 64))
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    second = 0.95 * first + np.sqrt(1 - 0.95**2) * aside
    forest = vectors.grow_forest(first[:2000], levels=7, trees=6, spill=0.12, seed=1)
    leaves = [{} , {}]
    for side, units in enumerate((first, second)):
        for row, leaf in zip(*forest.leaves(units)):
            leaves[side].setdefault(row, set()).add(leaf)
    met = np.mean([bool(leaves[0][i] & leaves[1][i]) for i in range(4000)])
    assert met >= 0.98


def clustered_pairs(draw, n, cosine, within):
    """Unit vectors at a mean cosine of ``within``, and one at ``cosine`` to each."""
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    own = draw.standard_normal((n, 64))
    own[:, 0] = 0
    first = np.sqrt(1 - within) * unit(own)
    first[:, 0] = np.sqrt(within)
    # The second vector has the same part along the centre, and its own part turned.
    turned = draw.standard_normal((n, 64))
    turned[:, 0] = 0
    along = unit(own)
    turned = unit(turned - (turned * along).sum(axis=1, keepdims=True) * along)
    inner = (cosine - within) / (1 - within)
    second = np.sqrt(1 - within) * (inner * along + np.sqrt(1 - inner**2) * turned)
    second[:, 0] = np.sqrt(within)
    return first, second


def test_pairs_meet_however_close_the_vectors_lie():
    first, second = clustered_pairs(np.random.default_rng(10), 24_000, 0.95, 0.8)
    forest = vectors.fit_forest(first[:20_000], 1_000_000, 10, trees=6, spill=0.12, least_cosine=0.95, seed=1)
    assert len(forest.cuts[0]) == 10
    assert forest.together(first[20_000:], second[20_000:])[:, -1].any(axis=0).mean() >= 0.995


def test_lone_pairs_in_a_cluster_are_linked(spark):
    first, second = clustered_pairs(np.random.default_rng(11), 3000, 0.9501, 0.8)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.near_duplicate_vectors(frame, leaf_rows=6, cell_rows=50).where("n_links > 0").count()
    assert found >= 0.995 * len(rows)


def test_comparisons_grow_little_with_the_table():
    """From ten million to a billion vectors: less than tenfold for each vector."""
    first, second = clustered_pairs(np.random.default_rng(12), 50_000, 0.95, 0.0)
    compared = []
    for rows, levels in ((10_000_000, 14), (1_000_000_000, 20)):
        forest = vectors.fit_forest(first[:20_000], rows, levels, trees=6, spill=0.12, least_cosine=0.95, seed=2)
        sizes = np.unique(forest.leaves(first[20_000:])[1], return_counts=True)[1]
        compared.append((sizes * (sizes - 1)).sum() / 30_000 * rows / 30_000)
        met = forest.together(first[20_000:24_000], second[20_000:24_000])[:, -1].any(axis=0).mean()
        assert met >= 0.995
    assert compared[1] < 10 * compared[0]
