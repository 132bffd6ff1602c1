import numpy as np

from fiscalink.llm import cover_search as S


def test_equals_brute_force_with_ties_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(S, "ROW_BLOCK", 150)
    monkeypatch.setattr(S, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5)) * 9
    v = np.floor(centres[rng.integers(0, 6, 500)] + rng.normal(size=(500, 5)))  # clusters, with many ties
    v[100:160] = v[7]
    rows = [(i, x.tolist(), "s") for i, x in enumerate(v)]
    odd = [(600, None, "s"), (601, [1.0, None, 1.0, 1.0, 1.0], "s"), (602, [float("nan")] * 5, "s"), (603, [float("inf")] * 5, "s"), (604, [], "s"), (None, v[0].tolist(), "s"), (605, [9.0], "s")]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<double>, score string")
    found = S.top_inner_products(df, df.where("vec_id % 10 = 0"), 20).collect()
    want = set()
    for q in range(0, 500, 10):
        order = sorted((-(v[q] @ v[i]), i) for i in range(500) if i != q)[:20]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(order)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert S.top_inner_products(df.limit(0), df).count() == 0


def test_radii_cover_all_members():
    x = np.random.default_rng(5).normal(size=(700, 3))
    work, seen = [S.cover_tree(x)], 0
    while work:
        node = work.pop()
        assert np.linalg.norm(x[node.members] - x[node.centre], axis=1).max() <= node.radius + 1e-6
        if node.children:
            assert sorted(np.concatenate([c.members for c in node.children])) == sorted(node.members)
            work += node.children
        seen += 1
    assert seen > 50


def test_distances_are_found_for_many_centres_at_once():
    products = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            products.append(len(np.atleast_2d(self)))
            return np.asarray(self) @ np.asarray(other)

    x = np.random.default_rng(6).normal(size=(2000, 64))  # spread evenly: most points are centres
    x[500:510] = x[3]
    tree = S.cover_tree(x.view(Counted))
    assert len(tree.children) > 1900 and len(products) < 30
    centres = np.array([c.centre for c in tree.children])
    apart = np.linalg.norm(x[centres][:, None] - x[centres], axis=2) + np.diag(np.full(len(centres), np.inf))
    assert apart.min() > tree.radius / 2
    assert next(c for c in tree.children if c.centre == 3).members.tolist() == [3, *range(500, 510)]


def test_best_rows_of_all_queries_are_kept_together(monkeypatch):
    sorts, lexsort = [], np.lexsort
    monkeypatch.setattr(S.np, "lexsort", lambda keys: sorts.append(1) or lexsort(keys))
    rng = np.random.default_rng(9)
    scores = rng.integers(0, 9, (50, 40)).astype(float)  # many ties
    query_ids, row_ids = np.arange(50) * 2, rng.permutation(40)
    best = S.Best(query_ids, row_ids, 5)
    for part in np.split(np.arange(40), [2, 30]):  # the first part has fewer rows than are wanted
        best.add(np.arange(50), part, scores[:, part])
    assert len(sorts) == 3
    for q in range(50):
        want = sorted((-scores[q, r], row_ids[r]) for r in range(40) if row_ids[r] != query_ids[q])[:5]
        assert [(-s, row_ids[r]) for s, r in zip(best.scores[q], best.rows[q])] == want


def test_vectors_are_prepared_once(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id bigint, embedding array<double>")
    plan = S.top_inner_products(df, df.where("vec_id < 5"), 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # into blocks, and to rank each query's rows
