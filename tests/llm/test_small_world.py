from __future__ import annotations

import numpy as np

from flightlegs.llm.small_world import nearest_neighbours


def brute_force(rows, queries, count):
    out = {}
    for q in queries:
        scores = sorted((-float(np.dot(np.array(v, float), np.array(rows[q], float))), i)
                        for i, v in rows.items() if i != q)[:count]
        out[q] = [(i, -s) for s, i in scores]
    return out


def test_recall_exact_scores_and_order(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[100:400] = vectors[100]  # a vector with many copies
    rows = {i: v.tolist() for i, v in enumerate(vectors)}
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] * 24),
           (5005, [float("inf")] * 24), (5020, [1.0] * 3)]
    frame = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), shard_rows=800).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(rows, range(0, 3000, 20), 20)
    assert set(got) == set(want)
    assert all(len(g) == 20 and g == sorted(g, key=lambda x: (-x[1], x[0])) for g in got.values())
    assert all(abs(score - np.dot(vectors[q].astype(float), vectors[i].astype(float))) < 1e-9
               for q, g in got.items() for i, score in g)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95
    assert [i for i, _ in got[100][:20]] == [i for i, _ in want[100][:20]]


def test_very_long_vectors_do_not_hide_the_others(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 10_000
    rows = {i: v.tolist() for i, v in enumerate(vectors)}
    frame = spark.createDataFrame([*rows.items(), (5000, [1e-200] * 24)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 20 = 0 AND vec_id < 3000")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = brute_force(rows, range(0, 3000, 20), 20)
    assert np.mean([len(got[q] & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95


def test_few_rows_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(frame, frame.where("vec_id = 0")).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert nearest_neighbours(frame.limit(0), frame).count() == 0
