"""Best inner products against scores of all pairs."""

import random

import pytest

from lakelayers.llm import top_products as P

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("block", [P.BLOCK, 30])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(P, "BLOCK", block)
    pick = random.Random(4)
    rows = [(k, [pick.choice([0.0, 0.0, 0.1, -0.2, pick.random()]) for _ in range(5)]) for k in range(150)]
    rows += [(200 + k, rows[0][1]) for k in range(40)]
    odd = [(300, None), (320, [0.1, None, 0.0, 0.0, 0.0]), (340, [NAN] * 5), (360, [INF] * 5), (None, [0.1] * 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").select("vec_id", P.whole_steps("embedding", 64).alias("weights"))
    got = [tuple(r) for r in P.top_products(df.where("vec_id % 20 = 0"), df, 7).collect()]
    whole = {r["vec_id"]: r["weights"] for r in df.collect() if r["weights"] is not None and r["vec_id"] is not None}
    expected = set()
    for q in whole:
        if q % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], whole[v])), v) for v in whole if v != q)[:7]
            expected |= {(q, n + 1, v, -s) for n, (s, v) in enumerate(scored)}
    assert len(got) == len(expected) and set(got) == expected


def test_few_vectors(spark):
    schema = "vec_id long, weights array<long>"
    none = spark.createDataFrame([], schema)
    one = spark.createDataFrame([(20, [1, 2]), (3, [5]), (3, [4])], schema)
    assert P.top_products(none, none, 3).count() == 0
    assert [tuple(r) for r in P.top_products(one.where("vec_id = 20"), one, 3).collect()] == [(20, 1, 3, 4)]
