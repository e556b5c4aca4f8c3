import math

import numpy as np

from kpiforge.operators.quantiles import percentiles_by_group


def brute_force(values, p):
    kept = sorted(v for v in values if v is not None)
    if not kept:
        return None
    return float(np.percentile(np.array(kept, dtype=float), p * 100, method="linear"))


def test_percentiles_by_group_match_brute_force(spark):
    rows = (
        [("ties", v) for v in (3, 3, 3, 7, 7, 1)]
        + [("even", v) for v in (1, 2, 3, 4)]
        + [("single", 5)]
        + [("only_nulls", None), ("only_nulls", None)]
        + [("negative", v) for v in (-4, -1, 0, None, 9)]
        + [(None, 2), (None, 8)]
        + [("hot", v % 17 - 5) for v in range(5000)]
    )
    df = spark.createDataFrame(rows, "g string, v int")
    ps = [0.0, 0.25, 0.5, 0.85, 1.0]
    got = {r["g"]: r for r in percentiles_by_group(df, ["g"], "v", ps).collect()}
    groups = {g for g, _ in rows}
    assert set(got) == groups
    for g in groups:
        values = [v for k, v in rows if k == g]
        for p in ps:
            want = brute_force(values, p)
            have = got[g][f"p{int(round(p * 100))}"]
            if want is None:
                assert have is None, (g, p, have)
            else:
                assert math.isclose(have, want, abs_tol=1e-9), (g, p, have, want)


def test_rank_top_n_keeps_ties_with_a_hot_group(spark):
    from pyspark.sql import functions as F

    from kpiforge.operators.relational import rank_top_n

    # one group holds a third of the rows, with ties at the cut and a null value
    rows = [("hot", i, float(i % 50)) for i in range(3000)] + [("hot", 9999, None)]
    rows += [(f"g{g}", i, float((i * 7) % 13)) for g in range(20) for i in range(300)]
    rows += [("tiny", 1, 5.0)]
    df = spark.createDataFrame(rows, "grp string, id int, v double").repartition(16)
    got = sorted(
        (r["grp"], r["id"], r["ranking"])
        for r in rank_top_n(df, ["grp"], [F.col("v").desc_nulls_last()], 3).collect()
    )
    want = []
    for grp in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == grp]
        for _, i, v in members:
            if v is None:
                continue
            rank = 1 + sum(1 for _, _, w in members if w is not None and w > v)
            if rank <= 3:
                want.append((grp, i, rank))
    assert got == sorted(want)


def test_first_per_key_with_a_hot_key(spark):
    from kpiforge.operators.relational import first_per_key

    rows = [("hot", i % 40, i, f"p{i}") for i in range(4000)]
    rows += [(f"k{k}", k % 3, k, None) for k in range(2000)]
    rows += [(None, 1, 5, "null key"), (None, 1, 6, "null key 2")]
    df = spark.createDataFrame(rows, "key string, day int, seq int, payload string").repartition(16)
    for order in ([("day", "desc"), ("seq", "desc")], [("day", "asc"), ("seq", "desc")]):
        got = {r["key"]: (r["day"], r["seq"], r["payload"]) for r in first_per_key(df, ["key"], order).collect()}
        want = {}
        for key, day, seq, payload in rows:
            sort_key = tuple(-x if d == "desc" else x for x, (_, d) in zip((day, seq), order))
            if key not in want or sort_key < want[key][0]:
                want[key] = (sort_key, (day, seq, payload))
        assert got == {k: v for k, (_, v) in want.items()}
