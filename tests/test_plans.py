"""Plan shape and partition independence of the batch jobs."""

import pytest

from logfold.plans import  stations, words


def test_hot_phone_is_combined_before_the_shuffle(spark, scratch):
    """One phone holds a third of all lines; sums and top-k stay per task first."""
    import random
    rnd = random.Random(3)
    lines = []
    for i in range(3000):
        phone = "hot" if i % 3 == 0 else f"p{rnd.randrange(200)}"
        lac = f"L{rnd.randrange(20)}"
        t = 20240301000000 + i
        lines.append(f"{phone},{t},{lac},{rnd.choice('01')}")
    spark.createDataFrame([("lac/2024-03-01/a.log", i, v) for i, v in enumerate(lines)],
                          "src_file string, line_no bigint, value string").repartition(6) \
        .write.parquet(f"{scratch}/cell_log.parquet")
    spark.createDataFrame([("sites/a.csv", i, f"L{i},1.0,2.0") for i in range(20)],
                          "src_file string, line_no bigint, value string").write.parquet(f"{scratch}/cell_sites.parquet")
    result = stations.top_dwell_per_phone(spark, scratch)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "WindowGroupLimit" in plan
    # brute force
    totals = {}
    for v in lines:
        phone, t, lac, flag = v.split(",")
        totals[(phone, lac)] = totals.get((phone, lac), 0) + (-int(t) if flag == "1" else int(t))
    want = {}
    for (phone, lac), d in totals.items():
        want.setdefault(phone, []).append((-d, lac))
    expected = sorted((p, lac, -nd, rank + 1) for p, v in want.items()
                      for rank, (nd, lac) in enumerate(sorted(v)[:2]))
    assert sorted(tuple(r) for r in result.collect()) == expected
