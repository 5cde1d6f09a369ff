"""The range-chunked helpers against a plain per-key computation, with one hot key."""

import random

from lakeward.audits.hr import version_check
from lakeward.functions.ordered import previous_value, running_sum


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)
        value = None if rnd.random() < 0.1 else rnd.randint(0, 50)
        rows.append((key, rnd.randint(0, 500), i, value))
    return rows


def test_previous_value_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, t int, s int, v int")
    got = {r["s"]: r["previous"] for r in
           previous_value(df, ["k"], ["t", "s"], "v", partitions=6).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for prev, cur in zip([None] + seq[:-1], seq):
            want[cur[2]] = prev[3] if prev else None
    assert got == want


def test_running_sum_matches_brute_force(spark):
    rows = [(k, t, s, v or 0) for k, t, s, v in _rows(seed=11)]
    df = spark.createDataFrame(rows, "k int, t int, s int, v int")
    got = {r["s"]: r["running"] for r in
           running_sum(df, ["k"], ["t", "s"], "v", partitions=5).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            total += r[3]
            want[r[2]] = total
    assert got == want


def test_overlap_count_matches_pairs(spark):
    import datetime as dt
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        code = rnd.choice(["A", "B", None, "C"])
        start = base + dt.timedelta(days=rnd.randint(0, 60))
        end = None if rnd.random() < 0.2 else start + dt.timedelta(days=rnd.randint(-3, 20))
        rows.append((i, code, rnd.random() < 0.3, start, end))
    df = spark.createDataFrame(
        rows, "company_sk bigint, companycode string, is_current boolean, "
              "valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r["companycode"]: r["overlaps"] for r in version_check(df).collect()}
    inf = dt.datetime.max
    want = {}
    for code in {r[1] for r in rows}:
        ps = [(r[3], r[4] or inf) for r in rows if r[1] == code]
        ps = [p for p in ps if p[0] < p[1]]
        want[code] = sum(1 for i in range(len(ps)) for j in range(i + 1, len(ps))
                         if ps[i][0] < ps[j][1] and ps[j][0] < ps[i][1])
    assert got == want
