"""Operators against brute-force versions on small hand-built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratum.functions.times import parse_iso_timestamp
from stratum.operators.intervals import band_join
from stratum.operators.latest import latest_per_key
from stratum.operators.ordering import max_before, with_successor
from stratum.operators.quality import Rule, apply_rules, rule_report
from stratum.operators.runs import assign_run

T0 = dt.datetime(2026, 3, 1)


def test_parse_iso_timestamp(spark):
    cases = {
        "2026-03-01 10:00:00": dt.datetime(2026, 3, 1, 10),
        "2026-03-01T10:00:00": dt.datetime(2026, 3, 1, 10),
        "2026-03-01T10:00:00.250000": dt.datetime(2026, 3, 1, 10, 0, 0, 250000),
        "  2026-03-01 10:00:00 ": dt.datetime(2026, 3, 1, 10),
        "2026-02-30 10:00:00": None,
        "03/07/2026 14:05": None,
        "": None,
        "2026-03-01": None,
        "2026-03-01 25:00:00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_iso_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_with_successor_matches_plain_lead(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 6), v) for v in rng.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {(r["k"], r["v"]): r["nxt"] for r in
           with_successor(df, ["k"], F.col("v"), F.floor(F.col("v") / 97), out="nxt").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        vs = sorted(v for kk, v in rows if kk == k)
        for a, b in zip(vs, vs[1:] + [None]):
            expected[(k, a)] = b
    assert got == expected


def test_max_before_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(rng.randint(1, 3), T0 + dt.timedelta(hours=rng.randint(0, 200)), rng.randint(0, 50)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, t timestamp, v int")
    got = {(r["k"], r["t"]): r["m"] for r in max_before(df, ["k"], "t", "v", F.to_date("t"), out="m").collect()}
    for (k, t), m in got.items():
        earlier = [v for kk, tt, v in rows if kk == k and tt < t]
        assert m == (max(earlier) if earlier else None)


def test_assign_run_matches_brute_force(spark):
    starts = [T0 + dt.timedelta(hours=6 * i + (1 if i % 5 == 0 else 0)) for i in range(1, 30)]
    runs = spark.createDataFrame([(i + 1, s) for i, s in enumerate(starts)], "run_id bigint, started_at timestamp")
    rng = random.Random(9)
    times = [T0 + dt.timedelta(minutes=rng.randint(-3000, 60 * 24 * 8)) for _ in range(300)]
    times += [starts[3], starts[-1], starts[-1] + dt.timedelta(seconds=1)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = {r["t"]: r["run_id"] for r in assign_run(df, "t", runs).collect()}
    for t in times:
        later = [i + 1 for i, s in enumerate(starts) if s > t]
        assert got[t] == (later[0] if later else None)


def test_band_join_bounds_and_brute_force(spark):
    day = dt.timedelta(days=1)
    orders = [(1, T0), (1, T0), (2, T0 + dt.timedelta(hours=23)), (3, None), (None, T0)]
    status = [(1, T0), (1, T0 + day), (1, T0 + day + dt.timedelta(microseconds=1)), (1, T0 - dt.timedelta(seconds=1)),
              (2, T0 + dt.timedelta(hours=47)), (2, T0 + dt.timedelta(hours=30)), (3, T0), (None, T0)]
    o = spark.createDataFrame(orders, "order_id int, ot timestamp")
    s = spark.createDataFrame(status, "order_id int, st timestamp")
    got = sorted(tuple(r) for r in band_join(o, s, "order_id", "ot", "st").select("order_id", "ot", "st").collect())
    expected = sorted((k, a, b) for k, a in orders for kk, b in status
                      if k is not None and k == kk and a is not None and b is not None and a <= b <= a + day)
    assert got == expected
    assert len(got) == 6


def test_latest_per_key_orders_nulls_lowest(spark):
    rows = [(1, None, "Z"), (1, T0, "A"), (1, T0, "B"), (2, None, "A"), (2, None, "C")]
    df = spark.createDataFrame(rows, "k int, t timestamp, s string")
    got = {r["k"]: (r["t"], r["s"]) for r in latest_per_key(df, ["k"], ["t", "s"], ["k", "t", "s"]).collect()}
    assert got == {1: (T0, "B"), 2: (None, "C")}


def test_rules_count_before_drop_and_fail_raises(spark):
    rules = [Rule("flag_ok", "flag IN ('Y', 'N')", "warn"), Rule("has_id", "id IS NOT NULL", "drop")]
    df = spark.createDataFrame([(1, "Y"), (None, "N"), (2, None), (3, "y"), (None, None)], "id int, flag string")
    report = {r["rule"]: (r["passed"], r["failed"]) for r in rule_report(df, "t", rules).collect()}
    assert report == {"flag_ok": (2, 3), "has_id": (3, 2)}
    assert apply_rules(df, rules).count() == 3
    with pytest.raises(Exception, match="must_be_flag"):
        apply_rules(df, [Rule("must_be_flag", "flag IN ('Y', 'N')", "fail")]).collect()
