"""Change events and policy versions against a brute-force walk over each pair's notices."""

from __future__ import annotations

import datetime as dt
import random

from visalytics.plans import requirements as req_plans


def _classified(spark, seed: int, n: int = 600):
    rnd = random.Random(seed)
    pairs = [("AAA", "BBB"), ("AAA", None), (None, "CCC"), ("DDD", "EEE"), ("XKX", "AAA")]
    rows = []
    for i in range(n):
        d, nat = rnd.choice(pairs)
        # several notices a day over a few days, with exact ties in time
        at = dt.datetime(2021, 3, 1) + dt.timedelta(days=rnd.randint(0, 5), hours=rnd.choice([0, 6, 6, 23]))
        rows.append((i + 1, d, nat, at, rnd.choice([0, 1, None])))
    rnd.shuffle(rows)
    df = spark.createDataFrame(
        rows, "notice_id long, destination_iso3 string, nationality_iso3 string, crawled_at timestamp_ntz, waiver int"
    )
    return df, rows


def _by_pair(rows):
    out = {}
    for nid, d, nat, at, w in rows:
        if d == "XKX":
            continue
        out.setdefault((d, nat), []).append((at, nid, w))
    return {k: sorted(v) for k, v in out.items()}


def test_waiver_change_events_brute_force(spark):
    df, rows = _classified(spark, 5)
    want = []
    for (d, nat), seq in _by_pair(rows).items():
        prev = None
        for at, nid, w in seq:
            if w is None:
                continue
            if prev is not None and prev != w:
                want.append((d, nat, nid, at, prev, w))
            prev = w
    got = [tuple(r) for r in req_plans.waiver_change_events(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_requirement_history_brute_force(spark):
    df, rows = _classified(spark, 9)
    want = []
    for (d, nat), seq in _by_pair(rows).items():
        versions = []
        for at, nid, w in seq:
            if not versions or versions[-1]["waiver"] != w:
                versions.append({"first": nid, "from": at, "waiver": w, "n": 0})
            versions[-1]["n"] += 1
        for v, nxt in zip(versions, versions[1:] + [None]):
            want.append((d, nat, v["first"], v["from"], nxt["from"] if nxt else None, v["waiver"], v["n"]))
    got = [tuple(r) for r in req_plans.requirement_history(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
