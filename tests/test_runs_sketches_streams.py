import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from keyfeed import schemas
from keyfeed.plans import identity, ingest, load, run_health, streams, topic_health

REASONS = ["late", "http_error", "malformed_body", "empty_results", "missing_field"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, bf.ingest(folder)


def test_ingest_run_summary(spark, case):
    sf001, ing = case
    runs = {r["run_id"]: r for r in bf.rows(sf001, "ingest_runs")}
    got = {r["run_id"]: r for r in run_health.ingest_run_summary(spark, sf001).collect()}
    assert set(got) == set(runs)
    for rid, run in runs.items():
        mine = [v for v in ing.values() if v["run_id"] == rid]
        g = got[rid]
        acc = sum(v["reason"] is None for v in mine)
        assert g["fetches"] == len(mine) and g["accepted"] == acc
        for r in REASONS:
            assert g[r] == sum(v["reason"] == r for v in mine)
        assert g["fetches"] == g["accepted"] + sum(g[r] for r in REASONS)
        assert math.isclose(g["per_second"], acc / run["window_s"])


def test_producer_and_failed_runs(spark, case):
    sf001, ing = case
    runs = {r["run_id"]: r for r in bf.rows(sf001, "ingest_runs")}
    got = {r["producer"]: r for r in run_health.producer_run_stats(spark, sf001).collect()}
    for p in {r["producer"] for r in runs.values()}:
        mine = [v for v in ing.values() if v["run_id"] in runs and runs[v["run_id"]]["producer"] == p]
        assert got[p]["accepted"] == sum(v["reason"] is None for v in mine)
        assert got[p]["refused"] == sum(v["reason"] is not None for v in mine)
        assert got[p]["runs"] == sum(r["producer"] == p for r in runs.values())
    failed = {r["run_id"]: r for r in run_health.failed_runs_with_output(spark, sf001).collect()}
    for rid, run in runs.items():
        acc = [v for v in ing.values() if v["run_id"] == rid and v["reason"] is None]
        if run["state"] != "success" and acc:
            assert failed[rid]["accepted"] == len(acc)
        else:
            assert rid not in failed


def test_profiles_fetched_twice_and_post_code_types(spark, case):
    sf001, ing = case
    by_user = {}
    for seq, v in ing.items():
        if v["reason"] is None and v["username"] is not None:
            by_user.setdefault(v["username"], []).append(v)
    want = {u: (len(vs), len({v["run_id"] for v in vs})) for u, vs in by_user.items() if len(vs) >= 2}
    got = {r["username"]: (r["fetches"], r["runs"])
           for r in run_health.profiles_fetched_twice(spark, sf001).collect()}
    assert got == want
    types = {}
    for v in ing.values():
        if v["reason"] is not None:
            continue
        pc = v["post_code_raw"]
        t = types.setdefault(v["country"], [0, 0, 0, 0, 0])
        if pc is None:
            t[3] += 1
        elif isinstance(pc, str):
            t[1] += 1
            t[2] += pc[:1] == "0" and pc.isdigit() and pc.isascii()
        elif isinstance(pc, (int, float)) and not isinstance(pc, bool):
            t[0] += 1
        else:
            t[4] += 1
    got = {r["country"]: [r["as_number"], r["as_text"], r["leading_zero"], r["as_null"], r["other"]]
           for r in run_health.post_code_types(spark, sf001).collect()}
    assert got == types


def test_ingest_reason_trend(spark, case):
    import datetime as _dt
    sf001, ing = case
    want = {}
    for v in ing.values():
        day = v["fetched_at"].astimezone(_dt.timezone.utc).date()
        key = (day, v["reason"] or "accepted")
        want[key] = want.get(key, 0) + 1
    got = run_health.ingest_reason_trend(spark, sf001).collect()
    assert {(r["day"], r["outcome"]): r["responses"] for r in got} == want
    totals = {}
    for r in got:
        totals[r["day"]] = totals.get(r["day"], 0) + r["share"]
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())


def test_approx_distinct_within_bound(spark, sf001):
    exact = {r["day"]: r for r in topic_health.exact_distinct_ids_daily(spark, sf001).collect()}
    approx = {r["day"]: r for r in topic_health.approx_distinct_ids_daily(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for d in exact:
        assert abs(approx[d]["approx_ids"] - exact[d]["ids"]) <= 0.05 * exact[d]["ids"]
        assert approx[d]["messages"] == exact[d]["messages"]


def test_approx_latency_rank_error(spark, sf001):
    exact = {r["run_id"]: r for r in run_health.response_latency_percentiles(spark, sf001).collect()}
    values = {}
    seen = set()
    for r in bf.rows(sf001, "api_responses"):
        if r["fetch_seq"] in seen or r["elapsed_ms"] is None:
            continue
        seen.add(r["fetch_seq"])
        values.setdefault(r["run_id"], []).append(r["elapsed_ms"])
    for r in run_health.approx_latency_percentiles(spark, sf001).collect():
        vs = sorted(values[r["run_id"]])
        assert r["n"] == len(vs)
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = r[col]
            assert v in vs
            frac = sum(x <= v for x in vs) / len(vs)
            assert abs(frac - q) <= 0.01 or v == exact[r["run_id"]][col]


def test_approx_top_ids_guarantees(spark, sf001):
    counts = {}
    for d in bf.decode(sf001).values():
        if d["reason"] is None:
            counts[d["id"]] = counts.get(d["id"], 0) + 1
    n = sum(counts.values())
    got = topic_health.approx_top_ids(spark, sf001).collect()
    assert len(got) <= 10
    ids = {r["id"] for r in got}
    assert all(i in ids for i, c in counts.items() if c >= 0.05 * n)
    for r in got:
        assert abs(r["est_messages"] - counts[r["id"]]) <= 0.01 * counts[r["id"]]
        assert counts[r["id"]] >= 0.005 * n
    assert sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))


def _components(users):
    parent = {u["id"]: u["id"] for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owner = {}
    for u in users:
        keys = []
        e = (u["email"] or "").strip().lower()
        if e:
            keys.append("e:" + e)
        digits = "".join(ch for ch in (u["phone"] or "") if ch.isdigit() and ch.isascii())
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(u["id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = u["id"]
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_link_user_identities(spark, sf001):
    users = list(bf.latest(bf.decode(sf001)).values())
    want = _components(users)
    got = {r["id"]: (r["group_id"], r["group_size"])
           for r in identity.link_user_identities(spark, sf001).collect()}
    assert got == want


def test_components_follow_long_chains(spark):
    # Made-up contact data: a chain of 12 ids linked alternately by e-mail and phone.
    rows = []
    for i in range(12):
        rows.append((f"id{i:02d}", f"m{i // 2}@x.org", f"555-000-{(i + 1) // 2:04d}"))
    users = spark.createDataFrame(rows, "id string, email string, phone string")
    comp = identity.connected_components(users.select("id"), identity.contact_edges(users)).collect()
    assert {r["label"] for r in comp} == {"id00"}


def test_lag_per_batch_equals_brute_force(spark, case):
    folder, _ = case
    offsets = {}
    for r in bf.rows(folder, "topic_messages"):
        offsets.setdefault(r["partition"], []).append(r["offset"])
    want = []
    for r in bf.rows(folder, "stream_commits"):
        have, start, end = offsets.get(r["partition"], []), r["start_offset"], r["end_offset"]
        want.append((r["batch_id"], r["partition"], r["committed_at"] is not None, end - start, sum(start <= o < end for o in have),
                     max(have, default=-1) + 1 - end, sum(o >= end for o in have)))
    assert sorted(map(tuple, topic_health.stream_lag_per_batch(spark, folder).collect())) == sorted(want)


def test_near_duplicate_users_on_built_rows(spark, monkeypatch):
    # Made-up profiles: two spellings of one person, plus unrelated users.
    rows = [
        ("a1", "Zoë", "Marsh", "12 Mill Lane, Easton, Northshire, Examplia", "z1@x.org", "1", "40123"),
        ("a2", "ZOE ", "marsh", "12 Mill Lane, Easton, Northshire, Examplia", "z2@x.org", "2", "40123"),
        ("a3", "Zoe", "Marsh", "99 Other Rd, Far, Away, Elsewhere", "z3@x.org", "3", "99999"),
        ("a4", "Sam", "Marsh", "12 Mill Lane, Easton, Northshire, Examplia", "s@x.org", "4", "40123"),
        ("a5", "Zoe", "Marsh", "12 Mill Lane, Easton, Northshire, Examplia", "z1@x.org", "5", "40123"),
        ("b1", "Robert", "Lee", "7 Oak Row, Ville, Shire, Land", "r1@x.org", "6", "1"),
        ("b2", "Robert", "Leee", "7 Oak Row, Ville, Shire, Land", "r2@x.org", "7", "1"),
        ("b3", "Rosa", "Lin", "7 Oak Row, Ville, Shire, Land", "r3@x.org", "8", "1"),
    ]
    cols = ["id", "first_name", "last_name", "address", "email", "phone", "post_code"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    for c in schemas.TABLE_COLUMNS:
        if c not in cols:
            df = df.withColumn(c, F.lit(None).cast("string"))
    monkeypatch.setattr(identity, "current_users", lambda s, f: df.select(*schemas.TABLE_COLUMNS))
    got = {(r["id_a"], r["id_b"]) for r in identity.near_duplicate_users(spark, "unused").collect()}
    assert got == {("a1", "a2"), ("b1", "b2")}


def test_near_duplicate_users_do_not_depend_on_the_order_of_ids(spark, monkeypatch):
    # Made-up profiles: two spellings of one name beside an unrelated user, with every order of ids.
    names = [("Robert", "Lee"), ("Robert", "Leee"), ("Rosa", "Lin")]
    rows = [(f"{k}{place}", *names[n], f"{k} Oak Row, Ville{k}, Shire, Land", f"{k}{n}@x.org", f"{k}{n}", f"{k}")
            for k, order in enumerate(itertools.permutations(range(3))) for place, n in enumerate(order)]
    df = spark.createDataFrame(rows, "id string, first_name string, last_name string, address string, email string, phone string, post_code string")
    monkeypatch.setattr(identity, "current_users", lambda s, f: df)
    got = {(r.id_a, r.id_b) for r in identity.near_duplicate_users(spark, "unused").collect()}
    assert got == {tuple(sorted(r[0] for r in rows if r[0][0] == str(k) and r[1] == "Robert")) for k in range(6)}


def test_near_names_equal_brute_force(spark):
    rng = random.Random(4)
    names = {"".join(rng.choice("ab") for _ in range(rng.randrange(4, 18))) for _ in range(250)}
    df = spark.createDataFrame([("x", n, n) for n in names], "block string, name_text string, who string")
    got = {tuple(sorted(r)) for r in identity.near_names(df).collect()}
    both = df.select(F.col("who").alias("a")).crossJoin(df.select(F.col("who").alias("b"))).filter("a < b")
    want = both.filter("levenshtein(a, b) <= floor(greatest(length(a), length(b)) * 0.2D)")
    assert got == {tuple(r) for r in want.collect()} and got


def test_person_match_model_separates_held_out_pairs(spark, sf001):
    scored = identity.person_match_model(spark, sf001).collect()
    pos = [r["score"] for r in scored if r["label"] == 1]
    neg = [r["score"] for r in scored if r["label"] == 0]
    assert pos and neg
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) > 0.9


def test_streams_match_batch(spark, sf001):
    acc = load.accepted_messages(spark, sf001).withColumn("h", F.date_trunc("hour", "timestamp"))
    want = {(r["h"], r["m"], r["d"]) for r in acc.groupBy("h").agg(
        F.count(F.lit(1)).alias("m"), F.countDistinct("id").alias("d")).collect()}
    got = {tuple(r) for r in streams.stream_hourly_accepted_counts(spark, sf001).collect()}
    assert got == want
    outcomes = {tuple(r) for r in topic_health.message_outcomes_by_partition(spark, sf001)
                .groupBy("outcome").agg(F.sum("messages").alias("m")).collect()}
    assert {tuple(r) for r in streams.stream_reject_counts(spark, sf001).collect()} == outcomes
    dedup = streams.stream_dedup_replays(spark, sf001).collect()
    values = {r["value"] for r in bf.rows(sf001, "topic_messages") if r["value"] is not None}
    assert len(dedup) == len(values) and {bytes(r["value"]) for r in dedup} == values


def test_stream_ingest_matches_batch(spark, sf001):
    cols = ["fetch_seq", "run_id", "first_name", "address", "post_code", "dob", "picture"]
    batch = {tuple(r) for r in ingest.ingest_responses_to_topic(spark, sf001).select(*cols).collect()}
    stream = streams.stream_ingest_responses(spark, sf001)
    assert {tuple(r) for r in stream.select(*cols).collect()} == batch
    assert stream.select("id").distinct().count() == stream.count()


def test_watermark_counts_close_hours_once(spark, sf001):
    got = streams.stream_counts_with_watermark(spark, sf001).collect()
    starts = [r["window_start"] for r in got]
    assert len(starts) == len(set(starts))
    for r in got:
        assert r["window_end"] - r["window_start"] == dt.timedelta(hours=1)
        assert r["messages"] > 0


def test_components_settle_on_a_long_chain(spark):
    # Made-up contact data: 300 ids in one chain, linked alternately by e-mail and phone.
    rows = [(f"n{i:04d}", f"m{i // 2}@x.org", f"555-{(i + 1) // 2:07d}") for i in range(300)]
    users = spark.createDataFrame(rows, "id string, email string, phone string")
    comp = identity.connected_components(users.select("id"), identity.contact_edges(users)).collect()
    assert {r["label"] for r in comp} == {"n0000"}
    assert len(comp) == 300
