import json

import pytest

import brute_force as bf
from keyfeed.plans import history, ingest, load, users, topic_health


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, bf.accepted_history(bf.decode(folder))


def test_profile_field_changes(spark, case):
    sf001, hist = case
    want = {}
    for i, msgs in hist.items():
        for prev, cur in zip(msgs, msgs[1:]):
            for c in bf.VALUES:
                if prev[c] != cur[c]:
                    n, _ = want.get((i, c), (0, None))
                    want[(i, c)] = (n + 1, cur["timestamp"])
    got = {(r["id"], r["column_name"]): (r["changes"], r["last_changed_at"])
           for r in history.profile_field_changes(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert bf._micros(got[k][1].replace(tzinfo=want[k][1].tzinfo)) == bf._micros(want[k][1])


def test_user_history_versions(spark, case):
    sf001, hist = case
    want = {}
    for i, msgs in hist.items():
        versions = []
        for m in msgs:
            state = tuple(m[c] for c in bf.VALUES)
            if not versions or versions[-1][0] != state:
                versions.append((state, m["timestamp"]))
        for n, (state, t) in enumerate(versions, 1):
            nxt = versions[n][1] if n < len(versions) else None
            want[(i, n)] = (state, bf._micros(t), nxt and bf._micros(nxt), n == len(versions))
    got = {}
    for r in history.user_history_versions(spark, sf001).collect():
        got[(r["id"], r["version"])] = (
            tuple(r[c] for c in bf.VALUES), bf._micros(r["valid_from"]),
            r["valid_to"] and bf._micros(r["valid_to"]), r["is_current"])
    assert got == want


def test_null_overwrites(spark, case):
    sf001, hist = case
    want = {}
    for i, msgs in hist.items():
        win = msgs[-1]
        for c in bf.VALUES:
            if win[c] is None:
                earlier = [m for m in msgs[:-1] if m[c] is not None]
                if earlier:
                    want[(i, c)] = (earlier[-1][c], bf._micros(earlier[-1]["timestamp"]))
    got = {(r["id"], r["column_name"]): (r["lost_value"], bf._micros(r["lost_at"]))
           for r in history.null_overwrites(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_table_vs_topic_diff(spark, request, which):
    sf001 = request.getfixturevalue(which)
    stored = {}
    for r in bf.rows(sf001, "stored_users"):
        k = r["id"].lower()
        if k not in stored or r["written_at"] > stored[k]["written_at"]:
            stored[k] = r
    topic = bf.latest(bf.decode(sf001))
    want = {}
    for k in set(stored) | set(topic):
        if k not in topic:
            want[k] = ("only_table", [])
        elif k not in stored:
            want[k] = ("only_topic", [])
        else:
            diff = sorted(c for c in bf.VALUES if stored[k][c] != topic[k][c])
            want[k] = ("changed", diff) if diff else ("same", [])
    got = {r["id"]: (r["status"], list(r["changed_columns"]))
           for r in users.table_vs_topic_diff(spark, sf001).collect()}
    assert got == want


def _split(a):
    if a is None:
        return (None,) * 5
    parts = a.split(", ")
    if len(parts) < 4:
        return (None,) * 5
    line = ", ".join(parts[:-3])
    num, _, street = line.partition(" ")
    out = (num, street if " " in line else None, parts[-3], parts[-2], parts[-1])
    return tuple(None if x == "None" else x for x in out)


def test_split_addresses(spark, sf001):
    got = users.split_addresses(spark, sf001).collect()
    assert len(got) == len(bf.latest(bf.decode(sf001)))
    for r in got:
        assert (r["street_number"], r["street"], r["city"], r["state"], r["country"]) == _split(r["address"])


def test_split_address_edge_cases(spark):
    from pyspark.sql import functions as F
    from keyfeed.functions.address import split_address
    cases = ["12 Mill Lane, Easton, Northshire, Examplia", "12B Mill, Lane, None, N, C", "12, a, b, c",
             "a, b, c", None, "None Mill Lane, None, None, None", "Flat 3 x y, 4 Row, C, S, K"]
    df = spark.createDataFrame([(c,) for c in cases], "address string")
    parts = split_address("address")
    got = df.select("address", *[parts[k].alias(k) for k in
                                  ["street_number", "street", "city", "state", "country"]]).collect()
    for r in got:
        assert tuple(r)[1:] == _split(r["address"])


def test_schema_drift_fields(spark, sf001):
    present, nulls, total = {}, {}, 0
    for r in bf.rows(sf001, "topic_messages"):
        if r["value"] is None:
            continue
        try:
            obj, _ = json.JSONDecoder().raw_decode(r["value"].decode("utf-8", "replace").lstrip(" \t\n\r"))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        total += 1
        for k, v in obj.items():
            present[k] = present.get(k, 0) + 1
            nulls[k] = nulls.get(k, 0) + (v is None)
    got = {r["name"]: r for r in topic_health.schema_drift_fields(spark, sf001).collect()}
    assert set(got) == set(present) | set(bf.WIRE)
    for k, r in got.items():
        assert (r["present"], r["null_valued"], r["absent"], r["expected"]) == (
            present.get(k, 0), nulls.get(k, 0), total - present.get(k, 0), k in bf.WIRE)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_response_bodies(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["fetch_seq"]: r for r in ingest.parse_response_bodies(spark, folder).collect()}
    seen = set()
    for row in bf.rows(folder, "api_responses"):
        if row["fetch_seq"] in seen:
            continue
        seen.add(row["fetch_seq"])
        try:
            v = bf.strict_loads(row["body"]) if row["body"] is not None else None
            ok = row["body"] is not None
        except ValueError:
            ok, v = False, None
        n = len(v["results"]) if ok and isinstance(v, dict) and isinstance(v.get("results"), list) else None
        first = None
        if n:
            first = v["results"][0]
            first = None if first is None else json.dumps(first, separators=(",", ":"), ensure_ascii=False)
        g = got[row["fetch_seq"]]
        assert (g["status"], g["parsed"], g["n_results"], g["first_result"]) == (row["status"], ok, n, first)
    assert len(got) == len(seen)


def test_republished_messages_decode_to_the_stored_rows(spark, odd):
    from keyfeed import schemas
    from keyfeed.operators import messages as msg
    from pyspark.sql import functions as F

    out = load.republish_users_to_topic(spark, odd)
    rows = out.select("value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                      F.current_timestamp().alias("timestamp"))
    dec = msg.decode_json(rows).collect()
    stored = bf.rows(odd, "stored_users")
    assert out.count() == len(stored)
    want = sorted((tuple(r["id"].lower() if c == "id" else r[c] for c in schemas.TABLE_COLUMNS)
                   for r in stored), key=repr)
    got = sorted((tuple(r[c] for c in schemas.TABLE_COLUMNS) for r in dec), key=repr)
    assert got == want
    valid = {r["id"].lower() for r in stored if bf.UUID_RE.fullmatch(r["id"].lower())}
    assert {r["id"] for r in dec if r["reason"] is None} == valid


def test_history_does_not_depend_on_slice_width(spark, sf001):
    one = sorted(tuple(r) for r in history.user_history_versions(spark, sf001, 3600).collect())
    fine = sorted(tuple(r) for r in history.user_history_versions(spark, sf001, 60).collect())
    wide = sorted(tuple(r) for r in history.user_history_versions(spark, sf001, 86400 * 30).collect())
    assert one == fine == wide
