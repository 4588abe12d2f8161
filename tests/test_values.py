"""Values of single steps, of long numbers and of inferred schemas, against plain Python."""

import json

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from keyfeed import schemas
from keyfeed.operators import keys
from keyfeed.operators import messages as msg
from keyfeed.operators import responses as resp
from keyfeed.plans import ingest, load, persons, response_schema, steps
from keyfeed.sources import landed

LONG = "12345678901234567890123456789012345678901"


def parsed_bodies(folder):
    """fetch_seq -> the body of good responses that are one JSON value."""
    out = {}
    for r in bf.rows(folder, "api_responses"):
        if r["status"] is not None and not 400 <= r["status"] <= 599 and r["body"] is not None:
            try:
                out[r["fetch_seq"]] = bf.strict_loads(r["body"])
            except ValueError:
                pass
    return out


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_body_steps_give_the_parsed_values(spark, name, request):
    folder = request.getfixturevalue(name)
    bodies = parsed_bodies(folder)
    assert {r.fetch_seq: json.loads(r.parsed_json) for r in steps.parse_response(spark, folder).collect()} == bodies
    first = {s: b["results"][0] for s, b in bodies.items() if isinstance(b, dict) and isinstance(b.get("results"), list) and b["results"] and b["results"][0]}
    assert {r.fetch_seq: json.loads(r.profile_json) for r in steps.first_result(spark, folder).collect()} == first
    complete = {s for s, p in first.items() if all(bf.leaf(p, path) is not bf._MISSING for path in bf.LEAVES)}
    assert {r.fetch_seq for r in steps.drop_incomplete(spark, folder).collect()} == complete


def test_message_steps_give_the_decoded_values(spark, odd):
    full = {(r.partition, r.offset): r for r in load.decode_topic_messages(spark, odd).collect()}
    raw = {(r["partition"], r["offset"]): r["value"] for r in bf.rows(odd, "topic_messages")}
    assert {(r.partition, r.offset): r.text for r in steps.decode_text(spark, odd).collect()} == {
        k: None if v is None else v.decode("utf-8", "replace") for k, v in raw.items()}
    expanded = {(r.partition, r.offset): r for r in steps.expand_struct(spark, odd).collect()}
    assert expanded.keys() == full.keys()
    assert all(r[c] == full[k][c] for k, r in expanded.items() for c in schemas.WIRE_FIELDS)
    checked = {(r.partition, r.offset): (r.id, r.reason) for r in steps.validate_key(spark, odd).collect()}
    assert checked == {k: (r.id, r.reason) for k, r in full.items() if r.reason not in ("null_value", "malformed")}
    assert {reason for _, reason in checked.values()} == {None, "null_key", "bad_key"}
    want = sorted((tuple(r[c] for c in schemas.TABLE_COLUMNS) for r in full.values() if r.reason is None), key=repr)
    assert sorted((tuple(r) for r in steps.conform_columns(spark, odd).collect()), key=repr) == want


def test_absent_columns_become_typed_nulls(spark):
    row = keys.conform_columns(spark.createDataFrame([("7", 1)], "email string, extra int"), schemas.TABLE_SCHEMA)
    assert row.schema == schemas.TABLE_SCHEMA and row.first().asDict() == dict.fromkeys(schemas.TABLE_COLUMNS) | {"email": "7"}


def test_long_integers_keep_their_digits(spark):
    # A profile made up for the test, with numbers longer than Spark's parsed ones.
    profile = {"gender": "x", "name": {"first": "A", "last": "B"}, "location": {
        "street": {"number": int(LONG), "name": "S"}, "city": "C", "state": "T", "country": "U", "postcode": -int(LONG)},
        "email": "1.5E10", "login": {"username": "u"}, "dob": {"date": "d"}, "registered": {"date": "r"}, "phone": 5, "picture": {"medium": "m"}}
    time = F.lit("2025-03-03").cast("timestamp")
    responses = spark.createDataFrame([(1, 1, 200, json.dumps({"results": [profile]}), 5)], "fetch_seq long, run_id long, status int, body string, elapsed_ms int")
    runs = spark.createDataFrame([(1, 60)], "run_id long, window_s int").withColumn("started_at", time)
    done = resp.classify_responses(responses.withColumn("fetched_at", time), runs)
    row = done.first()
    assert (row.post_code, row.address, row.email) == ("-" + LONG, f"{LONG} S, C, T, U", "1.5E10")
    message = ingest.wire_messages(done)
    assert json.loads(message.first().value)["post_code"] == -int(LONG)
    assert msg.decode_json(message).first().post_code == "-" + LONG


@pytest.mark.parametrize("name", ["tiny", "odd"])
def test_inferred_schema_counts_every_value(spark, name, request):
    folder = request.getfixturevalue(name)
    want, seen = {}, set()
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}

    def visit(value, path, r):
        values, responses = want.setdefault((path, kinds[type(value)]), [[], {}])
        values.append(1)
        responses[r["fetch_seq"]] = r["fetched_at"].replace(tzinfo=None)
        for inner, step in ([(v, f".{k}") for k, v in value.items()] if isinstance(value, dict) else [(v, "[]") for v in value] if isinstance(value, list) else []):
            visit(inner, path + step, r)

    for r in bf.rows(folder, "api_responses"):
        if r["fetch_seq"] not in seen and r["body"] is not None:
            seen.add(r["fetch_seq"])
            try:
                visit(bf.strict_loads(r["body"]), "$", r)
            except ValueError:
                pass
    got = {(r.path, r.json_type): (r.value_count, r.responses, r.first_seen, r.last_seen) for r in response_schema.infer_response_schema(spark, folder).collect()}
    assert got == {k: (len(v), len(t), min(t.values()), max(t.values())) for k, (v, t) in want.items()}


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_persons_agree_with_held_out_verdicts(spark, name, request):
    folder = request.getfixturevalue(name)
    table = persons.build_person_table(spark, folder).collect()
    person = {n: r.person_no for r in table for n in r.signup_nos}
    signups = {r["signup_no"]: r for r in bf.rows(folder, "signups")}
    assert person.keys() == signups.keys() and sum(len(r.signup_nos) for r in table) == len(signups)
    verdicts = [v for v in bf.rows(folder, "reviewed_pairs") if v["pair_no"] % 5 == 0 and v["same_person"] is not None and {v["left_no"], v["right_no"]} <= person.keys()]
    together = {kind: [person[v["left_no"]] == person[v["right_no"]] for v in verdicts if v["same_person"] == kind] for kind in (True, False)}
    assert sum(together[True]) >= 0.8 * len(together[True]) and sum(together[False]) <= 0.08 * len(together[False])
    for r in table:
        own = sorted((signups[n] for n in r.signup_nos), key=lambda s: (s["fetched_at"], s["signup_no"]), reverse=True)
        assert r.person_no == min(r.signup_nos) and r.signup_nos == sorted(r.signup_nos)
        for c in persons.PERSON_COLUMNS:
            assert r[c] == next((s[c] for s in own if s[c] is not None), None)


def test_without_verdicts_every_sign_up_is_a_person(spark, tiny):
    signups, verdicts = landed.read_table(spark, tiny, "signups"), landed.read_table(spark, tiny, "reviewed_pairs")
    groups = persons.group_persons(signups, verdicts.limit(0))
    assert groups.where("id <> label").isEmpty() and groups.count() == signups.count()
