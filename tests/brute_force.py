"""Row-at-a-time Python versions of the ingest and decode rules, to check the Spark jobs.

They read the landed tables with pyarrow and apply each rule with the standard
``json`` module, so they share no code or JSON path with the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import pyarrow.parquet as pq

UUID_RE = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
LEAVES = [
    ("gender",), ("name", "first"), ("name", "last"),
    ("location", "street", "number"), ("location", "street", "name"),
    ("location", "city"), ("location", "state"), ("location", "country"),
    ("location", "postcode"), ("email",), ("login", "username"), ("dob", "date"),
    ("registered", "date"), ("phone",), ("picture", "medium"),
]
_MISSING = object()


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(name)


def strict_loads(text: str):
    return json.loads(text, parse_constant=_reject_constant)


def leaf(obj, path):
    cur = obj
    for p in path:
        if not isinstance(cur, dict) or p not in cur:
            return _MISSING
        cur = cur[p]
    return cur


def as_text(v):
    if v is None or v is _MISSING:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def derived_id(seq: int, namespace: str = "users_created") -> str:
    h = hashlib.md5(f"{namespace}:{seq}".encode()).hexdigest()
    return f"{h[0:8]}-{h[8:12]}-4{h[13:16]}-8{h[17:20]}-{h[20:32]}"


def _micros(t: dt.datetime) -> int:
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def ingest(folder: str) -> dict[int, dict]:
    """fetch_seq -> {reason, run_id, fetched_at, status, record fields (when accepted)}."""
    runs = {r["run_id"]: r for r in rows(folder, "ingest_runs")}
    out = {}
    for r in rows(folder, "api_responses"):
        seq = r["fetch_seq"]
        if seq in out:
            continue
        res = {"run_id": r["run_id"], "fetched_at": r["fetched_at"], "status": r["status"],
               "reason": None, "post_code_raw": _MISSING}
        out[seq] = res
        run = runs.get(r["run_id"])
        if run is None or not (_micros(run["started_at"]) <= _micros(r["fetched_at"])
                               < _micros(run["started_at"]) + run["window_s"] * 1_000_000):
            res["reason"] = "late"
            continue
        if r["status"] is None or 400 <= r["status"] <= 599:
            res["reason"] = "http_error"
            continue
        try:
            body = strict_loads(r["body"]) if r["body"] is not None else _MISSING
        except ValueError:
            body = _MISSING
        if body is _MISSING:
            res["reason"] = "malformed_body"
            continue
        results = body.get("results") if isinstance(body, dict) else None
        if not isinstance(results, list) or not results or results[0] is None or results[0] == {}:
            res["reason"] = "empty_results"
            continue
        p = results[0]
        if any(leaf(p, path) is _MISSING for path in LEAVES):
            res["reason"] = "missing_field"
            continue

        def t(*path):
            return as_text(leaf(p, path))

        def part(*path):
            v = t(*path)
            return "None" if v is None else v

        res.update({
            "id": derived_id(seq),
            "first_name": t("name", "first"), "last_name": t("name", "last"),
            "gender": t("gender"),
            "address": f"{part('location', 'street', 'number')} {part('location', 'street', 'name')}, "
                       f"{part('location', 'city')}, {part('location', 'state')}, "
                       f"{part('location', 'country')}",
            "post_code": t("location", "postcode"), "email": t("email"),
            "username": t("login", "username"), "dob": t("dob", "date"),
            "registered_date": t("registered", "date"), "phone": t("phone"),
            "picture": t("picture", "medium"),
        })
        res["post_code_raw"] = leaf(p, ("location", "postcode"))
        res["country"] = t("location", "country")
    return out


WIRE = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
        "dob", "registered_date", "phone", "picture"]


def decode_value(value: bytes | None) -> dict:
    """Decoded fields and reason of one message value; ``open`` marks undecided cases."""
    out = {f: None for f in WIRE}
    out["open"] = False
    if value is None:
        out["reason"] = "null_value"
        return out
    text = value.decode("utf-8", errors="replace")
    try:
        obj, end = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(text.lstrip(" \t\n\r"))
        rest = text.lstrip(" \t\n\r")[end:]
        if rest.strip(" \t\n\r"):
            out["open"] = True
    except ValueError:
        obj = _MISSING
    if not isinstance(obj, dict):
        out["reason"] = "malformed"
        return out
    for f in WIRE:
        v = obj.get(f)
        if isinstance(v, (dict, list)) or isinstance(v, float):
            out["open"] = out["open"] or v is not None and f != "id"
        out[f] = as_text(v)
    written = out["id"]
    if written is None:
        out["reason"] = "null_key"
        return out
    out["id"] = written.lower()
    out["written_id"] = written
    out["reason"] = None if UUID_RE.fullmatch(out["id"]) else "bad_key"
    return out


def decode(folder: str) -> dict[tuple[int, int], dict]:
    out = {}
    for r in rows(folder, "topic_messages"):
        d = decode_value(r["value"])
        d["timestamp"] = r["timestamp"]
        d["value"] = r["value"]
        out[(r["partition"], r["offset"])] = d
    return out


def latest(decoded: dict) -> dict[str, dict]:
    """Per id, the accepted message greatest in (timestamp, partition, offset)."""
    best = {}
    for (p, o), d in decoded.items():
        if d["reason"] is not None:
            continue
        k = (_micros(d["timestamp"]), p, o)
        cur = best.get(d["id"])
        if cur is None or k > cur[0]:
            best[d["id"]] = (k, d)
    return {i: d for i, (k, d) in best.items()}


def accepted_history(decoded: dict) -> dict[str, list[dict]]:
    """Per id, its accepted messages ordered by (timestamp, partition, offset)."""
    out = {}
    for (p, o), d in decoded.items():
        if d["reason"] is None:
            out.setdefault(d["id"], []).append(dict(d, partition=p, offset=o))
    for msgs in out.values():
        msgs.sort(key=lambda d: (_micros(d["timestamp"]), d["partition"], d["offset"]))
    return out


VALUES = ["first_name", "last_name", "gender", "address", "post_code", "email", "username",
          "registered_date", "phone", "picture"]
