"""Ingest transforms: landed API responses to flat profile records.

A response is accepted when its run window admits it, its HTTP status is good, its
body is exactly one JSON value whose ``results`` array starts with a non-empty
profile, and every leaf the record needs is present.  Each test is a column
expression, so the whole classification is one narrow projection over the
responses; the profile stays a variant until it is flattened, which keeps
"absent" apart from "null" and a numeric post code apart from a text one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed.functions import address as addr
from keyfeed.functions import ids
from keyfeed.functions import json as js

# Refusal reasons of the ingest, in the order they are tested (the first that applies wins).
INGEST_REASONS = ["late", "http_error", "malformed_body", "empty_results", "missing_field"]

# Leaves of a profile that must be present (each may be JSON null).
REQUIRED_LEAVES = [
    "$.gender",
    "$.name.first", "$.name.last",
    "$.location.street.number", "$.location.street.name",
    "$.location.city", "$.location.state", "$.location.country", "$.location.postcode",
    "$.email",
    "$.login.username",
    "$.dob.date",
    "$.registered.date",
    "$.phone",
    "$.picture.medium",
]

# Wire field -> leaf of the profile it is copied from; id and address are built.
FIELD_LEAVES = {
    "first_name": "$.name.first",
    "last_name": "$.name.last",
    "gender": "$.gender",
    "post_code": "$.location.postcode",
    "email": "$.email",
    "username": "$.login.username",
    "dob": "$.dob.date",
    "registered_date": "$.registered.date",
    "phone": "$.phone",
    "picture": "$.picture.medium",
}

# Leaves joined into the address, in order: number, street, city, state, country.
ADDRESS_LEAVES = [
    "$.location.street.number", "$.location.street.name",
    "$.location.city", "$.location.state", "$.location.country",
]

DEFAULT_NAMESPACE = "users_created"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def failed_status(status="status") -> Column:
    """True for a transport error (null status) or an HTTP status from 400 to 599."""
    s = _col(status)
    return s.isNull() | s.between(400, 599)


def drop_failed_responses(df: DataFrame, status: str = "status") -> DataFrame:
    """Keep responses whose request completed with a status outside 400-599."""
    return df.filter(~failed_status(status))


def parse_response(df: DataFrame, body: str = "body", out: str = "parsed") -> DataFrame:
    """Add ``out``: the body as a variant, null unless it is exactly one JSON value.

    Build the result inside ``keyfeed.session.last_duplicate_key_wins``.
    """
    return df.withColumn(out, js.exact_variant(body))


def first_result_of(parsed) -> Column:
    """Element 0 of ``results`` as a variant; SQL null when there is none."""
    return js.get_variant(parsed, "$.results[0]")


def first_result(df: DataFrame, parsed: str = "parsed", out: str = "profile") -> DataFrame:
    """Add ``out``: element 0 of the body's ``results`` array, discarding any others."""
    return df.withColumn(out, first_result_of(parsed))


def empty_results(parsed, profile) -> Column:
    """Body not an object, ``results`` not a non-empty array, or a null or empty first result."""
    return (~js.is_object(parsed)) | _col(profile).isNull() | js.is_json_null(profile) \
        | js.is_empty_object(profile)


def has_leaves(profile, leaves=REQUIRED_LEAVES) -> Column:
    """True when every leaf is present (JSON null counts as present)."""
    p = _col(profile)
    cond = F.lit(True)
    for path in leaves:
        cond = cond & js.get_variant(p, path).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, profile: str = "profile", leaves=REQUIRED_LEAVES) -> DataFrame:
    """Keep profiles in which every required leaf is present, null leaves included."""
    return df.filter(has_leaves(profile, leaves))


def within_window(fetched_at, started_at, window_s) -> Column:
    """True when the fetch started in ``[started_at, started_at + window_s seconds)``."""
    f = F.unix_micros(_col(fetched_at))
    s = F.unix_micros(_col(started_at))
    return F.coalesce((f >= s) & (f < s + _col(window_s).cast("long") * 1_000_000), F.lit(False))


def bounded_ingest(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep responses of known runs that started within their run's fetch window."""
    r = runs.select("run_id", "started_at", "window_s")
    return (responses.join(r, "run_id", "inner")
            .filter(within_window("fetched_at", "started_at", "window_s"))
            .drop("started_at", "window_s"))


def assign_id(df: DataFrame, seq: str = "fetch_seq", namespace: str = DEFAULT_NAMESPACE,
              out: str = "id") -> DataFrame:
    """Add a replay-safe id per record, derived from ``namespace`` and ``seq``."""
    return df.withColumn(out, ids.derived_uuid(namespace, seq))


def leaf_text(profile, path: str, body=None) -> Column:
    """A leaf of a profile as text; ``body`` is the response it came in, for the digits of long numbers."""
    return js.get_text(profile, path, body, "$.results[0]" + path[1:])


def address_of(profile, body=None) -> Column:
    """The composed address of a profile, missing parts written as ``None``."""
    parts = [leaf_text(profile, p, body) for p in ADDRESS_LEAVES]
    return addr.format_address(*parts)


def profile_fields(profile, body=None) -> dict[str, Column]:
    """The ten copied fields and the address of a profile, as text, in wire order."""
    out = {}
    for name in ["first_name", "last_name", "gender"]:
        out[name] = leaf_text(profile, FIELD_LEAVES[name], body)
    out["address"] = address_of(profile, body)
    for name in ["post_code", "email", "username", "dob", "registered_date", "phone", "picture"]:
        out[name] = leaf_text(profile, FIELD_LEAVES[name], body)
    return out


def flatten_profile(df: DataFrame, profile: str = "profile", keep=()) -> DataFrame:
    """Project a profile variant into the flat record fields (without the id)."""
    fields = profile_fields(profile)
    return df.select(*keep, *[c.alias(n) for n, c in fields.items()])


def ingest_reason(in_window, status, body, parsed, profile) -> Column:
    """The first refusal reason that applies, or null for an accepted response.

    A profile with all required leaves cannot be an empty object, so the (costlier)
    emptiness test only runs on profiles that already miss a leaf.
    """
    p = _col(profile)
    return (F.when(~_col(in_window), "late")
            .when(failed_status(status), "http_error")
            .when(_col(body).isNull() | _col(parsed).isNull(), "malformed_body")
            .when((~js.is_object(parsed)) | p.isNull() | js.is_json_null(p), "empty_results")
            .when(has_leaves(p), F.lit(None).cast("string"))
            .when(js.is_empty_object(p), "empty_results")
            .otherwise("missing_field"))


def classify_responses(responses: DataFrame, runs: DataFrame,
                       namespace: str = DEFAULT_NAMESPACE, dedupe: bool = True, keep=()) -> DataFrame:
    """Every response with its first refusal reason and, when accepted, its record.

    Columns: fetch_seq, run_id, fetched_at, status, reason, id and the eleven other
    wire fields (null when refused), and ``post_code_json``, the post code as JSON
    text so that publishing keeps its JSON type.  ``keep`` names further columns to carry along.

    The runs table joins by broadcast when it is proven small, otherwise by shuffle.
    Each body is parsed once (``keyfeed.session.materialize``), even when callers
    filter on the reason.  Copies of a fetch_seq are removed after parsing, so the
    shuffle carries flat records rather than bodies.
    """
    from keyfeed.session import broadcast_if_small, last_duplicate_key_wins, materialize, spread

    spark = responses.sparkSession
    side = broadcast_if_small(runs.select(
        "run_id", F.col("started_at").alias("_start"), F.col("window_s").alias("_window")))
    joined = spread(responses).join(side, "run_id", "left")
    base = ["fetch_seq", "run_id", "fetched_at", "status", *keep]
    with last_duplicate_key_wins(spark):
        step1 = materialize(
            joined, base + ["body"],
            _in_window=within_window("fetched_at", "_start", "_window"),
            _parsed=js.exact_variant("body"))
        step2 = materialize(step1, base + ["body", "_in_window", "_parsed"],
                            _profile=first_result_of("_parsed"))
        reason = ingest_reason("_in_window", "status", "body", "_parsed", "_profile")
        step3 = materialize(step2, base + ["body", "_profile"], reason=reason)
        fields = profile_fields("_profile", "body")
        ok = F.col("reason").isNull()
        postcode = js.get_variant("_profile", FIELD_LEAVES["post_code"])
        out = step3.select(
            *base, "reason",
            F.when(ok, ids.derived_uuid(namespace, "fetch_seq")).alias("id"),
            *[F.when(ok, c).alias(n) for n, c in fields.items()],
            F.when(ok, F.when(js.type_name(postcode) == "number", fields["post_code"]).otherwise(F.to_json(postcode))).alias("post_code_json"),
            F.when(ok, js.get_text("_profile", "$.location.country")).alias("_country"),
            F.when(ok, js.type_name(postcode)).alias("_post_code_type"),
        )
    if dedupe:
        # Rows that share a fetch_seq are landed copies, equal in every column, so a
        # distinct over the flat record removes them with a hash aggregate (no sort).
        out = out.distinct()
    return out


def split_rejects(df: DataFrame, reasons=INGEST_REASONS, reason: str = "reason",
                  name: str = "rejects"):
    """Split rows into (accepted, rejected) by a reason column, and count per reason.

    The counts are gathered with ``observe`` by the first action over the accepted
    rows, so no extra pass is needed; read them from the returned ``Observation``.
    """
    from pyspark.sql import Observation

    obs = Observation(f"{name}_{uuid.uuid4().hex}")
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(reason).isNull()).alias("accepted")]
    aggs += [F.count_if(F.col(reason) == r).alias(r) for r in reasons]
    observed = df.observe(obs, *aggs)
    return (observed.filter(F.col(reason).isNull()),
            df.filter(F.col(reason).isNotNull()), obs)
