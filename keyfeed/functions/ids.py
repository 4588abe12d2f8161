"""Record keys: replay-safe ids for fetched records and UUID validation.

A fetched record needs a fresh id, but a random UUID changes when a task or a
micro-batch is retried.  The id is therefore derived from the fetch: the MD5 of
``<namespace>:<sequence>`` laid out in the 8-4-4-4-12 shape of a version-4 UUID.
Equal inputs give equal ids on every run, and distinct sequences give distinct ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case 8-4-4-4-12 hex digits with hyphens; \z so a final newline does not match.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def derived_uuid(namespace: str, sequence) -> Column:
    """UUID-shaped id from the MD5 of ``namespace:sequence`` (version digit 4, variant digit 8)."""
    seq = F.col(sequence) if isinstance(sequence, str) else sequence
    h = F.md5(F.concat(F.lit(namespace + ":"), seq.cast("string")))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-8"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def is_uuid_text(c) -> Column:
    """True when the text is exactly a lower-case UUID; false for null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))
