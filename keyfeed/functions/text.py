"""Text keys for matching names and addresses across spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICU collation that compares text ignoring letter case and accents; canonically
# equivalent forms (composed or decomposed) and compatibility forms compare equal.
MATCH_COLLATION = "UNICODE_CI_AI"


def match_key(c) -> Column:
    """Text trimmed, inner white space collapsed, compared case- and accent-insensitively.

    Grouping or joining on this key treats ``"  Zoë "``, ``"ZOE"`` and a decomposed
    ``"Zoe\\u0308"`` as one value, entirely inside the JVM.
    """
    col = F.col(c) if isinstance(c, str) else c
    squeezed = F.regexp_replace(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.collate(squeezed, MATCH_COLLATION)


# Latin letters with accents, and what each is read as.
ACCENTED = "àáâãäåāăąçćčďèéêëēęěìíîïīłñńňòóôõöøōőřśšťùúûüūůűýÿžźżðþ"
PLAIN = "aaaaaaaaacccdeeeeeeeiiiiilnnnoooooooorsstuuuuuuuyyzzzdt"


def plain_name(c) -> Column:
    """Lower-case letters and digits of a name, without accents, spaces and punctuation."""
    bare = F.regexp_replace(F.lower(F.col(c) if isinstance(c, str) else c), r"(?U)[^\p{L}\p{N}]", "")
    return F.translate(bare, ACCENTED, PLAIN)


def likeness(a, b) -> Column:
    """1 for equal texts, down to 0 for texts with nothing in common; an initial is like its name.  Null if one is null."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    longer = F.greatest(F.length(a), F.length(b))
    initial = (F.least(F.length(a), F.length(b)) == 1) & (F.left(a, F.lit(1)) == F.left(b, F.lit(1)))
    return F.when(a == b, 1.0).when(initial, 0.9).otherwise(1 - F.levenshtein(a, b) / longer)
