"""Natural-key normalisation and deterministic surrogate keys.

Surrogate keys are hashes of the full natural key, so the full load, the incremental
merge and the fact build all compute the same key for the same member without any
lookup join.  Each key part is encoded as ``<byte length>:<value>`` (``N`` for null)
before hashing, which makes the encoding prefix-free: ``("ab", "c")`` and
``("a", "bc")`` differ, and so do ``("x", None)`` and ``(None, "x")``.  The key is the
first 60 bits of the MD5 digest, a positive ``bigint``; collisions are checked by the
dimension key-uniqueness check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Treat the empty string as a missing value; all other text stays exact."""
    return F.nullif(as_col(c), F.lit(""))


def _encode_part(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.octet_length(c).cast("string"), F.lit(":"), c)
    )


def hash_key(*cols: str | Column) -> Column:
    """A 60-bit surrogate key of the given natural-key columns (nulls allowed)."""
    encoded = F.concat(*[_encode_part(as_col(c).cast("string")) for c in cols])
    return F.conv(F.substring(F.md5(encoded), 1, 15), 16, 10).cast("long")


def hash_key_sql(*exprs: str) -> str:
    """The same key as :func:`hash_key`, in DuckDB SQL (``strlen`` counts UTF-8 bytes)."""
    parts = [
        f"CASE WHEN {e} IS NULL THEN 'N' ELSE CAST(strlen({e}) AS VARCHAR) || ':' || {e} END"
        for e in exprs
    ]
    return "(('0x' || substr(md5(" + " || ".join(parts) + "), 1, 15))::BIGINT)"
