"""Column masking by reader role.

The owning role sees personal columns as stored; any other role sees a fixed token in
every row, null originals included.  The role is a literal, so Catalyst folds the
condition away and the plan is a plain projection.  Masking is applied in the
projection that defines the served view, so user filters run on masked values.
Masking a view does not protect the underlying files, and a bare name hash would be
guessable; readers of the files themselves need storage permissions, not this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = "***RESTRICTED***"


def mask(df: DataFrame, columns: list[str], role: str, allowed_roles: tuple[str, ...] = ("OWNER",),
         token: str = TOKEN) -> DataFrame:
    """``df`` with ``columns`` replaced by ``token`` unless ``role`` is allowed."""
    if role in allowed_roles:
        return df
    return df.withColumns({c: F.lit(token).cast(df.schema[c].dataType) for c in columns})


def serve_masked(df: DataFrame, view: str, columns: list[str], role: str,
                 allowed_roles: tuple[str, ...] = ("OWNER",)) -> DataFrame:
    """Register the masked projection as a temporary view and return it."""
    out = mask(df, columns, role, allowed_roles)
    out.createOrReplaceTempView(view)
    return out
