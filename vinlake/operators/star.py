"""Star schema over the raw review layer.

Four dimensions (country, region, assessor, product) and one fact per raw row.  All
surrogate keys are hashes of the member's full natural key (see
:mod:`vinlake.functions.keys`), so

* the fact build is a plain projection of the raw rows - no lookup joins, no shuffle;
* a dimension build is one ``distinct`` (partial aggregation map-side, then one
  shuffle of distinct members only);
* incremental loads compute the same keys as full loads, and replaying a batch is a
  no-op for the insert-only dimension merge.

Natural-key text is kept exactly as stored except that ``''`` counts as null, so null
and empty never form two members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.functions.keys import blank_to_null, hash_key

WINE_NATURAL = ["variety", "winery", "designation"]
REGION_NATURAL = ["country", "province", "region_1", "region_2"]
TASTER_NATURAL = ["taster_name", "taster_twitter_handle"]

FACT_COLUMNS = [
    "review_key", "wine_key", "taster_key", "region_key", "price", "points",
    "description", "review_title",
]
FACT_CHECK_COLUMNS = [
    "variety", "winery", "designation", "taster_name", "taster_twitter", "country_name",
    "province", "region_1", "region_2",
]


def normalised(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Replace '' by null in the given natural-key columns."""
    return raw.withColumns({c: blank_to_null(c) for c in columns})


def country_key(country: str | Column = "country") -> Column:
    return hash_key(country)


def region_key(prefix: str = "") -> Column:
    return hash_key(*[f"{prefix}{c}" for c in REGION_NATURAL])


def taster_key(name: str = "taster_name", handle: str = "taster_twitter_handle") -> Column:
    return F.when(F.col(name).isNotNull() | F.col(handle).isNotNull(), hash_key(name, handle))


def wine_key() -> Column:
    return hash_key(*WINE_NATURAL)


def dim_country(raw: DataFrame) -> DataFrame:
    """One member per distinct non-null country."""
    return (
        normalised(raw.select("country"), ["country"])
        .where(F.col("country").isNotNull())
        .distinct()
        .select(country_key("country").alias("country_key"), F.col("country").alias("country_name"))
    )


def dim_region(raw: DataFrame) -> DataFrame:
    """One member per distinct (country, province, region_1, region_2), null country included.

    ``country_key`` links to :func:`dim_country`; it is computed, not looked up, so the
    build needs no join.  ``country_name`` repeats the member's country.
    """
    members = normalised(raw.select(*REGION_NATURAL), REGION_NATURAL).distinct()
    return members.select(
        region_key().alias("region_key"),
        F.when(F.col("country").isNotNull(), country_key("country")).alias("country_key"),
        F.col("country").alias("country_name"),
        "province", "region_1", "region_2",
    )


def dim_taster(raw: DataFrame) -> DataFrame:
    """One member per distinct (name, handle) pair where at least one is known."""
    members = (
        normalised(raw.select(*TASTER_NATURAL), TASTER_NATURAL)
        .where(F.col("taster_name").isNotNull() | F.col("taster_twitter_handle").isNotNull())
        .distinct()
    )
    return members.select(
        taster_key().alias("taster_key"),
        "taster_name",
        F.col("taster_twitter_handle").alias("taster_twitter"),
    )


def dim_wine(raw: DataFrame) -> DataFrame:
    """One member per distinct (variety, winery, designation); an all-null member may exist."""
    members = normalised(raw.select(*WINE_NATURAL), WINE_NATURAL).distinct()
    return members.select(wine_key().alias("wine_key"), *WINE_NATURAL)


def fact_reviews(raw: DataFrame, with_natural: bool = True) -> DataFrame:
    """One fact per raw row, keys computed from the row itself.

    ``review_key`` is the source id.  ``taster_key`` is null when both name and handle
    are missing; ``region_key`` is null when the country is missing.  With
    ``with_natural`` the row's natural values follow the eight stored columns, so a
    caller can check the keys or feed the reports without joining the dimensions.
    """
    cols = WINE_NATURAL + REGION_NATURAL + TASTER_NATURAL
    n = normalised(raw, cols)
    out = [
        F.col("id").alias("review_key"),
        wine_key().alias("wine_key"),
        taster_key().alias("taster_key"),
        F.when(F.col("country").isNotNull(), region_key()).alias("region_key"),
        F.col("price").cast("double").alias("price"),
        F.col("points").cast("long").alias("points"),
        "description",
        F.col("title").alias("review_title"),
    ]
    if with_natural:
        out += [
            *WINE_NATURAL,
            "taster_name",
            F.col("taster_twitter_handle").alias("taster_twitter"),
            F.col("country").alias("country_name"),
            "province", "region_1", "region_2",
        ]
    return n.select(*out)


def report_facts(raw: DataFrame, geo_join: str = "left") -> DataFrame:
    """Facts with product and geography attributes, as the reports read them.

    Equivalent to joining the fact to ``dim_wine`` (inner) and to ``dim_region`` and
    ``dim_country`` (``geo_join``), but computed as a projection of the raw rows, so no
    fact-sized join or shuffle is needed.  ``country`` and ``province`` come from the
    region member and are both null when the fact has no region.  With
    ``geo_join="inner"`` facts without a region are dropped.
    """
    if geo_join not in ("left", "inner"):
        raise ValueError("geo_join must be 'left' or 'inner'")
    f = fact_reviews(raw)
    # A fact has a region exactly when it has a country; testing the country keeps the
    # region hash out of plans that do not select it.
    has_region = F.col("country_name").isNotNull()
    if geo_join == "inner":
        f = f.where(has_region)
    return f.select(
        "review_key", "wine_key", "taster_key", "region_key", "price", "points",
        "description", "review_title", *WINE_NATURAL,
        F.col("country_name").alias("country"),
        F.when(has_region, F.col("province")).alias("province"),
    )


def join_star(fact: DataFrame, dim_wine_df: DataFrame, dim_region_df: DataFrame,
              dim_country_df: DataFrame, geo_join: str = "left") -> DataFrame:
    """The same rows as :func:`report_facts`, read from a stored star schema by joins.

    Used when only the stored tables are at hand.  Joins are left to the planner:
    adaptive execution broadcasts a dimension only when its measured size is small.
    """
    f = fact.select(*FACT_COLUMNS).join(dim_wine_df, "wine_key", "inner")
    region = dim_region_df.select("region_key", "country_key", "province")
    country = dim_country_df.select("country_key", F.col("country_name").alias("country"))
    f = f.join(region, "region_key", geo_join).join(country, "country_key", geo_join)
    return f.select(
        "review_key", "wine_key", "taster_key", "region_key", "price", "points",
        "description", "review_title", *WINE_NATURAL, "country", "province",
    )


def lookup(df: DataFrame, dim: DataFrame, on: list[str], key: str,
           dim_on: list[str] | None = None) -> DataFrame:
    """Left-join a dimension's surrogate key onto ``df`` by natural key, null-tolerantly.

    Natural-key columns match when equal or both missing (null and '' alike), which is
    how members are formed.  Needed only for sequence keys, which cannot be computed from
    the row; hashed keys make this join unnecessary.  The dimension is distinct on its
    natural key, so each row matches at most one member.
    """
    dim_on = dim_on or on
    right = dim.select(key, *[F.coalesce(F.col(d), F.lit("")).alias(f"_lk_{i}") for i, d in enumerate(dim_on)])
    left = df.withColumns({f"_lk_{i}": F.coalesce(F.col(c), F.lit("")) for i, c in enumerate(on)})
    return left.join(right, [f"_lk_{i}" for i in range(len(on))], "left").drop(
        *[f"_lk_{i}" for i in range(len(on))])


def sequence_keys(members: DataFrame, key: str = "wine_key") -> DataFrame:
    """Number the rows of ``members`` 1..n without a single-partition window.

    Rows are counted per partition, the counts turned into running offsets (one row
    per partition, so tiny), and each row gets offset + its position in its partition.
    ``members`` must be materialised (checkpointed or read from storage) so both passes
    see the same partitions.
    """
    pos = members.withColumn("_mid", F.monotonically_increasing_id())
    pos = pos.withColumns({
        "_part": F.shiftright(F.col("_mid"), 33),
        "_idx": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    counts = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(_running_window()) - F.col("_n")).alias("_offset"),
    )
    # One row per input partition: small by construction, so a broadcast is safe.
    out = pos.join(F.broadcast(offsets), "_part")
    return out.select(
        (F.col("_offset") + F.col("_idx") + 1).alias(key),
        *[c for c in members.columns if c != key],
    )


def _running_window():
    from pyspark.sql import Window

    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def new_members(batch_members: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Members of a batch whose key is not yet in the dimension (insert-only merge)."""
    return batch_members.join(existing.select(key), key, "left_anti")


def fact_faults(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Review keys whose stored facts differ from the expected ones, repeats counted.

    Facts are compared by a digest of all their columns, so no text is shuffled.
    """
    def side(facts: DataFrame, sign: int) -> DataFrame:
        digest = F.sha2(F.to_json(F.struct(*FACT_COLUMNS)), 256)
        return facts.select("review_key", digest.alias("digest"), F.lit(sign).alias("sign"))

    per_fact = side(expected, 1).unionByName(side(stored, -1)).groupBy("review_key", "digest").agg(
        F.count_if(F.col("sign") > 0).alias("e"), F.count_if(F.col("sign") < 0).alias("s"))
    per_key = per_fact.groupBy("review_key").agg(
        F.sum("e").alias("expected_facts"), F.sum("s").alias("stored_facts"),
        F.bool_or(F.col("e") != F.col("s")).alias("differs"))
    more, fewer = F.col("stored_facts") > F.col("expected_facts"), F.col("stored_facts") < F.col("expected_facts")
    return per_key.where("differs").select(
        "review_key", "expected_facts", "stored_facts",
        F.when(fewer, "missing").when(more, "surplus").otherwise("changed").alias("problem"))
