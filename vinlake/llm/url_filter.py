"""URL verdicts from host rules and from trust and distrust spread over the link graph.

A rule names a host (its subdomains included) and the start of a path; the longest rule that
fits decides.  Pages without a rule are judged by their host's standing: personalised PageRank
spreads trust from hosts with allowed pages along links, and distrust from wholly blocked
hosts against them (who links to a bad host is suspect).  Blocked hosts pass on no trust, and
trusted ones no distrust.  A host is blocked when its distrust
exceeds its trust by more than ``MARGIN`` times the rank an average host would have.

A link is an absolute or protocol-relative ``href`` or ``src`` to another host, and each
subdomain links to the domain above it and back if both occur.  Null URLs and URLs without
``://`` have an empty host and path, no rule and the verdict ``allow``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.llm.storage import stored
from vinlake.sources.tables import read_table


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]

DAMPING = 0.85
ROUNDS = 15
ROUNDS_STORED = 5
MARGIN = 1.0
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (size, rule, verdict), or null."""
    fits = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
               F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                        F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    return F.array_max(F.array_compact(F.array(*fits))) if fits else F.lit(None).cast(
        "struct<size:int,rule:string,verdict:string>")


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct links (source, target) between hosts."""
    named = (pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1)))
                          .alias("target"))
             .select(F.col("host").alias("source"), F.translate("target", UPPER, LOWER).alias("target")))
    above = (hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]*\.(.+)$", 1).alias("target"))
             .join(hosts.select(F.col("host").alias("target")), "target", "left_semi")
             .select("source", "target"))
    back = above.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return named.unionByName(above).unionByName(back).where("source <> target and source <> ''").distinct()


def standing(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """(host, trust, distrust) after ``ROUNDS`` rounds from the seeds in ``hosts``.

    ``hosts`` has host, trusted and blocked; the ranks of each kind sum to at most 1.
    """
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    passes = lambda rows, barred: rows.join(hosts.where(barred).select(F.col("host").alias("source")), "source",
                                            "left_anti")
    ways = passes(links, "blocked").select(F.lit("trust").alias("kind"), "source", "target").unionByName(
        passes(back, "trusted").select(F.lit("distrust").alias("kind"), "source", "target"))
    degrees = ways.groupBy("kind", "source").agg(F.count("*").alias("degree"))
    ways = stored(ways.join(degrees, ["kind", "source"]), "host-links")
    seeds = (hosts.where("trusted").select(F.lit("trust").alias("kind"), "host")
             .unionByName(hosts.where("blocked").select(F.lit("distrust").alias("kind"), "host")))
    sizes = seeds.groupBy("kind").agg(F.count("*").alias("n"))
    start = stored(seeds.join(F.broadcast(sizes), "kind").select("kind", "host", (1 / F.col("n")).alias("rank")),
                   "host-seeds")
    kept = start.select("kind", "host", ((1 - DAMPING) * F.col("rank")).alias("rank"))
    ranks = start
    for n in range(1, ROUNDS + 1):
        passed = (ways.join(ranks.withColumnRenamed("host", "source"), ["kind", "source"])
                  .select("kind", F.col("target").alias("host"), (DAMPING * F.col("rank") / F.col("degree")).alias("rank")))
        ranks = passed.unionByName(kept).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if n % ROUNDS_STORED == 0:
            ranks = stored(ranks, "host-ranks")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    return ranks.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))


def judged_pages(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, trust, distrust."""
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    ruled = pages.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    whole = fitting_rule(F.col("host"), F.lit("/"), rules)["verdict"]
    hosts = stored(ruled.where("host <> ''").groupBy("host")
                   .agg(F.max(F.coalesce(F.col("found.verdict") == "allow", F.lit(False))).alias("trusted"))
                   .withColumn("blocked", F.coalesce(whole == "block", F.lit(False)) & ~F.col("trusted")), "hosts")
    ranks = standing(host_links(pages, hosts), hosts)
    average = 1 / max(1, hosts.count())
    suspects = ranks.withColumn("suspect", F.col("distrust") - F.col("trust") > MARGIN * average)
    return (ruled.drop("html").join(suspects, "host", "left")
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("suspect"), "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to crawl or keep each page, by rule or by its host's standing."""
    return judged_pages(read_table(spark, source_dir, "pages"))
