"""Page filtering by URL rules and by the links between hosts.

Rules judge the pages that they fit.  Other pages are judged by their host's
neighbours: trust flows from hosts that rules allow along links, as good sites
link to good ones, and distrust flows from blocked hosts against the links, to
those that link to them.  Both are personalised PageRanks over host edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kwhouse.llm.common import Steps, materialize, remove_folder

DAMPING = 0.85
PRECISION = 1e-3  # ranks that grow by a smaller part have settled
# Distrust beyond trust from which a host is blocked, as a part of the most it
# could receive: so many times the average host's, or this part if that is less.
TIMES_AVERAGE, MOST_DISTRUST = 3, 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?(//[^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, from a
    short list of rules; null where none does."""
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    host, path = F.col("host"), F.col("path")
    pick = lambda value: F.coalesce(*(F.when(r.fits(host, path), F.lit(value(r))) for r in longest), F.lit(None).cast("string"))
    return pages.withColumns({"rule": pick(lambda r: r.host + r.path), "rule_verdict": pick(lambda r: r.verdict)})


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (``a`` to ``b``) between different hosts."""
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = pages.select(F.col("host").alias("a"), target.alias("target"))
    return links.select("a", host_of(F.concat(F.lit(":"), "target")).alias("b")).where("a <> b and a <> '' and b <> ''").distinct()


def received(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank over ``links`` (``a``, ``b``) from ``seeds``
    (``host``, ``seed``): what each ``host`` receives from others, as the
    ``part`` of what it would receive if all hosts were seeds.  So the number
    of links that a seed's rank is divided among does not matter.

    Each round joins the links and sums per host; nothing is collected.  They
    end when no host's rank grows any more.  Earlier ones are removed.
    """
    steps = Steps(links.sparkSession)
    degrees = links.groupBy("a").agg(F.count("*").alias("degree"))
    weighted = steps.write("links", links.join(degrees, "a").select(F.col("a").alias("host"), "b", (DAMPING / F.col("degree")).alias("share")))
    hosts = links.select(F.col("a").alias("host")).union(links.select("b")).distinct()
    zero = F.lit(0.0)
    ranks = steps.write("round0", hosts.join(seeds, "host", "left").select("host", F.coalesce("seed", zero).alias("seed"), zero.alias("rank"), zero.alias("full")))
    growing, number = True, 0
    while growing:
        number += 1
        sums = weighted.join(ranks, "host").groupBy(F.col("b").alias("host")).agg(
            F.sum((F.col("seed") + F.col("rank")) * F.col("share")).alias("new_rank"),
            F.sum((1 + F.col("full")) * F.col("share")).alias("new_full"),
        )
        ranks = steps.write(f"round{number}", ranks.join(sums, "host", "left").select(
            "host", "seed", F.coalesce("new_rank", zero).alias("rank"), F.coalesce("new_full", zero).alias("full"),
            (F.coalesce("new_full", zero) - F.col("full")).alias("growth"),
        ))
        remove_folder(links.sparkSession, f"{steps.folder}/round{number - 1}")
        growing = not ranks.where(F.col("growth") > PRECISION * F.col("full")).isEmpty()
    parts = materialize(ranks.where("full > 0").select("host", (F.col("rank") / F.col("full")).alias("part")))
    steps.remove()
    return parts


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or
    block) of each page: the rule's, or else the host's.

    A host is blocked if the distrust that it receives, less the trust, stands
    out: it is ``TIMES_AVERAGE`` times the average host's, or ``MOST_DISTRUST``
    of the most it could be.  Where all hosts link to each other, a few blocked
    ones thus leave the others alone.  A host's seed is the share of its pages
    that rules allow or block; it counts for others only.  Pages without links to or from
    judged hosts are allowed, as are those with null or malformed URLs, whose
    host and path are empty.  Each input row gives one output row.
    """
    url = F.col("url")
    located = apply_rules(pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "html"), rules)
    judged = located.drop("html")
    links = materialize(host_links(located))
    blocked = None
    if not links.isEmpty():
        share = lambda verdict: F.avg((F.coalesce("rule_verdict", F.lit("")) == verdict).cast("double"))
        seeds = materialize(judged.where("host <> ''").groupBy("host").agg(share("allow").alias("allow"), share("block").alias("block")))
        of = lambda kind: seeds.where(F.col(kind) > 0).select("host", F.col(kind).alias("seed"))
        trust = received(links, of("allow")).withColumnRenamed("part", "trust")
        distrust = received(links.select(F.col("b").alias("a"), F.col("a").alias("b")), of("block"))
        beyond = F.col("part") - F.coalesce("trust", F.lit(0.0))
        average = distrust.agg(F.coalesce(F.avg("part"), F.lit(0.0))).first()[0]
        limit = min(TIMES_AVERAGE * average, MOST_DISTRUST)
        blocked = distrust.join(trust, "host", "left").where(beyond > limit).select("host", F.lit("block").alias("host_verdict"))
    judged = judged.join(blocked, "host", "left") if blocked else judged.withColumn("host_verdict", F.lit(None).cast("string"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "host_verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules and the host links let through."""
    return judge_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
