"""Judge page addresses by rules and by what rules say about similar paths.

Path segments that few pages of a host share become wildcards, so a host's
paths fall into a small tree of templates.  Pages that a rule fits label the
tree.  A branch that is statistically like the rest of its siblings shares
their counts, and a template is blocked when the smoothed share of blocked
labels on its way down from the host is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingsmith.llm.common import lower_ascii, read_corpus


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

LITERAL_SHARE = 0.02
LITERAL_PAGES = 5
SMOOTHING = 4.0
SPREAD = 32
BLOCK_AT = 0.7
SIMILARITY = 1.36  # half-width factor of a 95 % bound on the distance of two shares


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty for null or where ``://`` is missing."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return lower_ascii(host), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    One condition per rule: for lists of some hundred rules at most.
    """
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits)


def add_templates(pages: DataFrame) -> DataFrame:
    """Add ``template``, the path's segments with those rare on their host as ``*``.

    A segment stays if at least ``LITERAL_PAGES`` pages and ``LITERAL_SHARE``
    of the host's pages have it at its place, so a host keeps few of them.
    Pages of one host are dealt over ``SPREAD`` tasks, each with a copy of the
    host's literals, since a single host may have a third of all pages.
    """
    paths = pages.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    totals = paths.groupBy("host").agg(F.count("*").alias("pages"))
    literals = (
        paths.select("host", F.posexplode("segments").alias("place", "segment"))
        .groupBy("host", "place", "segment")
        .agg(F.count("*").alias("n"))
        .join(totals, "host")
        .where((F.col("n") >= LITERAL_PAGES) & (F.col("n") >= LITERAL_SHARE * F.col("pages")))
        .groupBy("host")
        .agg(F.collect_list(F.concat_ws(":", "place", "segment")).alias("literals"))
    )
    known = F.coalesce("literals", F.array().cast("array<string>"))
    general = F.transform(
        "segments",
        lambda s, i: F.when(F.array_contains(known, F.concat_ws(":", i, s)), s).otherwise("*"),
    )
    copies = literals.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = paths.withColumn("deal", F.pmod(F.hash("path", "page_id"), F.lit(SPREAD)))
    joined = dealt.join(copies, ["host", "deal"], "left")
    return joined.withColumn("template", general).drop("segments", "literals", "deal")


def template_shares(labelled: DataFrame) -> DataFrame:
    """Smoothed share of blocked labels for each (host, template).

    Takes ``host``, ``template`` and ``verdict`` (allow, block or null).
    """
    templates = labelled.groupBy("host", "template").agg(
        F.count("verdict").alias("n"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    way = F.transform(
        F.sequence(F.lit(0), F.size("template")), lambda k: F.slice("template", F.lit(1), k)
    )
    steps = templates.withColumn("node", F.explode(way))
    nodes = (
        steps.groupBy("host", "node")
        .agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        .withColumn("parent", F.when(F.size("node") > 0, F.slice("node", F.lit(1), F.size("node") - 1)))
    )
    # a branch joins the pool of its siblings unless its share is clearly another one
    siblings = Window.partitionBy("host", "parent")
    all_n, all_blocked = F.sum("n").over(siblings), F.sum("blocked").over(siblings)
    distance = F.abs(F.try_divide("blocked", "n") - F.try_divide(all_blocked, all_n))
    alike = F.coalesce(distance * F.sqrt("n") <= SIMILARITY, F.lit(True))
    pooled = nodes.withColumn("alike", alike).select(
        "host",
        "node",
        F.when(F.col("alike"), F.sum(F.when(F.col("alike"), F.col("n"))).over(siblings))
        .otherwise(F.col("n"))
        .alias("pool_n"),
        F.when(F.col("alike"), F.sum(F.when(F.col("alike"), F.col("blocked"))).over(siblings))
        .otherwise(F.col("blocked"))
        .alias("pool_blocked"),
    )
    down = F.array_sort(F.collect_list(F.struct(F.size("node").alias("depth"), "pool_blocked", "pool_n")))
    share = F.aggregate(
        "down",
        F.lit(0.5),
        lambda above, x: (x["pool_blocked"] + SMOOTHING * above) / (x["pool_n"] + SMOOTHING),
    )
    return (
        steps.select("host", "template", "node")
        .join(pooled, ["host", "node"])
        .groupBy("host", "template")
        .agg(down.alias("down"))
        .select("host", "template", share.alias("blocked_share"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """A verdict for every row: the longest rule's, else its template's.

    Takes ``page_id`` and ``url``; other columns are ignored.  Null or
    malformed addresses have an empty host and path and are allowed unless
    labels say otherwise.  Repeated rows are judged alike, each on its own.
    """
    host, path = split_url(pages["url"])
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = rows.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "fit.rule", "fit.verdict"
    )
    placed = add_templates(ruled)
    judged = placed.join(template_shares(placed), ["host", "template"], "left")
    by_template = F.when(F.col("blocked_share") >= BLOCK_AT, "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", by_template).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "blocked_share",
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_urls(read_corpus(spark, data_dir, "pages"))
