"""Judging web addresses by rules, and by path templates where no rule fits.

Paths of a host form a tree of segments. Segments that are rare among their
siblings (ids, dates, titles) become wildcards, which leaves few templates per
host. Addresses that a rule judges are the labels: a template's share of blocked
addresses, smoothed, decides for the addresses without a rule. Sibling templates
of a host whose shares agree are merged first. A template that behaves like the
same template on other hosts is merged with them, so hosts with few labels still
get a verdict; what all hosts share is smoothed towards the share of all labels,
so a few labels alone never block a template. Only DataFrame functions are used.

Null addresses, and text without ``://``, have an empty host and path. Where
nothing is known about a template, its addresses are allowed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.llm.tables import read_table, stored


@dataclass(frozen=True)
class UrlRule:
    """Judges the addresses of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        on_host = (F.col("host") == self.host) | F.endswith("host", F.lit("." + self.host))
        return on_host & F.startswith("path", F.lit(self.path))


RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]

# A segment stays as it is if it has this share of its siblings' addresses on all
# hosts together, or on its own host, where it must also occur a few times.
LITERAL_SHARE = 0.05
LITERAL_COUNT = 5
PRIOR_LABELS = 10      # labels that the wider rate counts for when smoothing a narrower one
SIMILAR_Z = 2.0        # standard errors within which two block rates count as the same
BLOCK_PURITY = 0.8


def with_parts(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, and the longest rule that fits with its verdict."""
    pattern = "://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    parts = pages.select("page_id", F.translate(
        F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
        .alias("host"), F.regexp_extract(url, pattern, 2).alias("path"))
    longest = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    rule = F.lit(None).cast("struct<rule:string,judged:string>")
    for r in reversed(longest):
        rule = F.when(r.fits(), F.struct(F.lit(r.host + r.path).alias("rule"),
                                         F.lit(r.verdict).alias("judged"))).otherwise(rule)
    return parts.withColumn("_rule", rule).select("page_id", "host", "path", "_rule.rule",
                                                  "_rule.judged")


def path_templates(paths: DataFrame) -> DataFrame:
    """``host``, ``path`` and ``template`` for addresses counted in ``n``."""
    segments = (paths.select("host", "path", "n", F.posexplode(F.split("path", "/"))
                             .alias("place", "segment"))
                .withColumn("parent", F.expr("concat(place, ' ', regexp_replace("
                                             "substring_index(path, '/', place), '[0-9]+', '0'))")))
    children = segments.groupBy("host", "parent", "segment").agg(F.sum("n").alias("n"))
    nodes = children.groupBy("host", "parent").agg(F.sum("n").alias("all"))
    shared = children.groupBy("parent", "segment").agg(F.sum("n").alias("n"))
    shared_nodes = shared.groupBy("parent").agg(F.sum("n").alias("all"))
    common = (shared.join(shared_nodes, "parent").where(F.col("n") >= LITERAL_SHARE * F.col("all"))
              .select("parent", "segment", F.lit(True).alias("common")))
    often = (F.col("n") >= LITERAL_COUNT) & (F.col("n") >= LITERAL_SHARE * F.col("all"))
    literals = (children.join(nodes, ["host", "parent"]).join(common, ["parent", "segment"], "left")
                .where(often | F.col("common"))
                .select("host", "parent", "segment", F.lit(True).alias("literal")))
    # An extension tells more than the name before it.
    wildcard = F.concat(F.lit("*"), F.regexp_extract("segment", r"\.[a-z]+$", 0))
    named = segments.join(literals, ["host", "parent", "segment"], "left").select(
        "host", "path", F.struct("place", F.when(F.col("literal") | (F.col("segment") == ""),
                                                 F.col("segment")).otherwise(wildcard)
                                 .alias("name")).alias("part"))
    return named.groupBy("host", "path").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list("part")), lambda p: p["name"]), "/").alias("template"))


def merged_siblings(own: DataFrame) -> DataFrame:
    """``host``, ``template``, and the labels ``n`` and ``bad`` of all siblings that agree with it.

    In the order of their rates, siblings are merged until the next one's rate
    differs by more than chance. Templates without labels stay alone.
    """
    node = ["host", "parent", F.col("n") > 0]
    by_rate = Window.partitionBy(*node).orderBy(F.col("bad") / F.greatest("n", F.lit(1)), "template")
    last_n, last_bad = F.lag("n").over(by_rate), F.lag("bad").over(by_rate)
    both = (F.col("bad") + F.col("last_bad")) / (F.col("n") + F.col("last_n"))
    error = F.sqrt(both * (1 - both) * (1 / F.col("n") + 1 / F.col("last_n")))
    differs = F.col("bad") / F.col("n") - F.col("last_bad") / F.col("last_n") > SIMILAR_Z * error
    siblings = (own.withColumn("parent", F.regexp_extract("template", "^(.*/)", 1))
                .withColumns({"last_n": last_n, "last_bad": last_bad})
                .withColumn("differs", F.when((F.col("n") > 0) & (F.col("last_n") > 0), differs)
                            .otherwise(False).cast("int"))
                .withColumn("branch", F.sum("differs").over(by_rate)))
    branch = Window.partitionBy(*node, "branch")
    return siblings.select("host", "template", F.sum("n").over(branch).alias("n"),
                           F.sum("bad").over(branch).alias("bad"))


def template_verdicts(labelled: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``blocked``: whether its smoothed purity calls for a block.

    ``labelled`` has ``host``, ``template``, the numbers of labels ``n`` and of
    blocked ones ``bad`` (both 0 where no rule fits).
    """
    own = stored(labelled.groupBy("host", "template").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad")), "template-labels")
    every = own.agg(F.coalesce(F.sum("bad") / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.0)).alias("overall"))
    shared = own.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    rate = (F.col("all_bad") + PRIOR_LABELS * F.col("overall")) / (F.col("all_n") + PRIOR_LABELS)
    error = F.sqrt((rate * (1 - rate) + 1 / (F.col("all_n") + 1))
                   / F.greatest(F.col("n"), F.lit(1)))
    similar = F.abs(F.col("bad") / F.greatest(F.col("n"), F.lit(1)) - rate) <= SIMILAR_Z * error
    purity = F.when((F.col("n") == 0) | similar, rate).otherwise(
        (F.col("bad") + PRIOR_LABELS * rate) / (F.col("n") + PRIOR_LABELS))
    return merged_siblings(own).join(shared, "template").crossJoin(F.broadcast(every)).select(
        "host", "template", (purity >= BLOCK_PURITY).alias("blocked"))


def judge_pages(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``."""
    parts = with_parts(pages, rules)
    paths = parts.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("judged").alias("labels"),
        F.count_if(F.col("judged") == "block").alias("bad"))
    templates = path_templates(paths)
    labelled = paths.join(templates, ["host", "path"])
    verdicts = template_verdicts(labelled.select("host", "template", F.col("labels").alias("n"), "bad"))
    blocked = (templates.join(verdicts.where("blocked"), ["host", "template"])
               .select("host", "path", "blocked"))
    return parts.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(
            "judged", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl or keep each page, by its address."""
    return judge_pages(read_table(spark, folder, "pages"), RULES)
