"""Allow or block pages by URL rules, and by a tree of path templates where no rule fits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsmith.llm.storage import materialize

ALLOW, BLOCK = "allow", "block"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Path segments with a place of their own in the tree, unless a rule reaches deeper.
LEVELS = 3
#: A segment is variable if its parent has more different ones than this ...
MOST_FIXED = 30
#: ... and it holds less than this share of the parent's pages.
LEAST_SHARE = 0.02
#: Labelled pages that the parent's purity counts for in a branch's own.
STRENGTH = 5.0
#: Branches whose blocked pages differ by less than so many standard deviations are merged.
SIMILAR = 2.0
#: Share of blocked pages, among a template's own and smoothed, from which it is rejected.
LEAST_PURITY = 0.8


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, below a path, such as ``example.com/en/``."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, below = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")


RULES = (
    UrlRule("com/", ALLOW),
    UrlRule("example.com/en/", BLOCK),
    UrlRule("www.example.com/en/", ALLOW),
    UrlRule("net/es/", BLOCK),
    UrlRule("net/fr/", BLOCK),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), CAPITALS, SMALL), F.regexp_extract(url, parts, 2)


def longest_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> tuple[Column, Column]:
    """Pattern and verdict of the longest rule that fits, or nulls."""
    pattern = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        fits = rule.fits(host, path)
        pattern = F.when(fits, F.lit(rule.pattern)).otherwise(pattern)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return pattern, verdict


def segment(path: Column, level: int) -> Column:
    """One path segment with its numbers replaced by ``#``; empty where the path ends before."""
    return F.regexp_replace(F.coalesce(F.get(F.split(path, "/"), F.lit(level)), F.lit("")), "[0-9]+", "#")


def tree_levels(rules: tuple[UrlRule, ...]) -> int:
    """Path segments that the tree tells apart.

    All pages below a rule's path share its verdict, so segments deeper than the deepest
    rule can't tell allowed pages from blocked ones.
    """
    return max(LEVELS, *(rule.pattern.rstrip("/").count("/") for rule in rules), 0)


def template_purity(pages: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(host, s1, s2, ..., own, purity): the share of blocked pages of every path template.

    ``own`` is the share among the template's own labelled pages, null if it has none;
    ``purity`` is smoothed by the branches above it.

    ``pages`` holds host, ``levels`` segments from s1 on and the rules' verdict, null without a rule.
    Segments are generalised from the host down: where a branch has many different ones,
    the rare ones become one wildcard. Purity goes down the same tree: a branch whose
    labelled pages agree with its parent's is merged with it, and another is smoothed
    towards it. Only counts of different templates are shuffled, so a host with very
    many pages weighs no more than its templates.
    """
    segments = [f"s{i}" for i in range(1, levels + 1)]
    counts = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    tree = materialize(
        pages.groupBy("host", *segments).agg(
            F.count(F.lit(1)).alias("pages"),
            F.count("verdict").alias("labelled"),
            F.count_if(F.col("verdict") == BLOCK).alias("blocked"),
        )
    )
    whole = tree.agg(*counts).first()
    start = (whole["blocked"] or 0) / max(1, whole["labelled"] or 0)
    parent = ["host"]
    rated = tree.groupBy("host").agg(*counts).withColumn("above", F.lit(start))
    rated = rated.select("host", purity_below().alias("purity"))
    for i, name in enumerate(segments, 1):
        children = tree.groupBy(*parent, name).agg(F.sum("pages").alias("own"))
        family = children.groupBy(*parent).agg(F.count(F.lit(1)).alias("kinds"), F.sum("own").alias("all"))
        variable = (F.col("kinds") > MOST_FIXED) & (F.col("own") < LEAST_SHARE * F.col("all"))
        named = children.join(family, parent).select(
            *parent, name, F.when(variable, F.lit("*")).otherwise(F.col(name)).alias(f"t{i}")
        )
        # written once a level, since the next level reads it three times
        tree = materialize(tree.join(named, [*parent, name]))
        branch = [*parent, f"t{i}"]
        rated = (
            tree.groupBy(*branch)
            .agg(*counts)
            .join(rated.select(*parent, F.col("purity").alias("above")), parent)
            .select(*branch, purity_below().alias("purity"), own_share().alias("own"))
        )
        parent = branch
    return tree.join(rated, parent).select("host", *segments, "own", "purity")


def own_share() -> Column:
    """A branch's share of blocked pages by its counts alone, null without labelled pages."""
    return F.when(F.col("labelled") > 0, F.col("blocked") / F.col("labelled"))


def purity_below() -> Column:
    """A branch's share of blocked pages, given its counts and the purity ``above`` it."""
    n, blocked, above = F.col("labelled"), F.col("blocked"), F.col("above")
    spread = F.sqrt(n * above * (1 - above) + 0.25)
    similar = F.abs(blocked - n * above) < SIMILAR * spread
    return F.when(similar, above).otherwise((blocked + STRENGTH * above) / (n + STRENGTH))


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, id: str = "page_id", url: str = "url"
) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    The longest fitting rule decides. The pages it labels also teach a tree of path
    templates, which decides on the others: those whose template holds mostly blocked
    pages are blocked. A template without labelled pages of its own is allowed, whatever
    the branches beside it hold.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(id).alias("page_id"), host.alias("host"), path.alias("path"))
    pattern, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    levels = tree_levels(rules)
    segments = [f"s{i}" for i in range(1, levels + 1)]
    judged = parts.select(
        "*",
        pattern.alias("rule"),
        verdict.alias("verdict"),
        *(segment(F.col("path"), i).alias(name) for i, name in enumerate(segments, 1)),
    )
    rejected = (F.col("own") >= LEAST_PURITY) & (F.col("purity") >= LEAST_PURITY)
    learnt = F.when(rejected, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.join(template_purity(judged, levels), ["host", *segments]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learnt).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page of a folder."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
