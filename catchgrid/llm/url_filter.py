"""Allow or block web pages by rules, and by templates of their paths where no rule applies."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchgrid.llm.batches import stored

ALIKE = 0.5   # share of a branch's pages that must have the form of labelled siblings' pages
DOUBT = 4     # pages that each template is taken to have had allowed before any label is seen


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ? or #, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.com/en/``, for the host or a parent domain and the path's start."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _impure(blocked: Column, allowed: Column) -> Column:
    """Whether most labelled pages are blocked, after smoothing."""
    return blocked / (blocked + allowed + DOUBT) > 0.5


def rejected_templates(paths: DataFrame) -> DataFrame:
    """(host, template) of the path templates whose pages are to be blocked.

    ``paths`` has a row for each host and list of segments: template, a hash of the segments, pages, the number
    of its pages, and blocked and allowed, that of its labelled ones. The paths of a host form a tree, whatever
    its depth and width. A template with labelled pages is judged by them. Any other one belongs to a branch of
    the deepest node above it that has labelled pages below. That branch is merged with the labelled branches
    beside it if most of its pages have the same segments after the branch's own as pages there. The labelled
    pages of the same form then judge it. Branches that resemble no labelled one aren't rejected.
    """
    def hashed(start: Column, length: Column) -> Column:
        return F.xxhash64(F.slice("segments", start, length))

    size = F.size("segments")
    nodes = F.transform(F.filter(F.sequence(F.lit(0), size), lambda d: d < size), lambda d: F.struct(
        d.alias("depth"), hashed(F.lit(1), d).alias("node"), hashed(F.lit(1), d + 1).alias("branch"),
        hashed(d + 2, size).alias("form")))
    labelled = F.col("blocked") + F.col("allowed") > 0
    above = paths.select("host", "template", "pages", "blocked", "allowed", F.inline(nodes))
    forms = above.where(labelled).groupBy("host", "node", "form").agg(
        F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    place = F.max(F.struct("depth", "node", "branch", "form", "pages")).alias("place")
    placed = above.where(~labelled).join(forms.select("host", "node").distinct(), ["host", "node"], "left_semi").groupBy(
        "host", "template").agg(place).select("host", "template", "place.*")
    branch = ["host", "node", "branch"]
    merged = placed.join(forms, ["host", "node", "form"], "left").groupBy(*branch).agg(
        (F.sum(F.when(F.col("blocked").isNotNull(), F.col("pages")).otherwise(0)) / F.sum("pages")).alias("alike"),
        F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    merged = merged.where((F.col("alike") >= ALIKE) & _impure(F.col("blocked"), F.col("allowed")))
    own = paths.where(labelled & _impure(F.col("blocked"), F.col("allowed")))
    return own.select("host", "template").union(placed.join(merged, branch, "left_semi").select("host", "template"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block).

    ``rules`` gives ``allow`` or ``block`` for a host and the start of a path. The longest rule that fits
    decides. The pages that rules decide are the labels from which the templates of the other paths learn, as
    ``rejected_templates`` describes. Segments with digits are variable from the start.

    Null urls and those without ``://`` have an empty host and path, and are allowed. Columns of ``pages``
    with the names of results are replaced.
    """
    names = ("host", "path", "rule", "verdict")
    kept = F.struct(F.lit(True), *(F.col(f"`{c}`") for c in pages.columns if c.lower() not in names))
    others = [c for c in pages.columns if c.lower() not in names]
    rows = pages.select(kept.alias("page"), F.col(f"`{url}`").alias("url"))
    rows = rows.select("page", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = rows.withColumns({"decided": decided, "segments": F.transform(
        segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))})
    paths = stored(rows.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("decided") == "block").alias("blocked"),
        F.count_if(F.col("decided") == "allow").alias("allowed")).withColumn("template", F.xxhash64("segments")), "url-paths")
    rejected = rejected_templates(paths).withColumn("rejected", F.lit(True))
    judged = rows.withColumn("template", F.xxhash64("segments")).join(rejected, ["host", "template"], "left")
    verdict = F.coalesce("decided", F.when(F.col("rejected"), "block").otherwise("allow"))
    fields = judged.schema["page"].dataType.names[1:]
    return judged.select(*(F.col("page").getField(f).alias(c) for f, c in zip(fields, others)),
                         "host", "path", "rule", verdict.alias("verdict"))
