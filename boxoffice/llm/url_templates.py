"""Judge urls by site rules first, and by what is known of pages with the same path template.

The paths of each host form a tree of segments. Going down level by level, a
segment value keeps its own branch only if it is common among its siblings and
its labelled pages differ from theirs; page numbers, names and branches that are
statistically alike become one wildcard branch. A template is rejected when the
smoothed share of bad pages among its labelled ones is high; a template with few
labels leans on its host, and a host with few on all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import enable_checkpoints, stored

WILDCARD = "*"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.org/news/``) that fits, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _differs(bad: Column, labelled: Column, all_bad: Column, all_labelled: Column, z: float) -> Column:
    """Whether a branch's share of bad pages is ``z`` standard errors from that of its siblings."""
    others, others_bad = all_labelled - labelled, all_bad - bad
    pooled = (all_bad + 1) / (all_labelled + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / (labelled + 1) + 1 / (others + 1)))
    return (labelled > 0) & (F.abs((bad + pooled) / (labelled + 1) - (others_bad + pooled) / (others + 1)) > z * error)


def path_templates(urls: DataFrame, depth: int = 4, min_share: float = 0.02, z: float = 2.0) -> DataFrame:
    """``urls`` (``host``, ``path``, ``bad``) with ``template``.

    ``bad`` is 1 or 0 for labelled pages, else null. A segment value must hold at
    least ``min_share`` of its siblings' pages to be more than a variable. Below
    ``depth`` levels, segments count as one variable rest where the labels of the pages
    there all agree, as no branch can differ then.
    """
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    labelled = F.col("bad").isNotNull().cast("bigint")
    # Pages with the same path and label are one row from here on.
    tree = urls.groupBy("host", "path", "bad").agg(F.count(F.lit(1)).alias("n")) \
        .select("host", "path", "bad", (labelled * F.col("n")).alias("labelled"),
                (F.coalesce("bad", F.lit(0)) * F.col("n")).alias("bad_n"), "n", parts.alias("parts"),
                F.lit("").alias("template"))
    level = 0
    while True:
        if level >= depth:
            deeper = F.size("parts") > level
            mixed = tree.where(deeper).groupBy("host", "template").agg(F.sum("labelled").alias("l"), F.sum("bad_n").alias("b")) \
                .where((F.col("b") > 0) & (F.col("b") < F.col("l"))).select("host", "template", F.lit(True).alias("mixed"))
            mixed = stored(mixed, "url-mixed")
            if mixed.isEmpty():
                break
            ends = deeper & F.col("mixed").isNull()
            tree = tree.join(mixed, ["host", "template"], "left") \
                .withColumns({"template": F.when(ends, F.concat("template", F.lit("/" + WILDCARD * 2))).otherwise(F.col("template")),
                              "parts": F.when(ends, F.slice("parts", 1, level)).otherwise(F.col("parts"))}).drop("mixed")
        tree = tree.withColumn("part", F.get("parts", F.lit(level)))
        sums = [F.sum(c).alias(c) for c in ("n", "labelled", "bad_n")]
        branches = tree.where(F.col("part").isNotNull()).groupBy("host", "template", "part").agg(*sums)
        above = branches.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "bad_n")))
        own = branches.join(above, ["host", "template"]) \
            .where((F.col("n") > 1) & (F.col("n") >= min_share * F.col("all_n"))
                   & _differs(F.col("bad_n"), F.col("labelled"), F.col("all_bad_n"), F.col("all_labelled"), z)) \
            .select("host", "template", "part", F.lit(True).alias("own"))
        name = F.when(F.col("part").isNull(), "").when(F.col("own"), F.concat(F.lit("/"), "part")).otherwise("/" + WILDCARD)
        tree = tree.join(stored(own, "url-branches"), ["host", "template", "part"], "left") \
            .withColumn("template", F.concat("template", name)).drop("part", "own").checkpoint()
        level += 1
    rest = F.when(F.size("parts") > level, "/" + WILDCARD * 2).otherwise("")
    templates = tree.select("host", "path", F.concat("template", rest).alias("template")).distinct()
    return urls.join(templates, ["host", "path"])


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               bad_from: float = 0.8, weight: float = 5.0) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` of every page.

    ``rules`` maps a rule to ``allow`` or ``block`` and decides where one fits; these
    pages also are the labels. Elsewhere a page is blocked if the bad share of its
    template, smoothed by ``weight`` pages of its host's share, is ``bad_from`` or
    more. Null urls and those without ``://`` have an empty host and path.
    """
    enable_checkpoints(pages.sparkSession)
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")) \
        .select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")) \
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("ruled", by_rule).withColumn("bad", (F.col("ruled") == "block").cast("int"))
    placed = path_templates(urls).checkpoint()
    counts = placed.groupBy("host", "template").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
    hosts = counts.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("k").alias("host_k"))
    n, k = hosts.agg(F.sum("host_n"), F.sum("host_k")).first()
    host_share = (F.col("host_k") + weight * ((k or 0) + 1) / ((n or 0) + 2)) / (F.col("host_n") + weight)
    shares = counts.join(hosts, "host") \
        .select("host", "template", ((F.col("k") + weight * host_share) / (F.col("n") + weight)).alias("bad_share"))
    return placed.join(stored(shares, "url-shares"), ["host", "template"]) \
        .select(F.col("id").alias(id_col), "host", "path", "rule",
                F.coalesce("ruled", F.when(F.col("bad_share") >= bad_from, "block").otherwise("allow")).alias("verdict"),
                "template", "bad_share")
