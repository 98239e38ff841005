"""URL filter: curated rules first, then path templates judged by labelled pages.

The paths of each host form a tree of segments.  Level by level, segments that hardly repeat become
wildcards, and branches whose labelled pages look like their siblings' are merged into
one; only branches that stand out keep their names.  A template is blocked if most of its labelled
pages are bad, after smoothing with the host's share and that with the share of all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, with A-Z in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (such as ``example.net/en/``) that fits, or null.

    A rule covers its host and all subdomains, and paths that start with its own.  The list is written by
    people and compiled into one expression.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):   # the longest is asked first
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def generalise(rows: DataFrame, level: int, repeats: float, deviation: float) -> DataFrame:
    """Extend ``template`` by the segment at ``level``: its name if it stands out, else a wildcard.

    A segment that occurs less than ``repeats`` times is variable, whatever lies beside it.  Any other keeps its name if
    its share of bad pages lies ``deviation`` standard errors from the node's, or if it is the only one.
    """
    segment = F.get("segments", F.lit(level))
    branches = (rows.where(F.size("segments") > level).withColumn("segment", segment)
                .groupBy("host", "template", "segment")
                .agg(F.count(F.lit(1)).alias("n"), F.count("bad").alias("labelled"), F.sum("bad").alias("bad")))
    nodes = (branches.groupBy("host", "template")
             .agg(F.count(F.lit(1)).alias("width"), F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")))
    share = F.try_divide("all_bad", "all_labelled")
    error = F.sqrt(share * (1 - share) / F.col("labelled"))
    stands_out = F.abs(F.try_divide("bad", "labelled") - share) > deviation * error
    named = (branches.join(nodes, ["host", "template"])
             .where((F.col("n") >= repeats) & ((F.col("width") == 1) | stands_out))
             .select("host", "template", "segment", F.lit(True).alias("named")))
    extended = F.concat("template", F.lit("/"), F.when(F.col("named"), F.col("segment")).otherwise("*"))
    return (rows.withColumn("segment", segment).join(named, ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.size("segments") > level, extended).otherwise(F.col("template")))
            .drop("segment", "named"))


def path_templates(rows: DataFrame, repeats: float, deviation: float) -> DataFrame:
    """``rows`` (host, segments, bad, ...) with ``template``, built level by level.

    Where fewer than ``repeats`` pages go on below a node, everything below it is variable.  The last level is reached
    when that holds for all nodes, however long single paths are.
    """
    rows, level = rows.withColumn("template", F.lit("")).checkpoint(), 0
    while not (rows.where(F.size("segments") > level).groupBy("host", "template").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= repeats).isEmpty()):
        rows, level = generalise(rows, level, repeats, deviation).checkpoint(), level + 1
    rest = F.greatest(F.size("segments") - level, F.lit(0))
    return rows.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), rest)))


def judge_urls(pages: DataFrame, rules: dict[str, str], repeats: float = 3.0,
               deviation: float = 2.0, strength: float = 5.0, block_above: float = 0.5) -> DataFrame:
    """Host, path, rule, template and verdict for every row of ``pages`` (page_id, url, bad).

    ``rules`` maps rules to allow or block and overrules the templates.  ``bad`` is 1 or 0 for labelled pages and null for others;
    without any label every template is allowed.  ``strength`` is how many pages the smoothing counts for.
    A null url, or one without ://, has an empty host and path; repeated
    rows are judged alike; other columns are ignored; an empty table gives no rows.
    """
    shared_dir(pages.sparkSession)
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         F.col("bad").cast("int").alias("bad"))
            .withColumn("segments", parts))
    rows = path_templates(rows, repeats, deviation).checkpoint()
    found = rows.groupBy("host", "template").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = found.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    overall = found.agg(F.try_divide(F.sum("bad"), F.sum("n"))).first()[0] or 0.0
    host_share = (F.col("host_bad") + strength * overall) / (F.col("host_n") + strength)
    purity = (F.col("bad") + strength * host_share) / (F.col("n") + strength)
    judged = (found.join(hosts, "host").select("host", "template", purity.alias("bad_share")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None)
    return (rows.join(judged, ["host", "template"]).withColumn("rule", rule)
            .select("page_id", "host", "path", "rule",
                    F.coalesce(ruled, F.when(F.col("bad_share") > block_above, "block").otherwise("allow")).alias("verdict"),
                    "template", "bad_share"))
