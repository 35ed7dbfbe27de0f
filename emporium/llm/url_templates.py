"""URL filtering by path templates learned per host.

The paths of each host form a tree of segments. Segments that vary by their form
(numbers, long or mixed names) are wildcards from the start. Below each node, the
values whose labelled URLs differ significantly from their siblings' become
branches of their own; all others are merged into one wildcard. The tree grows
for as long as labels below a node still differ.

A template's purity is the share of its labelled URLs that is unwanted, smoothed
towards the level above. URLs of templates that are more likely unwanted than not
are rejected. Labels of other hosts never are reason enough to reject a URL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.sources.tables import materialize

SMOOTHING = 4.0
SIGNIFICANT = 1.96  # standard errors, for 95 %

_LOCATION = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for NULL or without ``://``."""
    host = F.coalesce(F.regexp_extract(url, _LOCATION, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a URL, up to its query or fragment; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _LOCATION, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits, NULL if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(
            ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _segments(path: Column) -> Column:
    """The segments of a path, with wildcards for those that vary by their form."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: (
        F.when(s.rlike(r"^[0-9]+(\.[A-Za-z0-9]{1,5})?$"), "{number}")
        .when((F.length(s) > 40) | s.rlike(r"[0-9].*[A-Za-z].*[0-9]"), "{name}")
        .otherwise(s)))


def _estimate(bad: Column, known: Column, above: Column) -> Column:
    """Smoothed purity of a branch, or that of the level above if the two do not differ significantly."""
    off = F.abs(bad - known * above) / F.sqrt(known * above * (1 - above))
    return F.when((known > 0) & (off >= SIGNIFICANT), (bad + SMOOTHING * above) / (known + SMOOTHING)).otherwise(above)


def _branches(values: DataFrame) -> DataFrame:
    """The branches below each node: (node, above, branch, bad, known).

    ``values`` holds the labelled URLs below each node by their next segment. A
    value is a branch of its own if its purity differs from its siblings', or
    if the path ends there; the others together are the branch ``{any}``.
    """
    nodes = values.groupBy("node").agg(
        F.sum("bad").alias("all_bad"), F.sum("known").alias("total"), F.count("*").alias("values"))
    bad, known, all_bad, total = (F.col(c).cast("double") for c in ("bad", "known", "all_bad", "total"))
    # Difference of two shares against its standard error, both times known * (total - known).
    # The more values, the larger the differences that chance brings forth.
    off = F.abs(bad * (total - known) - (all_bad - bad) * known)
    error = F.sqrt(all_bad * (total - all_bad) * known * (total - known) / total)
    different = (known >= SMOOTHING) & (off > error * F.sqrt(SIGNIFICANT**2 + 2 * F.log("values")))
    branch = F.when(different | (F.col("next") == ""), F.col("next")).otherwise("{any}")
    return values.join(nodes, "node").groupBy("node", "above", branch.alias("branch")).agg(
        F.sum("bad").alias("bad"), F.sum("known").alias("known"))


def _grow(paths: DataFrame, level: int) -> DataFrame:
    """Move the paths of all open nodes to the branches below, which may be open in turn."""
    ahead = paths.withColumn("next", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
    branches = _branches(ahead.groupBy("node", F.col("score").alias("above"), "next").agg(
        F.sum("bad").alias("bad"), F.sum("known").alias("known")).filter("known > 0"))
    bad, known = F.col("bad").cast("double"), F.col("known").cast("double")
    below = branches.select(
        "node", "branch", _estimate(bad, known, F.col("above")).alias("new_score"),
        # A few labels, or equal ones, leave nothing to tell apart further down.
        ((bad > 0) & (bad < known) & (known >= 2 * SMOOTHING) & (F.col("branch") != "")).alias("new_open"))
    own = below.filter("branch != '{any}'").select("node", F.col("branch").alias("next"), F.lit(True).alias("own"))
    placed = ahead.join(own, ["node", "next"], "left").withColumn(
        "branch", F.when(F.col("own") | (F.col("next") == ""), F.col("next")).otherwise("{any}"))
    return placed.join(below, ["node", "branch"], "left").select(
        "host", "segments", "bad", "known",
        F.when(F.col("branch") == "", F.col("node")).otherwise(F.concat_ws("/", "node", "branch")).alias("node"),
        F.coalesce("new_score", "score").alias("score"), F.coalesce("new_open", F.lit(False)).alias("open"))


def filter_urls(urls: DataFrame, host_col: str = "host", path_col: str = "path", unwanted_col: str = "unwanted") -> DataFrame:
    """Add ``template`` and ``rejected`` to URLs given as host and path.

    ``unwanted`` is true or false for labelled URLs and NULL for all others.
    A URL is rejected if its template's estimate is over one half; on a host
    without labels none is. NULL hosts and paths count as empty. Other columns are kept,
    except ones with the names of the two new columns, which are replaced.
    """
    rows = urls.select(
        F.struct(*[urls[c] for c in urls.columns if c not in ("template", "rejected")]).alias("url"),
        F.coalesce(urls[host_col], F.lit("")).alias("host"), _segments(F.coalesce(urls[path_col], F.lit(""))).alias("segments"))
    label = F.col("url")[unwanted_col]
    # One row for each host and sequence of segments from here on, not for each URL.
    paths = materialize(rows.groupBy("host", "segments").agg(
        F.count_if(label).alias("bad"), F.count(label).alias("known")), "paths")
    total = paths.agg(F.sum("bad"), F.sum("known")).first()
    usual = min(total[0] / total[1], 0.5) if total[1] else 0.0
    hosts = paths.groupBy("host").agg(F.sum("bad").cast("double").alias("b"), F.sum("known").cast("double").alias("k"))
    hosts = hosts.select("host", _estimate(F.col("b"), F.col("k"), F.lit(usual)).alias("score"),
                         ((F.col("b") > 0) & (F.col("b") < F.col("k")) & (F.col("k") >= 2 * SMOOTHING)).alias("open"))
    paths = paths.join(hosts, "host").withColumn("node", F.col("host"))
    done, level = [], 0
    while True:
        paths = materialize(paths, "templates")
        done.append(paths.filter("NOT open"))
        if paths.filter("open").isEmpty():
            break
        paths = _grow(paths.filter("open"), level)
        level += 1
    judged = reduce(DataFrame.unionByName, [d.select("host", "segments", "node", "score") for d in done])
    return rows.join(judged, ["host", "segments"]).select(
        "url.*", F.col("node").alias("template"), (F.col("score") > 0.5).alias("rejected"))
