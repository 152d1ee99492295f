"""URL filtering by rules, and by the link graph where no rule decides.

Hosts that the rules allow or block are seeds. Trust flows from allowed hosts
along their links; distrust flows from blocked hosts back to those that link to
them. Both are personalised PageRanks over the edges between hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.llm.tables import saved

#: Host, path prefix, verdict.
Rule = tuple[str, str, str]
LINK = "(?i)<a\\s[^>]*?href\\s*=\\s*[\"']?([^\"'\\s>]+)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII capitals lowered."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, NULL if none fits.

    A rule fits its host and every subdomain if the path starts with the rule's.
    Of rules of equal length, the one with the longer host wins, then ``block``.
    """
    order = sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), reverse=True)
    fits = lambda r: ((host == r[0]) | host.endswith(f".{r[0]}")) & path.startswith(r[1])
    struct = lambda r: F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("verdict"))
    return F.coalesce(F.lit(None), *[F.when(fits(r), struct(r)) for r in order])


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """``host`` and ``rank``: personalised PageRank from ``seeds`` over ``source``, ``target``, ``links``.

    Every seed starts with an equal share. Rank that reaches a host without links
    ends there. Only hosts that some rank reaches have a row.
    """
    out = edges.groupBy("source").agg(F.sum("links").alias("all_links"))
    edges = saved(
        edges.join(out, "source").select("source", "target", (F.col("links") / F.col("all_links")).alias("part")), "host_edges"
    )
    number = seeds.count()
    start = saved(seeds.select("host", F.lit(1 / max(number, 1)).alias("rank")), "host_seeds")
    if edges.isEmpty() or not number:
        return start
    rank = start
    for _ in range(rounds):
        sent = edges.join(rank, F.col("source") == F.col("host")).select(
            F.col("target").alias("host"), (damping * F.col("part") * F.col("rank")).alias("rank")
        )
        kept = start.select("host", ((1 - damping) * F.col("rank")).alias("rank"))
        rank = saved(sent.union(kept).groupBy("host").agg(F.sum("rank").alias("rank")), "host_ranks")
    return rank


def judge_urls(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html", threshold: float = 0.5
) -> DataFrame:
    """One row per page: ``host``, ``path``, ``rule`` and ``verdict``.

    A page without a fitting rule has the verdict of its host: blocked when
    distrust makes up more than ``threshold`` of the trust and distrust that reach
    it, otherwise allowed. A host is a seed when the rules allow, or block, more than
    half of its pages. Links within a host are no edges. A URL that is NULL or has
    no ``://`` has an empty host and path. Repeated rows are judged alike.
    """
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.count_if(F.col("found.verdict") == verdict) / F.count("*")
    hosts = judged.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    hosts = saved(hosts, "hosts")

    links = pages.select(host_of(url).alias("source"), F.explode(F.regexp_extract_all(html_col, F.lit(LINK), 1)).alias("link"))
    links = links.select("source", host_of("link").alias("target")).where("target <> '' AND source <> '' AND target <> source")
    links = saved(links.groupBy("source", "target").agg(F.count("*").alias("links")), "host_links")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")

    trust = spread(links, hosts.where("allowed > 0.5").select("host")).withColumnRenamed("rank", "trust")
    distrust = spread(back, hosts.where("blocked > 0.5").select("host")).withColumnRenamed("rank", "distrust")
    scores = hosts.select("host").join(trust, "host", "left").join(distrust, "host", "left")
    bad, good = F.coalesce("distrust", F.lit(0.0)), F.coalesce("trust", F.lit(0.0))
    blocked = scores.where(bad > threshold * (bad + good)).select("host", F.lit("block").alias("by_links"))
    return judged.join(blocked, "host", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"),
    )
