"""URL verdicts from host rules and trust that spreads over the link graph.

A rule decides where one fits. Elsewhere hosts are compared by two personalised
PageRanks: trust flows from hosts with allowed pages along links, distrust flows from
hosts with blocked pages against the links, to those that link there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written

_LINKED_HOST = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/"'?#>\s]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host suffix and path prefix, with the verdict for urls that fit; the longest rule wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _lower(column: Column) -> Column:
    return F.translate(column, _UPPER, _LOWER)


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): after the first ``://`` up to ``/``, ``?`` or ``#``, then up to ``?`` or ``#``; else empty."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url.cast("string"), pattern, i), F.lit("")) for i in (1, 2))
    return _lower(host), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path begins ``path``."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, weight) between hosts: links in pages, and each host with the domain above it.

    ``pages`` has host and html. Subdomains share an operator with their domain, so
    trust and distrust also pass between the two, in both directions.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))).alias("to"))
    linked = linked.select(F.col("host").alias("src"), _lower(F.col("to")).alias("dst")).where("src != dst and src != ''")
    linked = linked.groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    labels = F.split("host", r"\.")
    hosts = pages.select("host").where("host != ''").distinct()
    above = F.transform(F.sequence(F.lit(1), F.size("labels") - 1), lambda k: F.struct(
        F.array_join(F.slice("labels", k, F.size("labels")), ".").alias("src"),
        F.array_join(F.slice("labels", k + 1, F.size("labels")), ".").alias("dst")))
    up = (hosts.select(labels.alias("labels")).where(F.size("labels") > 2).select(F.explode(above).alias("e"))
          .select("e.*").where(F.col("dst").contains(".")).distinct())
    family = up.unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (linked.unionByName(family.withColumn("weight", F.lit(1.0)))
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def host_standing(seeds: DataFrame, links: DataFrame, follow: float = 0.85, settled: float = 0.01) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank.

    ``seeds`` has host, allowed and blocked (numbers of pages); ``links`` src, dst and
    weight. Ranks move on until every host that a seed can reach has some, however long the
    way, and all changes of four rounds add up to less than ``settled``. Hosts that no seed
    reaches are left out.
    """
    kinds = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit("distrust").alias("kind")))
    out = kinds.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    steps = written(kinds.join(out, ["kind", "src"]).select(
        "kind", "src", "dst", (F.lit(follow) * F.col("weight") / F.col("total")).alias("share")), "host-links")
    total = seeds.agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b")).first()
    start = seeds.select(F.lit("trust").alias("kind"), "host", (F.col("allowed") / max(total.a or 0, 1)).alias("rank"))
    start = written(start.unionByName(seeds.select(
        F.lit("distrust").alias("kind"), "host", (F.col("blocked") / max(total.b or 0, 1)).alias("rank"))).where("rank > 0"), "seeds")
    ranks, restart = start, start.withColumn("rank", F.col("rank") * (1 - follow))
    reached = -1
    while True:
        before = ranks
        for _ in range(4):
            moved = (ranks.withColumnRenamed("host", "src").join(steps, ["kind", "src"])
                     .select("kind", F.col("dst").alias("host"), (F.col("rank") * F.col("share")).alias("rank")))
            ranks = moved.unionByName(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = written(ranks, "host-ranks")
        moves = ranks.unionByName(before.withColumn("rank", -F.col("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("by"))
        now = moves.agg(F.count("*").alias("hosts"), F.sum(F.abs("by")).alias("change")).first()
        if now["hosts"] == reached and (now["change"] or 0.0) < settled:
            break
        reached = now["hosts"]
    of_kind = {k: F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*of_kind.values())


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES, least_trust: float = 0.5) -> DataFrame:
    """Every page with host, path, the rule that fits and the verdict.

    ``pages`` has page_id, url and html; other columns are ignored. Without a rule a
    host is blocked if trust is less than ``least_trust`` of its trust and distrust
    together. Hosts that neither reaches, and urls without a host, are allowed. Returns
    page_id, host, path, rule, verdict, trust and distrust, one row per page row.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    urls = parsed.drop("html").withColumn("decided", decided)
    seeds = urls.where("decided is not null").groupBy("host").agg(
        F.count_if(F.col("decided") == "allow").alias("allowed"), F.count_if(F.col("decided") == "block").alias("blocked"))
    standing = host_standing(seeds, host_links(parsed))
    distrusted = F.col("trust") < least_trust * (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce("decided", F.when(distrusted, "block").otherwise("allow"))
    return urls.join(standing, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
