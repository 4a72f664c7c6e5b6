"""URL filters: explicit rules first, then trust that flows along links.

Pages that no rule judges are judged by their host. Trust starts at hosts the
rules mostly allow and follows links forward; distrust starts at hosts they
mostly block and follows links backward, to the sites that send readers there.
Both are personalised PageRanks over the graph of hosts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.tables import stored

DAMPING = 0.75
# Passes end once no host's trust or distrust grows by more than this part of
# itself. A host just reached grows by all of it, however little that is.
TOLERANCE = 0.001
# A host is blocked if more than this part of its rank is distrust.
MAX_DISTRUST = 0.5
_LINK = r"""(?i)\b(?:href|src|action)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


class Rule(NamedTuple):
    """A verdict (``block`` or ``allow``) for a host, its subdomains and a path."""

    verdict: str
    host: str
    path: str


def lowered(column: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to the path; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(lowered(host), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, or null."""

    def fits(rule: Rule) -> Column:
        inside = (host == rule.host) | host.endswith(f".{rule.host}")
        return inside & path.startswith(rule.path)

    by_length = sorted(rules, key=lambda rule: len(rule.host) + len(rule.path))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(
        lambda rest, rule: F.when(
            fits(rule),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        ).otherwise(rest),
        by_length,
        none,
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, with each end's share of its link weight."""
    links = (
        pages.select("host", F.explode(F.array_distinct(_linked_hosts("html"))).alias("to"))
        .filter("host <> '' and `to` <> '' and host <> `to`")
        .groupBy("host", "to")
        .agg(F.count("*").alias("weight"))
    )
    links = stored(links, "host-links")
    leaving = links.groupBy("host").agg(F.sum("weight").alias("leaving"))
    arriving = links.groupBy("to").agg(F.sum("weight").alias("arriving"))
    return stored(
        links.join(leaving, "host")
        .join(arriving, "to")
        .select(
            "host",
            "to",
            (F.col("weight") / F.col("leaving")).alias("forward"),
            (F.col("weight") / F.col("arriving")).alias("backward"),
        ),
        "host-links",
    )


def _linked_hosts(html: str) -> Column:
    found = F.regexp_extract_all(html, F.lit(_LINK), F.lit(1))
    return F.transform(found, lambda host: F.regexp_replace(lowered(host), r"^.*@", ""))


def host_ranks(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` for seeds and all hosts they reach.

    ``seeds`` holds ``host`` and the starting ``trust`` and ``distrust``. Ranks
    only grow from pass to pass, by less each time, so passes do come to an end.
    """
    start = seeds.select(
        "host",
        ((1 - DAMPING) * F.col("trust")).alias("trust"),
        ((1 - DAMPING) * F.col("distrust")).alias("distrust"),
    )
    ranks = stored(start, "ranks")
    if links.isEmpty():
        return ranks
    while True:
        forward = ranks.filter("trust > 0").join(links, "host")
        forward = forward.select(
            F.col("to").alias("host"),
            (DAMPING * F.col("trust") * F.col("forward")).alias("trust"),
            F.lit(0.0).alias("distrust"),
        )
        back = ranks.filter("distrust > 0").withColumnRenamed("host", "to").join(links, "to")
        back = back.select(
            "host",
            F.lit(0.0).alias("trust"),
            (DAMPING * F.col("distrust") * F.col("backward")).alias("distrust"),
        )
        moved = start.union(forward).union(back).groupBy("host")
        moved = moved.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        moved = stored(moved, "ranks")
        old = ranks.toDF("host", "old_trust", "old_distrust")
        growth = [
            F.when(F.col(kind) > 0, 1 - F.coalesce(f"old_{kind}", F.lit(0.0)) / F.col(kind))
            for kind in ("trust", "distrust")
        ]
        most = moved.join(old, "host", "left").agg(F.max(F.greatest(*growth))).first()[0]
        ranks = moved
        if (most or 0.0) <= TOLERANCE:
            return ranks


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Host, path, fitting rule and verdict for every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. ``rules`` is a list short
    enough to be part of a query; the longest that fits decides. Without one,
    the page is blocked if distrust outweighs trust at its host. Hosts that
    neither reaches, null urls and urls without ``://`` are allowed. Equal rows
    get equal results.
    """
    judged = pages.select(
        "page_id", "html", host_of("url").alias("host"), path_of("url").alias("path")
    ).withColumn("match", matching_rule(rules, F.col("host"), F.col("path")))
    hosts = judged.filter("host <> ''").groupBy("host")
    hosts = hosts.agg(
        F.avg(F.expr("match.verdict <=> 'allow'").cast("int")).alias("allowed"),
        F.avg(F.expr("match.verdict <=> 'block'").cast("int")).alias("blocked"),
    )
    seeds = hosts.select(
        "host",
        (F.col("allowed") > 0.5).cast("double").alias("trust"),
        (F.col("blocked") > 0.5).cast("double").alias("distrust"),
    ).filter("trust + distrust > 0")
    seeds = stored(seeds, "seeds")
    mass = seeds.agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d")).first()
    seeds = seeds.select(
        "host",
        (F.col("trust") / max(mass.t or 0.0, 1.0)).alias("trust"),
        (F.col("distrust") / max(mass.d or 0.0, 1.0)).alias("distrust"),
    )
    ranks = host_ranks(seeds, host_links(judged))
    share = F.col("distrust") / (F.col("trust") + F.col("distrust"))
    by_host = F.when(share > MAX_DISTRUST, "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
