"""Page filtering based on URL rules and host reputation in the link graph.

Personalised PageRank propagates trust forward along links from trusted hosts, and distrust backward
from blocked hosts, on the assumption that good sites rarely link to bad ones (Gyöngyi et al., 2004;
Krishnan and Raj, 2006). Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from marquee.llm.frames import AliasedFrame, store
from marquee.llm.groups import with_group_aggregates
from marquee.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
# Adjacency lists are split into rows of roughly this size to spread high-degree hosts across tasks.
NEIGHBOURS_PER_ROW = 10_000
_CHECKPOINT_INTERVAL = 5

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. Each seed has unit mass, so scores do not shrink with graph size.

    With the defaults, a host that is the only one to link to a blocked seed gets a distrust of at
    least 0.12, and is blocked unless trust offsets it.
    """

    damping: float = 0.85
    iterations: int = 20
    threshold: float = 0.1


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = (),
    propagation: PropagationConfig = PropagationConfig(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add or overwrite the host, path, rule, trust, distrust and verdict columns.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, a page is blocked when its host is a blocked seed (see `select_seed_hosts`), or when
    the host's distrust exceeds its trust by at least the threshold.

    The host runs from the first '://' to '/', '?' or '#', with A-Z lower-cased, and the path from
    there to '?' or '#'. If the URL is null or has no '://', both are empty and the page is allowed.
    Null HTML has no links, duplicate rows get the same verdict, and empty input returns no rows.
    """
    aliased = AliasedFrame(pages)
    url = coalesce(aliased[url_col], lit(""))
    parsed = aliased.rows.select(
        "*",
        _lower_ascii(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    ).withColumn("ruling", _match_longest_rule(rules))
    seeds = store(
        select_seed_hosts(parsed.select("host", "ruling.verdict"), blocked_words)
    )
    edges = build_host_edges(
        parsed.select("host", col(aliased[html_col]).alias("html"))
    )

    host_scores = propagate_trust(edges, seeds, propagation).join(seeds, "host", "left")
    is_blocked = (col("verdict") == BLOCK) | (
        col("distrust") - col("trust") >= propagation.threshold
    )
    return aliased.restore(
        lookup(parsed, store(host_scores), "host", "left"),
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        trust=zeroifnull("trust"),
        distrust=zeroifnull("distrust"),
        verdict=coalesce("ruling.verdict", when(is_blocked, BLOCK).otherwise(ALLOW)),
    )


def select_seed_hosts(
    page_verdicts: DataFrame, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Return (host, verdict) for seed hosts, given each page's host and nullable rule verdict.

    A host is a blocked seed if any of its dot- or hyphen-separated tokens is a blocked word, or if
    rules block most of its pages. Otherwise it is a trusted seed if rules allow most of its pages.
    """

    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    blocklist = lit(list(blocked_words)).cast("array<string>")
    is_blocked = arrays_overlap(split("host", "[.-]"), blocklist) | is_majority(BLOCK)
    verdict = when(is_blocked, BLOCK).when(is_majority(ALLOW), ALLOW)
    return page_verdicts.groupBy("host").agg(verdict.alias("verdict")).dropna()


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build distinct (source, target) host edges, excluding self-loops, from pages (host, html).

    Each hyperlink is an edge. A host and its parent domain are also linked in both directions,
    unless the parent is a top-level domain, so that hosts on one site share some of its reputation.
    """
    linked_hosts = array_distinct(
        regexp_extract_all("html", lit(_HREF_HOST_PATTERN), 1)
    )
    links = pages.select("host", explode_outer(linked_hosts).alias("target"))
    parent_edges = pages.select(
        "host", regexp_extract("host", r"^[^.]+\.(.+\.[a-z][^.]*)$", 1)
    )
    parent_edges = parent_edges.toDF("source", "target")
    return (
        parent_edges.union(parent_edges.select("target", "source"))
        .union(links.select("host", _lower_ascii(col("target"))))
        .filter((col("source") != col("target")) & (least("source", "target") != ""))
        .distinct()
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return (host, trust, distrust) for hosts reachable from the seeds (host, verdict).

    Edges must be distinct. Each iteration splits every host's damped score equally among its
    neighbours and adds a restart mass of 1 - damping to each seed. The scores of dangling hosts
    (those with no neighbours) are not redistributed.
    """
    adjacency = _build_adjacency_lists(edges)
    node_keys = ["verdict", "host"]
    restart = seeds.select(*node_keys, lit(1 - propagation.damping).alias("score"))
    hubs = adjacency.filter(col("piece") > 0).select(
        *node_keys, col("piece").alias("last_piece")
    )
    static_rows = store(restart.unionByName(hubs, allowMissingColumns=True))

    def aggregate_scores(df: DataFrame) -> DataFrame:
        aggregates = F.sum("score").alias("score"), F.max("last_piece").alias(
            "last_piece"
        )
        return df.groupBy(*node_keys).agg(*aggregates).dropna(subset="score")

    salt = explode(sequence(lit(0), zeroifnull("last_piece"))).alias("piece")
    edge_score = (propagation.damping * col("score") / col("degree")).alias("score")
    scores = aggregate_scores(static_rows)
    for iteration in range(1, propagation.iterations + 1):
        sources = adjacency.join(
            scores.select(*node_keys, "score", salt), [*node_keys, "piece"]
        )
        contributions = sources.select(
            "verdict", explode("targets").alias("host"), edge_score
        )
        scores = aggregate_scores(
            static_rows.unionByName(contributions, allowMissingColumns=True)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = store(scores)
    pivoted = scores.groupBy("host").pivot("verdict", [ALLOW, BLOCK]).sum("score")
    return pivoted.toDF("host", "trust", "distrust").fillna(0.0)


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Build forward adjacency lists for trust (allow) and reverse ones for distrust (block)."""
    directions = [(ALLOW, "source", "target"), (BLOCK, "target", "source")]
    edge_structs = [
        struct(
            lit(verdict).alias("verdict"),
            col(src).alias("host"),
            col(dst).alias("target"),
        )
        for verdict, src, dst in directions
    ]
    bidirectional_edges = store(edges).select(inline(array(*edge_structs)))
    with_degree = with_group_aggregates(
        bidirectional_edges, ["verdict", "host"], "target", count("*").alias("degree")
    )
    salt = pmod(F.hash("target"), ceil(col("degree") / NEIGHBOURS_PER_ROW)).cast("int")
    grouped = with_degree.groupBy("verdict", "host", "degree", salt.alias("piece"))
    return store(grouped.agg(collect_list("target").alias("targets")))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
