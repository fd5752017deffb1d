"""URL filtering by allow/block rules and link-based host reputation, using only built-in functions.

Good hosts rarely link to bad ones. Trust therefore propagates from allowed hosts along their links
(Gyöngyi et al., "Combating web spam with TrustRank", 2004), and distrust from blocked hosts back to
the hosts that link to them (Krishnan and Raj, "Web spam detection with anti-trust rank", 2006).

A blocked host's distrust is split across its inbound links, so it is diluted when the in-degree is
high. Exposure avoids this dilution because it depends only on where a host's outbound links lead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from wayline.functions.rows import explode_rows
from wayline.functions.text import lower_ascii
from wayline.llm.frames import AliasedInput
from wayline.operators.frames import union_all
from wayline.operators.graph.adjacency import Adjacency
from wayline.operators.joins import join_skewed
from wayline.storage.scratch import ScratchTable, materialize

ALLOW, BLOCK = "allow", "block"
STEPS_PER_JOB = 4

# Captures the host and path of a URL.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the target host of an absolute or protocol-relative hyperlink.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    max_distrust: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked, using ``rules`` and the links in ``html``.

    Adds ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust`` and ``exposure``, replacing
    existing columns with those names. The host is parsed after the first ``://`` and ASCII-lowercased.
    Host and path are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host and all subdomains
    by path prefix. The longest match takes precedence, and ``block`` wins ties. Rules with no host or
    an unknown verdict are ignored, and a null path matches every path.

    A page with no matching rule is blocked if its host's distrust or exposure exceeds its trust by more
    than ``max_distrust``. A host's seed scores are the fractions of its pages that the rules allow and
    block; see :func:`host_edges`, :func:`propagate_trust` and :func:`exposure`. Pages without a host are
    allowed, a null ``html`` has no links, duplicate rows are counted separately, and empty input
    returns an empty result.
    """
    source = AliasedInput(pages)
    url = coalesce(source["url"], lit(""))
    parsed = source.rows.withColumns(
        {
            "host": lower_ascii(regexp_extract(url, _URL_PATTERN, 1)),
            "path": regexp_extract(url, _URL_PATTERN, 2),
        }
    )
    hosts = materialize(parsed.select("host").distinct().filter("host != ''")).frame

    matching_rules = F.filter("rules", lambda rule: startswith("path", rule["path"]))
    with_rules = join_skewed(
        parsed, materialize(_rules_by_host(hosts, rules)).frame, ["host"], "left"
    )
    with_rules = with_rules.withColumn("deciding", array_max(matching_rules)).drop(
        "rules"
    )
    blocked_by_rule = col("deciding.blocks")

    verdict_fractions = with_rules.groupBy("host").agg(
        (count_if(~blocked_by_rule) / count("*")).alias("trust"),
        (count_if(blocked_by_rule) / count("*")).alias("distrust"),
    )
    seeds = materialize(verdict_fractions).frame
    page_html = parsed.select("host", source["html"].alias("html"))
    links = materialize(host_edges(page_html, subdomains=False)).frame
    edges = links.union(host_edges(hosts.withColumn("html", lit("")))).distinct()
    ranks = propagate_trust(edges, seeds, damping, tolerance)
    exposures = exposure(links, seeds, damping, tolerance)
    scores = materialize(ranks.join(exposures, "host", "full")).frame
    scored = join_skewed(with_rules, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust", "exposure"]
    )

    is_blocked = coalesce(
        blocked_by_rule, greatest("distrust", "exposure") - col("trust") > max_distrust
    )
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns({"rule": col("deciding.name"), "verdict": verdict})
    return source.restore(
        classified, "host", "path", "rule", "verdict", "trust", "distrust", "exposure"
    )


def host_edges(pages: DataFrame, subdomains: bool = True) -> DataFrame:
    """Extract distinct ``src``, ``dst`` edges from ``host`` and ``html``, excluding self-loops.

    Each host has an edge to every host that its pages link to. With ``subdomains``, each host also
    gets an edge from its direct parent domain, unless that is a top-level domain.
    """

    def make_edge(src: Column, dst: Column) -> Column:
        return struct(src.alias("src"), dst.alias("dst"))

    host = col("host")
    linked_hosts = array_distinct(
        regexp_extract_all(coalesce("html", lit("")), lit(_LINKED_HOST_PATTERN))
    )
    links = transform(linked_hosts, lambda target: make_edge(host, lower_ascii(target)))
    parent_edge = make_edge(regexp_extract(host, r"^[^.]*\.([^.]+\..*)", 1), host)
    edges = pages.select(
        inline(array_append(links, parent_edge) if subdomains else links)
    )
    return edges.filter("src != '' AND src != dst").distinct()


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate ``trust`` and ``distrust`` from each seed ``host`` using personalised PageRank.

    A host's trust is its seed score plus ``damping`` times the trust received along ``edges``, with
    each host splitting its trust evenly across its outgoing edges. Distrust propagates the same way
    along reversed edges. Hosts with neither score are omitted. Updates decay by ``damping`` at each
    step, and iteration stops when a step increases no score by more than ``tolerance``.
    """
    _validate_convergence_params(damping, tolerance)

    def vertex_id(prefix: str, host_col: str) -> Column:
        return concat(lit(prefix), host_col)

    # Run both propagations in one graph: trust on "+host" vertices, distrust on "-host" vertices.
    forward = {"src": vertex_id("+", "src"), "dst": vertex_id("+", "dst")}
    backward = {"src": vertex_id("-", "dst"), "dst": vertex_id("-", "src")}
    combined_edges = materialize(edges.select(explode_rows(forward, backward)))
    weights = materialize(
        combined_edges.frame.groupBy("src").agg((damping / count("*")).alias("share"))
    )
    graph = materialize(join_skewed(combined_edges.frame, weights.frame, ["src"]))

    trust_seed = {"id": vertex_id("+", "host"), "score": col("trust").cast("double")}
    distrust_seed = {
        "id": vertex_id("-", "host"),
        "score": col("distrust").cast("double"),
    }
    state = _propagate_scores(
        seeds.select(explode_rows(trust_seed, distrust_seed)), graph, tolerance
    )
    for table in (combined_edges, weights, graph):
        table.discard()

    def sum_scores(prefix: str) -> Column:
        return F.sum(when(col("id").startswith(prefix), col("score")).otherwise(0.0))

    by_host = state.read(edges.sparkSession).groupBy(expr("substr(id, 2) AS host"))
    return by_host.agg(
        sum_scores("+").alias("trust"), sum_scores("-").alias("distrust")
    )


def exposure(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``host``'s ``exposure``: the probability that a random walk from it ends on a blocked page.

    In ``seeds``, ``trust`` and ``distrust`` are the fractions of a host's pages that are allowed and
    blocked; both kinds end the walk. From any other page, the walk follows one of the host's distinct
    ``links`` with probability ``damping``. A host without rules that links only to blocked hosts
    therefore scores ``damping``, regardless of their in-degree. Hosts with zero exposure are omitted.
    The convergence criterion is the same as in :func:`propagate_trust`.
    """
    _validate_convergence_params(damping, tolerance)
    out_degrees = links.groupBy(expr("src AS host")).count().join(seeds, "host")
    weight = damping * (1 - col("trust") - col("distrust")) / col("count")
    weights = materialize(
        out_degrees.select(expr("host AS dst"), weight.alias("share")).filter(
            "share > 0"
        )
    )
    graph = materialize(
        join_skewed(
            links.selectExpr("dst AS src", "src AS dst"), weights.frame, ["dst"]
        )
    )

    scores = seeds.selectExpr("host AS id", "double(distrust) AS score").filter(
        "score > 0"
    )
    if graph.rows:
        scores = _propagate_scores(scores, graph, tolerance).read(links.sparkSession)
    for table in (weights, graph):
        table.discard()
    return scores.selectExpr("id AS host", "score AS exposure")


def _validate_convergence_params(damping: float, tolerance: float) -> None:
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")


def _propagate_scores(
    seeds: DataFrame, graph: ScratchTable, tolerance: float
) -> ScratchTable:
    """Propagate each seed's ``score`` through ``graph`` until no update in a step exceeds ``tolerance``."""
    state = materialize(
        seeds.filter("score > 0").withColumn("fresh", col("score")),
        moved=F.max("fresh"),
    )
    with Adjacency(graph) as adjacency:
        while (state.metrics["moved"] or 0) > tolerance:
            previous_state = state
            state = materialize(
                _advance(previous_state.read(adjacency.session), adjacency),
                moved=F.max("fresh"),
            )
            previous_state.discard()
    return state


def _advance(state: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Propagate the deltas in ``fresh`` for ``STEPS_PER_JOB`` steps, adding them to each vertex's ``score``."""
    deltas = [state.filter("fresh > 0").select("id", "fresh")]
    for _ in range(STEPS_PER_JOB):
        incoming = adjacency.outgoing(deltas[-1]).groupBy(expr("dst AS id"))
        deltas.append(incoming.agg(expr("sum(fresh * share) AS fresh")))
    intermediate = [delta.selectExpr("id", "fresh AS score") for delta in deltas[1:-1]]
    contributions = union_all(
        [
            state.drop("fresh"),
            *intermediate,
            deltas[-1].withColumn("score", col("fresh")),
        ]
    )
    return contributions.groupBy("id").agg(
        F.sum("score").alias("score"), F.sum("fresh").alias("fresh")
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains; the maximum matching struct takes precedence."""
    domain = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    name = concat(domain, path)
    is_block_rule = col("verdict") == BLOCK
    rule = struct(
        length(name),
        is_block_rule.alias("blocks"),
        name.alias("name"),
        path.alias("path"),
    )
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    by_domain = materialize(
        valid_rules.groupBy(domain.alias("domain")).agg(
            collect_set(rule).alias("rules")
        ),
        labels=F.max(size(split("domain", r"\."))),
    )

    max_labels = by_domain.metrics["labels"] or 1
    domains = array_distinct(
        array(*(substring_index("host", ".", -1 - n) for n in range(max_labels)))
    )
    host_domains = hosts.select("host", explode(domains).alias("domain"))
    matched = join_skewed(host_domains, by_domain.frame, ["domain"])
    return matched.groupBy("host").agg(flatten(collect_list("rules")).alias("rules"))
