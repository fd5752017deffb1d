"""Tests for URL rules, and for trust propagation checked against a linear solve. All hosts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows, sample_data_dir
from wayline.llm.queries import URL_RULES, url_verdicts
from wayline.llm.tables import SCHEMAS, load_corpus_table
from wayline.llm.url_filter import filter_urls, host_edges, propagate_trust

RULES_SCHEMA = "host string, path string, verdict string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://bare.com?u=ftp://x.net/es/", "bare.com", "", None, "allow"),
        ("http://x.com:80/\n", "x.com:80", "/\n", None, "allow"),
        ("://É.net/fr/#", "É.net", "/fr/", "net/fr/", "block"),
        ("http://tie.org", "tie.org", "", "tie.org", "block"),
        ("file:///es/", "", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [("TIE.org", None, "allow"), ("tie.org", "", "block")]
    edge_case_rules += [(None, "/", "block"), ("com", "/E", None)]
    pages_df = with_conflicting_columns(
        table(spark, SCHEMAS["pages"], [(None, case[0]) for case in cases]),
        "rules",
        "Host",
    )
    verdicts_df = filter_urls(
        pages_df, table(spark, RULES_SCHEMA, [*URL_RULES, *URL_RULES, *edge_case_rules])
    )
    expected = [(*case, "mine") for case in cases]
    assert_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "rules"), expected
    )


def test_host_verdicts_propagate_through_links(spark):
    links = {
        "bad.test": ["victim.test"],
        "good.test": ["vouched.test"],
        "vouched.test": ["worse.test"],
        "feeder.test": ["bad.test"],
        "second.test": ["feeder.test"],
        "victim.test": [],
        "worse.test": [],
    }
    rows = [
        (1, f"http://{host}/", "".join(f'<a href="//{dst}">' for dst in links[host]))
        for host in links
    ]
    rules = [
        ("bad.test", "/", "block"),
        ("worse.test", "/", "block"),
        ("good.test", "/", "allow"),
    ]
    verdicts_df = filter_urls(
        table(spark, SCHEMAS["pages"], rows), table(spark, RULES_SCHEMA, rules)
    )
    blocked_hosts = {
        row.host for row in verdicts_df.collect() if row.verdict == "block"
    }
    assert blocked_hosts == {"bad.test", "worse.test", "feeder.test", "second.test"}


def test_blocks_untrusted_hosts_linking_only_to_blocked_hub(spark):
    hub_inlinks = {f"feeder{n}.test": ["hub.test"] for n in range(2000)}
    blocked_hosts = {
        "hub.test": [],
        "www.bad.test": [],
        "sole.test": ["www.bad.test"],
        "far.test": ["feeder0.test"],
    }
    allowed_hosts = {
        "good.test": ["vouched.test"],
        "vouched.test": ["hub.test"],
        "portal.test": ["hub.test", "a.test", "b.test", "c.test"],
        "www.sole.test": [],
    }
    links = hub_inlinks | blocked_hosts | allowed_hosts
    rows = [
        (1, f"http://{host}/", "".join(f'<a href="//{dst}">' for dst in links[host]))
        for host in links
    ]
    rules = [
        ("hub.test", "/", "block"),
        ("bad.test", "/", "block"),
        ("good.test", "/", "allow"),
    ]
    verdicts = filter_urls(
        table(spark, SCHEMAS["pages"], rows), table(spark, RULES_SCHEMA, rules)
    ).collect()
    assert {row.host for row in verdicts if row.verdict == "block"} == {
        *hub_inlinks,
        *blocked_hosts,
    }
    expected = {
        "feeder7.test": 0.85,
        "sole.test": 0.85,
        "far.test": 0.85**2,
        "portal.test": 0.85 / 4,
    }
    assert {
        row.host: row.exposure for row in verdicts if row.host in expected
    } == pytest.approx(expected)


def test_builds_edges_from_hyperlinks_and_subdomains(spark):
    html = """<A class=x HREF='HTTPS://B.test/p'><a href=//c.test><a href="/own"><img src="http://d.test">
        <a data-href="http://e.test"><a href="http://www.a.test/self"><a href="http://b.test?again">"""
    rows = [("www.a.test", html + "<a " * 20_000), ("", html), ("f.test", None)]
    expected = [
        ("www.a.test", "b.test"),
        ("www.a.test", "c.test"),
        ("a.test", "www.a.test"),
    ]
    assert_rows(host_edges(table(spark, "host string, html string", rows)), expected)


def test_trust_and_distrust_match_personalised_pagerank_on_skewed_graph(
    spark, beyond_broadcast
):
    rng, host_count = random.Random(0), 80
    edges = {
        (rng.randrange(host_count), rng.randrange(host_count)) for _ in range(60)
    } | {(n, 0) for n in range(1, 70)}
    seeds = np.array([[n % 7 == 0, n % 11 == 0] for n in range(host_count)], float)
    seed_rows = [(str(n), *seeds[n]) for n in range(host_count)]
    scores_df = propagate_trust(
        table(spark, "src string, dst string", [map(str, edge) for edge in edges]),
        table(spark, "host string, trust double, distrust double", seed_rows),
        damping=0.5,
        tolerance=1e-4,
    )
    actual = np.zeros((host_count, 2))
    adjacency = np.zeros((host_count, host_count))
    for host, *host_scores in scores_df.collect():
        actual[int(host)] = host_scores
    adjacency[tuple(zip(*edges))] = 1
    for score_index, matrix in enumerate([adjacency, adjacency.T]):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(host_count) - 0.5 * transition_matrix.T, seeds[:, score_index]
        )
        assert actual[:, score_index] == pytest.approx(expected, abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            table(spark, SCHEMAS["pages"], []), table(spark, RULES_SCHEMA, [])
        ).collect()
        == []
    )


def test_query_applies_longest_matching_rule_to_every_page(spark):
    data_dir = sample_data_dir("sf0.001")
    pages = url_verdicts(spark, data_dir).collect()
    assert len(pages) == load_corpus_table(spark, data_dir, "pages").count()
    for page in pages:
        matching_rules = {
            host + path: verdict
            for host, path, verdict in URL_RULES
            if f".{page.host}".endswith(f".{host}") and page.path.startswith(path)
        }
        assert page.rule == max(matching_rules, key=len, default=None)
        fallback_verdict = "block" if page.distrust - page.trust > 0.5 else "allow"
        assert page.verdict == matching_rules.get(page.rule, fallback_verdict)
