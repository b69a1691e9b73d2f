"""Test URL rules, link resolution and block propagation through synthetic redirects and canonical links."""

import random
import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from hazeline.llm import queries
from hazeline.llm.components import connected_components
from hazeline.llm.url_filter import classify_urls, create_rule_table
from hazeline.llm.urls import resolve_url
from tests.llm.corpus import (
    find_connected_components,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def apply_reference_rules(url: str | None) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(60)] + [(999, n) for n in range(300, 700)]
    edges += [(rng.randrange(100, 250), rng.randrange(100, 250)) for _ in range(90)] * 2
    components = connected_components(
        create_df(spark, [*edges, (None, 1), (-7, -7)], "x long, y long")
    )
    valid_edges = [(a, b) for a, b in edges if a != b]
    assert dict(collect_sorted_rows(components)) == find_connected_components(
        {node for edge in valid_edges for node in edge}, valid_edges
    )


def test_resolve_url_matches_urljoin(spark):
    links = ["g", "./g", "g/", "/g", "//h.test/g", "?y", "g?y#s", "http://o.test"]
    links += ["..", "../g", "../../../g", "g/./h/../i"]
    pairs = [
        (base, link)
        for base in ("https://a.test/b/c/d?q", "https://a.test/")
        for link in links
    ]
    resolved = create_df(spark, pairs, "base string, link string").select(
        "*", resolve_url(col("base"), col("link"))
    )
    assert collect_sorted_rows(resolved) == sorted(
        (base, link, urljoin(base, link)) for base, link in pairs
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            1,
            "http://spam.net/es/a",
            '<link href="https://mirror.test/x/a?b=1&amp;c=2" rel=canonical>',
        ),
        (2, "http://MIRROR.test:80/x/a/?b=1&utm_source=z&c=2#top", None),
        (
            3,
            "http://mirror.test/x/y/old",
            "<META HTTP-EQUIV='Refresh' content='0; URL=../a?b=1&c=2'>",
        ),
        (4, "http://short.test/1", ""),
        (5, "http://shop.com/a", '<link rel="canonical" href="//spam.net/es/a">'),
        (
            6,
            "http://quoted.test/",
            '<!-- <link rel="canonical" href="//spam.net/es/a"> --><a href="//spam.net/es/a">',
        ),
        (
            7,
            "http://doorway.test/",
            '<link rel="canonical" href="http://never-crawled.net/fr/">',
        ),
        (
            8,
            "http://fine.test/a",
            '<link rel="canonical" href="/b"><link rel="stylesheet" href="//spam.net/es/a">',
        ),
        (9, None, '<link rel="canonical" href="http://spam.net/es/a">'),
    ]
    redirect_rows = [
        ("http://short.test/1", "/2"),
        ("http://short.test/2", "http://mirror.test/x/y/old"),
        (None, None),
    ]
    redirects = create_df(spark, redirect_rows, "url string, location string")
    classified = classify_urls(
        create_df(spark, pages, PAGES_SCHEMA),
        create_rule_table(spark, queries.URL_RULES),
        redirects,
    )
    assert collect_sorted_rows(
        classified.select("page_id", "rule", "verdict", "inherited_from")
    ) == [
        (1, "net/es/", "block", None),
        *((page_id, None, "block", "net/es/") for page_id in (2, 3, 4)),
        (5, "com/", "allow", None),
        (6, None, "allow", None),
        (7, None, "block", "net/fr/"),
        (8, None, "allow", None),
        (9, None, "allow", None),
    ]


def test_handles_edge_case_urls_duplicate_rows_and_tied_rules(spark):
    urls = [None, "", "example.com/en/", "://", "x://com", "x://com/"]
    urls += ["x://notexample.com/en/", "x://É.Example.COM/en/"]
    urls += [
        "x://a.www.example.com/en/?u=y://z",
        "x://net/ES/",
        "x://a.net:80/es/",
        "x://net?/es/",
        "x://net/fr/\n#",
    ]
    rows = [
        (page_id, url, None)
        for page_id, url in enumerate([*urls, "x://" + "a." * 50_000 + "net/es/"])
    ] * 2
    pages = with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    rules = [
        *queries.URL_RULES,
        ("block", "COM", "/"),
        ("block", None, "/"),
        (None, "net", None),
    ]
    rules = create_df(spark, rules, "verdict string, host string, path string")
    classified = classify_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert collect_sorted_rows(classified) == sorted(
        (page_id, *apply_reference_rules(url)) for page_id, url, _ in rows
    )
    assert classify_urls(pages.limit(0), create_rule_table(spark, [])).collect() == []


def test_url_verdicts_job_classifies_every_page(spark, corpus_dir):
    expected = sorted(
        (page["page_id"], *apply_reference_rules(page["url"]), None)
        for page in read_table_rows(corpus_dir, "pages")
    )
    assert collect_sorted_rows(queries.url_verdicts(spark, corpus_dir)) == expected
