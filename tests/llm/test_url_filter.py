"""All sites and pages in this module are synthetic test data."""

import random
import re
from urllib.parse import urljoin

from fleetlens.llm.queries import (
    ALLOWED_SITES,
    BLOCKED_SITES,
    read_corpus_table,
    url_verdicts,
)
from fleetlens.llm.url_filter import apply_url_rules, build_rule_table
from fleetlens.operators.frames import create_literal_df
from tests.llm.support import add_conflicting_columns
from tests.support import collect_as_dict, sort_rows, collect_sorted

PAGE_VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def make_canonical_html(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def expected_page_verdict(page_id, url):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        rule
        for rule in ALLOWED_SITES + BLOCKED_SITES
        if f".{host}".endswith(f".{rule.partition('/')[0]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return page_id, host, path, rule, "block" if rule in BLOCKED_SITES else "allow"


def test_corpus_verdicts_use_longest_matching_rule(spark, corpus):
    urls = read_corpus_table(spark, corpus, "pages").select("page_id", "url").collect()
    assert collect_sorted(
        url_verdicts(spark, corpus), *PAGE_VERDICT_COLUMNS
    ) == sort_rows(expected_page_verdict(*row) for row in urls)


def test_edge_case_rows_match_reference(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "http://",
            "http:///en/",
            "http://example.com",
            "http://example.com?a=/en/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/x#y",
            "http://a.www.example.com/en/",
            "http://awww.example.com/en/",
        ),
        *(
            "http://example.com/EN/",
            "http://É.İ.net/fr/",
            "http://example.com:80/en/",
            "http://u@example.com/en/",
        ),
        *(
            "http://subnet/es/",
            "http://net/es/",
            "x://a.net/es/?u=http://b.com/",
            "http://a\n.net/fr/\n",
        ),
        *(
            "http://.com/",
            "http://a..net/es/?",
            "http://a.com./",
            "http://a.net/es/" + "x" * 100_000,
        ),
    ]
    rows = [
        *((page_id, url, None) for page_id, url in enumerate(urls)),
        *[(None, urls[7], "<link <!--" * 100_000)] * 2,
    ]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, rows),
        build_rule_table(spark, ALLOWED_SITES, BLOCKED_SITES),
    )
    assert collect_sorted(verdicts_df, *PAGE_VERDICT_COLUMNS) == sort_rows(
        expected_page_verdict(*row[:2]) for row in rows
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    html_by_url = {
        "http://a.org/": make_canonical_html("https://bad.org/uncrawled"),
        "http://b.org/": "<META content='0; URL=//A.org/?utm_source=feed#top' HTTP-EQUIV=Refresh>",
        "http://bad.org/good/": make_canonical_html("http://b.org/"),
        "http://c.org/": make_canonical_html("http://bad.org/good/"),
        "http://bad.org/moved": make_canonical_html("http://d.org/?a=1&amp;b=2"),
        "http://d.org/?a=1&b=2": None,
        "http://short.org/x": "",
        "http://d.org/?a=1": make_canonical_html("http://e.org/"),
        "http://f.org/": f"<!-- {make_canonical_html('http://a.org/')} --><script>'{make_canonical_html('http://a.org/')}'</script>",
        "http://g.org/": '<link rel="icon" href="http://a.org/"><link rel="canonical" href="mailto:x@bad.org">',
    }
    rows = [(page_id, *page) for page_id, page in enumerate(html_by_url.items())]
    redirect_rows = [("http://short.org/x", "http://c.org/"), (None, None)]
    redirects_df = create_literal_df(
        spark, redirect_rows, "url string, location string"
    )
    verdicts_df = apply_url_rules(
        make_pages_df(spark, rows),
        build_rule_table(spark, ["bad.org/good/"], ["bad.org/"]),
        redirects_df,
    )
    assert [
        row[0] for row in collect_sorted(verdicts_df.filter("verdict = 'block'"))
    ] == [0, 1, 3, 4, 5, 6]
    assert collect_as_dict(verdicts_df, "page_id", "alias_rule") == {
        n: "bad.org/" if n <= 6 else None for n in range(10)
    }


def test_relative_link_resolution_matches_urljoin(spark):
    relative_urls = [
        "/x",
        "x?q=1",
        "./x/",
        "../x",
        "../../../x",
        "..",
        ".",
        "?q=2",
        "x/../y#z",
    ]
    rows = []
    for page_id, relative_url in enumerate(relative_urls):
        base_url = f"http://site{page_id}.org/a/b/blocked?old=1"
        rows += [
            (page_id, base_url, make_canonical_html(relative_url)),
            (100 + page_id, urljoin(base_url, relative_url), ""),
        ]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, rows), build_rule_table(spark, block=["org/a/b/blocked"])
    )
    assert collect_sorted(verdicts_df.filter("verdict = 'allow'")) == []


def test_block_propagation_matches_graph_search_over_all_canonical_links(spark):
    rng = random.Random(4)
    links = {
        site: rng.sample(range(300), rng.choice([0, 0, 0, 0, 1, 3]))
        for site in range(200)
    }
    blocked = set(range(0, 300, 37))
    allowed = set(range(1, 300, 29)) - set(range(0, 300, 37))
    edges, tainted = [{site, target} for site in links for target in links[site]], set(
        blocked
    )
    while (
        frontier := {node for edge in edges if edge & tainted for node in edge}
        - tainted
    ):
        tainted |= frontier

    make_url = "http://site{}.org/".format
    rows = [
        (
            site,
            make_url(site),
            "".join(make_canonical_html(make_url(target)) for target in links[site]),
        )
        for site in links
    ]
    rules_df = build_rule_table(
        spark, *([f"site{site}.org/" for site in sites] for sites in (allowed, blocked))
    )
    expected = {
        site: "block" if site in tainted - allowed else "allow" for site in links
    }
    assert (
        collect_as_dict(
            apply_url_rules(make_pages_df(spark, rows), rules_df), "page_id", "verdict"
        )
        == expected
    )
    assert tainted & allowed and 30 < len(tainted) < 200


def test_bare_host_is_alias_of_root_page(spark):
    rows = [
        (1, "http://bad.org?a", None),
        (2, "http://a.org/", make_canonical_html("https://bad.org")),
        (3, "http://b.org", ""),
    ]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, rows), build_rule_table(spark, block=["bad.org/"])
    )
    assert collect_sorted(verdicts_df, "page_id", "rule", "verdict") == [
        (1, None, "block"),
        (2, None, "block"),
        (3, None, "allow"),
    ]


def test_handles_long_chain_and_hub_without_broadcast_joins(spark, without_broadcasts):
    chain_rows = [
        (n, f"http://hop{n}.org/", make_canonical_html(f"http://hop{n + 1}.org/"))
        for n in range(60)
    ]
    spoke_rows = [
        (100 + n, f"http://spoke{n}.org/", make_canonical_html("http://hub.org/"))
        for n in range(200)
    ]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, chain_rows + spoke_rows),
        build_rule_table(spark, block=["hop60.org"]),
    )
    assert collect_as_dict(verdicts_df, "page_id", "verdict") == {
        n: "block" if n < 100 else "allow" for n, *_ in chain_rows + spoke_rows
    }


def test_tie_break_prefers_longer_host_then_allow_rule(spark):
    rules_df = build_rule_table(spark, ["org/ab", "b.org/"], ["a.org/", "b.org/"])
    verdicts_df = apply_url_rules(
        make_pages_df(spark, [(1, "http://a.org/ab", ""), (2, "http://b.org/", "")]),
        rules_df,
    )
    assert collect_as_dict(verdicts_df, "page_id", "verdict") == {
        1: "block",
        2: "allow",
    }


def test_handles_empty_tables(spark):
    assert (
        apply_url_rules(make_pages_df(spark, []), build_rule_table(spark)).count() == 0
    )
