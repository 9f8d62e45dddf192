"""All URLs in these tests are synthetic."""

import random
import re
from dataclasses import astuple

import pytest
from pyspark.errors import SparkRuntimeException

from martwright.llm import queries
from martwright.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages, read_rule_list
from tests.comparison import assert_rows, connect, collect_rows
from tests.llm.corpus import ascii_lower, table

PAGE_SCHEMA = "page_id long, url string, html string"
RULE_SCHEMA = "verdict string, host string, path string"


def compute_expected_verdict(url: str | None, rules=queries.URL_RULES) -> tuple:
    host, path = (
        url_match.groups()
        if (url_match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = ascii_lower(host)
    host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
    matches = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = min(
        matches,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict, -len(rule.host)),
        default=None,
    )
    return (
        (host, path, rule.host + rule.path, rule.verdict)
        if rule
        else (host, path, None, ALLOW)
    )


def test_generated_pages_get_verdict_of_longest_matching_rule(spark, data_dir):
    pages = connect(data_dir).sql("SELECT page_id, url FROM pages").fetchall()
    result_df = queries.url_verdicts(spark, data_dir).drop(
        "alias_group", "blocked_alias"
    )
    assert_rows(
        result_df, [(page_id, *compute_expected_verdict(url)) for page_id, url in pages]
    )


def test_edge_case_urls_get_expected_host_path_and_verdict(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://EXAMPLE.org",
        "HTTP://A.Example.ORG/es/x?u=http://b.com/fr/",
    ]
    urls += [
        "x://notexample.org/es/1",
        "x://example.org/en/10#a",
        "x://example.org/EN/1",
    ]
    urls += ["x://É.com/de/\n", "x://com?/de/"]
    rows = [
        (None, url, None)
        for url in [*urls, urls[5], "x://a.com/fr/" + "long/" * 50_000]
    ]
    result_df = classify_pages(
        table(spark, rows, PAGE_SCHEMA, clashing="host own address"), queries.URL_RULES
    )
    assert_rows(
        result_df.drop("alias_group", "blocked_alias"),
        [(None, *compute_expected_verdict(url)) for _, url, _ in rows],
    )


@pytest.mark.usefixtures("as_if_large")
def test_block_verdict_propagates_to_aliases_unless_explicitly_allowed(spark):
    def make_canonical_link(target):
        return f'<html><LINK href="{target}" rel=canonical>'

    pages = {
        "http://short.test/a": (
            '<meta http-equiv="Refresh" content="0; URL=https://bad.test/x?a=1&amp;b=2">',
            BLOCK,
        ),
        "https://www.short.test:443/a/?utm_source=feed#top": ("", BLOCK),
        "http://short.test/deep/er/b": (make_canonical_link("../.././a"), BLOCK),
        "http://mirror.test/": (make_canonical_link("//short.test/deep/er/b"), BLOCK),
        "http://bad.test/page": (make_canonical_link("http://moved.test/page"), BLOCK),
        "http://moved.test/page": (None, BLOCK),
        "http://logged.test/": (None, BLOCK),
        "http://good.test/": (make_canonical_link("http://bad.test/page"), ALLOW),
        "http://tie.test/": (None, ALLOW),
        "http://short.test/a?page=2": (make_canonical_link("mailto:bad.test"), ALLOW),
        "http://talk.test/": (
            f"<!-- {make_canonical_link('//bad.test')} --><script>'{make_canonical_link('//bad.test')}'</script>",
            ALLOW,
        ),
        "http://style.test/": (
            '<link rel="stylesheet" href="http://bad.test/page">',
            ALLOW,
        ),
        **{
            f"http://crowd.test/{i}": (make_canonical_link("http://mirror.test"), BLOCK)
            for i in range(100)
        },
    }
    rules = [
        Rule(BLOCK, "bad.test"),
        Rule(ALLOW, "good.test"),
        Rule(BLOCK, "tie.test"),
        Rule(ALLOW, "tie.test"),
    ]
    redirects = [
        ("http://logged.test", "http://unseen.test"),
        ("http://unseen.test", "http://x.bad.test"),
        (None, "x"),
    ]
    rows = [
        (page_id, url, html) for page_id, (url, (html, _)) in enumerate(pages.items())
    ]
    result_df = classify_pages(
        table(spark, rows, PAGE_SCHEMA),
        rules,
        table(spark, redirects, "url string, target string"),
    )
    verdicts = {
        rows[page_id][1]: verdict
        for page_id, verdict in collect_rows(result_df.select("page_id", "verdict"))
    }
    assert verdicts == {url: verdict for url, (_, verdict) in pages.items()}


@pytest.mark.usefixtures("as_if_large")
def test_large_rule_table_with_skewed_host_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        path_chars = rng.choices("xé/", k=8)
        return ".".join(labels), "".join(["/", *path_chars])[: rng.randrange(9)]

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(300)
    ]
    skewed_rules_df = spark.range(100_000).selectExpr(
        f"'{BLOCK}'", "'videos.test'", "concat('/watch/', id, '/')"
    )
    urls = ["http://{}{}".format(*generate_host_and_path()) for _ in range(1000)]
    urls += ["http://m.videos.test/watch/77/now"] * 500 + [
        "http://videos.test/watch/100000/"
    ]
    pages_df = table(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)], PAGE_SCHEMA
    )
    result_df = classify_pages(
        pages_df, table(spark, map(astuple, rules), RULE_SCHEMA).union(skewed_rules_df)
    )
    rules.append(Rule(BLOCK, "videos.test", "/watch/77/"))
    expected = [
        (page_id, *compute_expected_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert_rows(
        result_df.selectExpr(
            "page_id", "host", "path", "rule", f"nvl2(rule, verdict, '{ALLOW}')"
        ),
        expected,
    )


def test_reads_rule_lists_and_handles_edge_case_rules(spark, tmp_path):
    (tmp_path / "blocked.txt").write_text(
        "# sites\n\n  BAD.test  # all of it\r\nmixed.test/Ads/\nbad.test\n"
    )
    edge_rules_df = table(
        spark,
        [(ALLOW, "ok.bad.test", None), (BLOCK, None, "/"), (BLOCK, "", "")],
        RULE_SCHEMA,
    )
    rules_df = read_rule_list(spark, str(tmp_path / "blocked.txt")).union(edge_rules_df)
    verdicts = {
        "a.bad.test": BLOCK,
        "ok.bad.test/x": ALLOW,
        "mixed.test/Ads/1": BLOCK,
        "mixed.test/ads/": ALLOW,
    }
    verdicts[""] = ALLOW
    pages_df = table(
        spark,
        [(page_id, f"http://{url}", None) for page_id, url in enumerate(verdicts)],
        PAGE_SCHEMA,
    )
    assert_rows(
        classify_pages(pages_df, rules_df).select("page_id", "verdict"),
        enumerate(verdicts.values()),
    )
    assert_rows(
        classify_pages(pages_df, []).select("rule", "verdict"),
        [(None, ALLOW)] * len(verdicts),
    )
    with pytest.raises(SparkRuntimeException, match="not deny"):
        classify_pages(pages_df, table(spark, [("deny", "bad.test", "")], RULE_SCHEMA))
