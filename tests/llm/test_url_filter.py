"""Test URL rule matching and propagation across aliases. URLs and pages defined here are synthetic."""

import random

import pytest

from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.url_filter import filter_urls
from tests.llm.brute_force import classify_urls
from tests.llm.corpora import make_df, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

RULES = [
    ("bad.test", "/", "block"),
    ("bad.test", "/fine/", "allow"),
    ("TIE.test", None, "block"),
    ("tie.test", "", "allow"),
    (None, "/", "block"),
    ("free.test", "/", "unknown"),
]


def run_url_filter(spark, pages, **options):
    rules_df = make_df(spark, "host string, path string, verdict string", RULES)
    return filter_urls(
        with_clashing_columns(make_df(spark, "url string, html string", pages)),
        rules_df,
        **options,
    )


def canonical(target):
    return f"<head><LINK title='x' href=\"{target}\" rel='alternate Canonical'></head>"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        ("HTTP://WWW.Bad.Test/A?b#c", "www.bad.test", "/A", "bad.test/", "block"),
        ("http://bad.test/fine/x", "bad.test", "/fine/x", "bad.test/fine/", "allow"),
        ("http://bad.test?/x", "bad.test", "", None, "allow"),
        ("http://notbad.test/", "notbad.test", "/", None, "allow"),
        (
            "http://É.free.test/go/http://bad.test/",
            "É.free.test",
            "/go/http://bad.test/",
            None,
            "allow",
        ),
        ("http://tie.test", "tie.test", "", "tie.test", "allow"),
        (
            f"x://{'a.' * 50_000}bad.test/\n",
            f"{'a.' * 50_000}bad.test",
            "/\n",
            "bad.test/",
            "block",
        ),
        ("bad.test/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    result_df = run_url_filter(spark, [(url, None) for url, *_ in expected])
    assert_same_rows(collect_rows(result_df, "url host path rule verdict"), expected)
    assert run_url_filter(spark, []).isEmpty()


@pytest.mark.parametrize("edges_per_task", [1000, 10])
def test_block_rules_propagate_to_aliases_unless_one_is_explicitly_allowed(
    spark, edges_per_task
):
    blocked = [
        ("https://mirror.test/a#top", canonical("//bad.test/never-crawled")),
        (
            "http://mirror.test/b/c",
            "<meta content=\"0; URL='../a'\" http-equiv=Refresh>",
        ),
        ("http://based.test/", "<base href='http://mirror.test/b/'>" + canonical("c")),
        ("http://bad.test/moved", canonical("http://new.test?a=1&amp;b=2")),
        ("http://new.test/?a=1&b=2", None),
        ("http://bad.test/own-rule", canonical("/fine/page")),
        *((f"http://hop.test/{hop}", "") for hop in range(30)),
    ]
    allowed = [
        ("http://bad.test/fine/page", None),
        ("http://friend.test/", canonical("http://bad.test/own-rule")),
        ("http://mirror.test/a?other", None),
        (
            "http://quoting.test/",
            f"<!-- {canonical('//bad.test/')} --><script>'{canonical('//bad.test/')}'</script>",
        ),
        (
            "http://broken.test/",
            canonical("http://[")
            + canonical("mailto:x")
            + "<meta http-equiv=refresh content=5>",
        ),
        (None, canonical("http://bad.test/")),
    ]
    hops = [
        (f"http://hop.test/{hop}", f"https://hop.test/{hop + 1}") for hop in range(30)
    ]
    redirects_df = make_df(
        spark,
        "url string, target string",
        [*hops, ("x://hop.test/30", "x://bad.test/"), (None, None)],
    )
    result_df = run_url_filter(
        spark, blocked + allowed, redirects=redirects_df, edges_per_task=edges_per_task
    )
    expected = [
        (url, verdict)
        for verdict, rows in (("block", blocked), ("allow", allowed))
        for url, _ in rows
    ]
    assert_same_rows(collect_rows(result_df, "url verdict"), expected)
    assert collect_rows(
        result_df.filter("host = 'friend.test'"), "rule alias_rule"
    ) == [(None, "bad.test/fine/")]


def test_skewed_random_alias_graph_matches_brute_force(spark):
    rng = random.Random(4)
    prefixes = ["bad.test/", "www.bad.test/fine/", "notbad.test/", "free.test/fine/"]
    urls = [
        f"http://{prefix}{n}"
        for n, prefix in enumerate(rng.choices(prefixes, [3, 1, 10, 10], k=600))
    ]
    spoke_urls = [f"http://spoke{n}.test/" for n in range(300)]
    targets = {url: rng.choice(urls) for url in rng.sample(urls, 400)} | dict.fromkeys(
        spoke_urls, "http://hub.test/"
    )
    targets["http://hub.test/"] = "http://bad.test/never-crawled"
    urls += [*spoke_urls, "http://hub.test/"]

    expected = classify_urls(urls, RULES[:2], list(targets.items()))
    assert {verdict for *_, rule, verdict in expected[:600] if rule is None} == {
        "allow",
        "block",
    }
    result_df = run_url_filter(
        spark,
        [(url, canonical(targets.get(url, url))) for url in urls],
        edges_per_task=300,
    )
    assert_same_rows(
        collect_rows(result_df, "url host path rule verdict"),
        [(url, *row) for url, row in zip(urls, expected, strict=True)],
    )


def test_url_query_matches_brute_force_on_sample_pages(spark, sample_folder):
    ids, urls = zip(
        *collect_rows(read_table(spark, sample_folder, "pages"), "page_id url"),
        strict=True,
    )
    expected = [
        (page_id, *row)
        for page_id, row in zip(ids, classify_urls(urls, URL_RULES, []), strict=True)
    ]
    assert_same_rows(
        collect_rows(
            url_verdicts(spark, sample_folder), "page_id host path rule verdict"
        ),
        expected,
    )
