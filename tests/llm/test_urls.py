import random
import time
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from hearthbook.llm.urls import canonical_url, filter_urls
from tests.llm.corpus import rows_of

# All URLs and usernames in this module are synthetic test data.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "com/de/": "block",
    "x.com/d": "allow",
}


def create_urls_df(spark, urls, *extra_columns):
    df = spark.createDataFrame([(url,) for url in urls], "url STRING")
    return df.withColumns({name: F.lit("mine") for name in extra_columns})


def test_canonical_url_normalises_url_variants(spark):
    expected = {
        "HTTPS://me@WWW.Example.NET.:443/A/b/?z=1&utm_source=x&a=2#top": "example.net/A/b?a=2&z=1",
        "http://example.net:8080?ref=x&": "example.net:8080",
        "http://example.net/#a?b": "example.net",
        "http:///path": None,
        "example.net/a": None,
        None: None,
    }
    assert (
        dict(
            create_urls_df(spark, expected)
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_blocklist_lookup_matches_brute_force_on_url_variants(spark):
    rng = random.Random(2)
    url_part_choices = [
        ["http://", "HTTPS://", "http://me@"],
        ["", "www.", "WWW.", "m."],
        ["a.net", "A.net.", "b.net..:80", "a.net:443", "a.net:81", "b.net"],
        ["", "/", "/p", "/p//", "/P"],
        ["", "?", "?x=1&y=2", "?y=2&x=1&utm_term=z", "?ref=a", "?refs=a"],
        ["", "#top?x=1"],
    ]
    urls = ["".join(map(rng.choice, url_part_choices)) for _ in range(1500)]

    def canonicalise(url):
        parts = urlsplit(url)
        params = {
            param
            for param in parts.query.split("&")
            if not param.startswith(("utm_", "ref="))
        }
        port = None if parts.port in (80, 443) else parts.port
        host = parts.hostname.removeprefix("www.").rstrip(".")
        return host, port, parts.path.rstrip("/"), frozenset(params - {""})

    blocked = set(map(canonicalise, urls[:20]))
    result_df = filter_urls(
        create_urls_df(spark, urls), create_urls_df(spark, urls[:20])
    )
    assert rows_of(result_df, "url", "listed") == Counter(
        (u, canonicalise(u) in blocked) for u in urls
    )


def test_canonical_url_runs_in_linear_time_on_host_with_many_dots(spark):
    host = "." * 100_000 + "net"
    df = create_urls_df(spark, [f"http://{host}..:80/"]).select(
        canonical_url(F.col("url"))
    )
    start_time = time.monotonic()
    assert df.collect() == [(host,)] and time.monotonic() - start_time < 20


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "p" * 100_000
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://É.com/de/\n?u=http://a.org/", "É.com", "/de/\n", "com/de/", "block"),
        ("http://x.com/de/", "x.com", "/de/", "x.com/d", "allow"),
        ("http://listed.org/a", "listed.org", "/a", "org/", "allow"),
        *[("https://www.listed.net/a/#b", "www.listed.net", "/a/", None, "block")] * 2,
        (f"http://listed.net{long_path}", "listed.net", long_path, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.org/es/", "://")],
    ]
    blocklist_df = create_urls_df(
        spark, ["http://listed.org/a", *["http://listed.net/a"] * 2, None, "", "://"]
    )
    conflicting_columns = ("key", "page", "on_list", "a.b", "host", "listed")
    pages_df = create_urls_df(spark, [case[0] for case in cases], *conflicting_columns)
    result_df = filter_urls(pages_df, blocklist_df, RULES)
    assert rows_of(result_df, "url", "host", "path", "rule", "verdict") == Counter(
        cases
    )
    assert set(rows_of(result_df, "key", "page", "on_list", "`a.b`")) == {("mine",) * 4}


@pytest.mark.parametrize("max_filter_bytes", [32, 1 << 20])
def test_exact_join_removes_false_positives_for_any_filter_size(
    spark, max_filter_bytes, capsys
):
    pages_df = spark.range(3000).selectExpr(
        "id", "concat('http://example.net/', id) AS url"
    )
    result_df = filter_urls(
        pages_df, pages_df.filter("id % 3 = 0"), max_filter_bytes=max_filter_bytes
    )
    assert rows_of(result_df, "id", "listed") == Counter(
        (n, n % 3 == 0) for n in range(3000)
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    urls_df = create_urls_df(spark, ["http://example.net/"])
    empty_df = create_urls_df(spark, [])
    assert rows_of(filter_urls(urls_df, empty_df), "verdict") == {("allow",): 1}
    assert filter_urls(empty_df, urls_df, RULES).collect() == []
    with pytest.raises(ValueError, match="host/path"):
        filter_urls(urls_df, urls_df, {"example.net": "block"})
