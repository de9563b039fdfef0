"""Judging URLs by host and path rules and by a blocklist, with built-in functions only.

The blocklist may be far too large to broadcast. A blocked Bloom filter of its canonical URLs is
not, and clears most URLs where they are read. Only its possible hits go on to the exact join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.bloom import BITS_PER_KEY, MAX_FILTER_BYTES, split_by_filter
from hearthbook.llm.frames import ascii_lower, get_unique_column_name
from hearthbook.operators.joins import lookup_join
from hearthbook.session import materialise, tidy

ALLOW, BLOCK = "allow", "block"

# Query parameters that track a visit and do not select a page.
TRACKING_PARAMETERS = r"^(utm_[^=]*|ref|fbclid|gclid|msclkid)(=|$)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of one page; null for a URL without a host.

    The scheme, user, default port, ``www.``, trailing dots and slashes, tracking parameters and
    fragment go, and the other parameters are sorted.
    """
    bare = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|:(80|443)\z", "")
    host = F.rtrim(bare, F.lit("."))
    path = F.rtrim(url_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda given: (given != "") & ~given.rlike(TRACKING_PARAMETERS),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        _extract_url_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query)
    )


@tidy
def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Mapping[str, str] | None = None,
    bits_per_url: int = BITS_PER_KEY,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to rows that have a ``url``.

    ``rules`` maps a host and path prefix, such as ``example.org/ads/``, to allow or block. A rule
    fits its host and all subdomains, and the longest one that fits decides; of equally long ones,
    that with the longer host. Without a rule, a URL is blocked if ``blocklist`` has a ``url`` of
    the same canonical form. A list that outgrows ``max_filter_bytes`` sends more URLs to the exact
    join, and changes no verdict.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed; in the list it is
    ignored, as are repeats. Each row of ``pages`` comes back once, repeated ones too, and other
    columns pass through unless they have the name of a new one. Either table may be empty, and the
    time for a URL is linear in its length.
    """
    rules = dict(rules or {})
    if any(
        rule.find("/") < 1 or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(f"A rule maps 'host/path' to '{ALLOW}' or '{BLOCK}'")
    url = F.col("url")
    listed = materialise(
        blocklist.select(canonical_url(url).alias("key")).dropna().distinct()
    )
    keyed = pages.select(F.struct("*").alias("page"), canonical_url(url).alias("key"))
    possible, cleared = split_by_filter(
        keyed, listed, "key", bits_per_url, max_filter_bytes
    )
    exact = listed.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    checked = lookup_join(possible, exact, "key", "left")

    name = get_unique_column_name(pages, "on_list")
    flagged = checked.select("page.*", F.col("listed").isNotNull().alias(name)).union(
        cleared.select("page.*", F.lit(False))
    )
    parsed = flagged.withColumns({"host": url_host(url), "path": url_path(url)})
    ruled = parsed.withColumn("rule", _match_longest_rule(rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    blocked = F.when(F.col("rule").isNull(), F.col(name)).otherwise(
        F.col("rule").isin(blocking)
    )
    verdict = F.when(blocked, BLOCK).otherwise(ALLOW)
    return ruled.withColumns({"listed": F.col(name), "verdict": verdict}).drop(name)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)", group
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    host, path = F.col("host"), F.col("path")
    fitting = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.index("/"), rule)):
        domain, _, prefix = rule.partition("/")
        domain = domain.lower()
        on_host = (host == domain) | host.endswith(f".{domain}")
        fitting.append(F.when(on_host & path.startswith(f"/{prefix}"), rule))
    return F.coalesce(*fitting, F.lit(None).cast("string"))
