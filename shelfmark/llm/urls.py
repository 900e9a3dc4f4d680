"""Filter URLs with host rules and a blocklist of any size, prefiltered by a blocked Bloom filter."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    translate,
    try_url_decode,
    when,
)

from shelfmark.llm import bloom
from shelfmark.llm.columns import (
    with_struct_fields,
    pack_rows,
    unpack_rows,
    sanitize_text,
)
from shelfmark.operators.skew import lookup
from shelfmark.sources.scratch import materialize_and_count

# Tracking query parameters, which do not affect which page is served.
_TRACKING_PARAM_PATTERN = r"(?i)\A(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z only."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, credentials, ``www.``, default ports, repeated and trailing slashes, tracking
    parameters and the fragment. Decodes the path and sorts the query parameters.
    """
    host = regexp_replace(url_host(url), r"(?s)\A(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = url_path(url)
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    query_params = F.filter(
        split(regexp_extract(url, r"://[^?#]*+\??([^#]*)", 1), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    base_url = concat(host, regexp_replace(decoded_path, r"/\.?(?=/|\z)", ""))
    return when(host != "", concat_ws("?", base_url, query))


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
) -> DataFrame:
    """Label each page as allowed or blocked using ``rules`` and ``blocklist``.

    ``url`` names the URL column in both DataFrames. Adds ``host``, ``path``, ``rule``,
    ``canonical_url``, ``possible_hit``, ``listed`` and ``verdict``. The longest matching rule takes
    precedence, with ties going to the earlier rule. If no rule matches, a page is blocked when its
    canonical URL is in the blocklist. Only Bloom filter hits are shuffled, into a hash join that
    removes false positives so that ``listed`` is exact.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Such URLs and
    duplicates in the blocklist are ignored, and an empty blocklist blocks nothing. URLs are compared
    in full, regardless of length.

    Duplicate rows get identical results and empty input yields empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    blocked_urls_df = blocklist.select(
        canonical_url(sanitize_text(url)).alias("canonical_url")
    )
    blocked_urls_df, num_blocked_urls = materialize_and_count(
        blocked_urls_df.dropna().distinct()
    )

    url_col = col("address")
    url_parts = struct(
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
        canonical_url(url_col).alias("canonical_url"),
    )
    parsed_df = with_struct_fields(
        pack_rows(pages, address=sanitize_text(url)), url_parts
    ).drop("address")
    probed_df = bloom.probe_bloom_filter(
        parsed_df, blocked_urls_df, "canonical_url", num_blocked_urls
    )
    lookup_df = blocked_urls_df.withColumn("listed", lit(True))
    verified_df = (
        lookup(
            probed_df.filter("possible_hit"),
            lookup_df,
            ["canonical_url"],
            hash_join=True,
        )
        .unionByName(probed_df.filter("NOT possible_hit"), allowMissingColumns=True)
        .fillna(False, "listed")
    )

    matched_rule = _match_longest_rule(rules)
    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    labeled_df = verified_df.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": coalesce(matched_rule["verdict"], blocklist_verdict),
        }
    )
    output_cols = (
        "host",
        "path",
        "rule",
        "verdict",
        "canonical_url",
        "possible_hit",
        "listed",
    )
    return unpack_rows(labeled_df, *output_cols)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    match_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        result = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        match_exprs.append(when(host_matches & col("path").startswith(path), result))
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
