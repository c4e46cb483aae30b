"""Filter URLs with allow and block rules, and propagate blocks to their aliases.

Redirects and canonical links mark two URLs as the same page. Each connected component of those
edges is a set of aliases, and one blocked member blocks every member that has no matching rule.
An explicit allow takes precedence: no alias can block a URL that a rule allows.
"""

import html
import re
import string
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.markup import parse_attributes
from staymart.llm.workers import Columns, map_blocks
from staymart.operators.components import find_connected_components
from staymart.operators.frames import assert_rows
from staymart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts, so that tags inside them are skipped.
_ALIAS_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|((?:base\b|(?:link|meta)\b(?=[^<>]*(?:canonical|refresh)))[^<>]*+)>)"
)
_REFRESH_TARGET = re.compile(
    r"""[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if there is no `://`."""
    return _url_part(url, 2)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to its aliases.

    `rules` has `host`, `path` and `action`. A rule matches its host and all subdomains by path
    prefix; allow wins between rules of equal length. A null path is treated as empty, and a rule
    without a host matches nothing. Edges come from the pages' canonical links and refresh tags,
    and from `redirects` (`source`, `target`). They may pass through URLs that are not in `pages`.
    Scheme, fragment and host case are ignored when comparing URLs.

    Returns one row per input row, including duplicates and null ids: the id, `host`, `path`,
    `rule` (null if none matches), `verdict`, and `blocked_alias`, the minimum blocked URL when the
    block is inherited. A null URL, or one without `://`, has no aliases. Null HTML yields no edges.
    A page with no matching rule and no blocked alias is allowed. Other columns are ignored.
    """
    tags = F.array_remove(F.regexp_extract_all(html_col, F.lit(_ALIAS_TAG), 1), "")
    page_tags = materialize(
        pages.select(id_col, url_col, tags).toDF("id", "url", "tags")
    )
    alias_sources = page_tags.filter(F.isnotnull("url") & (F.size("tags") > 0)).select(
        "url", "tags"
    )
    edges = map_blocks(
        alias_sources, _extract_alias_edges, "source string, target string"
    )
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    edges = materialize(edges)
    page_urls = _with_url_parts(page_tags.select("id", "url"))
    edge_urls = _with_url_parts(
        edges.select(F.explode(F.array("source", "target")).alias("url"))
    )
    host_paths = page_urls.select("host", "path").union(
        edge_urls.select("host", "path")
    )
    matched_rules = materialize(_match_longest_rules(host_paths.distinct(), rules))
    blocked_urls = edge_urls.join(
        matched_rules.filter(F.col("action") == BLOCK), ["host", "path"]
    )
    aliases = materialize(
        _find_blocked_aliases(edges, blocked_urls.select("address").distinct())
    )
    blocked_alias = F.when(F.isnull("action"), F.col("blocked_alias"))
    verdict = F.when(blocked_alias.isNotNull(), BLOCK).otherwise(
        F.coalesce("action", F.lit(ALLOW))
    )
    return (
        page_urls.join(matched_rules, ["host", "path"], "left")
        .join(aliases, "address", "left")
        .select("id", "host", "path", "rule", verdict, blocked_alias)
        .toDF(id_col, "host", "path", "rule", "verdict", "blocked_alias")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group_index), F.lit(""))


def _normalise_url(url: Column) -> Column:
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.when(url.contains("://"), F.concat(url_host(url), path, _url_part(url, 3)))


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = F.col("url")
    parts = {
        "host": url_host(url),
        "path": url_path(url),
        "address": _normalise_url(url),
    }
    return urls.withColumns(parts)


def _match_longest_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `action` for each host and path with a match.

    Both steps are equi-joins: first on each host suffix, then on the path truncated to each
    distinct prefix length for that domain. This avoids join fan-out on domains with many rules.
    """
    is_valid_action = F.col("action").isin(ALLOW, BLOCK)
    rules = assert_rows(
        rules, is_valid_action, F.lit(f"a rule's action must be {ALLOW} or {BLOCK}")
    )
    rules = rules.select(
        _ascii_lower(F.col("host")), F.coalesce("path", F.lit("")), "action"
    )
    rules = materialize(rules.toDF("domain", "prefix", "action").distinct())
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = [
        F.substring_index("host", ".", -count) for count in range(1, max_labels + 1)
    ]
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    rule = F.concat("domain", "prefix")
    # "allow" sorts before "block", so it wins ties.
    sort_key = F.struct(
        (-F.length(rule)).alias("shortness"), "action", rule.alias("rule")
    )
    return (
        places.withColumn("domain", F.explode(F.array_distinct(F.array(*suffixes))))
        .join(materialize(prefix_lengths), "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.min(sort_key).alias("longest"))
        .select("host", "path", "longest.rule", "longest.action")
    )


def _find_blocked_aliases(edges: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Map each URL in a component with blocked URLs to the minimum one, as `blocked_alias`."""
    normalised_edges = edges.select(
        _normalise_url(F.col("source")), _normalise_url(F.col("target"))
    ).toDF("from", "to")
    components = find_connected_components(normalised_edges.dropna())
    members = components.union(
        components.select("root").distinct().select("root", "root")
    )
    members = materialize(members.toDF("address", "root"))
    min_address = F.min("address").alias("blocked_alias")
    blocked_components = materialize(
        members.join(blocked_urls, "address").groupBy("root").agg(min_address)
    )
    return members.join(blocked_components, "root").drop("root")


def _extract_alias_edges(block: pa.RecordBatch) -> Iterator[Columns]:
    pages = zip(block["url"].to_pylist(), block["tags"].to_pylist())
    edges = [
        (url, target)
        for url, tags in pages
        for target in _resolve_target_urls(url, tags)
    ]
    yield {
        "source": [url for url, _ in edges],
        "target": [target for _, target in edges],
    }


def _resolve_target_urls(base_url: str, tags: list[str]) -> Iterator[str]:
    """Yield the absolute target URLs of a page's tags, skipping malformed ones."""
    for tag in tags:
        tag_name = tag[:4].lower()
        attrs = parse_attributes(tag[4:])
        if tag_name == "meta":
            match = _REFRESH_TARGET.match(html.unescape(attrs.get("content", "")))
            target = (
                match and attrs.get("http-equiv", "").lower() == "refresh" and match[1]
            )
        else:
            use_href = (
                tag_name == "base"
                or "canonical" in attrs.get("rel", "").lower().split()
            )
            target = use_href and html.unescape(attrs.get("href", ""))
        if not target:
            continue
        try:
            absolute_url = urljoin(base_url, target.strip())
        except ValueError:
            continue
        if tag_name == "base":
            base_url = absolute_url
        else:
            yield absolute_url
