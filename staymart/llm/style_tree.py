"""Extract the main text of web pages with site style trees (Yi, Liu and Li 2003).

Each host's pages are merged into one tree by grouping elements on a hash of their path from the
root. An element's presentation importance increases with the variety of its child styles across
pages, and its content importance decreases with repetition. Both are based on entropy, which Spark
computes with ordinary aggregations regardless of the number of pages per host. Low-importance
branches are then pruned from each page. Building the trees shuffles only hashes, at the cost of
parsing the HTML twice, or three times if a host's template is too large to join to every page.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.main_text import Importance, extract_main_blocks
from staymart.llm.markup import Page, short_hash
from staymart.llm.url_filter import url_host
from staymart.llm.workers import Columns, map_blocks
from staymart.operators.frames import union_by_name
from staymart.operators.skew import MAX_GROUP_ROWS
from staymart.sources.scratch import materialize

# Raised to an element's style count, this gives the weight of its subtree in its importance.
ATTENUATION = 0.9
# Templates up to this size are joined to each page in full. Above it, a page gets only its nodes.
SMALL_TEMPLATE_NODES = 1_000

_FEATURES_SCHEMA = (
    "site long, node long, parent long, depth int, feature long, chars long"
)


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.4,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract each page's main text as newline-separated blocks in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A branch is pruned if its importance is below `threshold` times that of the main text, or if
    the markup identifies it as boilerplate, such as a menu, advert, form or comment.

    Returns one row per input row, including duplicates and null ids, with the id, URL and `text`.
    Null or empty HTML gives empty `text`. If a page has no host or is its host's only page,
    extraction relies solely on its markup and links. Other columns are ignored.
    """
    trees = build_site_style_trees(pages, url_col, html_col)
    low_importance = materialize(
        trees.filter(F.least("branch", "content") < threshold).drop("presentation")
    )
    site_pages = _with_site(
        pages, url_col, html_col, F.col(id_col).cast("long").alias("id")
    )
    texts = map_blocks(
        _with_low_importance_nodes(site_pages, low_importance),
        partial(_clean_pages, threshold=threshold),
        "id long, url string, text string",
    )
    return texts.toDF(id_col, url_col, "text")


def build_site_style_trees(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return each site's template nodes with their `branch` and `content` importance.

    A node is part of the template if it appears on at least two pages, regardless of site size.
    All other nodes are page-specific and have an implicit importance of 1.
    """
    site_pages = (
        _with_site(pages, url_col, html_col).filter(F.isnotnull("site")).drop("url")
    )
    frequency, chars = F.col("uses"), F.col("chars")
    style_frequency = F.when(chars.isNull(), frequency)
    nodes = materialize(
        map_blocks(site_pages, _extract_page_features, _FEATURES_SCHEMA)
        .groupBy("site", "node", "parent", "depth", "feature")
        .agg(F.count("*").alias("uses"), F.max("chars").alias("chars"))
        .groupBy("site", "node", "parent", "depth")
        .agg(
            F.sum(style_frequency).alias("pages"),
            F.count(style_frequency).alias("styles"),
            (F.sum(style_frequency * F.log(frequency)) / F.sum(style_frequency)).alias(
                "style_sharing"
            ),
            (F.sum(chars * F.log(frequency)) / F.sum(chars)).alias("text_sharing"),
            F.zeroifnull(F.sum(chars * frequency)).alias("volume"),
        )
        .filter(F.col("pages") > 1)
    )
    # With the page count as the log base, presentation is the entropy of the styles, and content
    # is one minus the mean entropy of each text block's distribution across pages.
    presentation = 1 - F.col("style_sharing") / F.log("pages")
    content = 1 - F.zeroifnull("text_sharing") / F.log("pages")
    scored_nodes = nodes.select(
        *("site", "node", "parent", "depth", "styles", "volume"),
        presentation.alias("presentation"),
        content.alias("content"),
    )
    return _with_branch_importance(scored_nodes).select(
        "site", "node", "presentation", "content", "branch"
    )


def _with_branch_importance(nodes: DataFrame) -> DataFrame:
    """Add `branch` importance bottom-up, joining each depth band's totals to the band above."""
    schema = (
        "site long, node long, parent long, depth int, volume long, "
        "presentation double, content double, branch double"
    )
    scored_bands = []
    for min_depth, max_depth in _depth_bands(nodes):
        band = nodes.filter(F.col("depth").between(min_depth, max_depth))
        if scored_bands:
            children = scored_bands[-1].filter(F.col("depth") == max_depth + 1)
            totals = children.groupBy("site", F.col("parent").alias("node")).agg(
                F.sum("volume").alias("volume_below"),
                F.sum(F.col("volume") * F.col("branch")).alias("mass_below"),
            )
            band = band.join(totals, ["site", "node"], "left")
        node = F.struct(*band.drop("site").columns)
        if min_depth == max_depth:
            groups = band.select("site", F.array(node).alias("nodes"))
        else:
            groups = band.groupBy("site").agg(F.collect_list(node).alias("nodes"))
        scored_bands.append(
            materialize(map_blocks(groups, _composite_importance, schema))
        )
    return union_by_name(scored_bands)


def _depth_bands(nodes: DataFrame) -> list[tuple[int, int]]:
    """Return depth ranges, deepest first.

    A range spans multiple depths only if every site has at most `MAX_GROUP_ROWS` nodes in it.
    """
    widths = nodes.groupBy("site", "depth").count().groupBy("depth").agg(F.max("count"))
    bands, capacity = [], 0
    for depth, width in sorted(widths.collect(), reverse=True):
        if width > capacity:
            bands.append((depth, depth))
            capacity = MAX_GROUP_ROWS
        bands[-1] = depth, bands[-1][1]
        capacity -= width
    return bands or [(1, 1)]


def _with_low_importance_nodes(
    pages: DataFrame, low_importance: DataFrame
) -> DataFrame:
    """Join each site's low-importance nodes to its pages as `low_nodes`.

    For large templates, each page gets only its own nodes, keyed by the `digest` of its HTML.
    """
    low_nodes = F.collect_list(F.struct("node", "branch", "content")).alias("low_nodes")
    large_sites = materialize(
        low_importance.groupBy("site")
        .count()
        .filter(F.col("count") > SMALL_TEMPLATE_NODES)
    )
    small_sites = (
        low_importance.join(large_sites, "site", "left_anti")
        .groupBy("site")
        .agg(low_nodes)
    )
    templates = materialize(union_by_name([small_sites, large_sites]))
    small_site_pages = (
        pages.join(templates, "site", "left").filter(F.isnull("count")).drop("count")
    )
    small_site_pages = small_site_pages.withColumn("digest", F.lit(None).cast("string"))
    if large_sites.isEmpty():
        return small_site_pages
    large_site_pages = pages.join(large_sites, "site", "left_semi").withColumn(
        "digest", F.sha2("html", 256)
    )
    keys = map_blocks(
        large_site_pages, _extract_page_nodes, "site long, digest string, node long"
    )
    matched_nodes = materialize(
        materialize(keys.distinct()).join(low_importance, ["site", "node"])
    )
    page_nodes = materialize(matched_nodes.groupBy("site", "digest").agg(low_nodes))
    return union_by_name(
        [
            small_site_pages,
            large_site_pages.join(page_nodes, ["site", "digest"], "left"),
        ]
    )


def _with_site(pages: DataFrame, url_col: str, html_col: str, *extra_cols) -> DataFrame:
    host = url_host(F.col(url_col))
    return pages.select(
        F.when(host != "", F.shiftrightunsigned(F.xxhash64(host), 1)).alias("site"),
        F.col(url_col).alias("url"),
        F.make_valid_utf8(F.coalesce(html_col, F.lit(""))).alias("html"),
        *extra_cols,
    )


def _extract_page_features(block: pa.RecordBatch) -> Iterator[Columns]:
    """For each page and node, emit one style row and one row with `chars` per distinct text."""
    rows = []
    for site, html in zip(block["site"].to_pylist(), block["html"].to_pylist()):
        page = Page(html, site)
        node_keys = []
        features = {}
        for element in page.elements:
            _, parent, _, depth = (
                node_keys[element.parent] if node_keys else (site, None, None, 0)
            )
            node_keys.append((site, element.key, parent, depth + 1))
            style = short_hash(" ".join(element.children), seed=1)
            features.setdefault(element.key, (*node_keys[-1], style, None))
        for element, text, _, _ in page.blocks:
            # Strip digits so that counters and dates don't change the hash of template text.
            feature = short_hash(text.encode().translate(None, b"0123456789").decode())
            features[node_keys[element], feature] = (
                *node_keys[element],
                feature,
                len(text),
            )
        rows += features.values()
    yield dict(
        zip(
            ("site", "node", "parent", "depth", "feature", "chars"),
            map(list, zip(*rows)),
        )
    )


def _extract_page_nodes(block: pa.RecordBatch) -> Iterator[Columns]:
    """Emit one row per distinct node in each page."""
    row_indices, nodes = [], []
    for row, (site, html) in enumerate(
        zip(block["site"].to_pylist(), block["html"].to_pylist())
    ):
        keys = {element.key for element in Page(html, site).elements}
        row_indices += [row] * len(keys)
        nodes += keys
    yield {name: block[name].take(row_indices) for name in ("site", "digest")} | {
        "node": nodes
    }


def _composite_importance(block: pa.RecordBatch) -> Iterator[Columns]:
    """Combine each node's presentation and text-weighted subtree importance, bottom-up."""
    rows = []
    for site, nodes in zip(block["site"].to_pylist(), block["nodes"].to_pylist()):
        volumes = defaultdict(int)
        weighted_sums = defaultdict(float)
        for node in sorted(nodes, key=lambda node: (-node["depth"], node["node"])):
            volume = (
                volumes[node["node"]] + node["volume"] + (node.get("volume_below") or 0)
            )
            weighted_sum = (
                weighted_sums[node["node"]] + node["volume"] * node["content"]
            )
            weighted_sum += node.get("mass_below") or 0
            subtree_weight = ATTENUATION ** node["styles"]
            branch = (1 - subtree_weight) * node["presentation"]
            branch += subtree_weight * (weighted_sum / volume if volume else 1)
            volumes[node["parent"]] += volume
            weighted_sums[node["parent"]] += volume * branch
            rows.append(node | {"site": site, "branch": branch})
    yield {name: [row[name] for row in rows] for name in rows[0]}


def _clean_pages(block: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
    texts, templates = [], {}
    for row, (site, html) in enumerate(
        zip(block["site"].to_pylist(), block["html"].to_pylist())
    ):
        key = site, block["digest"][row].as_py()
        if key not in templates:
            low_nodes = block["low_nodes"][row].as_py() or []
            templates[key] = {
                n["node"]: Importance(n["branch"], n["content"]) for n in low_nodes
            }
        main_blocks = extract_main_blocks(
            Page(html, site or 0), templates[key], threshold
        )
        texts.append("\n".join(main_blocks))
    yield {"id": block["id"], "url": block["url"], "text": texts}
