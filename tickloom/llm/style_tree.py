"""Extract the main text of web pages using site style trees.

The method follows Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The pages of a
host are merged into one tree. A node is important if its layout or content varies across pages, as measured by
entropy. A branch in which neither varies belongs to the site's template and is removed.

Entropy cannot detect boilerplate on single-page hosts, or ads and comments that differ on every page. Elements that
a page's own markup identifies as navigation, advertising or similar boilerplate are therefore removed too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.batches import slice_by_bytes, split_batches
from tickloom.llm.columns import pack_passthrough, select_with_passthrough
from tickloom.llm.page_outline import IN_ARTICLE, OUTSIDE, Block, Outline, stable_hash
from tickloom.operators.lookup import MAX_BROADCAST_KEYS, join_salted
from tickloom.operators.tuning import prepare_for_skew_join
from tickloom.session import materialize

MIN_IMPORTANCE = 0.5

NODE_KEY = {
    "site": pa.int64(),
    "node": pa.int64(),
    "parent": pa.int64(),
    "label": pa.string(),
}
NODE_FEATURES = {"style": pa.int64(), "texts": pa.list_(pa.int64())}
PAGE_NODES = pa.schema(
    {
        "page": pa.int64(),
        **NODE_KEY,
        "is_furniture": pa.bool_(),
        "is_candidate": pa.bool_(),
        **NODE_FEATURES,
    }
)


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Aggregate ``url`` and ``html`` rows into one row per ``site`` and ``node``, with its ``parent`` and ``label``.

    ``pages`` counts the pages containing the node, and ``presentation`` is the entropy of its styles across them.
    ``content`` is 1 minus the mean entropy of its text blocks' distribution over those pages, or null if it has no
    text. Entropies use the page count as the log base, so they range from 0 to 1. ``importance`` is the greater of the
    two scores. All metrics use partial aggregation, so no task holds an entire site.
    """
    return _merge_nodes(_extract_page_nodes(pages))


def extract_main_text(
    pages: DataFrame,
    *,
    min_importance: float = MIN_IMPORTANCE,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main ``text`` from each row's full ``html``, joining its blocks in order with blank lines.

    Character references are decoded and whitespace is collapsed. Null or empty HTML yields empty text. A page whose
    ``url`` is null or has no host is treated as its own site. A site whose pages are all alike has no template.
    Duplicate rows are preserved, and empty input yields empty output. Nodes below ``min_importance`` are removed
    regardless of how few of the site's pages contain them.
    """

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array, sites: pa.Array, templates: pa.Array) -> pa.Array:
        columns = htmls, sites, templates
        chunks = (
            map(_main_text, *(column[row_slice].to_pylist() for column in columns))
            for row_slice in slice_by_bytes(htmls)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in chunks])

    nodes = materialize(_extract_page_nodes(pages), "page-nodes")
    trees = materialize(_merge_nodes(nodes), "style-trees")
    noise_nodes = materialize(_find_noise_nodes(trees, min_importance), "noise")
    templates = materialize(_build_page_templates(nodes, noise_nodes), "templates")
    rows = pages.select(pack_passthrough(keep), _site_key(), _valid_utf8_html()).select(
        "*", _page_key()
    )
    if (
        templates.agg(F.sum(F.size("template") + 1)).first()[0] or 0
    ) <= MAX_BROADCAST_KEYS:
        rows = rows.join(F.broadcast(templates), "page", "left")
    else:
        rows = join_salted(
            rows,
            templates,
            "page",
            uses="copies",
            spread_by=F.struct(*rows.columns),
            how="left",
        )
    return select_with_passthrough(
        rows, main_text("html", "site", "template").alias("text")
    )


def _site_key() -> Column:
    host = F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
        )
    )
    return F.xxhash64(F.coalesce(F.nullif(host, F.lit("")), "html")).alias("site")


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8("html").alias("html")


def _page_key() -> Column:
    """Return a hash key shared by duplicate pages. A collision only adds extra noise nodes to a page's template."""
    return F.xxhash64("site", "html").alias("page")


def _extract_page_nodes(pages: DataFrame) -> DataFrame:
    return (
        pages.select(_site_key(), _valid_utf8_html())
        .select("*", _page_key())
        .mapInArrow(_parse_node_batches, from_arrow_schema(PAGE_NODES))
    )


def _merge_nodes(nodes: DataFrame) -> DataFrame:
    features = nodes.select(
        "*",
        F.posexplode(F.array_prepend("texts", F.col("style"))).alias("n", "feature"),
    )
    feature_counts = features.groupBy(
        *NODE_KEY, (F.col("n") == 0).alias("is_style"), "feature"
    )
    feature_counts = feature_counts.agg(
        F.count("*").alias("n"), F.bool_and("is_furniture").alias("is_furniture")
    )
    is_style, n = F.col("is_style"), F.col("n")
    trees = feature_counts.groupBy(*NODE_KEY).agg(
        F.bool_and("is_furniture").alias("is_furniture"),
        F.sum(F.when(is_style, n)).alias("pages"),
        F.sum(F.when(is_style, n * F.log(n))).alias("style_repeats"),
        F.avg(F.when(~is_style, F.log(n))).alias("text_repeats"),
    )
    max_entropy = F.log(F.greatest("pages", F.lit(2)))
    return trees.select(
        *NODE_KEY,
        "is_furniture",
        "pages",
        F.round(1 - F.col("style_repeats") / F.col("pages") / max_entropy, 9).alias(
            "presentation"
        ),
        F.round(1 - F.col("text_repeats") / max_entropy, 9).alias("content"),
    ).withColumn("importance", F.greatest("presentation", "content"))


def _find_noise_nodes(trees: DataFrame, min_importance: float) -> DataFrame:
    """Return ``key`` and ``pages`` for each low-importance node with text, on sites with multiple differing pages."""
    is_important = F.col("importance") >= min_importance
    has_article = F.bool_or(
        is_important & F.col("content").isNotNull() & ~F.col("is_furniture")
    )
    sites = trees.groupBy("site").agg(
        F.max("pages").alias("site_pages"), has_article.alias("has_article")
    )
    sites = sites.where("site_pages > 1 AND has_article")
    noise_nodes = trees.where(~is_important & F.col("content").isNotNull()).join(
        prepare_for_skew_join(sites), "site"
    )
    return noise_nodes.select(F.struct("site", "node").alias("key"), "pages")


def _build_page_templates(nodes: DataFrame, noise_nodes: DataFrame) -> DataFrame:
    """Collect the noise nodes among each page's candidates into a ``template``, and count the page's ``copies``.

    Pages without such nodes are omitted. A template lists only its own page's nodes, so it does not grow with the site.
    """
    candidates = (
        nodes.where("is_candidate")
        .groupBy("page", "site", "node")
        .agg(F.count("*").alias("copies"))
    )
    candidates = candidates.withColumn("key", F.struct("site", "node"))
    template_nodes = join_salted(
        candidates, noise_nodes, "key", uses="pages", spread_by="page"
    )
    return template_nodes.groupBy("page").agg(
        F.collect_list("node").alias("template"), F.max("copies").alias("copies")
    )


def _parse_node_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each page into one row per node, with hashes of the node's style and distinct text blocks."""
    for batch in split_batches(batches, "html"):
        rows = []
        for page, site, html in zip(
            *(batch[name].to_pylist() for name in ("page", "site", "html")), strict=True
        ):
            outline, text_hashes = Outline(html, site), defaultdict(set)
            for block in outline.blocks:
                text_hashes[block.place.node].add(stable_hash(block.text))
            boilerplate = {
                block.place.node for block in outline.blocks if block.place.is_furniture
            }
            candidates = {
                block.place.node for block in _find_candidate_blocks(outline)[1]
            }
            for node, style in outline.styles.items():
                hashes = stable_hash(" ".join(style)), list(text_hashes[node])
                rows.append(
                    (
                        page,
                        site,
                        node,
                        *outline.edges[node],
                        node in boilerplate,
                        node in candidates,
                        *hashes,
                    )
                )
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=PAGE_NODES)


def _find_candidate_blocks(outline: Outline) -> tuple[int, list[Block]]:
    """Return the main content region declared by the markup, and the blocks in it that the markup does not exclude."""
    blocks = [block for block in outline.blocks if not block.place.is_furniture]
    region = max((block.place.declared for block in blocks), default=OUTSIDE)
    blocks = [
        block
        for block in blocks
        if block.place.declared == region
        and (region == IN_ARTICLE or not block.is_link)
    ]
    return region, blocks


def _main_text(html: str | None, site: int, template: list[int] | None) -> str:
    region, blocks = _find_candidate_blocks(Outline(html, site))
    excluded_nodes = set(template or ())
    if region == IN_ARTICLE and excluded_nodes:
        # Keep the body of a declared article even if it is duplicated across the site.
        text_lengths = Counter()
        for block in blocks:
            text_lengths[block.place.node] += len(block.text)
        if excluded_nodes >= text_lengths.keys():
            excluded_nodes.discard(max(text_lengths, key=text_lengths.get))
    return "\n\n".join(
        block.text for block in blocks if block.place.node not in excluded_nodes
    )
