"""Extract the main text of web pages using a site style tree.

The branches of all pages of a host, including menus and footers, are merged by path (Yi, Liu and Li,
"Eliminating noisy information in web pages for data mining", 2003). A branch's *presentation importance* is the
entropy of its child layouts across pages. Its *content importance* is one minus the entropy of the distribution
of its texts over pages. A branch that scores low on both is part of the site template and is removed from every
page. A branch outside the article is also removed if its *weight* (importance times mean length) does not exceed
the article's. Removing text from the article itself requires stronger evidence: identical text on nearly all
pages with that branch. Comments and ads can be as long and as varied as articles, so any that the tree misses
are removed based on markup, captions or signatures (see ``html_article``).

Each page is parsed once and its blocks are written to storage. The tree is an aggregation over block hashes, so
a host of any size is distributed across all tasks, and duplicate articles are counted once. Each page is joined
only to the block classifications for its *outline* (the set of its branches), and its text is assembled in the
JVM. If the classifications are too large to broadcast, those of the most frequent outlines are still broadcast
and only the remaining pages are shuffled.

A null or empty page yields empty text, and long or deeply nested pages are parsed in full. A page without a host
is treated as its own site. If two articles are equally long, the first is used. Duplicate rows get the same text,
an empty input gives an empty output, and extra columns are ignored.
"""

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, length, lower, regexp_extract
from xxhash import xxh64_intdigest

from widthwise.llm.columns import apply_arrow_udf, sanitize_text
from widthwise.llm.html_article import (
    ZONE_PERIPHERAL,
    ZONE_CORE,
    ZONE_BOILERPLATE,
    ZONE_ARTICLE,
    Article,
)
from widthwise.llm.html_blocks import HEADING_TAGS, Page
from widthwise.llm.tables import read_table
from widthwise.operators.lookup import LookupTable, join_lookup
from widthwise.sources import storage

# ``whole`` is a hash of the full text of the block's unit or branch, and is 0 outside the article core.
_BLOCK_FIELDS = ("branch", "zone", "text_hash", "chars", "whole")
_STYLE_FIELDS = ("branch", "style", "aside")
_PARSED_SCHEMA = (
    "site long, story long, outline long, texts array<string>, "
    f"blocks array<struct<{', '.join(f'{name}: long' for name in _BLOCK_FIELDS)}>>, "
    f"styles array<struct<{', '.join(f'{name}: long' for name in _STYLE_FIELDS)}>>"
)


@dataclass(frozen=True)
class StyleTreeSettings:
    """Thresholds for template detection.

    A template branch must appear on at least ``min_pages`` pages, regardless of the size of the host. An importance
    of 0.5 corresponds to each text of a branch appearing on sqrt(N) of the host's N pages. A branch that is an aside
    on more than ``max_aside_share`` of its pages is treated as an aside on all of them. In the article core, a
    branch is only removed if its full text is identical on at least ``min_fixed_pages`` pages and on at least
    ``min_fixed_share`` of the pages with that branch; this share must be greater than 0.5. If ``use_markup`` is
    false, only the style tree removes blocks.
    """

    min_importance: float = 0.5
    max_aside_share: float = 0.25
    min_pages: int = 3
    min_fixed_pages: int = 10
    min_fixed_share: float = 0.9
    use_markup: bool = True


def _extract_host() -> Column:
    authority_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract(sanitize_text("url"), authority_pattern, 1))


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode()) >> 1


def _parse_page(html: str, host: str) -> tuple:
    page = Page(html, host or html)
    article = Article(page)
    unit_hashes = defaultdict(int)
    text_hashes = [_hash(block.text) for block in page.blocks]
    unit_keys = [
        article.units.get(block.branch, block.branch).key for block in page.blocks
    ]
    for unit, text_hash in zip(unit_keys, text_hashes):
        unit_hashes[unit] = (31 * unit_hashes[unit] + text_hash) % 2**63
    zoned_blocks = zip(page.blocks, article.zones, unit_keys)
    if (
        len(
            {
                unit
                for block, zone, unit in zoned_blocks
                if zone <= ZONE_ARTICLE and block.tag not in HEADING_TAGS
            }
        )
        < 2
    ):
        # Never treat an article's only body text as template, even if many pages repeat it under other headlines.
        unit_hashes.clear()
    blocks = [
        (
            block.branch.key,
            zone,
            text_hash,
            len(block.text),
            unit_hashes[unit] * (zone == ZONE_CORE),
        )
        for block, zone, text_hash, unit in zip(
            page.blocks, article.zones, text_hashes, unit_keys
        )
    ]
    text_branches = {block.branch for block in page.blocks}
    aside_keys = {branch.key for branch in article.asides}
    styles = {
        b.key: _hash("/".join(b.style))
        for b in page.branches
        if b in text_branches or not b.parent
    }
    return (
        page.branches[0].key,
        _hash(
            str(
                [
                    text_hash
                    for text_hash, zone in zip(text_hashes, article.zones)
                    if zone <= ZONE_ARTICLE
                ]
            )
        ),
        _hash(str(sorted({block[:2] for block in blocks}))),
        [block.text for block in page.blocks],
        blocks,
        [(key, style, int(key in aside_keys)) for key, style in styles.items()],
    )


def _parse_batch(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
    fields = dict.fromkeys(("site", "story", "outline"), pa.int64()) | {
        "texts": pa.list_(pa.string())
    }
    for name, subfields in (("blocks", _BLOCK_FIELDS), ("styles", _STYLE_FIELDS)):
        fields[name] = pa.list_(pa.struct(dict.fromkeys(subfields, pa.int64())))
    return pa.array(
        list(map(_parse_page, htmls.to_pylist(), hosts.to_pylist())), pa.struct(fields)
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page and materialize its ``blocks``, their ``texts`` and its branch ``styles`` as Parquet.

    ``site``, ``story`` and ``outline`` are hashes of the host, the article text and the set of branches.
    """
    page_struct = apply_arrow_udf(
        _parse_batch, _PARSED_SCHEMA, sanitize_text("html"), _extract_host()
    )
    parsed_df = pages_df.select("page_id", "url", page_struct.alias("page")).select(
        "page_id", "url", "page.*"
    )
    parsed_df.write.parquet(
        path := storage.new_step_path(pages_df.sparkSession), compression="zstd"
    )
    return pages_df.sparkSession.read.schema(parsed_df.schema).parquet(path)


def _count_features(parsed_df: DataFrame) -> DataFrame:
    """Count the distinct articles in which a branch has each style, block text and full-text hash."""
    features_expr = """inline(concat(
        transform(styles, s -> (s.branch AS branch, 'style' AS kind, s.style AS feature, s.aside AS amount)),
        transform(blocks, b -> (b.branch AS branch, 'text' AS kind, b.text_hash AS feature, b.chars AS amount)),
        transform(filter(blocks, (b, i) -> b.whole != 0 AND NOT b.branch <=> get(blocks, i - 1).branch),
            b -> (b.branch AS branch, 'whole' AS kind, b.whole AS feature, 0L AS amount))))"""
    keys = ["site", "branch", "kind", "feature"]
    deduped_df = (
        parsed_df.selectExpr("site", "story", features_expr)
        .groupBy(*keys, "story")
        .agg(expr("max(amount) AS amount"))
    )
    return deduped_df.groupBy(*keys).agg(
        expr("count(*) AS n"), expr("sum(amount) AS amount")
    )


def build_site_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Compute ``presentation``, ``content`` and ``importance`` scores per ``site`` and ``branch`` with text.

    ``mean_chars`` and ``aside_share`` are averaged over the ``pages`` that contain the branch. ``fixed`` is the
    branch's most frequent full-text hash, and ``fixed_pages`` is the number of pages that have it. On a single-page
    site, every branch is scored as important.
    """
    branches_df = (
        _count_features(parsed_df)
        .groupBy("site", "branch")
        .agg(
            expr("sum(n) FILTER (WHERE kind = 'style') AS pages"),
            expr("sum(n * ln(n)) FILTER (WHERE kind = 'style') AS style_sum"),
            expr("sum(amount) FILTER (WHERE kind = 'style') AS asides"),
            expr("sum(amount) FILTER (WHERE kind = 'text') AS all_chars"),
            expr("sum(amount / n) FILTER (WHERE kind = 'text') AS distinct_chars"),
            expr("sum(amount / n * ln(n)) FILTER (WHERE kind = 'text') AS text_sum"),
            expr("max(n) FILTER (WHERE kind = 'whole') AS fixed_pages"),
            expr("max_by(feature, n) FILTER (WHERE kind = 'whole') AS fixed"),
        )
    )
    branches_df = storage.materialize(branches_df)
    # Every page contains the root branch, whose key equals the site key, so its row gives the site's page count.
    sites_df = branches_df.where("branch = site").selectExpr(
        "site", "ln(greatest(pages, 2)) AS most_entropy"
    )
    scored_df = join_lookup(
        branches_df.where("all_chars > 0"), sites_df, ["site"], ["branch"]
    ).selectExpr(
        "site",
        "branch",
        "pages",
        "fixed",
        "fixed_pages",
        "all_chars / pages AS mean_chars",
        "asides / pages AS aside_share",
        "greatest(ln(pages) - style_sum / pages, 0) / most_entropy AS presentation",
        "greatest(1 - text_sum / distinct_chars / most_entropy, 0) AS content",
    )
    return scored_df.withColumn(
        "importance", expr("1 - (1 - least(presentation, 1)) * (1 - content)")
    )


def _classify_blocks_by_outline(
    parsed_df: DataFrame, settings: StyleTreeSettings
) -> DataFrame:
    """Return the keys of the blocks to remove for each ``outline``.

    ``template`` lists site template blocks, and ``outweighs`` lists blocks outside the article whose weight does
    not exceed the article's.
    """
    outlines_df = (
        parsed_df.selectExpr("outline", "inline(blocks)")
        .select("outline", "branch", "zone")
        .distinct()
    )
    is_template = f"""IF(zone = {ZONE_CORE},
        fixed_pages >= greatest({settings.min_fixed_pages}, {settings.min_fixed_share} * pages),
        pages >= {settings.min_pages}
            AND (importance < {settings.min_importance} OR aside_share > {settings.max_aside_share}))"""
    scored_df = join_lookup(
        outlines_df,
        build_site_style_tree(parsed_df).drop("site"),
        ["branch"],
        ["outline"],
    ).selectExpr(
        "outline",
        "zone",
        f"xxhash64(branch, zone, IF(zone = {ZONE_CORE}, fixed, 0)) AS key",
        f"{is_template} AS is_template",
        "importance * mean_chars AS weight",
    )
    classified_df = scored_df.groupBy("outline").agg(
        expr("collect_list(IF(is_template, key, NULL)) AS template"),
        expr(
            f"collect_list(IF(zone >= {ZONE_PERIPHERAL}, struct(key, weight), NULL)) AS beside"
        ),
        expr(f"sum(IF(zone <= {ZONE_ARTICLE}, weight, 0)) AS story_weight"),
    )
    low_weight_expr = (
        "filter(beside, branch -> branch.weight <= story_weight).key AS outweighs"
    )
    return classified_df.selectExpr("outline", "template", low_weight_expr).where(
        "size(template) + size(outweighs) > 0"
    )


def extract_main_text(
    pages_df: DataFrame, settings: StyleTreeSettings = StyleTreeSettings()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (blocks joined by newlines) and ``n_chars`` for each row.

    ``tree_chars`` counts the characters removed by the style tree, and ``markup_chars`` those removed by markup alone.
    """
    parsed_df = parse_pages(pages_df)
    # Reduce shuffle size: keep only the fields needed after the join, and drop text that markup removes anyway.
    block_expr = f"""(xxhash64(b.branch, b.zone, b.whole) AS key, b.chars AS chars,
        IF({settings.use_markup} AND b.zone = {ZONE_BOILERPLATE}, NULL, t) AS text)"""
    pruned_df = parsed_df.selectExpr(
        "page_id",
        "url",
        "outline",
        f"zip_with(blocks, texts, (b, t) -> {block_expr}) AS blocks",
    )
    joined_df = LookupTable(
        _classify_blocks_by_outline(parsed_df, settings), ["outline"]
    ).join_dense(pruned_df, ["page_id", "url"], "left")
    reason_expr = "CASE WHEN array_contains(removed, b.key) THEN 'tree' WHEN b.text IS NULL THEN 'markup' END"
    labeled_df = joined_df.withColumn(
        "removed", concat("template", "outweighs")
    ).selectExpr(
        "page_id",
        "url",
        f"transform(blocks, b -> (b.text AS text, b.chars AS chars, {reason_expr} AS by)) AS all",
    )

    def count_removed_chars(reason: str) -> Column:
        return expr(
            f"aggregate(all, 0L, (total, b) -> total + IF(b.by = '{reason}', b.chars, 0))"
        )

    text = expr("array_join(filter(all, b -> b.by IS NULL).text, '\\n')")
    return labeled_df.withColumn("text", text).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        count_removed_chars("tree").alias("tree_chars"),
        count_removed_chars("markup").alias("markup_chars"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in the ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
