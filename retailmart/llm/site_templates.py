"""Extract the main text of web pages by removing boilerplate shared across a site."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm import urls
from retailmart.llm.frames import unnest_columns, nest_columns, store
from retailmart.llm.html_outline import AROUND, INSIDE, UNMARKED, Outline
from retailmart.llm.kernels import make_text_udf
from retailmart.llm.words import to_utf8_bytes
from retailmart.operators.joins import lookup

_OUTLINE_SCHEMA = (
    "blocks array<string>, main array<int>, "
    "subtrees array<struct<hash: long, first: int, last: int>>"
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a group's pages for a template subtree."""

    pages: int
    share: float

    def reached(self, total_col: str = "host_pages") -> Column:
        """Check a subtree's ``pages`` against both minimums, given the host or section total."""
        page_count = F.col("pages")
        return (page_count >= self.pages) & (
            page_count / F.col(total_col) >= self.share
        )


@dataclass(frozen=True)
class TemplateRules:
    """Template detection thresholds for each zone of a page.

    Outside a marked article, even a section-specific menu counts as template. Articles can quote
    each other, so the threshold is higher on unmarked pages and highest inside a marked article.

    Menus vary across a large host, so none may reach the required share of its pages. On unmarked
    pages, a subtree therefore also qualifies if it recurs within one ``section`` (the pages under
    a path prefix of any depth) or appears on ``many_pages`` of the host, regardless of share.
    """

    around: RecurrenceThreshold = RecurrenceThreshold(pages=2, share=0.005)
    unmarked: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.3)
    inside: RecurrenceThreshold = RecurrenceThreshold(pages=10, share=0.8)
    section: RecurrenceThreshold = RecurrenceThreshold(pages=10, share=0.3)
    many_pages: int = 50

    def by_zone(self) -> dict[int, RecurrenceThreshold]:
        """Return the thresholds keyed by zone id."""
        return {AROUND: self.around, UNMARKED: self.unmarked, INSIDE: self.inside}


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Add the main ``text`` of each page (``url``, ``html``) and its length, ``n_chars``.

    Subtrees in the host's template are removed; they account for ``n_template_blocks`` of the
    page's ``n_blocks``. Comments and rotating ads do not recur, and small sites have no detectable
    template, so anything the markup identifies as non-article content is also dropped. Remaining
    blocks are joined by blank lines, with character references decoded and whitespace collapsed.

    Pages are never truncated, and null html yields empty text. A page without a host belongs to no
    site. Duplicate pages each produce a row but count once for template detection. Other columns
    are preserved unless they collide with an output column. Empty input returns no rows.
    """
    host_templates, local_templates = detect_site_templates(pages, rules)
    df = nest_columns(
        pages, host=urls.host(F.col("url")), outline=_parse_outline("html")
    )
    df = df.select("row", "host", "outline.*").withColumn(
        "layout", F.xxhash64(_subtree_hashes())
    )
    df = lookup(
        lookup(df, host_templates, "host", "left"),
        local_templates,
        ["host", "layout"],
        "left",
    )

    def is_template(tree: Column) -> Column:
        return F.array_contains("template", tree["hash"]) | F.array_contains(
            "local", tree["hash"]
        )

    template_subtrees = F.filter("subtrees", is_template)
    template_ranges = F.transform(
        template_subtrees, lambda tree: F.sequence(tree["first"], tree["last"])
    )
    content_blocks = F.transform(
        F.array_except("main", "deleted"), lambda idx: F.col("blocks")[idx]
    )
    df = df.withColumn("deleted", F.array_distinct(F.flatten(template_ranges)))
    return unnest_columns(
        df.withColumn("text", F.array_join(content_blocks, "\n\n")),
        text=F.col("text"),
        n_chars=F.length("text").cast("long"),
        n_blocks=F.size("blocks"),
        n_template_blocks=F.size("deleted"),
    )


def detect_site_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> tuple[DataFrame, DataFrame]:
    """Return the hashes of template subtrees as two materialized DataFrames.

    The first maps each ``host`` to its ``template``, whose size is bounded by the host's average
    subtrees per page divided by the minimum share. Subtrees that recur on only part of a host have
    no such bound, so the second lists them as ``local`` per ``layout``, a hash of all of a page's
    subtrees. Counts are partially aggregated before the shuffle to avoid skew from large hosts.
    """
    thresholds = rules.by_zone()
    zone = F.col("hash") % len(thresholds)
    zone_checks = (
        F.when(zone == zone_id, threshold.reached())
        for zone_id, threshold in thresholds.items()
    )
    article_hash = F.xxhash64(F.transform("main", lambda idx: F.col("blocks")[idx]))
    outlines = store(
        pages.select(urls.host(F.col("url")).alias("host"), "url", "html")
        .filter(F.col("host") != "")
        .select(
            "host",
            _path_prefix_hashes(F.col("url")).alias("sections"),
            _parse_outline("html").alias("page"),
        )
        .select("host", "sections", "page.*")
        .select(
            "host",
            "sections",
            article_hash.alias("article"),
            _subtree_hashes().alias("hashes"),
        )
    )
    # Deduplicate so that an article served at many URLs is not mistaken for the site template.
    distinct_pages = store(
        outlines.groupBy("host", "article")
        .agg(F.min(F.struct("hashes", "sections")).alias("page"))
        .select("host", "page.*")
    )
    host_totals = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    subtrees = distinct_pages.select(
        "host", "sections", F.explode("hashes").alias("hash")
    )
    min_pages = min(
        rules.many_pages,
        *(threshold.pages for threshold in (rules.section, *thresholds.values()))
    )
    counts = subtrees.groupBy("host", "hash").agg(F.count("*").alias("pages"))
    counts = lookup(counts.filter(F.col("pages") >= min_pages), host_totals, "host")
    counts = store(counts.withColumn("host_wide", F.coalesce(*zone_checks)))
    host_templates = (
        counts.filter("host_wide")
        .groupBy("host")
        .agg(F.collect_list("hash").alias("template"))
    )

    def count_by_section(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
        exploded = df.withColumn("section", F.explode("sections"))
        section_counts = exploded.groupBy("host", "section", *keys).agg(
            F.count("*").alias(count_col)
        )
        return section_counts.filter(F.col(count_col) >= rules.section.pages)

    section_subtrees = lookup(
        count_by_section(subtrees.filter(zone == UNMARKED), "pages", "hash"),
        count_by_section(distinct_pages, "section_pages"),
        ["host", "section"],
        "left_semi",
        where=rules.section.reached("section_pages"),
    )
    frequent_subtrees = counts.filter(
        (zone == UNMARKED) & (F.col("pages") >= rules.many_pages)
    )
    join_keys = ["host", "hash"]
    local_subtrees = section_subtrees.select(join_keys).union(
        frequent_subtrees.select(join_keys)
    )
    local_subtrees = store(
        local_subtrees.subtract(counts.filter("host_wide").select(join_keys))
    )
    layout_subtrees = outlines.select(
        "host", F.xxhash64("hashes").alias("layout"), F.explode("hashes").alias("hash")
    )
    local_templates = (
        lookup(
            layout_subtrees.filter(zone == UNMARKED),
            local_subtrees,
            join_keys,
            "left_semi",
        )
        .groupBy("host", "layout")
        .agg(F.collect_set("hash").alias("local"))
    )
    return store(host_templates), store(local_templates)


def _subtree_hashes() -> Column:
    return F.array_distinct("subtrees.hash")


def _path_prefix_hashes(url: Column) -> Column:
    """Hash each directory prefix of the URL path, including the root."""
    segments = F.split(urls.path(url), "/")
    depths = F.sequence(F.lit(1), F.greatest(F.size(segments) - 1, F.lit(1)))
    return F.transform(
        depths, lambda depth: F.xxhash64(depth, F.slice(segments, 1, depth))
    )


def _parse_outline(html_col: str) -> Column:
    def parse_batch(pages: pa.Array):
        outlines = [
            Outline(page.decode(errors="replace")) for page in to_utf8_bytes(pages)
        ]
        return list(
            zip(
                *(
                    (outline.blocks, outline.main, outline.subtrees)
                    for outline in outlines
                )
            )
        )

    return make_text_udf(parse_batch, _OUTLINE_SCHEMA)(html_col)
