"""Main text extraction from web pages using site-level template detection.

The first pass hashes the element subtrees of every page and counts them per host. The second pass
removes subtrees that recur on many pages of the same host. Counts cannot detect boilerplate that
varies between pages, such as reader comments, or any boilerplate on single-page hosts, so each
page's markup is also used.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import (
    WorkerSingleton,
    iter_text_slices,
    to_strings,
    with_text_columns,
)
from caseload.llm.frames import column, skew_left_join, row_key, unique_column_name
from caseload.llm.html_outline import IN_ARTICLE, IN_MAIN, UNMARKED, Element, Outline
from caseload.llm.urls import extract_host
from caseload.operators.lookup import MAX_BROADCAST_BYTES
from caseload.sources.folders import materialise


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and share of a host's distinct pages that must contain a template subtree.

    If set, `enough` caps the page count required by `share`, so the threshold stops growing with
    the size of the host.
    """

    pages: int
    share: float
    enough: int | None = None

    def __post_init__(self) -> None:
        if self.pages < 2 or not 0 < self.share <= 1:
            raise ValueError(
                "a template needs two pages or more, and a share above 0 and up to 1"
            )

    def condition(self, count: str) -> str:
        """Build the SQL predicate on a subtree's `count` column and its host's `host_<count>`."""
        share_expr = f"{self.share} * host_{count}"
        threshold = (
            share_expr if self.enough is None else f"least({share_expr}, {self.enough})"
        )
        return f"({count} >= {self.pages} AND {count} >= {threshold})"


# Sites rotate their teasers and ads, so each variant appears on only a small share of pages.
AROUND_CONTENT = RecurrenceThreshold(pages=3, share=0.01, enough=20)
WITHIN_CONTENT = RecurrenceThreshold(pages=5, share=0.8)

# How many characters may differ between copies of an article: a date or counter, or a whole teaser.
_STAMP_CHARS = 50
_TEASER_CHARS = 200

_TEMPLATE_KINDS = ("recurring", "pervasive", "recurring_by_lead", "pervasive_by_lead")
_PAGE_HASHES_SCHEMA = "story long, lead long, subtrees array<long>"
_EXTRACTED_SCHEMA = "text string, n_template_blocks long"


def _parse_outlines(pages: pa.LargeBinaryArray) -> Iterator[Outline]:
    return (
        Outline(html.removeprefix("\N{BYTE ORDER MARK}")) for html in to_strings(pages)
    )


def _find_boilerplate(outline: Outline) -> set[Element]:
    """Return the elements that the page's markup identifies as hidden or boilerplate."""
    root, boilerplate = outline.elements[0], set()
    for element in outline.elements[1:]:
        # A form or a "sidebar-layout" container may wrap the whole page.
        wraps_page = element.has_headline and 2 * element.chars > root.chars
        if (
            element.hidden
            or (element.furniture and not wraps_page)
            or element.parent in boilerplate
        ):
            boilerplate.add(element)
    return boilerplate


def _hash_content(outline: Outline) -> int:
    """Hash the page's text, excluding elements marked as hidden or boilerplate."""
    boilerplate = _find_boilerplate(outline)
    texts = (text for element, text, _ in outline.blocks if element not in boilerplate)
    return xxhash.xxh3_64_intdigest("\n".join(texts).encode()) >> 1


def _hash_lead(outline: Outline) -> int:
    """Return a hash shared by copies of an article, regardless of the surrounding content.

    Other pages may also share this hash.
    """
    for element in outline.elements:
        if element.scope == IN_ARTICLE and element.has_headline:
            return element.digest
    longest_block = max((text for _, text, _ in outline.blocks), key=len, default="")
    return xxhash.xxh3_64_intdigest(f"{outline.title}\n{longest_block}".encode()) >> 1


def _hash_pages(pages: pa.LargeBinaryArray) -> list[pa.Array]:
    content_hashes = []
    lead_hashes = []
    subtree_hashes = []
    for outline in _parse_outlines(pages):
        content_hashes.append(_hash_content(outline))
        lead_hashes.append(_hash_lead(outline))
        subtree_hashes.append(
            sorted(
                {element.digest for element in outline.elements[1:] if element.chars}
            )
        )
    keys = (pa.array(hashes, pa.int64()) for hashes in (content_hashes, lead_hashes))
    return [*keys, pa.array(subtree_hashes, pa.list_(pa.int64()))]


def learn_templates(
    pages: DataFrame,
    around: RecurrenceThreshold = AROUND_CONTENT,
    within: RecurrenceThreshold = WITHIN_CONTENT,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per `host` and template `subtree`, with `recurring` and `pervasive` flags.

    Recurring subtrees meet the `around` threshold and are removed outside the main content.
    Pervasive subtrees meet `within` and are also removed inside it, where articles may legitimately
    share a paragraph. A host may have any number of templates.

    Subtrees are counted across all pages, and pages count as duplicates only if all their text
    outside marked boilerplate matches. `recurring_by_lead` and `pervasive_by_lead` indicate whether
    the thresholds are met when pages are deduplicated by their first article, or by their title
    and longest block.
    """
    host_pages = pages.select(
        extract_host(column(url_col)).alias("host"), column(html_col).alias("html")
    )
    hashed = with_text_columns(
        host_pages.dropna(), "html", _hash_pages, _PAGE_HASHES_SCHEMA
    )
    hashed = materialise(hashed.drop("html").filter("size(subtrees) > 0"))
    story_count = F.count_distinct("story")
    lead_count = F.least(F.count_distinct("lead"), story_count)
    host_sizes = hashed.groupBy("host").agg(story_count, lead_count)
    counts = (
        hashed.withColumn("subtree", F.explode("subtrees"))
        .groupBy("host", "subtree")
        .agg(story_count.alias("stories"), lead_count.alias("leads"))
        .filter(F.col("stories") >= min(around.pages, within.pages))
        .join(
            materialise(host_sizes.toDF("host", "host_stories", "host_leads")), "host"
        )
    )
    rules = around, within
    predicates = [
        f"{rule.condition('stories')} OR {rule.condition('leads')}" for rule in rules
    ]
    predicates += [rule.condition("leads") for rule in rules]
    flagged = counts.selectExpr("host", "subtree", *predicates).toDF(
        "host", "subtree", *_TEMPLATE_KINDS
    )
    return flagged.filter(" OR ".join(_TEMPLATE_KINDS))


def _strip_boilerplate(
    outline: Outline, recurring: set[int], pervasive: set[int]
) -> tuple[str, int]:
    """Return the page's text without templates or boilerplate, and its template block count."""
    # Assume the tag path with the most non-recurring text identifies the body paragraphs.
    chars_by_path = Counter()
    for element, text, _ in outline.blocks:
        if element.digest not in recurring:
            chars_by_path[element.path] += len(text)
    content_path = max(chars_by_path, key=chars_by_path.get, default=None)

    templates: set[Element] = set()
    for element in outline.elements[1:]:
        in_content = (
            element.scope == IN_ARTICLE
            or element.has_headline
            or element.path == content_path
        )
        is_template = element.digest in pervasive or (
            element.digest in recurring and not in_content
        )
        if is_template or element.parent in templates:
            templates.add(element)

    boilerplate = _find_boilerplate(outline)
    non_template_blocks = [
        block for block in outline.blocks if block[0] not in templates
    ]
    candidates = [
        (element.scope, text)
        for element, text, link_chars in non_template_blocks
        if element not in boilerplate
        and (
            element.scope == IN_ARTICLE
            or element.tag == "h1"
            or 3 * link_chars < 2 * len(text)
        )
    ]
    # Marked content with only a small share of the remaining text is a teaser, not the article.
    chars = [
        sum(len(text) for scope, text in candidates if scope >= level)
        for level in range(IN_ARTICLE + 1)
    ]
    min_scope = next(
        scope
        for scope in (IN_ARTICLE, IN_MAIN, UNMARKED)
        if 4 * chars[scope] >= chars[UNMARKED]
    )
    return "\n".join(text for scope, text in candidates if scope >= min_scope), len(
        outline.blocks
    ) - len(non_template_blocks)


def _extract_page_text(
    outline: Outline, recurring: set[int], pervasive: set[int], *by_lead: set[int]
) -> tuple[str, int]:
    """Apply `_strip_boilerplate` without mistaking a duplicated article for a template.

    Content shared by pages with the same lead hash is a template if enough text remains after
    removing it. If only a date, counter or teaser would remain, it is kept as the article.
    """
    result = _strip_boilerplate(outline, *by_lead)
    if (recurring, pervasive) != by_lead:
        for hashes, min_chars in (by_lead[0] | pervasive, _STAMP_CHARS), (
            recurring,
            _TEASER_CHARS,
        ):
            stripped = _strip_boilerplate(outline, hashes, pervasive)
            if len(stripped[0]) >= min(min_chars, len(result[0]) / 4):
                result = stripped
    return result


def _intersect_sorted(
    digests: np.ndarray, sorted_hashes: pa.ListScalar | None
) -> set[int]:
    """Return the digests present in `sorted_hashes`, using binary search."""
    if sorted_hashes is None or not sorted_hashes.is_valid or not len(sorted_hashes):
        return set()
    hashes = sorted_hashes.values.to_numpy()
    nearest = hashes.take(hashes.searchsorted(digests), mode="clip")
    return set(digests[nearest == digests].tolist())


def _extract(html: pa.Array, templates: Iterator[Iterable]) -> Iterator[pa.Array]:
    """Yield `_EXTRACTED_SCHEMA` arrays, given one sorted hash list per page and template kind."""

    def extract_page(outline: Outline, hash_lists: Iterable) -> tuple[str, int]:
        digests = np.array([element.digest for element in outline.elements], np.int64)
        return _extract_page_text(
            outline, *(_intersect_sorted(digests, hashes) for hashes in hash_lists)
        )

    result_type = pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
    for pages in iter_text_slices(html):
        yield pa.array(
            list(map(extract_page, _parse_outlines(pages), templates)), result_type
        )


def _extract_joined(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for html, *hash_lists in batches:
        yield from _extract(html, zip(*hash_lists, strict=True))


def _group_template_hashes(templates: DataFrame, key: str) -> DataFrame:
    agg_exprs = (
        f"sort_array(collect_list(subtree) FILTER (WHERE {kind})) {kind}"
        for kind in _TEMPLATE_KINDS
    )
    return templates.groupBy(key).agg(*map(F.expr, agg_exprs))


def _extract_with_broadcast(
    templates: DataFrame, html: Column, host_col: str
) -> Column:
    """Build an `_EXTRACTED_SCHEMA` column by broadcasting templates that fit in worker memory."""
    lookup = WorkerSingleton(
        templates.sparkSession,
        _group_template_hashes(templates, "host").toArrow(),
        pa.table,
    )

    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known_hosts, *hash_columns = lookup.get().columns
        for pages, hosts in batches:
            indices = pc.index_in(hosts, value_set=known_hosts).to_pylist()
            page_templates = (
                [None if i is None else col[i] for col in hash_columns] for i in indices
            )
            yield from _extract(pages, page_templates)

    return F.arrow_udf(extract, _EXTRACTED_SCHEMA)(html, host_col)


def _join_templates(
    host_pages: DataFrame,
    templates: DataFrame,
    host_col: str,
    html_col: str,
    kind_cols: list[str],
) -> DataFrame:
    """Add the `kind_cols` columns, holding only the template hashes that occur on each page."""
    page_key = unique_column_name(host_pages, "page")
    keyed = host_pages.withColumn(page_key, row_key(host_col, html_col))
    markup = keyed.select(page_key, column(html_col).alias("html"))
    hashed = with_text_columns(markup, "html", _hash_pages, _PAGE_HASHES_SCHEMA)
    distinct_pages = materialise(
        hashed.groupBy(page_key).agg(
            F.count("*").alias("count"), F.first("subtrees").alias("subtrees")
        )
    )
    join_key = F.struct("host", "subtree").alias("pair")
    exploded = distinct_pages.selectExpr(
        page_key, f"{page_key}.id AS host", "explode(subtrees) AS subtree"
    )
    page_subtrees = exploded.select(page_key, join_key)
    key_counts = materialise(page_subtrees.groupBy("pair").count())
    matches = skew_left_join(
        page_subtrees,
        templates.select(join_key, "subtree", *_TEMPLATE_KINDS),
        "pair",
        key_counts,
    )
    page_templates = _group_template_hashes(
        matches.filter("subtree IS NOT NULL"), page_key
    ).toDF(page_key, *kind_cols)
    return skew_left_join(
        keyed, page_templates, page_key, distinct_pages, hashed=True
    ).drop(page_key)


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace each page's HTML with its main `text`, `n_chars` and `n_template_blocks` removed.

    `templates` is the output of `learn_templates` and is learned from `pages` by default. Also
    removes scripts, styles, hidden elements, marked boilerplate (menus, headers, footers, sidebars,
    notices, ads, forms and reader comments), link lists outside the article, and everything around
    a marked article. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines in document order. Text is never dropped or truncated for length.

    Null or empty HTML produces empty text. Pages without a parseable URL have no templates.
    Duplicate rows are preserved and do not inflate template counts. Existing columns named like the
    output columns are replaced, and empty input produces an empty result.
    """
    if templates is None:
        templates = materialise(
            learn_templates(pages, url_col=url_col, html_col=html_col)
        )
    hash_bytes = " + ".join(f"8 * count_if({kind})" for kind in _TEMPLATE_KINDS)
    host_bytes = F.expr(f"64 + octet_length(host) + {hash_bytes} AS bytes")
    total_bytes = (
        templates.groupBy("host").agg(host_bytes).agg(F.sum("bytes")).first()[0] or 0
    )
    temp_cols = [
        unique_column_name(pages, name) for name in ("host", "found", *_TEMPLATE_KINDS)
    ]
    host_col, result_col, *kind_cols = temp_cols
    host_pages = pages.withColumn(
        host_col, F.coalesce(extract_host(column(url_col)), F.lit(""))
    )
    html = column(html_col).cast("string")
    if total_bytes <= MAX_BROADCAST_BYTES:
        extracted = _extract_with_broadcast(templates, html, host_col)
    else:
        host_pages = _join_templates(
            host_pages, templates, host_col, html_col, kind_cols
        )
        extracted = F.arrow_udf(_extract_joined, _EXTRACTED_SCHEMA)(html, *kind_cols)

    result = F.col(result_col)
    return (
        host_pages.withColumn(result_col, F.explode(F.array(extracted)))
        .drop(html_col)
        .withColumns(
            {"text": result.text, "n_chars": F.length(result.text).cast("long")}
        )
        .withColumn("n_template_blocks", result.n_template_blocks)
        .drop(*temp_cols)
    )
