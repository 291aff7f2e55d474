"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where each node is a path of tags and style names. A
node's presentation importance is the entropy of its child layouts across pages. Its content
importance decreases with the entropy of its text blocks, since text repeated across a site is part
of the template. For each page, both scores are combined bottom-up and low-importance subtrees are
pruned. Elements marked up as menus, ads, comments and similar are treated as boilerplate, which
also handles hosts with too few pages to detect a template. Name heuristics do not override the
tree, though: the subtree with most of a page's non-repeated text is kept regardless of its name.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.frames import stored
from parcelpace.llm.html_tree import HEADING_TAGS, PROSE_TAGS, Page, parse_page
from parcelpace.llm.words import iter_chunks
from parcelpace.storage.scratch import ScratchSpace

ATTENUATION = 0.9

_PAGE_KEY = ["host", "version"]
_FEATURE_SCHEMA = "host string, version long, path long, is_layout boolean, feature long, n_chars long"
_EXTRACTED_SCHEMA = "page_id long, url string, text string, n_chars long"
_TITLE_TAGS = ("h1", "h2")
_MIN_WEIGHT = 0.2
_RESIDUAL_WEIGHT = 0.01
_MAX_LINK_DENSITY = 0.8

# Maps each path to (presentation importance, content importance, number of layouts).
SiteStyleTree = dict[int, tuple[float, float, int]]
_DEFAULT_NODE_STATS = (1.0, 1.0, 1)


def extract_main_text(pages: DataFrame, min_importance: float = 0.3) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_chars`` for each row.

    Text blocks are joined with a space in document order, with character references decoded and
    whitespace collapsed. Every node shared by two or more pages of a host is scored, regardless of
    host size; other nodes get full importance. Article paragraphs and headings are kept even if
    other pages repeat them, as is an article that the host serves many times.

    If an ``<article>`` contains the title, only it and its untitled siblings of the same style are
    extracted. Ties between article candidates are broken by document order.

    A null or empty page yields empty text. If the url is null or has no host, only the page's own
    markup is used. Duplicate rows and null ids are processed normally. Extra columns are ignored,
    pages are never truncated, and empty input returns no rows.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        extract_host(F.col("url")).alias("host"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("version", F.xxhash64("html"))
    with ScratchSpace(pages.sparkSession) as scratch:
        features = stored(
            extract_page_features(pages.filter(F.col("host").isNotNull())), scratch
        )
        # Attach only a page's own nodes, so row and task sizes do not grow with the host's tree.
        node_stats = F.struct("path", "presentation", "content", "n_layouts")
        page_trees = stored(
            features.filter("is_layout")
            .join(stored(build_site_style_trees(features), scratch), ["host", "path"])
            .groupBy(*_PAGE_KEY)
            .agg(F.collect_set(node_stats).alias("site"))
        )
    return pages.join(page_trees, _PAGE_KEY, "left").mapInArrow(
        lambda batches: _extract_text_batches(batches, min_importance),
        _EXTRACTED_SCHEMA,
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Emit one layout row and one row per distinct text block for each node of each page."""
    return pages.select(*_PAGE_KEY, "html").mapInArrow(
        _extract_feature_batches, _FEATURE_SCHEMA
    )


def build_site_style_trees(features: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance per ``host`` and shared ``path``."""
    layout_count = F.when(F.col("is_layout"), F.col("n"))
    # Use the page count as the log base to normalise entropies to [0, 1].
    log_n_pages = F.log("n_pages")
    return (
        features.groupBy("host", "path", "is_layout", "feature")
        .agg(F.count("*").alias("n"), F.sum("n_chars").alias("n_chars"))
        .groupBy("host", "path")
        .agg(
            F.sum(layout_count).alias("n_pages"),
            F.count(layout_count).alias("n_layouts"),
            F.sum(layout_count * F.log(layout_count)).alias("layout_logs"),
            F.try_divide(F.sum(F.col("n_chars") * F.log("n")), F.sum("n_chars")).alias(
                "text_logs"
            ),
        )
        .filter(F.col("n_pages") > 1)
        .select(
            "host",
            "path",
            (1 - F.col("layout_logs") / F.col("n_pages") / log_n_pages).alias(
                "presentation"
            ),
            F.coalesce(1 - F.col("text_logs") / log_n_pages, F.lit(1.0)).alias(
                "content"
            ),
            "n_layouts",
        )
    )


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        records = []
        for row, html in enumerate(chunk["html"].to_pylist()):
            page = parse_page(html)
            children = {element.path: set() for element in page.elements}
            for element in page.elements[1:]:
                children[page.elements[element.parent].path].add(element.path)
            records += (
                (row, path, True, sum(child_paths) % 2**64, 0)
                for path, child_paths in children.items()
            )
            records += {
                (
                    row,
                    page.elements[block.element].path,
                    False,
                    _hash(block.text),
                    len(block.text),
                )
                for block in page.blocks
            }
        rows, paths, is_layout, features, n_chars = zip(*records)
        rows = np.array(rows)
        yield pa.record_batch(
            {
                "host": chunk["host"].take(rows),
                "version": chunk["version"].take(rows),
                "path": np.array(paths, np.uint64).view(np.int64),
                "is_layout": pa.array(is_layout),
                "feature": np.array(features, np.uint64).view(np.int64),
                "n_chars": pa.array(n_chars, pa.int64()),
            }
        )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], min_importance: float
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        texts = []
        for html, nodes in zip(chunk["html"].to_pylist(), chunk["site"].to_pylist()):
            site_tree = {
                path % 2**64: tuple(stats)
                for path, *stats in map(dict.values, nodes or ())
            }
            texts.append(extract_page_text(parse_page(html), site_tree, min_importance))
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
            }
        )


def extract_page_text(
    page: Page, site_tree: SiteStyleTree, min_importance: float
) -> str:
    """Return the article text, pruning noisy subtrees and adding important ones outside it."""
    elements = page.elements
    is_boilerplate = _flag_boilerplate(page, site_tree)
    blocks = [block for block in page.blocks if not is_boilerplate[block.element]]
    chars, link_chars, content, weights = ([0.0] * len(elements) for _ in range(4))
    for block in blocks:
        content_score = site_tree.get(
            elements[block.element].path, _DEFAULT_NODE_STATS
        )[1]
        chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
        content[block.element] += len(block.text) * content_score
        weights[block.element] += (len(block.text) - block.link_chars) * max(
            content_score, _MIN_WEIGHT
        )
    root, title = _find_article(page, weights)
    direct_chars = list(chars)
    direct_link_chars = list(link_chars)

    importance = [0.0] * len(elements)
    for index in range(len(elements) - 1, 0, -1):
        if chars[index]:
            presentation, _, n_layouts = site_tree.get(
                elements[index].path, _DEFAULT_NODE_STATS
            )
            content_weight = ATTENUATION**n_layouts
            importance[index] = (
                1 - content_weight
            ) * presentation + content_weight * content[index] / chars[index]
            parent = elements[index].parent
            chars[parent] += chars[index]
            link_chars[parent] += link_chars[index]
            content[parent] += chars[index] * importance[index]

    # Score the article's ancestors on their direct text only.
    ancestors = _ancestors(page, root)
    for index in ancestors:
        importance[index] = site_tree.get(elements[index].path, _DEFAULT_NODE_STATS)[1]
        chars[index], link_chars[index] = direct_chars[index], direct_link_chars[index]

    sections = _find_article_sections(page, root)
    article_roots = {
        root,
        *(index for index in sections if importance[index] >= min_importance),
    }
    in_article = [index in article_roots for index in range(len(elements))]
    keep_mask = [is_root or index == title for index, is_root in enumerate(in_article)]
    is_menu = [
        n_link_chars > _MAX_LINK_DENSITY * n_chars
        for n_link_chars, n_chars in zip(link_chars, chars)
    ]
    for index, element in enumerate(elements):
        parent = element.parent
        is_important = importance[index] >= min_importance
        is_container = bool(element.style) or element.tag not in PROSE_TAGS
        if index and in_article[parent]:
            in_article[index] = True
            is_unimportant = not is_important and element.tag not in _TITLE_TAGS
            is_noise = is_unimportant or (
                is_menu[index] and element.tag not in PROSE_TAGS
            )
            is_noise = is_noise and is_container and 2 * chars[index] < chars[root]
            keep_mask[index] |= keep_mask[parent] and not is_noise
        elif not sections:
            is_content = is_important and not is_menu[index]
            if is_container or parent in ancestors:
                keep_mask[index] |= is_content
            else:
                keep_mask[index] |= keep_mask[parent] or (
                    is_content and not is_menu[parent]
                )
    return " ".join(block.text for block in blocks if keep_mask[block.element])


def _ancestors(page: Page, index: int) -> set[int]:
    ancestors = set()
    while (index := page.elements[index].parent) >= 0:
        ancestors.add(index)
    return ancestors


def _subtree_sums(page: Page, values: list[float]) -> list[float]:
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[page.elements[index].parent] += sums[index]
    return sums


def _flag_boilerplate(page: Page, site_tree: SiteStyleTree) -> list[bool]:
    """Return a mask of the elements that belong to a boilerplate subtree.

    A subtree with most of the page's non-repeated text is exempt if it also contains the title. If
    it is only ``suspect``, having paragraphs when the unflagged elements have none also suffices.
    """
    elements = page.elements

    def propagate_flags(exempt_mask: list[bool]) -> list[bool]:
        flags = [False] * len(elements)
        for index, element in enumerate(elements[1:], 1):
            is_flagged = (element.furniture or element.suspect) and not exempt_mask[
                index
            ]
            flags[index] = flags[element.parent] or is_flagged
        return flags

    unique_chars = [0.0] * len(elements)
    for block in page.blocks:
        content_score = site_tree.get(
            elements[block.element].path, _DEFAULT_NODE_STATS
        )[1]
        unique_chars[block.element] += (len(block.text) - block.link_chars) * max(
            content_score, _RESIDUAL_WEIGHT
        )
    is_paragraph = [
        bool(n) and element.tag == "p" for n, element in zip(unique_chars, elements)
    ]
    initial_flags = propagate_flags([False] * len(elements))
    has_unflagged_prose = any(
        paragraph and not flagged
        for paragraph, flagged in zip(is_paragraph, initial_flags)
    )
    top_heading = min(
        (element.tag for element in elements if element.tag in HEADING_TAGS),
        default=None,
    )
    title_counts = _subtree_sums(
        page, [element.tag in (top_heading, "main") for element in elements]
    )
    unique_chars, paragraph_counts = _subtree_sums(page, unique_chars), _subtree_sums(
        page, is_paragraph
    )

    def is_exempt(index: int) -> bool:
        has_title = title_counts[index] and (
            top_heading == "h1" or title_counts[index] == title_counts[0]
        )
        has_main_prose = (
            paragraph_counts[index]
            and not has_unflagged_prose
            and not elements[index].furniture
        )
        return 2 * unique_chars[index] > unique_chars[0] and bool(
            has_title or has_main_prose
        )

    return propagate_flags(list(map(is_exempt, range(len(elements)))))


def _find_article_sections(page: Page, root: int) -> set[int]:
    """Return a titled ``<article>`` root and its untitled same-style siblings, or an empty set."""
    elements = page.elements
    root_element = page.elements[root]
    title_counts = _subtree_sums(
        page, [element.tag in _TITLE_TAGS for element in elements]
    )
    if root_element.tag != "article" or not title_counts[root]:
        return set()
    sibling_key = (root_element.tag, root_element.style, root_element.parent)
    candidates = enumerate(elements)
    return {
        root,
        *(
            i
            for i, e in candidates
            if (e.tag, e.style, e.parent) == sibling_key and not title_counts[i]
        ),
    }


def _find_article(page: Page, weights: list[float]) -> tuple[int, int | None]:
    """Return the index of the article root, and of its title if the title precedes the root."""
    elements = page.elements
    totals = _subtree_sums(page, weights)
    with_text = [index for index, total in enumerate(totals) if total]
    title_counts = _subtree_sums(page, [element.tag == "h1" for element in elements])
    articles = [index for index in with_text if elements[index].tag == "article"]
    articles = [
        index
        for index in articles
        if title_counts[index] or 3 * totals[index] >= totals[0]
    ]
    if articles:
        root = max(
            articles, key=lambda index: (bool(title_counts[index]), totals[index])
        )
    else:
        # Prose adds its full weight to its container's score and half to the parent container's.
        containers = [0] * len(elements)
        scores = [0.0] * len(elements)
        for index, element in enumerate(elements):
            is_prose = element.tag in PROSE_TAGS - {"td"} or element.tag in (
                "ul",
                "ol",
                "dl",
            )
            container = containers[index] = (
                containers[element.parent] if is_prose else index
            )
            scores[container] += weights[index]
            if container:
                scores[containers[elements[container].parent]] += weights[index] / 2
        root = max(with_text, key=scores.__getitem__, default=0)
        while root and elements[root].tag == "section":
            root = elements[root].parent
    preceding_titles = [
        index for index in with_text if index < root and elements[index].tag == "h1"
    ]
    return root, (
        preceding_titles[-1] if preceding_titles and not title_counts[root] else None
    )
