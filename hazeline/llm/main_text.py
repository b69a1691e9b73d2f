"""Extract the main text of web pages using composite text density.

An element's density is its characters per tag, weighted to favor elements with few links. The container with the
highest sum of child densities is the article's core. The minimum density on the path from the core to the body
is the threshold that other parts of the page must reach to also count as content.
"""

from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.llm.dom import CONTAINER_TAGS, BOILERPLATE_TAGS, Element, Page
from hazeline.llm.frames import map_texts

# Fraction of the core's density sum that other containers must exceed. Filters out dense but short notices.
_MIN_SHARE_OF_CORE = 0.3

# Score multiplier that lets the container with the headline outrank a larger one, such as a long comment thread.
_HEADLINE_BOOST = 2.0

# An element with the headline and this much non-link text counts as an article, regardless of its tag or class.
_ARTICLE_CHARS = 400

# A list or container above this link density is treated as a menu, even inside the article.
_MAX_LINK_DENSITY = 0.7


def composite_density(element: Element, body_link_density: float) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links. Zero denominators are treated as 1."""
    chars = element.chars
    link_chars = element.link_chars
    tags = element.tags or 1
    if not chars:
        return 0.0
    link_weight = (
        chars / (chars - link_chars or 1) * link_chars + body_link_density * chars
    )
    inverse_link_ratio = chars / (link_chars or 1) * tags / (element.link_tags or 1)
    return chars / tags * log(inverse_link_ratio) / log(log(max(link_weight, 1) + e))


def _mark_boilerplate(elements: list[Element]) -> None:
    """Mark suspect elements as boilerplate, except content wrappers such as ``with-sidebar`` or an unclosed ``nav``.

    A wrapper contains the headline and much of the page's non-link text, or is a layout element containing all of it.
    """
    non_link_chars = {
        element: element.chars - element.link_chars for element in elements
    }
    for element in reversed(elements[1:]):
        if not element.is_furniture:
            non_link_chars[element.parent] += non_link_chars[element]
            element.parent.holds_article |= element.holds_article
    total = non_link_chars[elements[0]]
    layouts = {child.parent for child in elements[1:] if child.tag in CONTAINER_TAGS}
    for element in elements[1:]:
        if element.is_suspect and not (
            element.holds_article
            and non_link_chars[element] > min(total / 2, _ARTICLE_CHARS)
        ):
            element.is_furniture |= (
                non_link_chars[element] < total
                or element not in layouts
                or element.tag in BOILERPLATE_TAGS
            )


def _has_headline(element: Element) -> bool:
    return any(
        child.holds_article and child.tag in ("h1", "header", "hgroup")
        for child in element.children
    )


def _measure(elements: list[Element]) -> tuple[dict, dict, dict]:
    """Return each element's density, each container's density sum and each subtree's highest-scoring container."""
    for element in reversed(elements[1:]):
        if not element.is_furniture:
            parent = element.parent
            parent.children.append(element)
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + (element.tag == "a")
    link_density = elements[0].link_chars / (elements[0].chars or 1)
    density = {}
    density_sum = {None: 0.0}
    score = {None: 0.0}
    best = {}
    for element in reversed(elements):
        density[element] = composite_density(element, link_density)
        candidates = [best[child] for child in reversed(element.children)]
        if element.tag in CONTAINER_TAGS:
            # Treat text directly inside the container as an additional child.
            direct_text = Element(
                "p",
                element,
                0,
                chars=element.chars - sum(child.chars for child in element.children),
            )
            density_sum[element] = sum(
                map(density.get, element.children)
            ) + composite_density(direct_text, link_density)
            score[element] = density_sum[element] * (
                _HEADLINE_BOOST if _has_headline(element) else 1
            )
            candidates.append(element)
        best[element] = max(candidates, key=score.get, default=None)
    return density, density_sum, best


def _path_to_body(element: Element) -> list[Element]:
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _find_semantic_container(core: Element) -> Element | None:
    """Find the ``article`` enclosing the core, or else an ``article`` or ``main`` with most of its non-link text."""
    if enclosing := next(
        (element for element in _path_to_body(core) if element.tag == "article"), None
    ):
        return enclosing
    node = core
    while node.children and node.tag not in ("article", "main"):
        node = max(node.children, key=lambda child: child.chars - child.link_chars)
    has_most_text = 2 * (node.chars - node.link_chars) > core.chars - core.link_chars
    return node if node.tag in ("article", "main") and has_most_text else None


def _element_signature(element: Element) -> tuple:
    """Return a structural signature that distinguishes sections of one article from sidebars and comments."""
    largest_child = max(
        element.children, key=lambda child: child.chars, default=element
    )
    return element.depth, element.tag, largest_child.tag


def _select_content(elements: list[Element]) -> list[Element]:
    """Select the subtrees that make up the article."""
    density, density_sum, best = _measure(elements)
    core = best[elements[0]]
    if core is None:
        return []
    path = _path_to_body(core)
    semantic_container = _find_semantic_container(core)
    threshold = min(map(density.get, path))
    signature = _element_signature(core)
    selected = [semantic_container or core]
    stack = [] if semantic_container else [elements[0]]
    while stack:
        element = stack.pop()
        if element is not core and density[element] >= threshold:
            if (
                density_sum[best[element]] > _MIN_SHARE_OF_CORE * density_sum[core]
                and _element_signature(best[element]) == signature
            ):
                selected.append(best[element])
            stack += element.children
    # Headlines are too short to reach the density threshold and often come just before the content container.
    preceding = (
        child
        for parent in path[1:]
        for child in parent.children
        if child.start < core.start
    )
    headlines = [
        child for child in preceding if child.tag == "h1" and not child.link_chars
    ]
    return (
        selected
        if any(element.holds_article for element in selected)
        else selected + headlines[:1]
    )


def _is_menu(element: Element) -> bool:
    is_container_or_list = element.tag in CONTAINER_TAGS or element.tag in ("ol", "ul")
    return (
        is_container_or_list and element.link_chars > _MAX_LINK_DENSITY * element.chars
    )


def main_text(html: str) -> str:
    """Extract a page's article as whitespace-normalized blocks in document order, separated by blank lines."""
    page = Page(html)
    _mark_boilerplate(page.elements)
    selected = set(_select_content(page.elements))
    fragments = [None] * len(page.fragments)
    dropped = set()
    is_content = {None: False}
    for element in page.elements:
        if element.is_furniture or element.parent in dropped:
            dropped.add(element)
        inherited = is_content[element.parent]
        is_content[element] = (
            (inherited or element in selected)
            and element not in dropped
            and not _is_menu(element)
        )
        if is_content[element] != inherited:
            span = slice(element.start, element.stop)
            fragments[span] = (
                page.fragments[span]
                if is_content[element]
                else [""] * (element.stop - element.start)
            )
    blocks = (
        block
        for is_break, block in groupby(fragments, lambda fragment: fragment is None)
        if not is_break
    )
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the article, excluding menus, headers, footers, notices, ads, forms, scripts and comments.

    Each page is processed whole and independently, without a shuffle. Null, empty and boilerplate-only pages yield
    an empty string; malformed markup is parsed on a best-effort basis. When containers tie, the first and innermost
    is chosen as the core. An existing ``text`` column is replaced and all other columns are preserved.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, batch.to_pylist()), pa.string())

    return pages.withColumn("text", map_texts(html, extract, "string"))
