"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011)."""

import math
from collections.abc import Callable, Iterator
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from venuepulse.llm.documents import text_or_empty
from venuepulse.llm.dom import Node, parse_body
from venuepulse.llm.tasks import ship_library

# An element with multiple links and more than this share of link text is a menu, even inside an article.
_MENU_LINK_SHARE = 0.7
_WRAPPER_TEXT_SHARE = 0.75
# A standalone notice can be as dense as the article, but has far less than this share of its density sum.
_BRANCH_SHARE = 0.3
_LANDMARKS = ("article", "main")
# The title or lead paragraph is often a sibling of the main content container.
_LEAD_TAGS = ("h1", "p")
# Generic containers. When they are next to an article, only density indicates whether they are main content.
_CONTAINER_TAGS = ("div", "section", "td")


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` with a ``text`` column holding each page's main text. Requires no shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in document order.
    Pages are parsed in full regardless of size, depth or malformed markup. Null, empty and boilerplate-only pages
    produce empty text. Density ties go to the first subtree. Duplicate rows are preserved, an existing ``text`` column
    is overwritten, other columns pass through, and empty input returns no rows.
    """
    ship_library(pages.sparkSession)
    extract_udf = arrow_udf(_extract_main_text_batch, StringType())
    extracted = pages.withColumn(
        "text", extract_udf(text_or_empty(html_col).cast("binary"))
    )
    return extracted if html_col == "text" else extracted.drop(html_col)


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    body = parse_body(html)
    bottom_up = [node for node in body.subtree() if not node.text][::-1]
    for node in bottom_up:
        _accumulate_child_counts(node)
    page_link_share = body.link_chars / max(body.chars, 1)
    wrappers = _find_content_wrappers(bottom_up, body.chars)
    for node in bottom_up:
        node.children = [
            child
            for child in node.children
            if child in wrappers or not _is_boilerplate(child)
        ]
        _accumulate_child_counts(node)
    for node in body.subtree():
        node.density = composite_density(node, page_link_share)
        if node.parent:
            node.parent.density_sum += node.density
    return " ".join(
        node.text
        for root in _find_content_nodes(body)
        for node in root.subtree()
        if node.text
    )


def composite_density(node: Node, page_link_share: float) -> float:
    """Return characters per tag, weighted to penalize link-heavy nodes. Zero counts are treated as 1."""
    if not node.chars:
        return 0.0
    tags = node.tags or 1
    links = node.links or 1
    link_chars = node.link_chars or 1
    non_link_chars = node.chars - node.link_chars or 1
    base = math.log(
        node.chars / non_link_chars * link_chars + page_link_share * node.chars + math.e
    )
    return node.chars / tags * math.log(node.chars / link_chars * tags / links, base)


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        (main_text(page.as_py().decode(errors="replace")) for page in pages),
        pa.string(),
    )


def _accumulate_child_counts(node: Node) -> None:
    node.chars = node.link_chars = node.tags = node.links = 0
    for child in node.children:
        node.chars += child.chars
        node.link_chars += child.link_chars
        node.links += child.links
        node.tags += child.tags + (not child.text)


def _find_content_wrappers(bottom_up: list[Node], page_chars: int) -> set[Node]:
    """Find elements exempt from boilerplate removal: those wrapping ``main``, or an ``h1`` and most of the text."""
    ancestors_by_tag = {"main": set(), "h1": set()}
    for node in bottom_up:
        for tag, ancestors in ancestors_by_tag.items():
            if node.tag == tag or node in ancestors:
                ancestors.update((node, node.parent))
    containers = (
        node for node in ancestors_by_tag["h1"] if node and node.tag in ("div", "form")
    )
    return ancestors_by_tag["main"] | {
        node for node in containers if node.chars > _WRAPPER_TEXT_SHARE * page_chars
    }


def _is_boilerplate(node: Node) -> bool:
    """Return whether a node is empty, flagged as boilerplate, or still a menu after its nested menus are removed."""
    is_menu = (
        node.tag not in ("#text", "p")
        and node.links > 1
        and node.link_chars > _MENU_LINK_SHARE * node.chars
    )
    return not node.chars or node.is_frame or is_menu


def _find_content_nodes(body: Node) -> list[Node]:
    """Return the roots of the content subtrees in document order.

    The node with the highest sum of child densities is always selected. The threshold is the minimum density on the
    path from the body to that node. Any other branch that meets it contributes its own highest-sum subtree, provided
    the sum is significant or the branch shares its parent, tag and classes with a node on the path. An enclosing
    ``article`` element is selected in full, without excluding siblings that meet the threshold.
    """
    densest: dict[Node, Node] = {}
    for node in reversed(list(body.subtree())):
        densest[node] = max(
            [node, *map(densest.get, node.children)], key=attrgetter("density_sum")
        )
    best = densest[body]
    path = list(best.path())
    threshold = min(node.density for node in path)
    signatures = {(node.parent, node.tag, node.classes) for node in path}
    selected = (
        {best, *(node for node in best.parent.children if node.tag in _LEAD_TAGS)}
        if len(path) > 2
        else {best}
    )

    def is_significant(node: Node) -> bool:
        return densest[node].density_sum >= _BRANCH_SHARE * best.density_sum

    def is_content(node: Node) -> bool:
        return (
            node.tag not in _CONTAINER_TAGS
            or node.density >= threshold
            or is_significant(node)
        )

    stack = [body]
    while stack:
        node = stack.pop()
        if node.density >= threshold and (
            is_significant(node) or (node.parent, node.tag, node.classes) in signatures
        ):
            selected.add(densest[node])
            stack += () if node in selected else node.children
    selected.add(next((node for node in path if node.tag == "article"), best))
    return [
        subtree
        for root in _find_outermost_nodes(body, selected.__contains__)
        for subtree in _trim_to_landmarks(root, is_content)
    ]


def _trim_to_landmarks(root: Node, is_content: Callable[[Node], bool]) -> list[Node]:
    """Trim a subtree to its landmarks and adjacent content if the landmarks hold most of its text."""
    landmarks = list(
        _find_outermost_nodes(
            root, lambda node: node is not root and node.tag in _LANDMARKS
        )
    )
    if (
        root.tag == "article"
        or 2 * sum(landmark.chars for landmark in landmarks) <= root.chars
    ):
        return [root]
    ancestors = {root}
    for node in landmarks:
        while (node := node.parent) not in ancestors:
            ancestors.add(node)
    return list(
        filter(
            is_content, _find_outermost_nodes(root, lambda node: node not in ancestors)
        )
    )


def _find_outermost_nodes(
    root: Node, predicate: Callable[[Node], bool]
) -> Iterator[Node]:
    stack = [root]
    while stack:
        if predicate(node := stack.pop()):
            yield node
        else:
            stack += node.children[::-1]
