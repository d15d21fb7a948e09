"""Lenient HTML parser that builds a tree of block elements, dropping hidden content and flagging boilerplate."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Inline elements are merged into the surrounding text instead of getting their own nodes.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar".split()
)
# A class that starts with one of these describes the page or its subject, like has-sidebar or tag-cookies.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Maps elements with optional end tags to the start tags that implicitly close them. Any block closes a paragraph.
_IMPLIED_END_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False, repr=False)
class Node:
    """A block element, or a text node (tag ``#text``) between blocks. Counts cover the whole subtree."""

    tag: str
    parent: "Node | None" = None
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    classes: str = ""
    is_frame: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def subtree(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order. Iterative, since pages can be deeply nested."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_body(html: str) -> Node:
    """Parse a page and return its body node, tolerating malformed markup."""
    builder = _TreeBuilder()
    builder.feed(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.body = self._current = Node("body")
        self._open: Counter[str] = Counter()
        self._unseen: Node | None = None
        self._run: list[str] = []
        self._in_link = False
        self._links = 0
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_run(breaks=1)
            return
        attributes = {name: value or "" for name, value in attrs}
        is_ignored = tag in _IGNORED_TAGS or _is_hidden(attributes)
        is_boilerplate = self._is_frame(tag, attributes)
        # An inline element only gets a node if it will be excluded, or to match end tags inside an excluded one.
        if tag not in _INLINE_TAGS or is_ignored or is_boilerplate or self._open[tag]:
            self._end_run()
            while (
                tag not in _INLINE_TAGS
                and tag not in _IGNORED_TAGS
                and self._is_ended_by(tag)
            ):
                self._close()
            self._current = Node(
                tag,
                self._current,
                classes=attributes.get("class", ""),
                is_frame=is_boilerplate,
            )
            self._open[tag] += 1
            if is_ignored:
                self._unseen = self._unseen or self._current
            else:
                self._current.parent.children.append(self._current)
        if tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._end_run()
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_run()
        if tag in ("a", "li", "td", "nav"):
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop any unterminated tag or comment, as browsers do. Retrying after each ``<`` would be quadratic."""
        if _INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_run()

    def _is_ended_by(self, tag: str) -> bool:
        return self._current.tag == "p" or tag in _IMPLIED_END_TAGS.get(
            self._current.tag, ()
        )

    def _is_frame(self, tag: str, attributes: dict[str, str]) -> bool:
        markers = {tag} & _BOILERPLATE_TAGS
        if attributes and tag != "main" and not self._open["pre"]:
            markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
            for (
                name
            ) in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
                words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
                if words and words[0] not in _MODIFIER_WORDS:
                    markers |= _BOILERPLATE_WORDS.intersection(words)
        # A header inside an article contains its title, so it is not boilerplate.
        return bool(markers - {"header"} if self._open["article"] else markers)

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if closed is self._unseen:
            self._unseen = None
        return closed.tag

    def _end_run(self, breaks: int = 0) -> None:
        if text := " ".join("".join(self._run).split()):
            counts = {
                "chars": len(text),
                "link_chars": min(self._link_chars, len(text)),
                "links": self._links,
            }
            self._current.children.append(
                Node(
                    "#text",
                    self._current,
                    text=text,
                    tags=self._links + breaks,
                    **counts,
                )
            )
        self._run, self._links, self._link_chars = [], 0, 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
