"""Parse a possibly malformed HTML page into layout nodes and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Tags grouped by their role in page layout. All other tags are treated as inline.
CONTAINER_TAGS = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
PARAGRAPH_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary th tr".split()
)
NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript object select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
MODIFIER_PREFIXES = (
    "has-",
    "no-",
    "with-",
    "tag-",
    "category-",
)  # e.g. "has-sidebar" is not itself a sidebar
OUTSIDE, IN_MAIN, IN_ARTICLE = range(3)


class ElementContext(NamedTuple):
    """Parser state for an open element: the layout ``node`` its text belongs to, and context from enclosing markup."""

    tag: str
    block_tag: str
    node: int
    declared: int = OUTSIDE
    is_furniture: bool = False
    in_link: bool = False


class Block(NamedTuple):
    """A text block, such as a paragraph or heading, with whitespace collapsed."""

    place: ElementContext
    text: str
    is_link: bool


class Outline:
    """A parsed page: its ``blocks`` in document order, and ``styles``, the ordered child labels of each node.

    Containers and named paragraphs are nodes. A node ID is a hash of its path from the site root, so a template element
    has the same ID on every page. ``edges`` maps each node to its parent and its own label (tag and name).
    """

    def __init__(self, html: str | None, site: int) -> None:
        self.blocks: list[Block] = []
        self.styles: dict[int, list[str]] = {site: []}
        self.edges: dict[int, tuple[int | None, str]] = {site: (None, "body")}
        self._open = [ElementContext("", "", site)]
        self._open_tags = Counter()
        self._unnamed = Counter()
        self._pieces: list[tuple[ElementContext, str]] = []
        parts = MARKUP_PATTERN.split((html or "").removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(
            (
                self._open[-1],
                (
                    unescape(re.sub(r"(?<=&#\d{10})\d+", "", text))
                    if "&" in text
                    else text
                ),
            )
        )

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS
        if is_block:
            self._end_block()
            self._close("p")
            if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].block_tag == tag:
                self._close(tag)
        elif tag == "br":
            self._add_text(" ")
        if tag in NO_CONTENT_TAGS or (tag == "svg" and attributes.endswith("/")):
            return

        _, block_tag, node, content_scope, is_boilerplate, in_link = self._open[-1]
        name, words, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", frozenset(), False)
        )
        boilerplate_markers = BOILERPLATE_WORDS & words | BOILERPLATE_TAGS & {tag}
        if content_scope == IN_ARTICLE:
            boilerplate_markers -= {
                "header"
            }  # A header inside an article contains the headline
        is_boilerplate = is_boilerplate or is_hidden or bool(boilerplate_markers)
        if tag == "main":
            content_scope = max(content_scope, IN_MAIN)
            is_boilerplate = is_hidden
        elif tag == "article":
            content_scope = IN_ARTICLE
        if is_block:
            block_tag = tag
            node = self._child(node, tag, name)
        self._open.append(
            ElementContext(
                tag,
                block_tag,
                node,
                content_scope,
                is_boilerplate,
                in_link or tag == "a",
            )
        )
        self._open_tags[tag] += 1

    def _child(self, parent: int, tag: str, name: str) -> int:
        label = f"{tag}.{name}" if name else tag
        style = self.styles[parent]
        if label not in style[-1:]:
            style.append(label)
        if not name:
            if tag in PARAGRAPH_TAGS:
                return parent
            self._unnamed[parent, tag] += 1
            label += f"[{self._unnamed[parent, tag]}]"
        node = stable_hash(f"{parent} {label}")
        self.styles.setdefault(node, [])
        self.edges[node] = parent, label
        return node

    def _close(self, tag: str) -> None:
        if not self._open_tags.get(tag):
            return
        if tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        fragments = [
            (context, text) for context, text in fragments if not context.is_furniture
        ] or fragments
        nonblank_contexts = [context for context, text in fragments if text.strip()]
        if nonblank_contexts:
            text = " ".join("".join(text for _, text in fragments).split())
            is_link = all(
                context.in_link or not any(map(str.isalnum, fragment))
                for context, fragment in fragments
            )
            self.blocks.append(
                Block(
                    nonblank_contexts[0],
                    text,
                    is_link and any(context.in_link for context in nonblank_contexts),
                )
            )


def stable_hash(text: str) -> int:
    """Return a hash that fits in a signed long and is deterministic across processes."""
    return xxh64_intdigest(text.encode()) >> 1


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's name with digits removed, the words in its class, id and role, and whether it is hidden."""
    values = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        name
        for key in ("class", "id", "role")
        if key in values
        for name in values[key].split()
    ]
    non_modifier_names = " ".join(
        name for name in names if not name.startswith(MODIFIER_PREFIXES)
    )
    words = (
        frozenset(
            word.lower()
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", non_modifier_names)
        )
        if non_modifier_names
        else frozenset()
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return re.sub(r"\d", "", names[0]) if names else "", words, is_hidden
