"""Split an HTML page into text blocks and record each block's position in the DOM tree.

The parser makes one linear pass and accepts any string, including unclosed, unmatched or truncated tags.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

BLOCK_FIELDS = (
    "text string, tag string, link_share double, parent_share double, region int, best_region int, "
    "is_furniture boolean, hops int, previous_sibling int"
)
# Region types, ordered by how strongly the enclosing markup indicates main content.
UNMARKED, NAMED_CONTENT, MAIN, ARTICLE = range(4)

_TOKEN_PATTERN = re.compile(
    r"([^<]+|<(?![a-z!?/]))"
    r"|<(script|style|title|textarea|iframe|noscript|noframes)(?=[\s>])(?:[^>]*/>|.*?(?:</\2\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python rejects integer strings with thousands of digits, and eight are enough to detect an out-of-range reference.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_ATTR_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes that describe an element's state or topic, such as "has-sidebar" or "tag-social".
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|no|with|tag|category|author)-[\w-]+"
)
_HIDDEN_PATTERN = re.compile(
    r"""aria-hidden\s*=\s*["']?true|display\s*:\s*none|visibility\s*:\s*hidden|\shidden(?:[\s=]|$)"""
)
_TRAILING_SECTION_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments?|responses|replies|kommentare|commentaires|comentarios)( \(\d+\))?"
    r"|leave a (reply|comment)|related (posts|articles|stories)|you (may|might) also like",
    re.IGNORECASE,
)

_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Elements whose blocks are treated as children of the enclosing element.
_GROUPING_TAGS = set(
    "blockquote dl figure hgroup li ol table tbody tfoot thead tr ul".split()
)

_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
# Keywords in class names, ids and roles that indicate boilerplate and content, respectively.
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer
    gdpr login masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe tags
    toolbar topbar widget""".split()
)
_CONTENT_NAMES = set("article content entry main post prose story".split())


@dataclass(slots=True, eq=False)
class _Element:
    tag: str = ""
    depth: int = 0
    region: int = UNMARKED
    is_link: bool = False
    is_unseen: bool = False
    # The innermost block, container and boilerplate (``furniture``) elements. Each may be this element itself.
    block: "_Element | None" = None
    container: "_Element | None" = None
    furniture: "_Element | None" = None
    # The container that encloses this element.
    parent: "_Element | None" = None


def parse_blocks(html: str) -> list[tuple]:
    """Return the page's visible blocks in document order, as tuples matching ``BLOCK_FIELDS``.

    ``link_share`` is the fraction of a block's text inside links. ``parent_share`` is the amount of non-link text in
    its container relative to the page's largest container. ``best_region`` is the highest-ranked region type with a
    substantial share of the page's text. ``hops`` is the tree distance from the previous block, and
    ``previous_sibling`` is the index of the previous block in the same container, or -1.
    """
    parser = _PageParser()
    for text, _, slash, tag, attributes in (
        token.groups() for token in _TOKEN_PATTERN.finditer(html)
    ):
        if text:
            parser.add_text(text)
        elif tag and slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    return _add_page_features(parser.blocks)


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[tuple[str, float, _Element, _Element | None, int]] = []
        self._stack, self._open = [_Element()], Counter()
        self._parts: list[str] = []
        self._link_chars = self._last_depth = self._shallowest = 0
        self._furniture: _Element | None = None

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.is_unseen or (not self._parts and text.isspace()):
            return
        # Inline boilerplate only marks the block as boilerplate if the block has no other text.
        if not self._parts or (element.furniture is None and not text.isspace()):
            self._furniture = element.furniture
        self._parts.append(
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
        )
        self._link_chars += len(self._parts[-1].strip()) * element.is_link

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self._open["p"]:
                self.close("p")
        while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._stack[-1].tag)
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._stack.append(_create_child_element(self._stack[-1], tag, attributes))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        # Closing an inline element doesn't close a block that was opened inside it.
        while self._open[tag] and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            self._shallowest = min(self._shallowest, self._stack[-1].depth)
            if closed.tag == tag:
                break

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1].block or self._stack[0]
            hops = self._last_depth + element.depth - 2 * self._shallowest
            self._last_depth = self._shallowest = element.depth
            if (
                element.tag in _HEADING_TAGS
                and element.tag != "h1"
                and element.parent
                and _TRAILING_SECTION_PATTERN.fullmatch(text)
            ):
                self._furniture = element.parent.furniture = element
            self.blocks.append(
                (
                    text,
                    min(1.0, self._link_chars / len(text)),
                    element,
                    self._furniture,
                    hops,
                )
            )
        self._parts, self._link_chars = [], 0


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    ancestors = (parent.block, parent.container, parent.furniture)
    element = _Element(
        tag,
        parent.depth,
        parent.region,
        parent.is_link,
        parent.is_unseen,
        *ancestors,
        parent.container,
    )
    element.is_link |= tag == "a" and "href" in attributes.lower()
    element.is_unseen |= tag in _NON_TEXT_TAGS
    name_tokens = set()
    if attributes:
        element.is_unseen |= bool(_HIDDEN_PATTERN.search(attributes))
        if tag not in ("html", "body") and (
            values := _NAME_ATTR_PATTERN.findall(attributes)
        ):
            name_tokens = {
                part.lower()
                for part in _NAME_PART_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", " ".join(values))
                )
            }
    if tag in _BLOCK_TAGS:
        element.block, element.depth = element, parent.depth + 1
        element.container = parent.container if tag in _GROUPING_TAGS else element
        name_region = NAMED_CONTENT if name_tokens & _CONTENT_NAMES else UNMARKED
        element.region = max(
            parent.region,
            ARTICLE if tag == "article" else MAIN if tag == "main" else name_region,
        )
    is_page_header = (
        tag == "header" or "header" in name_tokens
    ) and element.region == UNMARKED
    if tag == "main":
        element.furniture = None
    elif (
        tag in _BOILERPLATE_TAGS
        or tag == "form"
        or is_page_header
        or name_tokens & _BOILERPLATE_NAMES
    ):
        element.furniture = element
    return element


def _add_page_features(
    blocks: list[tuple[str, float, _Element, _Element | None, int]],
) -> list[tuple]:
    """Add the block features that depend on the whole page."""
    chars_by_boilerplate = Counter()
    chars_by_parent = Counter()
    chars_by_region = Counter()
    title_wrappers = set()
    for text, link_share, element, boilerplate, _ in blocks:
        chars_by_boilerplate[boilerplate] += len(text) * (1 - link_share)
        if (
            element.tag == "h1"
            and boilerplate
            and boilerplate.tag not in _BOILERPLATE_TAGS | {"header"}
        ):
            title_wrappers.add(boilerplate)
    # An element containing the title and most of the text is a page wrapper, even if it is named like boilerplate.
    non_boilerplate = {None} | {
        wrapper
        for wrapper in title_wrappers
        if chars_by_boilerplate[wrapper] > chars_by_boilerplate[None]
    }
    for text, link_share, element, boilerplate, _ in blocks:
        if boilerplate in non_boilerplate:
            chars_by_parent[element.parent] += len(text) * (1 - link_share)
            chars_by_region[element.region] += len(text) * (1 - link_share)
    max_parent_chars = max(chars_by_parent.values(), default=0) or 1
    best_region = max(
        (
            region
            for region in chars_by_region
            if 4 * chars_by_region[region] >= chars_by_region.total()
        ),
        default=UNMARKED,
    )

    rows, last_child = [], {}
    for index, (text, link_share, element, boilerplate, hops) in enumerate(blocks):
        dom_features = (
            element.region,
            best_region,
            boilerplate not in non_boilerplate,
            hops,
            last_child.get(element.parent, -1),
        )
        rows.append(
            (
                text,
                element.tag,
                link_share,
                chars_by_parent[element.parent] / max_parent_chars,
                *dom_features,
            )
        )
        last_child[element.parent] = index
    return rows
