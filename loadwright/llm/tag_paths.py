"""Extract the text blocks of an HTML page and group them by tag path. Runs inside tasks; Spark scores the paths."""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories based on the HTML standard: void elements, elements without readable text, and block elements.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = tuple(
    "script style title textarea iframe noscript noembed noframes".split()
)
SKIPPED_TAGS = {
    *RAW_TEXT_TAGS,
    *"template svg canvas object audio video select datalist button".split(),
}
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    """p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr figure figcaption details summary
    hgroup legend hr""".split()
)
BOILERPLATE_TAGS = set("nav aside header footer form dialog menu".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | set(
    "main article section div center fieldset td th".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe widget""".split()
)
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

# Decay of a region's contribution to a path per nesting level, and the maximum number of levels it contributes to.
DECAY, REACH = 0.8, 3

_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    (*HEADING_TAGS, "p"), HEADING_TAGS
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_IDENTIFIER_WORD = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)"
)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """A block element: its tag, class and role keywords, all keywords including the id's, and its parent's index."""

    tag: str
    style: frozenset[str]
    words: frozenset[str]
    parent: int


class TextBlock(NamedTuple):
    element: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: int
    is_link: bool
    is_unread: bool


class _BlockParser(HTMLParser):
    """Collects block elements and their text, inferring omitted end tags and ignoring unmatched ones."""

    CDATA_CONTENT_ELEMENTS = RAW_TEXT_TAGS

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", frozenset(), frozenset(), 0)]
        self.blocks = []
        self._open = [_OpenElement("", 0, False, False)]
        self._depths = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        # The appended tag flushes trailing text. A truncated tag or comment is ignored, as it is in a browser.
        self.feed(
            _LONG_CHAR_REFERENCE.sub(
                r"&#\1", html.removeprefix("\ufeff").replace("\0", "")
            )
            + "</html>"
        )
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            return self._break_line()
        if tag in BLOCK_TAGS and not self._open[-1].is_unread:
            self._end_block()
        if tag in BLOCK_TAGS and not any(
            self._depths[name] for name in ("template", "svg", "object", "button")
        ):
            while (
                open_tag := self.elements[self._open[-1].element].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if tag in BLOCK_TAGS or self._open[depth].element != self._open[-1].element:
            if not (tag in BLOCK_TAGS or tag == "a" or self._open[depth].is_unread):
                return
            if not self._open[depth].is_unread:
                self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._open[-1].is_link else 0
            )
            self._after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        _, element, is_link, is_skipped = self._open[-1]
        if tag in BLOCK_TAGS:
            style = _split_identifier(
                f"{attributes.get('class', '')} {attributes.get('role', '')}"
            )
            self.elements.append(
                Element(
                    tag,
                    style,
                    style | _split_identifier(attributes.get("id", "")),
                    element,
                )
            )
            element = len(self.elements) - 1
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                element,
                is_link or "href" in attributes,
                is_skipped or is_hidden or tag in SKIPPED_TAGS,
            )
        )

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a paragraph boundary."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = not self._open[-1].is_unread

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(self._open[-1].element, text, self._link_chars)
            )
        self._pieces, self._link_chars = [], 0


class _ElementContext(NamedTuple):
    """An element's tag path, its enclosing regions (innermost first), and the flags inherited from its ancestors."""

    path: int = 0
    regions: tuple[int, ...] = (0,)
    in_article: bool = False
    in_landmark: bool = False
    in_heading: bool = False
    in_own_header: bool = False
    in_furniture: bool = False


def extract_regions(html: str) -> list[list[dict]]:
    """Return the page's regions, each as a list of tag paths that hold their text blocks in ``nodes``.

    A path is the sequence of tags and classes from the root to a block. A region is a container with its paragraphs,
    lists and tables, or an ``article`` without its boilerplate. ``kin`` lists the regions that contribute to a path's
    score: its own, the enclosing ones and, for a headline, those that follow it. The root region contributes only to
    its own paths.
    """
    page = _BlockParser(html)
    contexts = _build_element_contexts(page.elements, page.blocks)
    region_indices, regions = {}, []
    for region in dict.fromkeys(
        contexts[block.element].regions[0] for block in page.blocks
    ):
        region_indices[region] = len(regions)
        regions.append({})
    content_blocks = [
        block for block in page.blocks if not _is_boilerplate(contexts[block.element])
    ]
    cursor = 0
    for position, (element, text, link_chars) in enumerate(page.blocks):
        context = contexts[element]
        is_boilerplate, paths = (
            _is_boilerplate(context),
            regions[region_indices[context.regions[0]]],
        )
        cursor += not is_boilerplate
        if context not in paths:
            is_headline = page.elements[element].tag == "h1" and not is_boilerplate
            related = [
                (region, DECAY**level)
                for level, region in enumerate(context.regions)
                if region in region_indices
            ]
            related += [
                (contexts[block.element].regions[0], DECAY)
                for block in content_blocks[cursor : cursor + REACH * is_headline]
            ]
            flags = {
                "is_furniture": is_boilerplate,
                "is_landmark": context.in_landmark,
                "is_headline": is_headline,
            }
            paths[context] = {
                **flags,
                "kin": [(region_indices[region], weight) for region, weight in related],
                "nodes": [],
            }
        paths[context]["nodes"].append(
            (position, text, 0 if context.in_heading else link_chars)
        )
    return [list(paths.values()) for paths in regions]


def _is_boilerplate(context: _ElementContext) -> bool:
    """Return whether an element is boilerplate. In an article's own header, only headings count as content."""
    return context.in_furniture or (context.in_own_header and not context.in_heading)


def _build_element_contexts(
    elements: list[Element], blocks: list[TextBlock]
) -> list[_ElementContext]:
    """Build the context of each element.

    Containers with the same tag and class share a path. Each container without a class gets its own path, unless it
    holds just one text block.
    """
    wrappers = _find_article_wrappers(elements, blocks)
    parents = {element.parent for element in elements}
    block_counts = Counter(block.element for block in blocks)
    path_ids = {None: 0}
    contexts = [_ElementContext()]
    for index, (tag, style, words, parent) in enumerate(elements[1:], start=1):
        parent_context, keywords = contexts[parent], words | {tag}
        hints = (
            set()
            if index in wrappers
            else keywords & BOILERPLATE_KEYWORDS or {tag} & BOILERPLATE_TAGS
        )
        in_landmark = (
            parent_context.in_landmark
            or tag == "main"
            or bool(keywords & ARTICLE_KEYWORDS)
        )
        is_article_header = in_landmark and hints == {"header"}
        is_plain = not words and (
            tag == "section" or (index not in parents and block_counts[index] < 2)
        )
        is_container = tag == "article" or (
            tag in CONTAINER_TAGS and not is_plain and not parent_context.in_article
        )
        path = path_ids.setdefault(
            (parent_context.path, tag, style or is_container and index, bool(hints)),
            len(path_ids),
        )
        regions = parent_context.regions
        if not is_article_header and (hints or is_container):
            regions = (
                path,
                *filter(
                    None, () if tag == "article" else parent_context.regions[:REACH]
                ),
            )
        flags = (
            tag == "article",
            in_landmark,
            tag in HEADING_TAGS,
            is_article_header,
            bool(hints) and not is_article_header,
        )
        contexts.append(
            _ElementContext(
                path,
                regions,
                *(
                    own or inherited
                    for own, inherited in zip(flags, parent_context[2:], strict=True)
                ),
            )
        )
    return contexts


def _find_article_wrappers(
    elements: list[Element], blocks: list[TextBlock]
) -> set[int]:
    """Return the indices of elements that wrap the article. They are never boilerplate, whatever their keywords."""
    char_counts = Counter()
    headline_elements = set()
    wrappers = set()
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    total_chars = char_counts.total()
    for index, (tag, _, _, parent) in reversed(list(enumerate(elements))[1:]):
        char_counts[parent] += char_counts[index]
        if tag == "h1" or index in headline_elements:
            headline_elements |= {index, parent}
        has_most_text = (
            tag in ("div", "section", "form")
            and 4 * char_counts[index] > 3 * total_chars
        )
        if (
            tag == "main"
            or index in wrappers
            or (index in headline_elements and (tag == "article" or has_most_text))
        ):
            wrappers |= {index, parent}
    return wrappers


def _split_identifier(name: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _IDENTIFIER_WORD.findall(name) if word)
