"""Split an HTML page into leaf text blocks and extract features that separate main content from boilerplate."""

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how they render text: invisible, void (no content), or inline.
_INVISIBLE_TAGS = set(
    "script style title template noscript iframe object svg canvas select textarea button video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby
    s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Maps a start tag to the elements it implicitly closes, since their end tags are optional.
_IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICIT_CLOSE_TAGS["tr"] = {"td", "th", "tr"}
# Tags that structure text rather than define a page region.
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)

# Maps each page region to the tag names and class, id and role keywords that usually identify it.
REGION_KEYWORDS = {
    "content": "article main content post entry story text body prose",
    "menu": "nav navbar navigation menu menubar breadcrumb crumb pagination pager tag toolbar toc",
    "header": "header masthead topbar hdr logo",
    "footer": "footer foot ftr contentinfo copyright colophon legal imprint",
    "sidebar": "aside sidebar side rail complementary widget related recommended popular trending teaser share social",
    "notice": "dialog cookie consent gdpr notice alert popup modal overlay disclaimer paywall",
    "advert": "ad adv advert advertisement advertising adsbygoogle banner sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment reply replies response discussion disqus feedback",
}
_REGION_BY_KEYWORD = {
    word + s: region
    for region, words in REGION_KEYWORDS.items()
    for word in words.split()
    for s in ("", "s")
}
_FEATURE_TAGS = set("article main nav header footer aside form li table".split())
_SEMANTIC_FEATURES = {"<article>", "<main>"}
_CONTENT_FEATURES = {
    *_SEMANTIC_FEATURES,
    "in content",
    "in densest box",
    "in headed box",
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Phrases that are typical of short boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|sign (?:in|up)|log in|subscribe|advertisement|sponsored"
    r"|comments?\b|\breply\b|(?:says|wrote):|read more|share (?:this|on)|\brelated\b"
)
_SHORT_BLOCK_LENGTH = 160


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element with text statistics.

    ``blocks``, ``characters`` and ``linked`` cover the whole subtree. ``prose`` counts only the non-link
    characters in the element's own paragraphs.
    """

    tag: str
    parent: "Element | None"
    regions: frozenset[str] = frozenset()
    hidden: bool = False
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    prose: int = 0
    holds_headline: bool = False
    in_article: bool = False
    in_boilerplate: bool = False


@dataclass(frozen=True, slots=True)
class TextBlock:
    """A block of text and its features. ``continues`` is true if it shares a container with the previous block."""

    text: str
    features: list[str]
    continues: bool

    @property
    def is_marked_main(self) -> bool:
        """Whether the block is inside an ``article`` or ``main`` element and outside any boilerplate region."""
        return not _SEMANTIC_FEATURES.isdisjoint(self.features)


@dataclass(frozen=True, slots=True)
class _ElementContext:
    """Context that an element inherits from its ancestors. ``box`` is its nearest layout container."""

    box: Element
    block_tag: str
    nearest: frozenset[str]
    marks: frozenset[str]


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order, with entities decoded and whitespace collapsed."""
    page = _PageParser()
    page.feed(html)
    page.close()
    contexts = _settings(page)
    total_non_link_chars = max(page.elements[0].characters - page.elements[0].linked, 1)
    page_features = {
        f"page has {feature}"
        for context in contexts.values()
        for feature in context.marks & _SEMANTIC_FEATURES
    }

    blocks, prev_container = [], None
    for text, link_chars, element in page.runs:
        context = contexts[element]
        container = context.box
        binned_features = [
            f"length {bisect((15, 40, 80, 160, 400), len(text))}",
            f"links {bisect((0.01, 0.4, 0.8), link_chars / len(text))}",
            f"share {bisect((0.1, 0.3, 0.6), (len(text) - link_chars) / total_non_link_chars)}",
            f"box links {bisect((0.1, 0.4, 0.8), container.linked / container.characters)}",
            f"box share {bisect((0.05, 0.2, 0.5), container.prose / total_non_link_chars)}",
            f"box is the page {container.characters == page.elements[0].characters}",
        ]
        # Cross these features with location, since their meaning differs inside the likely content container.
        location = (
            " and ".join(sorted(context.marks & {"in densest box", "in headed box"}))
            or "elsewhere"
        )
        features = [
            "bias",
            f"tag {context.block_tag}",
            *context.marks,
            *(page_features if context.marks.isdisjoint(_SEMANTIC_FEATURES) else ()),
            *(f"nearest {region}" for region in context.nearest or ["unmarked"]),
            *(f"{feature} {location}" for feature in binned_features),
            f"sentence {text[-1] in '.!?。'}",
            f"stock phrase {len(text) < _SHORT_BLOCK_LENGTH and bool(_BOILERPLATE_PATTERN.search(text.lower()))}",
        ]
        blocks.append(TextBlock(text, sorted(features), container is prev_container))
        prev_container = container
    return blocks


class _PageParser(HTMLParser):
    """Builds the element tree with browser-like error tolerance and records each text run with its element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", None)]
        self.runs: list[tuple[str, int, Element]] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._holder = None
        self._holder_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self._end_run()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICIT_CLOSE_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1].tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attr_map = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        words = _NAME_TOKEN_PATTERN.findall(
            " ".join(
                (
                    tag,
                    attr_map.get("class", ""),
                    attr_map.get("id", ""),
                    attr_map.get("role", ""),
                )
            )
        )
        regions = frozenset(
            filter(None, (_REGION_BY_KEYWORD.get(word.lower()) for word in words))
        )
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        self.elements.append(Element(tag, parent, regions, parent.hidden or is_hidden))
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS and tag != "br":
            self._end_run()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1].hidden:
            return
        self._pieces.append(data)
        if visible_chars := len(data.strip()):
            self._linked += visible_chars if self._open_tags["a"] else 0
            if self._holder is None or len(self._open) < self._holder_depth:
                self._holder, self._holder_depth = self._open[-1], len(self._open)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_run()

    def _end_run(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self.runs.append((text, min(self._linked, len(text)), self._holder))
        self._pieces, self._linked, self._holder = [], 0, None


def _settings(page: _PageParser) -> dict[Element, _ElementContext]:
    """Build each element's context by aggregating text statistics bottom-up, then propagating features top-down."""
    root, *descendants = page.elements
    for text, link_chars, element in page.runs:
        element.blocks += 1
        element.characters += len(text)
        element.linked += link_chars
    for element in reversed(descendants):
        element.parent.blocks += element.blocks
        element.parent.characters += element.characters
        element.parent.linked += element.linked
        element.parent.holds_headline |= element.holds_headline or element.tag in (
            "h1",
            "main",
        )

    containers = {root: root}
    for element in descendants:
        # Treat a div or section with a single block and no region keywords as a paragraph.
        is_paragraph = (
            element.blocks == 1
            and not element.regions
            and element.tag in ("div", "section")
        )
        is_text = (
            is_paragraph or element.tag in _PROSE_TAGS or element.tag in _INLINE_TAGS
        )
        containers[element] = containers[element.parent] if is_text else element
    for text, link_chars, element in page.runs:
        containers[element].prose += len(text) - link_chars

    for element in descendants:
        element.in_article = element.parent.in_article or element.tag == "article"
        element.regions = _infer_regions(element, root)
        element.in_boilerplate = element.parent.in_boilerplate or bool(
            element.regions - {"content"}
        )
    candidates = [element for element in page.elements if not element.in_boilerplate]
    densest_container = max(candidates, key=lambda element: element.prose)
    headline_containers = {
        _find_headline_container(containers, element)
        for element in candidates
        if element.tag == "h1" and not element.linked
    }

    def get_element_features(element: Element) -> frozenset[str]:
        flags = {
            f"<{element.tag}>": element.tag in _FEATURE_TAGS,
            "in densest box": element is densest_container,
            "in headed box": element in headline_containers,
            "in boilerplate": element.in_boilerplate,
        }
        return frozenset(filter(flags.get, flags)) | {
            f"in {region}" for region in element.regions
        }

    contexts = {
        root: _ElementContext(root, "body", frozenset(), get_element_features(root))
    }
    for element in descendants:
        parent_context = contexts[element.parent]
        features = parent_context.marks | get_element_features(element)
        regions = element.regions
        if element.in_boilerplate:
            # Drop content features so that ads inside an article, or comments tagged <article>, don't benefit.
            features = features - _CONTENT_FEATURES
            regions = regions - {"content"}
        block_tag = (
            parent_context.block_tag if element.tag in _INLINE_TAGS else element.tag
        )
        contexts[element] = _ElementContext(
            containers[element], block_tag, regions or parent_context.nearest, features
        )
    return contexts


def _infer_regions(element: Element, root: Element) -> frozenset[str]:
    """Return the element's regions, dropping false matches.

    Boilerplate keywords on an article wrapper (e.g. class="has-sidebar") are ignored, and a header inside
    an article is not treated as the page header.
    """
    text_fraction = element.characters / max(root.characters, 1)
    contains_article = element.holds_headline and (
        text_fraction > 0.5 or element.tag == "article"
    )
    if contains_article or (
        text_fraction > 0.95
        and 2 * element.linked < element.characters
        and not element.prose
    ):
        return element.regions & {"content"}
    return element.regions - {"header"} if element.in_article else element.regions


def _find_headline_container(
    containers: dict[Element, Element], headline: Element
) -> Element:
    """Return the headline's nearest container that also has other text and is not a ``header`` element."""
    container = containers[headline]
    while container.parent and (
        container.characters == headline.characters or container.tag == "header"
    ):
        container = containers[container.parent]
    return container
