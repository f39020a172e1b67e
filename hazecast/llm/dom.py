"""Parse HTML into a tree of block elements with visible text blocks as leaves. Malformed input is tolerated."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np

# Tags grouped by their effect on text extraction, based on the HTML standard.
BLOCK_TAGS = """
    body div section article main nav aside header footer form dialog menu fieldset address details summary center
    h1 h2 h3 h4 h5 h6 hgroup p pre blockquote figure figcaption ul ol li dl dt dd table caption thead tbody tfoot tr
    td th legend
""".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_IGNORED_TAGS = frozenset(
    "template svg button select datalist object canvas audio video".split()
)
_FORM_CONTROL_TAGS = frozenset("input button select textarea".split())
_TEXT_BLOCK_TAGS = frozenset(
    "p pre h1 h2 h3 h4 h5 h6 dt th caption figcaption summary legend".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, innermost first. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# Keywords in tag names, classes, ids and roles that indicate article content or boilerplate.
ARTICLE_KEYWORDS = "article main content post entry story body text prose".split()
_LAYOUT_KEYWORDS = """
    nav navbar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead banner footer contentinfo aside
    sidebar complementary widget modal popup overlay ad ads advert adverts advertisement sponsored promo searchbox login
    signup subscribe newsletter comment comments reply replies respond byline
""".split()
# These also indicate boilerplate, but are ambiguous in ids: they can be article topics, and section ids follow headings.
TOPIC_KEYWORDS = """
    navigation menu copyright legal side rail related recommended trending popular tags share sharing social cookie
    cookies consent gdpr notice alert dialog disclaimer advertising sponsor form responses discussion meta
""".split()
BOILERPLATE_KEYWORDS = _LAYOUT_KEYWORDS + TOPIC_KEYWORDS
NO_HINT = 0
ARTICLE_HINT = 1
FURNITURE_HINT = 2
TOPIC_HINT = 4

TEXT = len(BLOCK_TAGS) + 1
OTHER_TAG = len(BLOCK_TAGS)
TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(BLOCK_TAGS)}

_KEYWORD_HINTS = dict.fromkeys(ARTICLE_KEYWORDS, ARTICLE_HINT) | dict.fromkeys(
    BOILERPLATE_KEYWORDS, FURNITURE_HINT
)
_ID_KEYWORD_HINTS = _KEYWORD_HINTS | dict.fromkeys(TOPIC_KEYWORDS, TOPIC_HINT)
# Long keywords also match as substrings, as in "commentlist".
_HINT_KEYWORD_RE = re.compile(
    "|".join(
        word if len(word) > 5 else rf"\b{word}\b"
        for word in sorted(_KEYWORD_HINTS, reverse=True)
    )
)
_MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Python rejects very long integer strings, so truncate character references to eight digits, which is still invalid.
_NUMERIC_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag, is_end_tag, attributes)`` per markup token. ``tag`` is empty for non-tag tokens."""
    pos = 0
    while markup := _MARKUP_RE.search(html, pos):
        slash, tag, attributes = markup.groups("")
        yield html[pos : markup.start()], (tag := tag.lower()), bool(slash), attributes
        pos = markup.end()
        if tag in _RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    yield html[pos:], "", False, ""


def _extract_hint_keywords(names: str) -> list[str]:
    return _HINT_KEYWORD_RE.findall(" ".join(_NAME_WORD_RE.findall(names)).lower())


def _parse_attributes(text: str) -> tuple[int, bool]:
    """Parse an element's attributes into a hint bitmask and whether the element is hidden."""
    attrs = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE_RE.findall(text)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "role", "itemprop"))
    hints = {_KEYWORD_HINTS[word] for word in _extract_hint_keywords(names)}
    hints |= {
        _ID_KEYWORD_HINTS[word] for word in _extract_hint_keywords(attrs.get("id", ""))
    }
    hints -= {TOPIC_HINT} if FURNITURE_HINT in hints else set()
    return sum(hints), "hidden" in attrs or bool(
        _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )


class _PageParser:
    """Parses one page, appending its nodes to ``nodes`` in preorder and their texts to ``texts``."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self.nodes, self.texts = nodes, texts
        self.stack: list[tuple[str, int | None]] = (
            []
        )  # the node index is None for hidden or ignored elements
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.link_depth: int | None = None
        self.is_mid_line = False

    def read(self, html: str) -> None:
        self._open("body", self._add(TAG_IDS["body"]))
        for text, tag, is_end_tag, attributes in _tokenize_html(
            html.removeprefix("\ufeff")
        ):
            if text and self.stack[-1][1] is not None:
                self.pieces.append(
                    unescape(_NUMERIC_CHAR_REF_RE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self.link_chars += (
                    len(self.pieces[-1].strip()) if self.link_depth else 0
                )
                self.is_mid_line |= not text.isspace()
            if tag and tag not in _DOCUMENT_TAGS:
                self._end(tag) if is_end_tag else self._start(tag, attributes)
        self._close("body")

    def _add(self, node_type: int, hints: int = NO_HINT, text: str = "") -> int:
        parent = self.stack[-1][1] if self.stack else -1
        end = len(self.nodes) + 1
        self.nodes.append(
            [
                end,
                0,
                parent,
                len(self.stack),
                node_type,
                hints,
                len(text),
                min(self.link_chars, len(text)),
            ]
        )
        self.texts.append(text)
        return end - 1

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self._add(TEXT, text=text)
        self.pieces, self.link_chars, self.is_mid_line = [], 0, False

    def _open(self, tag: str, node: int | None) -> None:
        self.stack.append((tag, node))
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node = self.stack[-1]
            if node is not None:
                self._end_block()
                self.nodes[node][0] = len(self.nodes)
            self.stack.pop()
            self.open_tags[closed_tag] -= 1
        if self.link_depth and self.link_depth > len(self.stack):
            self.link_depth = None

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = None
        if self.open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self.pieces.append(" ")

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in TAG_IDS
        for implied_end_tag in (
            ("p", *_IMPLIED_END_TAGS.get(tag, ())) if is_block else ()
        ):
            if self.stack[-1][0] == implied_end_tag:
                self._close(implied_end_tag)
        parent = self.stack[-1][1]
        if tag in _FORM_CONTROL_TAGS and parent is not None:
            self.nodes[parent][1] += 1
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            if tag in ("br", "hr"):
                self.pieces.append(" ")
                self.is_mid_line = False
            return
        hints, is_hidden = (
            _parse_attributes(attributes) if attributes else (NO_HINT, False)
        )
        # Only a standalone inline element can be boilerplate. Inside running text, it is treated as part of that text.
        is_standalone = (
            not self.is_mid_line and self.stack[-1][0] not in _TEXT_BLOCK_TAGS
        )
        if parent is None or is_hidden or tag in _IGNORED_TAGS:
            self._open(tag, None)
        elif (
            is_block
            or (hints >= FURNITURE_HINT and is_standalone)
            or self.open_tags[tag]
        ):
            self._end_block()
            self._open(
                tag,
                self._add(
                    TAG_IDS.get(tag, OTHER_TAG),
                    hints | _KEYWORD_HINTS.get(tag, NO_HINT),
                ),
            )
        if tag == "a" and "href" in attributes.lower():
            self.link_depth = len(self.stack)


class DomForest:
    """The DOM trees of multiple pages as columnar arrays with one entry per node, ordered by page and then preorder.

    Attributes:
        ends: The exclusive end index of each node's subtree.
        kinds: The node type: an index into ``BLOCK_TAGS``, or ``OTHER_TAG`` or ``TEXT``.
        hints: A bitmask of ``ARTICLE_HINT`` and either ``FURNITURE_HINT`` (boilerplate) or ``TOPIC_HINT``.
        controls: The number of form controls directly inside each element.
        texts, chars, link_chars: Each block's text, its length and the number of its characters inside links.
        roots, pages: The root node index of each page, and the page index of each node.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[list[int]] = []
        self.texts: list[str] = []
        for html in pages:
            _PageParser(nodes, self.texts).read(html)
        columns = np.array(nodes, np.int64).reshape(-1, 8).T.copy()
        self.ends, self.controls, self.parents, self.depths, self.kinds, self.hints = (
            columns[:6]
        )
        self.chars, self.link_chars = columns[6:]
        self.is_text = self.kinds == TEXT
        self.roots = np.flatnonzero(self.parents < 0)
        self.pages = np.cumsum(self.parents < 0) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, is_marked: np.ndarray) -> np.ndarray:
        """Count the marked nodes among each node and its ancestors."""
        return np.cumsum(
            is_marked
            - np.bincount(self.ends[is_marked], minlength=len(is_marked) + 1)[:-1]
        )
