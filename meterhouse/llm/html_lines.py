"""Extract lines of text from a page with a single-pass parser that tolerates malformed HTML.

Elements identified as boilerplate by tag, role, label, class or id are dropped with their content.
The remainder of an element after a comment section heading is also dropped.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by their effect on text flow.
_CONTAINER_TAGS = _parse_name_set(
    "article aside body center details dialog div footer form header main nav section"
)
_CELL_TAGS = _parse_name_set("td th")
_SUBHEADING_TAGS = _parse_name_set("h2 h3 h4 h5 h6")
_PROSE_TAGS = _parse_name_set("blockquote h1 p pre") | _SUBHEADING_TAGS
_OTHER_BLOCK_TAGS = _parse_name_set(
    "address br caption dd dl dt fieldset figcaption figure hr li menu ol summary table tr ul"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _CELL_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th tr"),
    "th": _parse_name_set("td th tr"),
    "tr": _parse_name_set("tr"),
}

# Tags, and words in a class, id or role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas dialog footer form header menu nav object select svg template video"
)
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog anzeige banner "
    "breadcrumb breadcrumbs comentario comentarios comment commentaire commentaires commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus "
    "foot footer gdpr header kommentar kommentare masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo publicidad publicite related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar werbung widget"
)
# Headings with a comment count or prompt. A bare "Comments" may be a section of the article.
_COMMENTS_PATTERN = (
    "(?:comments?|repl(?:y|ies)|responses?|comentarios?|commentaires?|kommentare?)"
)
_COMMENTS_HEADING_RE = re.compile(
    rf"(?:\d+|no|reader|readers'?|(?:add|leave|post) a) {_COMMENTS_PATTERN}:?|{_COMMENTS_PATTERN} ?\(\d+\)",
    re.IGNORECASE,
)
# Content tags, mapped to the enclosing boilerplate tags they override. This handles forms that
# wrap the whole page and boilerplate elements that were never closed.
_BOILERPLATE_OVERRIDES = {
    "main": _parse_name_set("aside div form header nav section"),
    "article": _parse_name_set("form header nav"),
    "h1": _parse_name_set("form"),
}
# Words that identify main content, and words that indicate a state modifier like "has-sidebar".
_CONTENT_WORDS = _parse_name_set("article body content entry main post story")
_STATE_WORDS = _parse_name_set("category has is no tag with without")
# Classes that identify an article container, and the lead text between a title and its body.
_ARTICLE_CLASSES = _parse_name_set("article entry hentry post story")
_LEAD_CLASSES = _parse_name_set("byline dek intro lead lede standfirst subtitle")

_MARKUP_RE = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
      | !--(?: -?> | .*?(?:--!?>|\Z) )
      | [!?][^>]*+ (?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_CHARREF_RE = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


@dataclass(slots=True, eq=False)
class Box:
    """A container of blocks. ``layout`` hashes the tags and classes on its path from the root."""

    parent: "Box | None" = None
    depth: int = 0
    layout: int = 0
    article: "Box | None" = None
    in_main: bool = False

    @property
    def holds_content(self) -> bool:
        return self.in_main or self.article is not None

    def child(self, tag: str, attrs: dict[str, str]) -> "Box":
        layout = hash((self.layout, tag, attrs.get("class")))
        in_main = self.in_main or "main" in (tag, attrs.get("role"))
        box = Box(self, self.depth + 1, layout, self.article, in_main)
        has_article_hint = attrs.get("itemprop") == "articleBody" or _has_any_class(
            attrs, _ARTICLE_CLASSES
        )
        if tag == "article" or (
            has_article_hint and tag != "body" and not self.article
        ):
            box.article = box
        return box


class Line(NamedTuple):
    """The text of one block, with its link density and position in the page structure."""

    text: str
    link_share: float
    tag: str
    box: Box
    in_lead: bool

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS


class _Element(NamedTuple):
    tag: str
    block: str
    box: Box
    in_lead: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return non-empty blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP_RE.search(html, pos):
        parser.add_text(html[pos : match.start()])
        pos = match.end()
        closing, tag, raw_attrs = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            parser.open(tag, raw_attrs)
        elif not raw_attrs.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    parser.add_text(html[pos:])
    parser.end_line()
    return parser.lines


class _PageParser:
    """Tracks the stack of open elements and accumulates the extracted lines."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("", "", Box())]
        self._furniture: list[_Element] = []
        self._counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False

    def add_text(self, raw: str) -> None:
        if raw and not self._furniture:
            # Python rejects integers with thousands of digits, so truncate long character
            # references to eight digits, which is still outside the Unicode range.
            text = unescape(_LONG_CHARREF_RE.sub(r"&#0\1", raw)) if "&" in raw else raw
            self._parts.append(text)
            self._linked += len("".join(text.split())) if self._in_link else 0

    def end_line(self) -> None:
        if words := "".join(self._parts).split():
            text, current = " ".join(words), self._open[-1]
            link_share = self._linked / (len(text) - len(words) + 1)
            if current.block in _SUBHEADING_TAGS and _COMMENTS_HEADING_RE.fullmatch(
                text
            ):
                ancestors = (
                    elem for elem in reversed(self._open) if elem.block != current.block
                )
                self._furniture.insert(0, next(ancestors))
            else:
                self.lines.append(
                    Line(text, link_share, current.block, current.box, current.in_lead)
                )
        self._parts, self._linked = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
            self.close(self._open[-1].block)
        while self._furniture and self._furniture[-1].tag in _BOILERPLATE_OVERRIDES.get(
            tag, ()
        ):
            self._furniture.pop()
        if tag in _BLOCK_TAGS:
            self.end_line()
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return
        _, block, box, in_lead = self._open[-1]
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        # Inside a code block, a class such as "comment" is only syntax highlighting.
        is_boilerplate = block != "pre" and _is_boilerplate(
            tag, attrs, box.holds_content
        )
        if tag in _CONTAINER_TAGS or tag in _CELL_TAGS:
            box = box.child(tag, attrs)
        if tag == "a":
            self._in_link = "href" in attrs
        in_lead = in_lead or _has_any_class(attrs, _LEAD_CLASSES)
        self._open.append(
            _Element(tag, tag if tag in _BLOCK_TAGS else block, box, in_lead)
        )
        self._counts[tag] += 1
        if is_boilerplate:
            self._furniture.append(self._open[-1])

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._counts[tag]:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_line()
            if self._furniture and self._furniture[-1] is self._open[-1]:
                self._furniture.pop()
            self._open.pop()
            self._counts[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                break


def _is_boilerplate(tag: str, attrs: dict[str, str], in_content: bool) -> bool:
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_content):
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    if "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", "")):
        return True
    if tag in _CONTAINER_TAGS and (
        attrs.get("aria-hidden") == "true"
        or attrs.get("aria-label", "").lower() in _BOILERPLATE_WORDS
        or attrs.get("itemprop") == "comment"
        or attrs.get("role") == "search"
    ):
        return True
    # Ignore ids on headings and paragraphs: they are anchors derived from the text, not roles.
    keys = ("class", "role") if tag in _PROSE_TAGS else ("class", "role", "id")
    names = [
        _split_identifier(name) for key in keys for name in attrs.get(key, "").split()
    ]
    # Ignore compound names on content elements: they describe context, as in "post comments-open".
    if any(words and words <= _CONTENT_WORDS for words in names):
        names = [words for words in names if len(words) == 1]
    return any(_has_boilerplate_words(words, in_content) for words in names)


def _has_any_class(attrs: dict[str, str], class_names: frozenset[str]) -> bool:
    return "class" in attrs and not class_names.isdisjoint(
        attrs["class"].lower().split()
    )


def _split_identifier(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_RE.findall(name)}


def _has_boilerplate_words(words: set[str], in_content: bool) -> bool:
    allowed_words = {"header"} if in_content or words & _CONTENT_WORDS else set()
    return bool(words & _BOILERPLATE_WORDS - allowed_words) and not words & _STATE_WORDS
