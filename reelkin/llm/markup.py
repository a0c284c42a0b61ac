"""A lenient, single-pass HTML parser that converts a page to a flat list of tag and text tokens."""

import html
import re
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

# Elements whose content is not rendered as text, void elements, and inline elements, which do not end a block.
_NON_RENDERED_TAGS = "script style title textarea noscript template iframe svg".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
# Elements that are implicitly closed by the next start tag of the same type.
_AUTO_CLOSED_TAGS = set("li dt dd tr td th option".split())

# Boilerplate zones, each with the tags and the class, id or role keywords that identify it. Keywords are ignored in
# names that labelled pages show to be main content. The last zone is for boilerplate names learned from those pages.
LEARNED_ZONE = "boilerplate"
ZONES = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination",
    ),
    "header": ("header", "header masthead topbar banner"),
    "footer": ("footer", "footer contentinfo copyright"),
    "sidebar": (
        "aside",
        "sidebar complementary widget related recommended share social",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent newsletter subscribe popup modal dialog alert",
    ),
    "advert": ("", "ad ads advert advertisement adsbygoogle promo sponsor sponsored"),
    "form": ("form button select label", "search login signup"),
    "comments": ("", "comment comments commentlist replies"),
    LEARNED_ZONE: ("", ""),
}
# Token kinds for text outside these zones. WRAPPED is text in a container that is named like a zone but holds the
# page's main content.
PLAIN = "text"
LINK = "link"
HEADLINE = "headline"
WRAPPED = "wrapped"

_ZONE_BY_ELEMENT = {
    name: zone for zone, (names, _) in ZONES.items() for name in names.split()
}
_ZONE_BY_HINT = {
    hint: zone for zone, (_, hints) in ZONES.items() for hint in hints.split()
}
# Zones that often wrap the whole page or are left unclosed by mistake. A nested article does not inherit them.
_WRAPPER_ZONES = {"menu", "header", "form"}
_ARTICLE_TAGS = {"article", "main"}
# Zones whose keywords are also used to name layout containers, and the tags that such containers can have.
_LAYOUT_ZONES = {*_WRAPPER_ZONES, "sidebar", LEARNED_ZONE}
_BOXES = {"div", "section", "form", "table", "td"}
_MIN_WRAPPED_CHARS = 80
# The id of these elements is usually a heading slug that serves as a link anchor.
_ANCHOR_TARGET_TAGS = set("section h1 h2 h3 h4 h5 h6 a span".split())

# This pattern never backtracks, and any unterminated construct extends to the end of the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    | <!--.*?(?:-->|\Z)
    | <(?P<unseen>{"|".join(_NON_RENDERED_TAGS)})(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unseen)\s*+>|\Z)
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_BREAK = re.compile("[-_]|(?<=[a-z])(?=[A-Z])")
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_NAMING_ATTRIBUTES = ("role", "id", "class")
_DIGITS = re.compile("[0-9]+")

# Maps a normalized role, id or class (lowercased, digits removed) to whether elements with that name are boilerplate.
BoilerplateNames = Mapping[str, bool]


class Token(NamedTuple):
    """A tag token (`kind` such as "<p>", "</p>" or "<menu>") or a `text` token (`kind` such as "menu" or "link")."""

    kind: str
    text: str | None
    block: int
    in_article: bool


class NamedElement(NamedTuple):
    """A block-level element that has text and a role, id or class, with the range of block indices it spans."""

    names: frozenset[str]
    blocks: range


class _Element(NamedTuple):
    name: str = ""
    zone: str | None = None
    hidden: bool = False
    block_name: str = ""
    is_wrapped: bool = False
    is_aside: bool = False


class _ElementStart(NamedTuple):
    """Parser state at an element's start tag. `box` is its index among the containers named like a layout zone."""

    box: int | None = None
    n_tokens: int = 0
    n_texts: int = 0
    prose: int = 0
    article_prose: int = 0
    block: int = 0
    names: frozenset[str] = frozenset()


def tokenize_page(page: str, names: BoilerplateNames) -> list[Token]:
    """Return the visible tokens in document order. Only a zone's outermost tags are emitted, under the zone's name.

    Elements without text emit no tags. A container that is named like a zone is not treated as one if it holds most of
    the article, or nearly all the prose of a page without article markup.
    """
    parser = _PageParser(page, names, wrappers=set())
    wrappers = parser.wrapping_boxes()
    return (_PageParser(page, names, wrappers) if wrappers else parser).tokens


def parse_outline(page: str) -> tuple[list[Token], list[NamedElement]]:
    """Return the tokens, with zones inferred from tags alone (ignoring role, id and class), and the named elements."""
    parser = _PageParser(page, names=None, wrappers=set())
    return parser.tokens, parser.named_boxes


def extract_block_texts(tokens: list[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, with whitespace trimmed and collapsed."""
    parts: dict[int, list[str]] = {}
    for token in tokens:
        if token.text:
            parts.setdefault(token.block, []).append(token.text)
    return {
        block: text
        for block, texts in parts.items()
        if (text := " ".join("".join(texts).split()))
    }


class _PageParser:
    def __init__(self, page: str, names: BoilerplateNames | None, wrappers: set[int]):
        self.tokens: list[Token] = []
        self.named_boxes: list[NamedElement] = []
        self._open = [_Element()]
        self._starts = [_ElementStart()]
        self._n_open: Counter[str] = Counter()
        self._names = names
        self._wrappers = wrappers
        self._boxes = []
        self._block = self._last_text_block = self._n_texts = self._prose = (
            self._article_prose
        ) = 0
        for text, _, slash, tag, raw_attrs in _TOKEN.findall(page):
            if text:
                self.text(html.unescape(text))
            elif slash:
                self.end_tag(tag.lower())
            elif tag:
                self.start_tag(tag.lower(), raw_attrs)
        for start in self._starts:
            self._measure(start)

    def wrapping_boxes(self) -> set[int]:
        if self._article_prose:
            return {
                i
                for i, (_, article_chars) in enumerate(self._boxes)
                if 2 * article_chars > self._article_prose
            }
        min_chars = max(_MIN_WRAPPED_CHARS, 0.9 * self._prose)
        return {
            i
            for i, (prose_chars, _) in enumerate(self._boxes)
            if prose_chars >= min_chars
        }

    def text(self, text: str) -> None:
        element = self._open[-1]
        n_open = self._n_open
        n_chars = len(text.strip())
        default_kind = WRAPPED if element.is_wrapped else PLAIN
        kind = (
            HEADLINE
            if n_open["h1"] and n_open["article"]
            else LINK if n_open["a"] else default_kind
        )
        self._add(element.zone or kind, text)
        if n_chars:
            self._n_texts, self._last_text_block = self._n_texts + 1, self._block
        if not (element.is_aside or element.hidden or kind == LINK):
            self._prose += n_chars
            self._article_prose += n_chars * self.tokens[-1].in_article

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag not in INLINE_TAGS:
            enclosing_tag = self._open[-1].block_name
            if (enclosing_tag == "p" and tag != "br") or (
                enclosing_tag == tag and tag in _AUTO_CLOSED_TAGS
            ):
                self.end_tag(enclosing_tag)
            self._block += 1
        attrs = {
            key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        element, box_id = self._element(tag, attrs)
        names = (
            _extract_names(attrs) if attrs and tag not in INLINE_TAGS else frozenset()
        )
        start = _ElementStart(
            box_id,
            len(self.tokens),
            self._n_texts,
            self._prose,
            self._article_prose,
            self._block,
            names,
        )
        self._add_tag("", element)
        if (
            tag not in _VOID_TAGS
            and not raw_attrs.endswith(('"/', "'/", " /"))
            and raw_attrs != "/"
        ):
            self._open.append(element)
            self._starts.append(start)
            self._n_open[tag] += 1

    def end_tag(self, tag: str) -> None:
        self._block += tag not in INLINE_TAGS
        while self._n_open[tag]:
            element, start = self._open.pop(), self._starts.pop()
            self._n_open[element.name] -= 1
            self._measure(start)
            if self._n_texts > start.n_texts:
                self._add_tag("/", element)
            else:
                self.tokens[start.n_tokens :] = [
                    token for token in self.tokens[start.n_tokens :] if token.text
                ][:1]
            if element.name == tag:
                break

    def _measure(self, start: _ElementStart) -> None:
        if start.box is not None:
            self._boxes[start.box] = (
                self._prose - start.prose,
                self._article_prose - start.article_prose,
            )
        if start.names and self._n_texts > start.n_texts:
            self.named_boxes.append(
                NamedElement(start.names, range(start.block, self._last_text_block + 1))
            )

    def _element(self, tag: str, attrs: dict[str, str]) -> tuple[_Element, int | None]:
        parent, box_id = self._open[-1], None
        hidden = (
            parent.hidden
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "").lower()))
        )
        parent_zone = parent.zone
        own_zone = _ZONE_BY_ELEMENT.get(tag)
        attrs = {} if self._names is None else attrs
        if tag in _ARTICLE_TAGS or (tag == "h1" and self._n_open["article"]):
            parent_zone = None if parent_zone in _WRAPPER_ZONES else parent_zone
            own_zone = (
                "comments"
                if tag == "article"
                and "comment" in attrs.get("class", "").lower().split()
                else None
            )
        elif attrs and not own_zone and tag not in ("html", "body"):
            is_anchor = tag in _ANCHOR_TARGET_TAGS and any(
                map(self._n_open.get, _ARTICLE_TAGS)
            )
            own_zone = _infer_zone(
                attrs, {} if tag in INLINE_TAGS else self._names, is_anchor
            )
        if own_zone in _LAYOUT_ZONES and tag in _BOXES:
            box_id = len(self._boxes)
            self._boxes.append((0, 0))
        is_wrapper = box_id in self._wrappers
        is_aside = parent.is_aside or bool(own_zone and box_id is None)
        zone = parent_zone or (None if is_wrapper else own_zone)
        block_name = parent.block_name if tag in INLINE_TAGS else tag
        return (
            _Element(
                tag, zone, hidden, block_name, parent.is_wrapped or is_wrapper, is_aside
            ),
            box_id,
        )

    def _add_tag(self, slash: str, element: _Element) -> None:
        if not (self._open[-1].zone or element.hidden):
            self._add(f"<{slash}{element.zone or element.name}>", None)

    def _add(self, kind: str, text: str | None) -> None:
        if not self._open[-1].hidden:
            self.tokens.append(
                Token(
                    kind,
                    text,
                    self._block,
                    self._n_open["article"] + self._n_open["main"] > 0,
                )
            )


def _infer_zone(
    attrs: dict[str, str], names: BoilerplateNames, is_anchor: bool
) -> str | None:
    """Return the zone indicated by the element's class, id or role, if any.

    A keyword within an anchor's multi-word id can only match the comments zone.
    """
    learned_zone = None
    for key in _NAMING_ATTRIBUTES:
        for name in attrs.get(key, "").split():
            is_boilerplate = names.get(_normalize_name(name))
            learned_zone = LEARNED_ZONE if is_boilerplate else learned_zone
            if is_boilerplate is False or name.lower().startswith(_MODIFIER_PREFIXES):
                continue
            words = _WORD_BREAK.split(name)
            for zone in filter(
                None, (_ZONE_BY_HINT.get(word.lower()) for word in words)
            ):
                if zone == "comments" or not (
                    is_anchor and key == "id" and len(words) > 1
                ):
                    return zone
    return learned_zone


def _extract_names(attrs: dict[str, str]) -> frozenset[str]:
    return frozenset(
        _normalize_name(name)
        for key in _NAMING_ATTRIBUTES
        for name in attrs.get(key, "").split()
    )


def _normalize_name(name: str) -> str:
    return _DIGITS.sub("", name.lower())
