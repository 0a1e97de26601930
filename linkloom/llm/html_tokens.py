"""Parse an HTML page into text blocks and a token stream that describes their layout.

``<label`` and ``>`` tokens enclose each block element that contains text. ``#text`` marks a block
of prose and ``#link`` a block of mostly links. Exact repeats are collapsed into ``( ... )+``, so
pages that differ only in their number of paragraphs or menu entries produce the same stream.
"""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT, LINK = "#text", "#link"

# Semantic hints derived from an element's markup. If one applies, the label ends in ``|<hint>``.
ARTICLE, MAIN = "article", "main"
HEADER = "header"
FRAME = "frame"
FURNITURE = "furniture"
ADVERT = "advert"

# HTML block elements, by category.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup".split()
)
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = (
    """div section article main header footer nav aside form fieldset legend menu dialog
    details summary address center search""".split()
)
_BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | set(_CONTAINER_TAGS)
# Elements that have no end tag, and elements whose content is not body text.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "svg template select button object video audio canvas datalist".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr", "caption"},
    **dict.fromkeys(
        ("tbody", "tfoot"), {"td", "th", "tr", "caption", "thead", "tbody"}
    ),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Keywords for each hint, matched against tag names, ARIA roles, class names and ids. FURNITURE is
# boilerplate, as is a FRAME unless it wraps the article, and an ADVERT even inside a paragraph.
_HINTS = {
    ADVERT: "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    FURNITURE: """nav aside footer dialog navigation complementary contentinfo alertdialog banner
        cookie cookies consent gdpr notice popup modal newsletter subscribe signup login comment
        comments reply replies responses related recommended trending share sharing social
        breadcrumb breadcrumbs pagination pager toolbar foot copyright byline""",
    FRAME: "form search sidebar side rail widget menu navbar",
    HEADER: "header masthead topbar",
    MAIN: "main content article post entry story",
}
_HINT_WORDS = {hint: frozenset(words.split()) for hint, words in _HINTS.items()}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\b[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | [!?/][^>]* (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])")
# A decimal reference with more digits is not a valid code point, and may be too long for ``int``.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Like browsers, the parser flattens elements nested beyond a maximum depth.
_MAX_DEPTH = 100
_MAX_REPEAT_PERIOD = 4
_LINK_DENSITY_THRESHOLD = 0.7


class ParsedPage(NamedTuple):
    """A token ``stream`` and its ``blocks``, as ``(slot index, text)`` pairs in page order."""

    stream: str
    blocks: list[tuple[int, str]]


class _Fragment(NamedTuple):
    """A token sequence without and with repeat markers, and the block indices in each slot."""

    plain: str
    marked: str
    slots: list[list[int]]


def parse_page(html: str) -> ParsedPage:
    """Parse any string as HTML, decoding character references and collapsing whitespace.

    Missing end tags are inferred and unmatched ones are ignored. One ``<br>`` becomes a space, and
    two in a row end a block. Comments, scripts, styles, controls and hidden elements yield no text.
    """
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._texts: list[str] = []
        # The (name, label, fragments) of each open block element. The first entry is the page root.
        self._stack: list[tuple[str, str, list[_Fragment]]] = [("", "", [])]
        self._open_counts: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        # The element whose text is being skipped: its name, depth and count of open same-name tags.
        self._muted = ""
        self._muted_depth = 0
        self._namesakes = 0

    def add_text(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self._pending.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._linked += len("".join(text.split()))

    def open(self, name: str, attributes: str) -> None:
        label, hint, is_hidden = _describe(name, attributes)
        if name in _BLOCK_TAGS:
            self._end_block()
            while (top := self._stack[-1][0]) == "p" or top in _IMPLIED_END_TAGS.get(
                name, ()
            ):
                self._pop()
            fragments = [] if len(self._stack) <= _MAX_DEPTH else self._stack[-1][2]
            self._stack.append((name, label, fragments))
            self._open_counts[name] += 1
            if is_hidden and not self._muted:
                self._muted, self._muted_depth = name, len(self._stack)
        elif name == "hr" or (name == "br" and self._after_break):
            self._end_block()
        elif name == "br":
            self._pending.append(" ")
            self._after_break = True
        elif name not in _VOID_TAGS and name not in ("html", "head", "body"):
            is_boilerplate = hint == ADVERT or (
                hint == FURNITURE and self._stack[-1][0] not in PROSE_TAGS
            )
            self._open_inline(
                name, attributes, is_hidden or is_boilerplate or name in _IGNORED_TAGS
            )

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while self._open_counts[name] and self._pop() != name:
                pass
        elif name == self._muted:
            self._namesakes -= 1
            self._muted = name if self._namesakes else ""
        elif name == "a":
            self._in_link = False

    def finish(self) -> ParsedPage:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        root = _concat_fragments(_collapse_repeats(self._stack[0][2]))
        slot_by_block = {
            block: slot for slot, blocks in enumerate(root.slots) for block in blocks
        }
        return ParsedPage(
            root.marked,
            [(slot_by_block[i], text) for i, text in enumerate(self._texts)],
        )

    def _open_inline(self, name: str, attributes: str, skip_text: bool) -> None:
        has_content = not attributes.endswith("/")
        if self._muted:
            self._namesakes += name == self._muted and has_content
        elif skip_text and has_content:
            self._muted, self._muted_depth, self._namesakes = name, len(self._stack), 1
        elif name == "a":
            self._in_link = "href" in attributes.lower()

    def _end_block(self) -> None:
        if not self._pending:
            return
        if words := "".join(self._pending).split():
            text = " ".join(words)
            token = (
                LINK
                if self._linked
                >= _LINK_DENSITY_THRESHOLD * (len(text) - len(words) + 1)
                else TEXT
            )
            self._stack[-1][2].append(_Fragment(token, token, [[len(self._texts)]]))
            self._texts.append(text)
        self._pending, self._linked, self._after_break = [], 0, False

    def _pop(self) -> str:
        if len(self._stack) <= self._muted_depth:
            self._muted, self._muted_depth = "", 0
        name, label, fragments = self._stack.pop()
        self._open_counts[name] -= 1
        self._in_link = False
        # Keep an article element even if it is empty, so other text is not mistaken for the article.
        if len(self._stack) <= _MAX_DEPTH and (
            fragments or label.endswith(f"|{ARTICLE}")
        ):
            plain, marked, slots = _concat_fragments(_collapse_repeats(fragments))
            self._stack[-1][2].append(
                _Fragment(f"<{label} {plain} >", f"<{label} {marked} >", slots)
            )
        return name


@lru_cache(maxsize=4096)
def _describe(name: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's label (e.g. ``div.menu|frame``), its hint, and whether it is hidden."""
    values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, element_id, role = (values.get(key, "") for key in ("class", "id", "role"))
    raw_words = _NAME_WORD_PATTERN.findall(f"{name} {classes} {element_id} {role}")
    words = {word.lower().rstrip("0123456789") for word in raw_words}
    hint = next(
        (hint for hint, keywords in _HINT_WORDS.items() if words & keywords), ""
    )
    if hint != FURNITURE and (
        ARTICLE in (name, role) or values.get("itemprop") == "articleBody"
    ):
        hint = ARTICLE
    # Prefer the first class, which similar elements share. Ids are often numbered, so strip digits.
    qualifier = re.sub(
        r"[^\w-]", "", [*classes.split(), re.sub(r"[0-9]+", "", element_id)][0]
    )
    label = name + (qualifier and f".{qualifier}") + (hint and f"|{hint}")
    return (
        label,
        hint,
        "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
    )


def _concat_fragments(fragments: list[_Fragment]) -> _Fragment:
    if len(fragments) == 1:
        return fragments[0]
    return _Fragment(
        " ".join(fragment.plain for fragment in fragments),
        " ".join(fragment.marked for fragment in fragments),
        [slot for fragment in fragments for slot in fragment.slots],
    )


def _collapse_repeats(fragments: list[_Fragment]) -> list[_Fragment]:
    """Collapse runs of equal fragments, then runs of equal pairs, up to ``_MAX_REPEAT_PERIOD``."""
    for period in range(1, _MAX_REPEAT_PERIOD + 1):
        if len(fragments) < 2 * period:
            break
        keys = [fragment.plain for fragment in fragments]
        collapsed = []
        start = 0
        while start < len(fragments):
            end = start + period
            while keys[end : end + period] == keys[start : start + period]:
                end += period
            if end == start + period:
                collapsed.append(fragments[start])
                start += 1
            else:
                collapsed.append(_merge_repeated_run(fragments[start:end], period))
                start = end
        fragments = collapsed
    return fragments


def _merge_repeated_run(fragments: list[_Fragment], period: int) -> _Fragment:
    """Merge a run into one fragment, leaving it uncollapsed if its nested repeats conflict."""
    copies = [
        _concat_fragments(fragments[start : start + period])
        for start in range(0, len(fragments), period)
    ]
    variants = {copy.marked for copy in copies} - {copies[0].plain} or {copies[0].plain}
    if len(variants) > 1:
        return _concat_fragments(fragments)
    slots = zip(*(copy.slots for copy in copies))
    merged = [[block for blocks in slot for block in blocks] for slot in slots]
    return _Fragment(copies[0].plain, f"( {variants.pop()} )+", merged)
