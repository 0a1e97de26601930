"""Select the slots of a page layout that contain the main article text.

Slot statistics are aggregated over all pages that share a wrapper, so a page with a short article
and a long advert is handled like the rest of its site. The article is anchored at the container
whose own paragraphs contribute the most text that varies between pages.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from linkloom.llm import html_tokens as html
from linkloom.llm.wrappers import GROUP_OPEN, Term

# Extraction mode for a slot: no blocks, only non-template blocks, or all blocks.
NOTHING, VARYING, EVERYTHING = range(3)

# Multipliers for a slot's contribution to its container's score when it is in a heading, in a
# record list such as reader comments, in an element marked as content, or right after the headline.
_HEADING_FACTOR = 0.01
_RECORD_FACTOR = 0.2
_NAMED_FACTOR = 2
_HEADLINE_FACTOR = 4
# Above this fraction of fixed text, an article is treated as duplicated content, not as template.
_BOILERPLATE_THRESHOLD = 0.8

Path = tuple[Term, ...]


class SlotStats(NamedTuple):
    """A slot's mean varying and fixed (template) character counts over the pages that have it."""

    varying: float
    fixed: float
    in_record: bool


def is_in_record(path: Path) -> bool:
    """Return whether a slot is inside a repeated container."""
    is_repeated = False
    for term in path:
        is_repeated |= term.repeated
        if is_repeated and _is_container(term) and term.tag != "section":
            return True
    return False


def choose_slots(stream: str, evidence: Sequence[SlotStats]) -> list[int]:
    """Return the extraction mode for each slot of a token stream."""
    page = Term.parse(stream)
    slots = {
        n: path for n, path in enumerate(page.slot_paths()) if not _is_boilerplate(path)
    }
    articles = [
        path[-1]
        for path in page.paths()
        if path[-1].hint == html.ARTICLE
        and not (_is_boilerplate(path) or is_in_record(path))
    ]
    eligible = {
        n: path
        for n, path in slots.items()
        if not articles or set(articles) & set(path)
    }
    modes = [NOTHING] * len(evidence)
    if not (anchor := _find_anchor(eligible, evidence)):
        return modes

    article = next((term for term in anchor if term in articles), None)
    region = _find_content_region(slots, evidence, anchor, article)
    region = _find_headline(slots, evidence, region, anchor) + region
    region = [n for n in region if not _is_menu(slots[n])]
    fixed = sum(evidence[n].fixed for n in region)
    is_duplicate = fixed > _BOILERPLATE_THRESHOLD * (
        fixed + sum(evidence[n].varying for n in region)
    )
    for n in region:
        parent = _parent_element(slots[n])
        is_plain = parent.label in html.PROSE_TAGS or parent.label in html.TABLE_TAGS
        is_trusted = (article and is_plain) or (
            len(anchor) > 1 and parent.tag in html.HEADING_TAGS
        )
        modes[n] = EVERYTHING if is_trusted or is_duplicate else VARYING
    return modes


def _find_anchor(slots: dict[int, Path], evidence: Sequence[SlotStats]) -> Path | None:
    """Return the path to the container whose own slots score highest; ties go to the first."""
    scores = Counter()
    headlined = set()
    after_headline = False
    for n, path in slots.items():
        if _is_menu(path):
            continue
        container = _container_path(path)
        tag = _parent_element(path).tag
        # Template text is only a tiebreaker, e.g. on a site whose pages are all duplicates.
        score = evidence[n].varying + evidence[n].fixed / 1000
        score *= (
            _HEADING_FACTOR
            if tag in html.HEADING_TAGS or path[-1].label == html.LINK
            else 1
        )
        score *= _RECORD_FACTOR if evidence[n].in_record else 1
        scores[container] += score * (
            _NAMED_FACTOR if any(t.hint == html.MAIN for t in path) else 1
        )
        if after_headline:
            headlined.add(container)
        after_headline = tag == "h1" and evidence[n].varying > 0
    return max(
        scores,
        key=lambda c: scores[c] * _HEADLINE_FACTOR ** (c in headlined),
        default=None,
    )


def _find_content_region(
    slots: dict[int, Path],
    evidence: Sequence[SlotStats],
    anchor: Path,
    article: Term | None,
) -> list[int]:
    """Return the slots from the anchor's first to last paragraph, or those of a declared article.

    Named sibling containers with the anchor's label count as part of the anchor. A record list
    after the last paragraph is excluded, even from a declared article.
    """
    label = anchor[-1].label
    parent = _container_path(anchor[:-1])
    merge_siblings = label != anchor[-1].tag or label == "section"

    def is_anchor_part(path: Path) -> bool:
        return path == anchor or (
            merge_siblings
            and path[-1].label == label
            and _container_path(path[:-1]) == parent
        )

    anchor_slots = [
        n for n, path in slots.items() if is_anchor_part(_container_path(path))
    ]
    if article:
        article_slots = (n for n, path in slots.items() if article in path)
        return [
            n
            for n in article_slots
            if n <= anchor_slots[-1] or not evidence[n].in_record
        ]
    return [n for n in slots if anchor_slots[0] <= n <= anchor_slots[-1]]


def _find_headline(
    slots: dict[int, Path],
    evidence: Sequence[SlotStats],
    region: list[int],
    anchor: Path,
) -> list[int]:
    """Return the slots from the headline up to the region, unless the region starts with one.

    The headline is the last varying ``h1`` before the region, falling back to a lower-level
    heading in the anchor's parent container.
    """
    if _parent_element(slots[region[0]]).tag == "h1":
        return []
    preceding = [n for n in slots if n < region[0]]
    headings = [
        n
        for n, tag in ((n, _parent_element(slots[n]).tag) for n in preceding)
        if tag == "h1"
        or (
            tag in html.HEADING_TAGS
            and _container_path(slots[n]) == _container_path(anchor[:-1])
        )
        if evidence[n].varying > evidence[n].fixed
    ]
    start = max(
        headings,
        key=lambda n: (_parent_element(slots[n]).tag == "h1", n),
        default=region[0],
    )
    return [
        n
        for n in preceding
        if n >= start and _container_path(slots[n]) == _container_path(slots[start])
    ]


def _is_boilerplate(path: Path) -> bool:
    """Return whether a slot is in boilerplate markup that does not also wrap the article."""
    in_article = in_content = False
    for term in path:
        if term.hint in (html.ADVERT, html.FURNITURE, html.FRAME, html.HEADER):
            tags = {label.partition("|")[0].partition(".")[0] for label in term.inner}
            wraps_article = "main" in tags or (
                term.hint in (html.FRAME, html.HEADER) and "article" in tags
            )
            if not (
                wraps_article
                or (in_content if term.hint == html.HEADER else {"h1", "p"} <= tags)
            ):
                return True
        elif term.hint == html.ARTICLE and in_article and term.tag == "article":
            # Treat a nested article as a reader comment on the outer one.
            return True
        in_article |= term.hint == html.ARTICLE
        in_content |= term.hint in (html.ARTICLE, html.MAIN)
    return False


def _is_menu(path: Path) -> bool:
    """Return whether a slot is mostly links and sits in a list item or non-prose element."""
    tag = _parent_element(path).tag
    return path[-1].label == html.LINK and (tag not in html.PROSE_TAGS or tag == "li")


def _parent_element(path: Path) -> Term:
    """Return the element that directly contains a slot."""
    return next(term for term in reversed(path[:-1]) if term.label != GROUP_OPEN)


def _container_path(path: Path) -> Path:
    """Truncate a path to its innermost container."""
    while len(path) > 1 and not _is_container(path[-1]):
        path = path[:-1]
    return path


def _is_container(term: Term) -> bool:
    """Return whether an element is a layout container rather than a paragraph or data table."""
    if term.label in (GROUP_OPEN, html.TEXT, html.LINK) or term.tag in html.PROSE_TAGS:
        return False
    is_single_block = not term.inner - {html.LINK} and not any(
        c.repeated for c in term.children
    )
    if term.tag in html.TABLE_TAGS:
        return term.tag == "td" and not is_single_block
    return not (is_single_block and term.repeated)
