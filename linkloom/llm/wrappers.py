"""Wrapper induction: infer a site's templates as union-free regular expressions over token streams.

The first page is the initial wrapper. Each subsequent page is aligned with it, and mismatches are
resolved by generalizing the wrapper: an unmatched term similar to its preceding sibling is merged
into it as a repeated group, and any other unmatched term becomes optional. Text nodes are always
slots. See Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large
Web Sites", VLDB 2001.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count

from linkloom.llm.html_tokens import LINK, TEXT

GROUP_OPEN = "("

# Closing token of a group, keyed by (optional, repeated).
_GROUP_CLOSE_TOKENS = {
    (False, False): ")",
    (True, False): ")?",
    (False, True): ")+",
    (True, True): ")*",
}
# Minimum fraction of shared labels for two terms to count as the same template, group or record.
_SAME_TEMPLATE = 0.5
_SAME_GROUP = 0.5
_SAME_RECORD = 0.7
# Larger alignments are split in half recursively, which at worst makes the wrapper more general.
_MAX_ALIGNED_PAIRS = 4096


@dataclass(eq=False)
class Term:
    """A node in an expression tree: an element, a group or a slot. The root has an empty label.

    ``sources`` lists the (stream index, slot index) pairs that a slot represents.
    ``inner`` holds the labels of all descendant elements and links.
    """

    label: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    sources: list[tuple[int, int]] = field(default_factory=list)
    inner: set[str] = field(init=False)

    def __post_init__(self) -> None:
        descendant_labels = {
            label for child in self.children for label in (child.label, *child.inner)
        }
        self.inner = descendant_labels - {GROUP_OPEN, TEXT}

    @classmethod
    def parse(cls, stream: str, stream_index: int = 0) -> "Term":
        """Parse a folded token stream into an expression, tagging its slots with ``stream_index``."""
        stack, slot_indices = [("", [])], count()
        for token in stream.split():
            if token in (TEXT, LINK):
                stack[-1][1].append(
                    cls(token, sources=[(stream_index, next(slot_indices))])
                )
            elif token[0] in "<(":
                stack.append((token.removeprefix("<"), []))
            else:
                label, children = stack.pop()
                is_group = label == GROUP_OPEN
                term = (
                    children[0]
                    if is_group and len(children) == 1
                    else cls(label, children)
                )
                term.repeated |= is_group
                stack[-1][1].append(term)
        return cls(*stack[0])

    @property
    def tag(self) -> str:
        return self.label.partition("|")[0].partition(".")[0]

    @property
    def hint(self) -> str:
        return self.label.partition("|")[2]

    def __str__(self) -> str:
        tokens = list(map(str, self.children))
        if self.label in (TEXT, LINK):
            tokens = [self.label]
        elif self.label not in ("", GROUP_OPEN):
            tokens = [f"<{self.label}", *tokens, ">"]
        if self.optional or self.repeated:
            tokens = [
                GROUP_OPEN,
                *tokens,
                _GROUP_CLOSE_TOKENS[self.optional, self.repeated],
            ]
        return " ".join(tokens)

    def paths(self, ancestors: tuple["Term", ...] = ()) -> Iterator[tuple["Term", ...]]:
        """Yield the path to this term and to each of its descendants, in document order."""
        yield (*ancestors, self)
        for child in self.children:
            yield from child.paths((*ancestors, self))

    def slot_paths(self) -> list[tuple["Term", ...]]:
        return [path for path in self.paths() if path[-1].label in (TEXT, LINK)]

    def absorb(self, other: "Term") -> None:
        """Merge in ``other``, which must have the same label, generalizing this term to match both."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.sources += other.sources
        self.inner |= other.inner
        own_children = _group_matching_runs(self.children, other.children)
        other_children, self.children = (
            _group_matching_runs(other.children, self.children),
            [],
        )
        for term, matched_term in _align_terms(own_children, other_children):
            if matched_term:
                term.absorb(matched_term)
            elif (
                self.children
                and _term_similarity(self.children[-1], term) >= _SAME_RECORD
            ):
                self.children[-1].absorb(term)
                self.children[-1].repeated = True
                continue
            else:
                term.optional = True
            self.children.append(term)


def infer_wrappers(streams: Sequence[str]) -> dict[int, Term]:
    """Infer one wrapper per template, keyed by the index of the template's first stream."""
    wrappers: dict[int, Term] = {}
    for stream_index, stream in enumerate(streams):
        page = Term.parse(stream, stream_index)
        nearest = max(
            wrappers.values(), key=lambda w: len(w.inner & page.inner), default=None
        )
        if nearest and len(nearest.inner & page.inner) >= _SAME_TEMPLATE * len(
            page.inner
        ):
            nearest.absorb(page)
        else:
            wrappers[stream_index] = page
    return wrappers


def _term_similarity(left: Term, right: Term) -> float:
    """Return the smoothed Jaccard similarity of descendant labels, or 0 if the terms cannot align."""
    if left.label != right.label:
        return 0.0
    similarity = (len(left.inner & right.inner) + 0.1) / (
        len(left.inner | right.inner) + 0.1
    )
    return 0.0 if left.label == GROUP_OPEN and similarity < _SAME_GROUP else similarity


def _group_matching_runs(terms: list[Term], others: list[Term]) -> list[Term]:
    """Group each run of terms whose labels match one repetition of a group in ``others``."""
    patterns = {
        tuple(c.label for c in other.children)
        for other in others
        if other.label == GROUP_OPEN
    }
    lengths = sorted({len(pattern) for pattern in patterns}, reverse=True)
    labels = [t.label for t in terms]
    grouped, start = [], 0
    while start < len(terms):
        length = next(
            (n for n in lengths if tuple(labels[start : start + n]) in patterns), 1
        )
        grouped.append(
            Term(GROUP_OPEN, terms[start : start + length])
            if length > 1
            else terms[start]
        )
        start += length
    return grouped


def _align_terms(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term, Term | None]]:
    """Align two term sequences to maximize total similarity, pairing unmatched terms with None."""
    num_rows, num_cols = len(left), len(right)
    if num_rows * num_cols > _MAX_ALIGNED_PAIRS:
        yield from _align_terms(left[: num_rows // 2], right[: num_cols // 2])
        yield from _align_terms(left[num_rows // 2 :], right[num_cols // 2 :])
        return
    similarity = [
        [_term_similarity(left_term, right_term) for right_term in right]
        for left_term in left
    ]
    scores = [[0.0] * (num_cols + 1) for _ in range(num_rows + 1)]
    for i in reversed(range(num_rows)):
        for j in reversed(range(num_cols)):
            scores[i][j] = max(
                similarity[i][j] + scores[i + 1][j + 1],
                scores[i + 1][j],
                scores[i][j + 1],
            )
    i = j = 0
    while i < num_rows and j < num_cols:
        if similarity[i][j] and scores[i][j] == similarity[i][j] + scores[i + 1][j + 1]:
            yield left[i], right[j]
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            yield left[i], None
            i += 1
        else:
            yield right[j], None
            j += 1
    yield from ((term, None) for term in [*left[i:], *right[j:]])
