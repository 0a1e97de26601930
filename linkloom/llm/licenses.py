"""Detect short license notices in documents, using fuzzy matching to tolerate misspellings.

A phrase that allows k edits is split into k + 1 seeds, so any match contains at least one seed
exactly. A single Aho-Corasick pass finds all seeds, and fuzzy matching runs only around the hits.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from linkloom.llm.tasks import map_texts
from linkloom.llm.text import as_bytes

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Notice:
    """A phrase of lowercase, single-space-separated words that identifies the license ``label``."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if self.phrase.encode() != b" ".join(_normalize_words(self.phrase.encode())):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words between single spaces"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} cannot have {self.max_edits} edits")


# Phrases that declare common licenses. Short phrases must match exactly, because allowing edits
# would also match ordinary words or the name of another license.
COMMON_NOTICES = (
    Notice("agpl", "affero general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("apache", "apache software license", 2),
    Notice("bsd", "bsd licence"),
    Notice("bsd", "bsd license"),
    Notice("bsd", "bsd licensed"),
    Notice("bsd", "bsd licenses"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("cc0", "public domain dedication", 2),
    Notice("gfdl", "free documentation license", 3),
    Notice("gpl", "general public license", 3),
    Notice("gpl", "gnu gpl"),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("reserved", "all rights reserved", 2),
)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def find_notices(
    documents: DataFrame, notices: Sequence[Notice] = COMMON_NOTICES
) -> DataFrame:
    """Add an ``n_words`` column and a ``notices`` column listing the phrase matches in ``text``.

    Matching ignores ASCII case, ASCII punctuation and line breaks. A match spans whole words and is
    within ``max_edits`` character insertions, deletions or substitutions of the phrase. Its fields
    are ``label``, ``phrase``, ``edits``, ``word`` (zero-based index of its first word), ``start``
    and ``end``, where ``text[start:end]`` is the original notice text. All exact matches are
    returned. Among overlapping fuzzy matches of a phrase, the first with the fewest edits is kept.

    Each row is scanned in full and independently, with no shuffle, so duplicate rows get identical
    results. Null or empty text has no words and no notices. Existing ``n_words`` and ``notices``
    columns are overwritten, and all other columns are preserved. Empty input returns no rows.
    """
    notices = tuple(dict.fromkeys(notices))
    if not notices:
        raise ValueError("there must be at least one notice to look for")

    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_worker_scanner(notices).scan, as_bytes(texts)), _SCAN_TYPE
        )

    scan_result = map_texts(
        documents, scan_texts, from_arrow_type(_SCAN_TYPE).simpleString(), 1 << 20
    )
    return documents.withColumns(
        {field.name: scan_result[field.name] for field in _SCAN_TYPE}
    )


class _NoticeMatch(NamedTuple):
    """A match in the normalized text, whose words are joined and padded with single spaces."""

    start: int
    end: int
    notice: int
    edits: int


class NoticeScanner:
    """Scans text for notices using a seed automaton and precompiled fuzzy patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._patterns = [
            [
                _compile_fuzzy_pattern(notice.phrase, edits)
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        ]
        entries_by_seed = defaultdict(list)
        for notice_index, notice in enumerate(notices):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                entries_by_seed[notice.phrase[start:end]].append((notice_index, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in entries_by_seed.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> dict:
        words = _normalize_words(text)
        normalized = f" {b' '.join(words).decode(errors='replace')} "
        candidates = {
            (notice_index, last_index + 1 - seed_end)
            for last_index, entries in self._seeds.iter(normalized)
            for notice_index, seed_end in entries
        }
        matches = {self._verify(normalized, *candidate) for candidate in candidates} - {
            None
        }
        records = (
            self._describe(text, normalized, _remove_overlaps(matches))
            if matches
            else []
        )
        return {"n_words": len(words), "notices": records}

    def _verify(
        self, normalized: str, notice_index: int, start: int
    ) -> _NoticeMatch | None:
        """Return the match with the fewest edits near the candidate offset ``start``, if any."""
        notice = self._notices[notice_index]
        window_start = max(0, start - notice.max_edits - 1)
        window = normalized[
            window_start : start + len(notice.phrase) + notice.max_edits + 1
        ]
        if not self._patterns[notice_index][-1].search(window):
            return None
        matches = (pattern.search(window) for pattern in self._patterns[notice_index])
        edits, match = next(
            (edits, match) for edits, match in enumerate(matches) if match
        )
        return _NoticeMatch(
            window_start + match.start(),
            window_start + match.end(),
            notice_index,
            edits,
        )

    def _describe(
        self, text: bytes, normalized: str, matches: list[_NoticeMatch]
    ) -> list[dict]:
        """Build an output record for each match, mapping its offsets back to the original text."""
        words = _WORD_PATTERN.finditer(text.decode(errors="replace"))
        offset_map, word_index, cursor = {}, -1, 0
        for position in sorted(
            {end for match in matches for end in (match.start, match.end - 1)}
        ):
            if n_spaces := normalized.count(" ", cursor, position):
                word = next(islice(words, n_spaces - 1, None))
            word_index = word_index + n_spaces
            cursor = position
            offset_map[position] = (
                word_index,
                word.start() + position - normalized.rfind(" ", 0, position) - 1,
            )
        return [
            {
                "label": self._notices[match.notice].label,
                "phrase": self._notices[match.notice].phrase,
                "edits": match.edits,
                "word": offset_map[match.start][0],
                "start": offset_map[match.start][1],
                "end": offset_map[match.end - 1][1] + 1,
            }
            for match in matches
        ]


@lru_cache(maxsize=1)
def _get_worker_scanner(notices: tuple[Notice, ...]) -> NoticeScanner:
    return NoticeScanner(notices)


def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(
        rf"(?<= )(?! )(?:{regex.escape(phrase)}){{e<={edits}}}(?<! )(?= )"
    )


def _remove_overlaps(matches: set[_NoticeMatch]) -> list[_NoticeMatch]:
    selected, covered = [], defaultdict(set)
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        span = range(match.start, match.end)
        if not match.edits or covered[match.notice].isdisjoint(span):
            selected.append(match)
            covered[match.notice].update(span)
    return sorted(selected)
