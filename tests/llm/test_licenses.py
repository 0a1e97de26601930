"""Tests for the license notice scanner. The misspelt notices are synthetic."""

import random

import pytest

from linkloom.llm.licenses import COMMON_NOTICES, Notice, NoticeScanner, find_notices
from tests.llm.corpus import documents, prose, with_clashes


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_seed_filter_has_no_false_negatives_within_max_edit_distance():
    phrase = "general public license"
    rng = random.Random(0)
    scanner = NoticeScanner([Notice("gpl", phrase, 3)])
    for _ in range(400):
        chars = list(phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", "x", " ", "é"])
        prefix = rng.choice(["", "a", "under"])
        suffix = rng.choice(["", "x"])
        words = f"{prefix} {''.join(chars)} {suffix}".split()
        spans = (words[i:j] for j in range(len(words) + 1) for i in range(j))
        min_distance = min(edit_distance(" ".join(span), phrase) for span in spans)
        text = " ".join(words)
        matches = scanner.scan(text.encode())["notices"]
        assert [match["edits"] for match in matches] == [min_distance] * (
            min_distance <= 3
        ), text
        for match in matches:
            assert (
                edit_distance(text[match["start"] : match["end"]], phrase)
                == min_distance
            )


def test_spans_and_word_indices_refer_to_original_text():
    texts = {
        1: "Été 😀: ALL  rights\n-- Reserved! (cc_by, CC-BY)",
        2: "Under the Apache Licence; all rihgts reserved.",
        3: "acc by cc bye cc\xa0by, submit licenses",
        4: f"{prose(0, 50_000)} All rights reserved",
        5: None,
        None: "",
    }
    scanned_rows = find_notices(
        with_clashes(documents([*texts.items(), (1, texts[1])]))
    ).collect()
    assert len(scanned_rows) == 7 and all(row.score == "extra" for row in scanned_rows)
    matches_by_doc = {
        row.doc_id: [
            (n.label, n.edits, n.word, row.text[n.start : n.end]) for n in row.notices
        ]
        for row in scanned_rows
    }
    assert matches_by_doc == {
        1: [
            ("reserved", 0, 2, "ALL  rights\n-- Reserved"),
            ("cc-by", 0, 5, "cc_by"),
            ("cc-by", 0, 7, "CC-BY"),
        ],
        2: [
            ("apache", 1, 2, "Apache Licence"),
            ("reserved", 2, 4, "all rihgts reserved"),
        ],
        3: [],
        4: [("reserved", 0, 50_000, "All rights reserved")],
        5: [],
        None: [],
    }
    word_counts = {row.doc_id: row.n_words for row in scanned_rows}
    assert word_counts == {1: 9, 2: 7, 3: 7, 4: 50_003, 5: 0, None: 0}


def test_empty_input_returns_no_rows():
    assert find_notices(documents([])).collect() == []


@pytest.mark.parametrize("phrase, edits", [("CC-BY", 0), ("", 0), ("mit", 3)])
def test_rejects_unmatchable_notice(phrase, edits):
    with pytest.raises(ValueError):
        Notice("label", phrase, edits)


def test_keeps_first_of_tied_overlapping_fuzzy_matches():
    matches = NoticeScanner([Notice("x", "free as free", 1)]).scan(
        b"free is free us free"
    )["notices"]
    assert [(match["word"], match["edits"]) for match in matches] == [(0, 1)]


@pytest.mark.parametrize(
    "text, labels",
    [
        ("That is a bad license, like the bid license.", []),
        ("Under the BSD License, a BSD licence; BSD-licensed.", ["bsd"] * 3),
    ],
)
def test_common_words_do_not_match_short_license_names(text, labels):
    matches = NoticeScanner(COMMON_NOTICES).scan(text.encode())["notices"]
    assert [match["label"] for match in matches] == labels
