"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from linkloom.llm.tokenizer import resolve_tokenizer_path
from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "th er ing an ou wh ly st".split(),
    "south": "ción ado ue ll ña os rr ez".split(),
    "east": "ка ро ми ту же ло ны ща".split(),
}

# Column names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id score size count row n label ids start length offset weight target epoch position "
    "signature copies group home cell tail token terms rank kept held_out notices lang_pred"
).split()


def prose(seed: int, words: int = 60, lang: str = "north") -> str:
    rng = random.Random(f"{seed} {lang}")
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", "."]) for word in random_words
    )


def make_junk_text(seed: int) -> str:
    words = prose(seed, 40).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 50][seed % 3]


def documents(rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    return table(
        [(*row, row[1] and len(row[1]) or None) for row in padded], DOCUMENT_SCHEMA
    )


def embedding_table(rows) -> DataFrame:
    return table(rows, "vec_id bigint, embedding array<double>")


def with_clashes(rows: DataFrame) -> DataFrame:
    unused_names = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in rows.columns
    )
    return rows.withColumns(dict.fromkeys(unused_names, lit("extra")))


def reference_token_ids(vocabulary: str, texts, eos_id: int) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def reference_link_summary(ids, is_linked) -> dict:
    """Compute each id's degree and the minimum id in its connected component by brute force."""
    neighbours = {a: [b for b in ids if a != b and is_linked(a, b)] for a in ids}
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}
