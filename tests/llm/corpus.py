"""Small test documents and text generators. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Rows that every operator must handle: null, empty and blank text, special characters, and null or duplicate IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "\x00nul \x1f\x7f a\u00a0b İß 𝔘𝔫𝔦 😀 e\u0301 <|endoftext|> it's"),
    (None, "a row without an id"),
    (9005, "a row that comes twice"),
    (9005, "a row that comes twice"),
    (9005, "and another under its id"),
    (-(2**63), "7"),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "_key",
    "_found",
    "_spans",
    "_fields",
    "_best",
    "_language",
    "_salt",
    "words",
    "start",
    "ID",
    "a.b",
]


def generate_text(
    seed: object, n_words: int, syllables: str = "ba ko ré mu tin sol ün ya pe dor"
) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: object, n_edits: int = 1) -> str:
    """Return a copy of the text with `n_edits` randomly chosen words replaced."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)
