"""A small synthetic corpus of edge cases for the text operators."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "en": "th he in er an re on at en nd ing ou ed wh ly sh".split(),
    "de": "sch ein ung ch ver ge be ü ö keit lich au tz ß".split(),
    "ru": "по на ст ов ен ра ко ли ть что да же".split(),
}


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Apply ``n_edits`` random word replacements to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "a a a a",
    "no\u00a0break\u2003em\x1cspace \x00 nul",
    "ÀÉ ẞ İ K 😀 e\u0301 漢字かな # <b>|&",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "a" * 3000,
    "spam and eggs " * 400,
    generate_prose(1, 49),
    generate_prose(2, 50),
    generate_prose(3, 300, "de"),
    generate_prose(4, 300, "ru"),
    generate_prose(5, 400),
    generate_prose(5, 400),
    replace_random_words(generate_prose(5, 400), 1),
    generate_prose(6, 70_000),
]
EDGE_CASE_ROWS = [(7 * i - 20, text) for i, text in enumerate(EDGE_CASE_TEXTS)]


def to_document_rows(rows: list[tuple]) -> list[tuple]:
    """Expand (doc_id, text) rows to match `DOCUMENTS_SCHEMA`."""
    return [
        (doc_id, text, "en", f"src{i % 4}", text and len(text) or 0)
        for i, (doc_id, text) in enumerate(rows)
    ]
