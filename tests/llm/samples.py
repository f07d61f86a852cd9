"""Synthetic documents for the corpus operator tests."""

import random
import re

# Syllables for each synthetic language.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne", "sa", "ki", "ho"],
    "ol": ["ol", "bré", "sant", "ève", "ru", "que", "il", "mon"],
    "zy": ["zy", "щи", "ko", "да", "wsk", "ра", "cz", "не"],
}

# Null, empty and blank texts, plus edge cases for whitespace, case and encoding handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  WORDS",
    "two\twords",
    "12345 !!! ---",
    "ÉCOLE École école",
    "no break space\x1cand\x85more",
    "nul\0inside <|endoftext|> it's 'S",
    "😀 日本語のテキスト 👩‍👩‍👧",
    "line\r\nline\r\n\r\nline\n",
]


def generate_text(seed: object, word_count: int = 60, language: str = "ka") -> str:
    """Generate a single line of random sentences. Different seeds produce unrelated text."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(word_count)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, word_count, 9)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    """Build ``(doc_id, text)`` rows, appending a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (0, generate_text("same id")),
        (None, generate_text("no id")),
        (None, texts[-1]),
    ]
