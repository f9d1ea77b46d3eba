"""Synthetic text generators and a reference word tokenizer for tests."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def generate_words(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka to mi ra ne su lo pé dü ban tir os",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_gibberish(rng: random.Random, n_words: int, letters: str) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )
