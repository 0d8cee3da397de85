"""Tokenization and synthetic text helpers for the corpus tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

CLASHING_COLUMNS = (
    "id key listed_key place position fingerprint bucket component words size count draw quota quota_source weight "
    "score masked host template payload vector shard toxic original row start epoch"
).split()


def tokenize_words(text, word_pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        word_pattern,
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def generate_text(seed, n_words):
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdklmpqaiu", k=rng.randint(3, 7))) for _ in range(n_words)
    )
