"""Documents that the tests build: made-up words with copies, odd characters and gaps."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def invented_text(rng: random.Random, words: int) -> str:
    """Made-up words with mixed case, punctuation and line breaks."""
    vocabulary = [a + b for a in ("ka", "Lo", "mé", "ri", "SU", "täz") for b in ("ba", "den", "fi", "gol", "hu")]
    return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", ", ", "\n", "  ", "\t"]) for _ in range(words))


@pytest.fixture(scope="package")
def odd_documents():
    """Rows with NULL and empty texts, equal texts up to case, very long texts and NULL sources."""
    rng = random.Random(5)
    rows = [(i, invented_text(rng, rng.randint(1, 60)), "xx", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, rows[i][1].replace("ka", "KA"), "xx", "s0", 0) for i in range(10)]
    rows += [(200, None, None, None, None), (201, "", "xx", None, 0), (202, "  \n\t ", "xx", "", 0), (203, None, "xx", "s1", 0)]
    rows += [(300, invented_text(rng, 30_000), "xx", "s2", 0), (301, "İẞ ǅ ß x", "xx", "S2", 0)]
    rows += [(400 + i, "the same line in many documents", "xx", "s9", 0) for i in range(40)]
    return rows
