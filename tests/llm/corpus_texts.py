"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random

WORDS = {
    "en": "the of and to in that is was for with river stone letter garden window morning".split(),
    "de": "der die und nicht mit sich auch werden garten fenster brücke straße größer schön morgen".split(),
}


def sentence(rng: random.Random, n: int, lang: str = "en") -> str:
    """``n`` words, every third with a random ending, so that different texts share few runs of words."""
    return " ".join(rng.choice(WORDS[lang]) + (rng.choice("abcdefgh") * rng.randint(1, 2) if i % 3 == 0 else "")
                    for i in range(n))


ODD_TEXTS = [None, "", " \t\n ", "\x1c  ", "a", "🙂 ́x", "x" * 5_000, "9" * 3_000, "@" * 50, "a\x00b"]
