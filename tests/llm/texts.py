"""Texts made up for the tests."""

import random

SYLLABLES = {"en": ["the", "ing", "tion", "ou", "wh", "ed", "sh"], "de": ["sch", "ung", "ein", "pf", "ü", "keit", "ver"],
             "fr": ["eau", "que", "é", "oi", "ment", "ç", "aux"]}


def words(count: int, seed: int, lang: str = "en") -> list[str]:
    chance = random.Random(f"{seed}/{lang}")
    return ["".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 3))) for _ in range(count)]


def text(count: int, seed: int, lang: str = "en") -> str:
    return " ".join(words(count, seed, lang))
