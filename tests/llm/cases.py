"""Documents made up for the tests: odd rows, copies, and personal data of no real person."""

from __future__ import annotations

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, row int"


def prose(seed: int, words: int) -> str:
    """Invented words, six to a line."""
    pick = random.Random(seed)
    made = ["".join(pick.choice("aeiou") + pick.choice("bcdfglmnrst") for _ in range(pick.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 6]) for i in range(0, words, 6))


ODD_TEXTS = [
    None, "", " \t\n", "\n\n", "one", "One\nONE\n one ", "a b c a b c a b c d", "É É x É\x85y\x1cz",
    "word " * 400, "x" * 30_000, "12 " * 3_000, "\U0001f600 mail a.b@c-d.example.org! 10.0.0.1 and 300.1.1.1",
    "card 4111 1111 1111 1111, call +1 (202) 555-0143 or +12", "<|endoftext|> don't 1234567 ...  \t ok\r\n",
    "a@b.c_x@d.e.f a@b..c 1.2.3.4.5.6.7.8 12-34", "a" * 5000 + "@" + "b." * 50,
]


def rows(texts: list[str | None], sources: int = 3) -> list[tuple]:
    """Rows with clashing extra columns; every seventh source and language is null."""
    return [
        (i, text, None if i % 7 == 6 else "en", None if i % 7 == 5 else f"s{i % sources}", len(text or ""), f"x{i}", -i)
        for i, text in enumerate(texts)
    ]


def odd_rows() -> list[tuple]:
    """Odd texts, some twice, a row repeated in full, a repeated id and null ids."""
    made = rows(ODD_TEXTS + ODD_TEXTS[4:7] + [prose(1, 300), prose(1, 300).upper(), prose(2, 80)])
    return [*made, made[-1], (3, "other text", None, None, None, None, None), *[(None, prose(3, 20), None, None, None, None, None)] * 2]
