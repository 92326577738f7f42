"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "nu", "re", "ta", "vo", "zi", "én", "ou"]


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]


def odd_documents() -> list[tuple[int | None, str | None, str]]:
    """Null and empty texts, white space only, a repeated row, a null id, copies and near copies."""
    base = prose(1, 300)
    near = list(base)
    near[40], near[200] = "CHANGED", "changed"
    far = list(base)
    far[::9] = ["other"] * len(far[::9])
    shared = prose(5, 90)
    rows = [
        (0, " ".join(base)), (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(far)), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "One"),
        (9, "two words"), (10, " ".join(prose(2, 80) + shared + prose(3, 80))), (11, " ".join(prose(4, 60) + shared + prose(6, 70))),
        (11, " ".join(prose(4, 60) + shared + prose(6, 70))), (None, " ".join(prose(7, 120))), (12, " ".join(["ab"] * 700)), (13, " ".join(prose(8, 20000))),
    ]
    return [(i, t, "clash") for i, t in rows]


#: ``score`` and ``n_words`` clash with columns that operators add.
SCHEMA = "doc_id long, text string, score string"
