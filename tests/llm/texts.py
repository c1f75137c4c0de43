"""Small made-up documents for the tests: copies, near copies, shared passages, empty, NULL and odd texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n_words, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}{'.' if rng.random() < 0.1 else ''}" for _ in range(n_words))


def documents(seed=0, n=60):
    rng = random.Random(seed)
    shared = prose(rng, 70)
    texts = [prose(rng, rng.randrange(1, 400)) for _ in range(n)]
    texts += [texts[3]] * 4 + [texts[5] + " and more", "x " + texts[5], texts[7].replace("w1", "v1", 1)]
    texts += [f"{prose(rng, 20)}\n{shared}\n{prose(rng, 30)}" for _ in range(5)]
    texts += [None, "", " \n\t ", "é" * 250, "é" * 251, "a" * 450, "tab\tand  two spaces ", " leading", "ABC abc\x0bÀ\u00a0b \u2003 c", shared[:199], shared[:200]]
    rows = [(i, text, "en", None if i % 11 == 0 else f"s{i % 4}", len(text or "")) for i, text in enumerate(texts)]
    return [*rows, rows[3], (3, "same id, other text", "en", "s1", 19), (None, "no id", "en", "s1", 5)]
