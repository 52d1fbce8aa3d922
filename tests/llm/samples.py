"""Small made-up texts for the tests of the corpus operators."""

import random

ODD_TEXTS = [None, "", " ", "\n\n\t", "one", "a a a a a a a a a a a a", "é ü ß 漢字 \U0001f600 é ü ß 漢字 \U0001f600", "x" * 5000,
             "no break space", "line one\nline one\r\nline one\n \n \nline two", "\x0b\x0cform feed", "tab\tand\tmore"]


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(-seed)
    return "".join(w + (".\n" if rng.random() < 0.1 else " ") for w in words(seed, n, vocabulary))
