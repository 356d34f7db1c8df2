"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = "the river runs past old mills and quiet fields where children play until evening comes over distant hills".split()
SCHEMA = "doc_id long, text string, source string, size long, kept string"


def sentence(seed: int, words: int = 60) -> str:
    drawn = random.Random(seed)
    return " ".join(drawn.choice(WORDS) + str(drawn.randrange(30)) for _ in range(words))


def odd_documents(spark):
    """Null and empty texts, copies, a long text, null and repeated ids, and columns named like results."""
    base = sentence(1)
    texts = [
        (1, base), (2, base.replace(" ", "\n ")), (3, base), (4, None), (5, ""), (6, " \t"), (7, "one"), (8, "word " * 30_000),
        (9, sentence(2)), (9, sentence(2)), (None, sentence(3)), (10, sentence(4) + " end"), (11, sentence(4) + " fin"), (12, "Ünïcödé 漢字 😀"),
    ]
    return spark.createDataFrame([(i, t, None if i == 7 else f"s{(i or 0) % 3}", 1, "x") for i, t in texts], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
