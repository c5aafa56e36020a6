import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Made-up texts: a function of (seed, words)."""
    vocabulary = [a + b for a in ("ba", "ke", "li", "mo", "tu", "sha", "dre", "vi") for b in ("n", "rt", "sel", "ddo", "x", "ming")]

    def make(seed, words):
        draw = random.Random(seed)
        return " ".join(draw.choice(vocabulary) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def documents(spark, prose):
    """Made-up documents with null, empty, blank, repeated and long texts, and columns named like results."""
    texts = [None, "", " \t\n", "A", "a b", prose(1, 200), prose(1, 200), prose(1, 200).replace(" ", "\n "), prose(2, 9000), "1.2", "é ß"]
    texts += [prose(1, 200) + " end", prose(3, 30) + "\n" + prose(4, 40), prose(5, 60)]
    rows = [(i, t, (None, "x", "y")[i % 3], ("en", None)[i % 2], len(t or ""), "clash", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, source string, lang string, n_chars long, shard string, size int")
