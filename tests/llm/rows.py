"""Made-up documents for the operator tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, score string, component string"
SYLLABLES = ["ta", "ri", "mo", "ke", "lu", "sen", "dor", "vi", "pa", "ño", "ü"]


def sentence(rng: random.Random, words: int) -> str:
    """Invented words of two to four syllables."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def documents(spark, texts):
    """Rows with ascending ids from 1 and two further columns whose names the operators use."""
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts, 1)], SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "a", "it's they'LL 'tis ''s  two  spaces\n\n x 12.5%", "中文 text é😀", " 　x", "word " * 30_000]
