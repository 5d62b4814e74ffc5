"""Small document tables made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

random.seed(7)
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "vel", "dor", "pin", "gra", "fen", "zu"]


def prose(words: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """``texts`` with ids from 0, and further columns whose names could clash with working columns."""
    rows = [(i, t, "x", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, bands string, row string, n_chars long").repartition(3)


#: Null, empty, white space only, short, many-byte characters, one very long word, one very long text, repeated rows.
ODD = [None, "", " \n\t ", "a", "é" * 30 + " 漢字 😀", "ab" * 3000, prose(9000), "same text here", "same text here", "x  y   z\n\n q"]
