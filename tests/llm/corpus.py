"""Synthetic documents and pure-Python reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "id",
    "size",
    "line",
    "lines",
    "removed",
    "cut",
    "starts",
    "count",
    "key",
    "content",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "One  two\tTHREE",
    "ÉTÉ été\u00a0nul\x00 😀 \x1c",
    "x" * 300,
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string").repartition(
        partitions, "text"
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    return all(
        row[name] == name for row in result_df.collect() for name in CONFLICTING_COLUMNS
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_ngrams(words: Sequence, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


class TextGenerator(random.Random):
    """Generates random text with a Zipf-like distribution: a few words are common and most are rare."""

    def words(self, num_words: int, vocabulary: int = 5000) -> list[str]:
        return [f"w{int(vocabulary ** self.random())}" for _ in range(num_words)]

    def text(self, num_words: int, vocabulary: int = 5000) -> str:
        return " ".join(self.words(num_words, vocabulary))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + 1] = self.words(
                self.choice([0, 1, 1, 2]) if len(words) > 1 else 1
            )
        return " ".join(words)

    def numbered(self, texts: Iterable[str | None]) -> list[tuple[int, str | None]]:
        """Assign each text a unique random ID, which may be negative or very large."""
        texts = list(texts)
        return list(
            zip(
                [
                    number * 10**15
                    for number in self.sample(range(-2000, 2000), len(texts))
                ],
                texts,
            )
        )
