import math
from collections import Counter

import pytest

from hooplake.llm.backoff import backoff_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    ascii_lower,
    make_ngrams,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows


def reference_ngram_counts(texts: list, order: int) -> Counter:
    tokenized_texts = [words_of(ascii_lower(text)) for text in texts]
    counts = Counter(
        ngram
        for words in tokenized_texts
        for n in range(1, order + 1)
        for ngram in make_ngrams(words, n)
    )
    return counts + Counter({(): sum(map(len, tokenized_texts))})


def reference_score(
    doc_id: int | None, text: str | None, counts: Counter, order: int
) -> tuple:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(ascii_lower(text))
    ngrams = [
        tuple(words[max(stop - order, 0) : stop]) for stop in range(1, len(words) + 1)
    ]
    log10_score = math.fsum(math.log10(score_ngram(ngram)) for ngram in ngrams)
    backoff_count = sum(not counts[ngram] for ngram in ngrams)
    oov_count = sum(not counts[ngram[-1:]] for ngram in ngrams)
    return (
        doc_id,
        len(words),
        backoff_count,
        oov_count,
        log10_score,
        10 ** (-log10_score / len(words)) if words else None,
    )


def make_documents() -> list[tuple]:
    generator = TextGenerator(4)
    short_texts = [generator.text(generator.randint(1, 90), 60) for _ in range(70)]
    rows = generator.numbered([*short_texts, generator.text(7000), *EDGE_CASE_TEXTS])
    return [*rows, rows[0], (None, "w1 W2 w1"), (rows[1][0], "w1 w1")]


@pytest.mark.parametrize("order", [1, 3])
def test_leave_one_out_scores_match_reference(spark, any_scale, order):
    rows = make_documents()
    counts = reference_ngram_counts([text for _, text in rows], order)
    expected = [
        reference_score(
            doc_id, text, counts - reference_ngram_counts([text], order), order
        )
        for doc_id, text in rows
    ]
    assert_rows(
        backoff_scores(with_conflicting_columns(documents(spark, rows)), order=order),
        expected,
    )


def test_scores_against_separate_training_corpus(spark):
    training_rows = make_documents()[:40]
    rows = make_documents()[35:]
    counts = reference_ngram_counts([text for _, text in training_rows], 4)
    actual = backoff_scores(
        documents(spark, rows), documents(spark, training_rows).select("text"), order=4
    )
    assert_rows(
        actual, [reference_score(doc_id, text, counts, 4) for doc_id, text in rows]
    )


def test_score_matches_hand_computed_value(spark):
    actual = backoff_scores(
        documents(spark, [(1, "a b a z")]), documents(spark, [(9, "a b c a")]), order=2
    ).first()
    assert actual.log10_score == pytest.approx(
        math.log10(2 / 4 * 1 / 2 * (0.4 * 2 / 4) * (0.4 * 0.4 / 5))
    )


def test_empty_tables(spark):
    assert_rows(backoff_scores(documents(spark, [])), [])
    untrained_scores = backoff_scores(
        documents(spark, [(1, "a b")]), documents(spark, [])
    )
    assert_rows(untrained_scores, [reference_score(1, "a b", Counter(), 3)])
