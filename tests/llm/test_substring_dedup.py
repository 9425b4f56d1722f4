from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hooplake.llm.substring_dedup import remove_repeated_spans
from hooplake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    make_ngrams,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows

WORDS = st.lists(st.integers(0, 2), max_size=14)


@given(st.lists(WORDS, max_size=4), WORDS, st.integers(1, 4))
def test_automaton_finds_exactly_the_maximal_matches(passages, text, min_length):
    def occurs_in_passages(start: int, stop: int) -> bool:
        in_bounds = start >= 0 and stop <= len(text)
        return in_bounds and any(
            tuple(text[start:stop]) in make_ngrams(passage, stop - start)
            for passage in passages
        )

    spans = [
        (start, stop)
        for start in range(len(text))
        for stop in range(start + min_length, len(text) + 1)
    ]
    expected = [
        (a, b - a)
        for a, b in spans
        if occurs_in_passages(a, b)
        and not occurs_in_passages(a - 1, b)
        and not occurs_in_passages(a, b + 1)
    ]
    matches = list(SuffixAutomaton(passages).maximal_matches(text, min_length))
    assert [(match.start, match.length) for match in matches] == expected
    for start, length, passage_index, source_start in matches:
        assert (
            passages[passage_index][source_start : source_start + length]
            == text[start : start + length]
        )


def make_texts_with_duplicate_passages() -> list[tuple]:
    generator = TextGenerator(3)
    passage = generator.words(40)
    long_text = generator.text(9000)
    overlapping_docs = [
        [
            *generator.words(15),
            *passage[generator.randint(0, 25) :][:22],
            *generator.words(9),
        ]
        for _ in range(60)
    ]
    repetitive = [generator.text(60, vocabulary=3) for _ in range(15)] + [
        "la " * 50,
        "a b " * 6,
    ]
    texts = [
        *map(" ".join, overlapping_docs),
        *repetitive,
        long_text,
        generator.edited(long_text, 300),
        "\t".join(passage).upper(),
    ]
    return generator.numbered(
        [*texts, *[texts[0]] * 20, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize(
    "min_words, broadcast_words", [(10, 100_000), (10, 0), (1, 300), (35, 300)]
)
def test_removed_words_match_brute_force(spark, any_scale, min_words, broadcast_words):
    text_by_doc = dict(make_texts_with_duplicate_passages())
    ngram_counts = Counter(
        ngram
        for text in text_by_doc.values()
        for ngram in make_ngrams(words_of(text), min_words)
    )
    docs = documents(spark, text_by_doc.items())
    result = remove_repeated_spans(
        docs, min_words=min_words, broadcast_words=broadcast_words
    ).collect()
    assert sorted(row.doc_id for row in result) == sorted(text_by_doc)
    for row in result:
        words = words_of(text_by_doc[row.doc_id])
        duplicate_starts = [
            start
            for start, ngram in enumerate(make_ngrams(words, min_words))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert [
            i for start, stop in row.removed_spans for i in range(start, stop)
        ] == sorted(removed_indices)
        assert all(stop not in removed_indices for _, stop in row.removed_spans)
        assert removed_indices or row.text == text_by_doc[row.doc_id]


@pytest.mark.parametrize("broadcast_words", [100_000, 3000])
def test_removes_only_spans_found_in_reference_corpus(spark, broadcast_words):
    reference_rows = make_texts_with_duplicate_passages()[1::2]
    rows = make_texts_with_duplicate_passages()[::2]
    reference_ngrams = {
        ngram for _, text in reference_rows for ngram in make_ngrams(words_of(text), 10)
    }

    def remove_reference_spans(words: list[str]) -> list[str]:
        removed_indices = {
            start + offset
            for start, ngram in enumerate(make_ngrams(words, 10))
            if ngram in reference_ngrams
            for offset in range(10)
        }
        return [word for i, word in enumerate(words) if i not in removed_indices]

    docs = documents(spark, rows)
    reference_docs = documents(spark, reference_rows).select("text")
    result = remove_repeated_spans(
        docs, reference_docs, min_words=10, broadcast_words=broadcast_words
    ).collect()
    assert {row.doc_id: words_of(row.text) for row in result} == {
        doc_id: remove_reference_spans(words_of(text)) for doc_id, text in rows
    }
    assert (
        remove_repeated_spans(docs, reference_docs.limit(0))
        .where("n_removed > 0")
        .isEmpty()
    )


def test_preserves_whitespace_in_retained_text_and_other_columns(spark):
    rows = [
        (None, " a\n b  x y z c\td"),
        (4, "x\ny z"),
        (6, "p q r"),
        (6, "p q r"),
        (None, "X Y Z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_repeated_spans(docs, min_words=3)
    assert result.columns == [
        *docs.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ] and preserves_conflicting_columns(result)
    assert_rows(
        result.select("doc_id", "text"),
        [(None, "a\n b c\td"), (4, ""), (6, ""), (6, ""), (None, "X Y Z")],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_is_unchanged(spark, rows):
    assert_rows(
        remove_repeated_spans(documents(spark, rows)),
        [(*row, 0, 0, []) for row in rows],
    )
