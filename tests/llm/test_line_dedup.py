from fractions import Fraction

import pytest

from hooplake.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    ascii_lower,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows


def make_multiline_documents() -> list[tuple]:
    generator = TextGenerator(2)
    original = generator.text(25)
    boilerplate = generator.text(8)
    long_line = generator.text(4000)
    lines = [generator.edited(original, generator.randint(1, 6)) for _ in range(120)]
    lines += [
        generator.text(generator.randint(1, 9), vocabulary=12) for _ in range(120)
    ]
    lines += [generator.text(30) for _ in range(60)] + [
        boilerplate,
        boilerplate.upper() + "\r",
        "",
        " ",
    ] * 15
    lines += [long_line, generator.edited(long_line, 50)]
    generator.shuffle(lines)
    return generator.numbered(
        ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
        + [*EDGE_CASE_TEXTS] * 2
    )


def brute_force_dedupe(
    rows: list[tuple], similarity: float, min_words: int
) -> list[tuple]:
    seen_word_sets, results = [], []
    for doc_id, text in sorted(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_index, word_set in enumerate(
            set(words_of(ascii_lower(line))) for line in lines
        ):
            if len(word_set) >= min_words:
                if any(
                    Fraction(len(word_set & other), len(word_set | other))
                    >= Fraction(str(similarity))
                    for other in seen_word_sets
                ):
                    removed.append(line_index)
                seen_word_sets.append(word_set)
        deduplicated_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results.append((doc_id, text and deduplicated_text, len(lines), removed))
    return results


@pytest.mark.parametrize("similarity, min_words", [(0.8, 1), (0.6, 4)])
def test_removed_lines_match_brute_force(spark, any_scale, similarity, min_words):
    result = remove_repeated_lines(
        documents(spark, make_multiline_documents()),
        similarity=similarity,
        min_words=min_words,
    )
    assert_rows(
        result, brute_force_dedupe(make_multiline_documents(), similarity, min_words)
    )


def test_removes_line_even_if_its_only_earlier_match_was_removed(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, "a b c d\na b c d e\n\nb c d e")])
    )
    assert_rows(result, [(1, "a b c d\n", 4, [1, 3])])


def test_treats_null_and_duplicate_ids_as_separate_documents(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a b\nc"), (5, "a b"), (5, "a b"), (None, None)])
    )
    result = remove_repeated_lines(docs.withColumn("n_lines", docs["text"]))
    assert result.columns == [
        *docs.columns,
        "n_lines",
        "removed_lines",
    ] and preserves_conflicting_columns(result)
    expected = [(None, "c", 2), (5, "a b", 1), (5, "", 1), (None, None, 0)]
    assert_rows(result.select("doc_id", "text", "n_lines"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_lines(documents(spark, [])), [])
