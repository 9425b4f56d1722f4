import string

import pytest

from hooplake.llm import decontamination
from hooplake.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    compute_window_size,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    make_ngrams,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, make_df

BENCHMARK_SCHEMA = "item_id long, text string"
# A synthetic benchmark question.
QUESTION = "Which of the three rivers, if any, runs uphill in winter?"


def make_shingles(text: str | None) -> set:
    normalized = (
        (text or "").lower().translate(dict.fromkeys(map(ord, string.punctuation), " "))
    )
    return set(make_ngrams(words_of(normalized), 5))


@pytest.mark.parametrize("share, index_bytes", [(0.8, 1 << 20), (0.5, 4000)])
def test_detection_matches_brute_force(spark, monkeypatch, share, index_bytes):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", index_bytes)
    generator = TextGenerator(8)
    items = [generator.text(size) for size in (5, 6, 9, 14, 20, 33, 60, 150) * 4]
    variants = [
        generator.edited(item, num_edits) for item in items for num_edits in range(4)
    ]
    texts = [
        f"{generator.text(400)} {variant} {generator.text(9)}" for variant in variants
    ]
    item_words = items[-1].split(" ")
    texts += [
        " ".join(
            [*item_words[70:], generator.text(40_000), items[0], *item_words[:70]]
        ),
        items[1],
        *EDGE_CASE_TEXTS,
    ]
    rows = generator.numbered(texts)
    benchmark = list(enumerate([*items, *EDGE_CASE_TEXTS]))

    def compute_expected_row(doc_id: int, doc_shingles: set) -> tuple:
        containments = {
            item_id: len(item_shingles & doc_shingles) / len(item_shingles)
            for item_id, text in benchmark
            if (item_shingles := make_shingles(text))
        }
        matched_ids = [
            item_id
            for item_id, containment in containments.items()
            if containment >= share
        ]
        return (
            doc_id,
            bool(matched_ids),
            matched_ids,
            max(containments.values()) if matched_ids else None,
        )

    actual = detect_contamination(
        documents(spark, rows),
        make_df(spark, benchmark, BENCHMARK_SCHEMA),
        containment=share,
    )
    assert_rows(
        actual,
        [compute_expected_row(doc_id, make_shingles(text)) for doc_id, text in rows],
    )


def test_window_size_grows_with_item_size_and_containment():
    assert (
        1
        <= compute_window_size(1, 0.2)
        < compute_window_size(10, 0.8)
        < compute_window_size(100, 0.8)
        < compute_window_size(100, 1)
    )


def test_detects_reformatted_text_with_null_and_duplicate_ids(spark):
    reformatted = "Quiz: WHICH of the three\nrivers (if any) runs uphill in winter"
    rows = [
        (1, reformatted),
        (1, reformatted),
        (1, "clean"),
        (None, QUESTION),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = with_conflicting_columns(
        make_df(
            spark, [(3, QUESTION), (3, QUESTION), (None, QUESTION)], BENCHMARK_SCHEMA
        )
    )
    expected = [(1, True, [3], 1.0)] * 2 + [
        (1, False, [], None),
        (None, True, [3], 1.0),
        (None, False, [], None),
    ]
    assert_rows(detect_contamination(docs, benchmark), expected)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and preserves_conflicting_columns(
        clean_docs
    )
    assert_rows(clean_docs.select("doc_id", "text"), [(1, "clean"), (None, None)])


def test_empty_tables(spark):
    assert_rows(
        detect_contamination(
            documents(spark, []), make_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
        ),
        [],
    )
    assert_rows(
        detect_contamination(
            documents(spark, [(1, QUESTION)]), make_df(spark, [], BENCHMARK_SCHEMA)
        ),
        [(1, False, [], None)],
    )
