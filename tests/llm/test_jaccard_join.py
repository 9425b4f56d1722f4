from fractions import Fraction
from itertools import combinations

import pytest

from hooplake.errors import InvalidArgument
from hooplake.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    jaccard_links,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    ascii_lower,
    make_ngrams,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows


def make_near_duplicates() -> list[tuple]:
    """Build a corpus of unrelated texts, exact duplicates and near-duplicates.

    The near-duplicates include a cluster around the similarity threshold (with its source text omitted),
    a chain of successive edits and a pair of long documents.
    """
    generator = TextGenerator(1)
    original = generator.text(90)
    long_text = generator.text(6000)
    chain = [generator.text(120)]
    for _ in range(12):
        chain.append(generator.edited(chain[-1], 1))
    cluster = [generator.edited(original, generator.randint(1, 4)) for _ in range(90)]
    repetitive = [
        generator.text(generator.randint(1, 40), vocabulary=3) for _ in range(50)
    ]
    unrelated = [generator.text(50) for _ in range(20)]
    duplicates = [
        unrelated[0],
        unrelated[0].upper(),
        unrelated[1].replace(" ", "\n"),
        *[unrelated[2]] * 20,
    ]
    texts = [
        *cluster,
        *chain,
        *repetitive,
        *unrelated,
        *duplicates,
        long_text,
        generator.edited(long_text, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return generator.numbered(texts)


def make_shingle_sets(rows: list[tuple], n: int) -> dict[int, frozenset]:
    words_by_doc = {
        doc_id: words_of(ascii_lower(text)) for doc_id, text in sorted(rows)
    }
    return {
        doc_id: frozenset(make_ngrams(words, n) or [tuple(words)] * bool(words))
        for doc_id, words in words_by_doc.items()
    }


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], similarity: float
) -> list[tuple]:
    pairs = (
        (later, earlier, x & y, x | y)
        for (earlier, x), (later, y) in combinations(shingle_sets.items(), 2)
        if x and y
    )
    scored = (
        (later, earlier, Fraction(len(intersection), len(union)))
        for later, earlier, intersection, union in pairs
    )
    return [
        (later, earlier, float(score))
        for later, earlier, score in scored
        if score >= Fraction(str(similarity))
    ]


@pytest.mark.parametrize("n, similarity", [(4, 0.85), (2, 0.9)])
def test_components_match_brute_force(spark, any_scale, n, similarity):
    shingle_sets = make_shingle_sets(make_near_duplicates(), n)
    component_by_doc = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, _ in brute_force_similar_pairs(shingle_sets, similarity):
        min_label, max_label = sorted(
            [component_by_doc[left_id], component_by_doc[right_id]]
        )
        component_by_doc = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in component_by_doc.items()
        }
    result = find_jaccard_components(
        documents(spark, make_near_duplicates()), n=n, similarity=similarity
    )
    assert_rows(
        result,
        [
            (doc_id, len(shingles), component_by_doc[doc_id])
            for doc_id, shingles in shingle_sets.items()
        ],
    )


@pytest.mark.parametrize("n, similarity", [(3, 0.8), (1, 0.5)])
def test_each_similar_pair_is_linked_exactly_once(spark, any_scale, n, similarity):
    shingle_sets = make_shingle_sets(make_near_duplicates(), n)
    canonical_ids = {}
    exact_links = [
        (doc_id, canonical_ids.setdefault(shingles, doc_id), 1.0)
        for doc_id, shingles in shingle_sets.items()
        if shingles
    ]
    canonical_links = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, similarity
    )
    result = jaccard_links(
        documents(spark, make_near_duplicates()), n=n, similarity=similarity
    )
    assert_rows(
        result, canonical_links + [link for link in exact_links if link[0] != link[1]]
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(size, " ".join(map(str, range(size)))) for size in (14, 17, 20)]
    result = find_jaccard_components(documents(spark, rows), n=1, similarity=0.85)
    assert_rows(result, [(14, 14, 14), (17, 17, 17), (20, 20, 17)])


def test_treats_null_and_duplicate_ids_as_separate_documents(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (2, "c"),
        (None, "A B"),
        (None, "d"),
        (7, "c"),
        (8, None),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [(2, 1, 2)] * 3 + [
        (None, 1, 2),
        (None, 1, None),
        (7, 1, 2),
        (8, 0, 8),
        (8, 0, 8),
    ]
    assert_rows(find_jaccard_components(docs), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_conflicting_columns(
        deduplicated
    )
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(2, "a b"), (2, "c"), (None, "d"), (8, None), (8, None)],
    )


def test_empty_input_returns_no_components(spark):
    assert_rows(find_jaccard_components(documents(spark, [])), [])


def test_rejects_zero_similarity(spark):
    with pytest.raises(InvalidArgument):
        find_jaccard_components(documents(spark, []), similarity=0)
