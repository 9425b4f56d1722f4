import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hooplake.llm.arrays import (
    Lists,
    sizes_to_offsets,
    compress_uints,
    decompress_uints,
    slice_by_budget,
)
from hooplake.llm.words import Words, ngrams
from tests.llm.corpus import make_ngrams, words_of

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\x00", "\x1f", "12345678", "x" * 47, " ", "\t", "\n", "\x0b", "\r"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


def is_one_to_one(values: list, fingerprints: np.ndarray) -> bool:
    return (
        len(set(values))
        == len(set(fingerprints))
        == len(set(zip(values, fingerprints, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None)
def test_words_map_one_to_one_to_fingerprints(texts):
    fingerprints = Words.of(
        pa.array(["sliced off", *texts], pa.string())[1:]
    ).fingerprints()
    assert fingerprints.sizes.tolist() == [len(words_of(text)) for text in texts]
    assert is_one_to_one(
        [word for text in texts for word in words_of(text)], fingerprints.values
    )


@given(TEXTS, st.integers(1, 4), st.booleans())
@settings(deadline=None)
def test_ngrams_map_one_to_one_to_fingerprints(texts, n, short_as_one):
    fingerprints = ngrams(
        Words.of(pa.array(texts, pa.string())).fingerprints(),
        n,
        short_as_one=short_as_one,
    )
    expected = [
        make_ngrams(words, n) or [tuple(words)] * bool(words and short_as_one)
        for words in map(words_of, texts)
    ]
    assert fingerprints.sizes.tolist() == list(map(len, expected))
    assert is_one_to_one(
        [ngram for text_ngrams in expected for ngram in text_ngrams],
        fingerprints.values,
    )


@given(st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6))
def test_sums_and_deduplicates_each_list_independently(lists):
    sizes = np.array(list(map(len, lists)), np.int64)
    ragged_array = Lists(
        np.array([value for sublist in lists for value in sublist], np.int64),
        sizes_to_offsets(sizes),
    )
    assert ragged_array.sums().tolist() == list(map(sum, lists))
    assert [ragged_array.distinct().at(i).tolist() for i in range(len(lists))] == [
        sorted(set(sublist)) for sublist in lists
    ]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), min_size=1))
def test_uint_compression_round_trips(numbers):
    assert (
        decompress_uints(compress_uints(np.array(numbers, np.uint64))).tolist()
        == numbers
    )


def test_item_exceeding_budget_gets_separate_slice():
    assert list(slice_by_budget(np.array([2, 3, 9, 1, 0]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
