import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hooplake.errors import InvalidArgument
from hooplake.llm import packing, tokenizer
from hooplake.llm.packing import (
    SequenceLimits,
    pack_conversations,
    pack_documents,
    pack_examples,
    place,
)
from hooplake.llm.queries import get_tokenizer_path
from hooplake.llm.tokenizer import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan

EXAMPLES_SCHEMA = "example_id long, token_ids array<int>, loss_mask array<boolean>"
TOKENIZER = Tokenizer.from_file(get_tokenizer_path())
ENCODER = TextEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "'s",
        "e",
        "\u0301",
        "Σ",
        "İ",
        "\u2003",
        "\x85",
        "\x1c",
        "<|endoftext|>",
        "1",
    ]
)


def ids_of(text: str | None, using: Tokenizer = TOKENIZER) -> list[int]:
    return using.encode(text or "", add_special_tokens=False).ids


def validate_and_unpack(
    pieces: list, limits: SequenceLimits, *key_columns: str
) -> dict[tuple, tuple[list, list]]:
    """Validate each sequence against the limits and reconstruct each example's token IDs and loss mask."""
    sequences = defaultdict(list)
    examples = defaultdict(lambda: ([], []))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        usage = (
            sum(piece.length for piece in sequence),
            len(sequence),
            sum(piece.loss_tokens for piece in sequence),
        )
        assert all(amount <= limit for amount, limit in zip(usage, limits.capacity))
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids, mask = examples[tuple(piece[column] for column in key_columns)]
        piece_mask = list(piece.loss_mask or [1] * piece.length)
        assert (piece.start, piece.loss_tokens, len(piece.token_ids)) == (
            len(ids),
            sum(piece_mask),
            4 * piece.length,
        )
        ids += np.frombuffer(piece.token_ids, "<u4").tolist()
        mask += piece_mask
    return dict(examples)


@given(
    st.lists(
        st.none()
        | st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = ENCODER.encode(pa.array(texts, pa.string()))
    assert ENCODER.word_by_word
    assert [encoded.at(i).tolist() for i in range(len(texts))] == list(
        map(ids_of, texts)
    )


def test_encoding_is_correct_across_word_cache_resets(monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_WORDS", 20)
    for text in map(TextGenerator(5).text, [15] * 8):
        assert ENCODER.encode(pa.array([text])).values.tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_json = (
        Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    ).read_text(encoding="utf-8")
    encoded = TextEncoder(tokenizer_json).encode(pa.array(["to be  or\nnot", None]))
    assert encoded.values.tolist() == ids_of(
        "to be  or\nnot", Tokenizer.from_str(tokenizer_json)
    )


def test_packing_balances_length_and_loss_token_limits():
    # Packing by length alone would group the two pieces with no loss tokens and require three sequences.
    sequences = place(
        np.array([50, 50, 49, 49]), np.array([0, 0, 40, 40]), SequenceLimits(100, 8, 40)
    )
    assert [sequences.at(i).tolist() for i in range(len(sequences.sizes))] == [
        [2, 0],
        [3, 1],
    ]


@pytest.mark.parametrize(
    "limits",
    [SequenceLimits(64, 3, 20), SequenceLimits(16, 100), SequenceLimits(1, 1, 1)],
)
def test_examples_round_trip_within_all_limits(spark, monkeypatch, limits):
    monkeypatch.setattr(packing, "POOL_PIECES", 30)
    rng = TextGenerator(6)
    sizes = [rng.choice([1, 2, 5, 20, 64, 150]) for _ in range(150)]
    rows = [
        (example_id, rng.choices(range(9999), k=n), rng.choices([True, False], k=n))
        for example_id, n in enumerate(sizes)
    ]
    pieces = pack_examples(
        make_df(spark, rows, EXAMPLES_SCHEMA).repartition(3, "example_id"), limits
    ).collect()
    assert validate_and_unpack(pieces, limits, "example_id") == {
        (example_id,): (ids, mask) for example_id, ids, mask in rows
    }


def test_handles_missing_tokens_and_masks(spark):
    rows = [
        (1, None, None),
        (2, [], [True]),
        (3, [7, None, 8, 9], [False, False, None]),
        (None, [5], None),
    ]
    pieces = pack_examples(make_df(spark, rows, EXAMPLES_SCHEMA)).collect()
    assert validate_and_unpack(pieces, SequenceLimits(), "example_id") == {
        (3,): ([7, 8, 9], [0, 1, 1]),
        (None,): ([5], [1]),
    }


def collect_assembled_sequences(pieces, length: int) -> list[tuple]:
    rows = packing.build_training_sequences(pieces, length, pad_id=70_000).collect()
    return [
        (
            row.segment_lengths,
            np.frombuffer(row.token_ids, "<u4").tolist(),
            list(row.loss_mask),
        )
        for row in rows
    ]


def test_sequence_concatenates_pieces_in_order_and_masks_padding(spark):
    examples = make_df(
        spark, [(1, [4], [True]), (2, [5, 6, 7], [False, True, True])], EXAMPLES_SCHEMA
    )
    pieces = pack_examples(examples.coalesce(1))
    assert collect_assembled_sequences(pieces, 6) == [
        ([3, 1], [5, 6, 7, 4, 70_000, 70_000], [0, 1, 1, 1, 0, 0])
    ]
    assert collect_assembled_sequences(pieces, 2) == [
        ([3, 1], [5, 6, 7, 4], [0, 1, 1, 1])
    ]
    assert collect_assembled_sequences(pieces.limit(0), 6) == []


def test_loss_mask_includes_all_document_tokens(spark):
    pieces = pack_documents(documents(spark, [(1, "a")]), get_tokenizer_path(), 1)
    assert collect_assembled_sequences(pieces, 3) == [
        ([2], [*ids_of("a"), 1, 70_000], [1, 1, 0])
    ]


def test_documents_round_trip_with_low_padding_overhead(spark):
    generator = TextGenerator(7)
    limits = SequenceLimits(512, 32)
    short_texts = [generator.text(generator.randint(1, 200)) for _ in range(600)]
    rows = generator.numbered([*short_texts, generator.text(30_000), *EDGE_CASE_TEXTS])
    docs = with_conflicting_columns(documents(spark, rows, partitions=2))
    pieces = pack_documents(
        docs.withColumn("offset", docs["text"]), get_tokenizer_path(), 1, limits
    ).collect()
    tokens_by_doc = {
        doc_id: ids
        for (doc_id,), (ids, _) in validate_and_unpack(pieces, limits, "doc_id").items()
    }
    assert tokens_by_doc == {doc_id: [*ids_of(text), 1] for doc_id, text in rows}
    assert all(
        piece.example_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces
    )
    assert sum(map(len, tokens_by_doc.values())) > 0.98 * 512 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_packs_each_duplicate_row_without_shuffle(spark):
    docs = make_df(
        spark, [(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"
    )
    pieces = pack_documents(docs, get_tokenizer_path(), 1)
    assert "Exchange" not in get_physical_plan(pieces)
    assert_rows(
        pieces.select("doc_id", "start", "length"), [(1, 0, 2), (1, 0, 2), (None, 0, 1)]
    )


def test_loss_mask_includes_only_assistant_turns(spark):
    # These chat turns are synthetic.
    turns = [
        (1, 1, "assistant", "four"),
        (1, 0, "user", "two and two"),
        (1, 1, "assistant", "four"),
    ]
    turns += [
        (1, 2, None, None),
        (1, 300, "assistant", "late"),
        (None, 0, "user", "lost"),
        (2, None, "user", "lost"),
    ]
    turns_df = make_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    pieces = pack_conversations(
        turns_df, get_tokenizer_path(), 1, SequenceLimits(6, 2, 2)
    ).collect()
    assert validate_and_unpack(pieces, SequenceLimits(6, 2, 2), "conv_id", "part") == {
        (1, 0): (
            [*ids_of("two and two"), 1, *ids_of("four"), 1, 1],
            [0, 0, 0, 0, 1, 1, 0],
        ),
        (1, 1): ([*ids_of("late"), 1], [1, 1]),
    }


def test_handles_empty_input_and_rejects_zero_limit(spark):
    assert_rows(pack_documents(documents(spark, []), get_tokenizer_path(), 1), [])
    with pytest.raises(InvalidArgument):
        pack_documents(
            documents(spark, []), get_tokenizer_path(), 1, SequenceLimits(loss_tokens=0)
        )
