"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hooplake.llm.arrays import Lists, sizes_to_offsets, find_sorted_positions
from hooplake.llm.tasks import WorkerCachedObject
from hooplake.llm.words import Words

# Bounds the per-worker word cache, which uses 25 to 35 bytes per word.
MAX_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 256

# Normalizers that are independent of a word's context, and pre-tokenizers that drop whitespace.
_WORDWISE_NORMALIZERS = {"NFC", "NFD", "Lowercase", "StripAccents"}
_WHITESPACE_PRE_TOKENIZERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_WHITESPACE_SAMPLE = " a\tb\n\nc\x0b1\x0c2\r\n.  , '  s "


def _get_component_steps(part: dict | None, steps_key: str) -> list[dict]:
    return [] if part is None else part.get(steps_key, [part])


def _encodes_word_by_word(config: dict, tokenizer: Tokenizer) -> bool:
    """Return whether encoding each whitespace-delimited word separately gives the same ids as encoding the full text."""
    normalizes_per_word = all(
        step["type"] in _WORDWISE_NORMALIZERS
        or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
        for step in _get_component_steps(config["normalizer"], "normalizers")
    )
    drops_whitespace = any(
        step["type"] in _WHITESPACE_PRE_TOKENIZERS or step.get("behavior") == "Removed"
        for step in _get_component_steps(config["pre_tokenizer"], "pretokenizers")[:1]
    )
    added_tokens_are_single_words = all(
        len(token["content"].split()) == 1 for token in config["added_tokens"]
    )
    if not (normalizes_per_word and drops_whitespace and added_tokens_are_single_words):
        return False
    return [
        piece
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(_WHITESPACE_SAMPLE)
    ] == _WHITESPACE_SAMPLE.split()


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode` without special tokens. A null text produces no ids.

    Most words in a corpus are repeats, so when the tokenizer allows it, ids are cached and only new words are encoded.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.word_by_word = _encodes_word_by_word(
            json.loads(tokenizer_json), self._tokenizer
        )
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._forget()

    def _joined(self, ids: list[list[int]]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(ids), self._id_type)

    def _forget(self) -> None:
        # Reset the cache: the sorted word fingerprints, and the index of each word's token list in `_ids`.
        self._known, self._numbers = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids = Lists(self._joined([]), np.zeros(1, np.int32))

    def encode(self, texts: pa.Array) -> Lists:
        if not self.word_by_word:
            decoded_texts = [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
            ]
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in decoded_texts
            ]
            return Lists(
                self._joined(ids),
                sizes_to_offsets(np.array(list(map(len, ids)), np.int64)),
            )

        if max(len(self._known), len(self._ids.values) // 8) > MAX_REMEMBERED_WORDS:
            self._forget()
        words = Words.of(texts)
        unique_hashes, inverse_indices = np.unique(
            words.fingerprints().values, return_inverse=True
        )
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse_indices] = np.arange(len(inverse_indices))
        is_uncached = find_sorted_positions(self._known, unique_hashes) < 0
        if is_uncached.any():
            self._learn(
                unique_hashes[is_uncached],
                words.passages(word_indices[is_uncached], word_indices[is_uncached]),
            )
        ids_by_word = self._ids.take(
            self._numbers[find_sorted_positions(self._known, unique_hashes)]
        ).take(inverse_indices)
        return Lists(ids_by_word.values, ids_by_word.bounds[words.bounds])

    def _learn(self, fingerprints: np.ndarray, words: list[bytes]) -> None:
        decoded_words = b" ".join(words).decode(errors="replace").split(" ")
        ids, token_counts = [], []
        for start in range(0, len(decoded_words), _WORDS_PER_CALL):
            batch = decoded_words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        insert_positions = np.searchsorted(self._known, fingerprints)
        self._numbers = np.insert(
            self._numbers, insert_positions, np.arange(len(words)) + len(self._known)
        )
        self._known = np.insert(self._known, insert_positions, fingerprints)
        end_offsets = self._ids.bounds[-1] + np.cumsum(
            np.concatenate(token_counts), dtype=np.int32
        )
        self._ids = Lists(
            np.append(self._ids.values, self._joined(ids)),
            np.append(self._ids.bounds, end_offsets),
        )


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> WorkerCachedObject:
    """Return a worker-cached `TextEncoder`. The file is read on the driver, so executors don't need access to it."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return WorkerCachedObject(spark, lambda: TextEncoder(tokenizer_json))
