"""Batch tokenization that matches `tokenizers` output exactly, with a cache so each distinct word is encoded once."""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gaugecast.llm.words import (
    ASCII_ALPHANUMERIC,
    to_binary_array,
    to_bytes_and_offsets,
)

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_BATCH = 512
# Separators that start a new word, and their representation in byte-level vocabularies.
_SEPARATORS = " \n"
_SEPARATORS_IN_TOKENS = ("Ġ", "Ċ")

# UTF-8 lead bytes that cannot start whitespace. All non-ASCII whitespace starts with one of the four excluded bytes.
_IS_NON_SPACE = np.array(
    [value > 0x20 and value not in (0xC2, 0xE1, 0xE2, 0xE3) for value in range(256)]
)
_IS_SEPARATOR = np.array([chr(value) in _SEPARATORS for value in range(256)])
_IS_PUNCTUATION = np.array([chr(value) in "!,.:;?" for value in range(256)])


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under the TOKENIZER_DIR directory."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


class TokenEncoder:
    """Encodes text without special tokens, padding or truncation, using the narrowest dtype that fits every id."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = self._never_merges_across_words()
        self._known: dict[str, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        self._opens_word = np.array(
            [(token or "").startswith(_SEPARATORS_IN_TOKENS) for token in tokens]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = (
            _find_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        # Frequent words are cached early, so evict the newest entries first. Whole texts are not worth caching.
        for _ in range(len(self._known) - (_WORD_CACHE_SIZE if self._by_word else 0)):
            self._known.popitem()
        self._learn([word for word in distinct_words if word not in self._known])
        encoded = pa.array(
            list(map(self._known.__getitem__, distinct_words)), pa.large_binary()
        )
        ids, word_offsets = to_bytes_and_offsets(encoded.take(words.indices))
        return (
            ids.view(self.id_type),
            word_offsets[np.searchsorted(boundaries, offsets)] // self.id_type.itemsize,
        )

    def _learn(self, words: list[str]) -> None:
        """Encode and cache new words. Simple words are concatenated, which is twice as fast as passing them separately."""
        simple_words, other_words = [], []
        for word in words:
            (
                simple_words
                if self._by_word and word[0] in _SEPARATORS and word[1:].isalnum()
                else other_words
            ).append(word)
        for batch in _batch_words(simple_words):
            (encoding,) = self._tokenizer.encode_batch_fast(
                ["".join(batch)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.id_type)
            self._remember(batch, ids, np.flatnonzero(self._opens_word[ids]))
        for batch in _batch_words(other_words):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            starts = np.searchsorted(encoding.word_ids, np.arange(len(batch)))
            self._remember(batch, np.array(encoding.ids, self.id_type), starts)

    def _remember(self, words: list[str], ids: np.ndarray, starts: np.ndarray) -> None:
        self._known.update(
            zip(
                words,
                to_binary_array(ids, np.append(starts, len(ids))).to_numpy(
                    zero_copy_only=False
                ),
            )
        )

    def _never_merges_across_words(self) -> bool:
        """Return True for plain byte-level BPE, which splits wherever `_find_word_starts` does.

        Other tokenizers are given whole texts.
        """
        tokenizer = self._tokenizer
        pre_tokenizer_config = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        required_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        added_tokens_are_tags = all(
            re.fullmatch(r"<[\w|/]+>", token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            tokenizer.normalizer is None
            and required_config.items() <= pre_tokenizer_config.items()
            and added_tokens_are_tags
        )


def _batch_words(words: list[str]) -> Iterator[list[str]]:
    return (
        words[start : start + _WORDS_PER_BATCH]
        for start in range(0, len(words), _WORDS_PER_BATCH)
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: single separators not followed by a possible special token, and punctuation
    directly after a letter or digit.
    """
    is_start = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero(data[1:-1] <= ord("?")) + 1
    prev_byte = data[positions - 1]
    curr_byte = data[positions]
    next_byte = data[positions + 1]
    is_between_words = (
        _IS_SEPARATOR[curr_byte]
        & (prev_byte > ord(" "))
        & _IS_NON_SPACE[next_byte]
        & (next_byte != ord("<"))
    )
    is_start[positions] = is_between_words | (
        _IS_PUNCTUATION[curr_byte] & ASCII_ALPHANUMERIC[prev_byte]
    )
    return is_start
