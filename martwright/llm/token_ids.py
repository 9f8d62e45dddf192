"""Encode texts to token ids with a ``tokenizers`` file, caching ids per word when that gives identical results."""

import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from martwright.llm.words import WHITE_SPACE, Ragged, WordEncoder

_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]))
)
_ENDINGS = ("", ".", ",", ";", ":", "!", "?")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{''.join(_ENDINGS)}]?)")
_PROBE_TEXT = "".join(
    word + space
    for word in (
        *(_LETTERS + ending for ending in _ENDINGS),
        "It's",
        "the",
        "(12.5%)",
        "é",
        "́",
        "漢字",
        "--",
    )
    for space in (*WHITE_SPACE, WHITE_SPACE)
)
_ID_LISTS = pa.list_(pa.uint32())


class TextEncoder:
    """Encodes texts to token ids without adding special tokens. A null text produces no ids.

    A tokenizer that splits on whitespace and discards it encodes a word the same way in any context, so ids are cached
    per word. Words of Latin letters are passed directly to the tokenizer's model, since normalization and
    pre-tokenization reduce to a per-character mapping for them. These optimizations are validated against a probe text;
    if the ids differ, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._spellings = {
            ord(letter): self._as_model_input(letter) for letter in _LETTERS
        }
        self._endings = {ending: self._ids(ending) for ending in _ENDINGS}
        is_cacheable = WordEncoder(self._ids_of_words)(
            pa.array([_PROBE_TEXT])
        ).values.tolist() == self._ids(_PROBE_TEXT)
        self._encode = (
            WordEncoder(self._ids_of_words) if is_cacheable else self._ids_of_texts
        )

    def _as_model_input(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if match := _PLAIN_WORD.fullmatch(word):
                return [
                    token.id for token in tokenize(match[1].translate(self._spellings))
                ] + self._endings[match[2]]
            return self._ids(word)

        return pa.array(
            map(encode_word, words.to_numpy(zero_copy_only=False)), _ID_LISTS
        )

    def _ids_of_texts(self, texts: pa.Array) -> Ragged:
        id_lists = pa.array(map(self._ids, texts.fill_null("").to_pylist()), _ID_LISTS)
        return Ragged(
            id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(np.int64)
        )

    def __call__(self, texts: pa.Array) -> Ragged:
        return self._encode(texts)
