"""Batch text encoding with a ``tokenizers`` file, producing little-endian 32-bit token ids."""

import struct
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fakesift.kernels.arrays import list_offsets, to_lists

# A plain word consists of these Latin and Cyrillic letters, optionally followed by these punctuation marks.
_LETTER_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øÿ", "Ѐџ")
_LETTERS = "".join(
    chr(code)
    for first, last in _LETTER_RANGES
    for code in range(ord(first), ord(last) + 1)
)
_PUNCTUATION = "!#$%&*,.:;?"
_PROBE_TEXT = " It's 12  o'clock,\tÜber-naïve café …\r\n\n中文 (ok)!\f?\vcamelCase Straße?! ЁЖИК, McÉlan... the"


def serialize_token_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Text encoder that tokenizes each distinct word in a batch only once.

    If a tokenizer discards whitespace, a text's token ids are the concatenated ids of its words, and most words in a
    batch are duplicates. Plain words are normalized with a per-letter lookup table and passed directly to the subword
    model. Falls back to encoding whole texts if these optimizations change the token ids of a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array(
            [_PROBE_TEXT, *added_tokens, _LETTERS + _PUNCTUATION, " ".join(_LETTERS)]
        )
        self.goes_by_words = self._encode_by_words(probe_texts) == self._encode_whole(
            probe_texts
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the serialized token ids of each text, without special tokens."""
        return (
            self._encode_by_words(texts)
            if self.goes_by_words
            else self._encode_whole(texts)
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        return pc.binary_join(
            to_lists(
                list_offsets(words),
                _encode_distinct(words.flatten(), self._encode_words),
            ),
            b"",
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        prefix_ids = _encode_distinct(
            pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), ""),
            self._encode_letters,
        )
        remainder_ids = _encode_distinct(
            pc.if_else(is_plain, suffixes, words), self._encode_whole
        )
        return pc.binary_join_element_wise(prefix_ids, remainder_ids, b"")

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        subwords = map(
            self._tokenizer.model.tokenize,
            (word.translate(self._spellings) for word in words.to_pylist()),
        )
        return pa.array(
            [
                serialize_token_ids([token.id for token in tokens])
                for tokens in subwords
            ],
            pa.binary(),
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [serialize_token_ids(encoding.ids) for encoding in encodings], pa.binary()
        )

    def _spelling(self, letter: str) -> str:
        """Normalize and pre-tokenize a letter into the form the subword model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )


def _encode_distinct(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)
