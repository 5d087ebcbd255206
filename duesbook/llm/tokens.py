"""Encode batches of texts as token ids within a Spark task."""

import os
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A simple word is a run of Latin letters with an optional suffix of punctuation or digits.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WORD_ENDINGS = string.punctuation + string.digits
_PROBE_TEXT = f" One,\ttwo's  three3\r\n\v\fFOUR?! {_LETTERS} " + " ".join(
    f"Word{suffix}" for suffix in _WORD_ENDINGS
)
_WORD_CACHE_SIZE = 250_000


class BatchEncoder:
    """A tokenizer loaded from its JSON definition, with special tokens, truncation and padding disabled.

    If the tokenizer ignores case and whitespace, texts can be encoded word by word, and a simple word's letters and
    suffix can be encoded separately. Each distinct part is then encoded once per batch. The letters go directly to
    the tokenizer's model, and their ids are cached. This fast path gives the same ids several times faster. It is
    enabled only if it matches full encoding on a probe text; otherwise every text is encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        self.encode: Callable[[pa.Array], pa.ListArray] = self._encode_whole
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        can_split_words = all(
            token[0] in _WORD_ENDINGS and token.split() == [token]
            for token in added_tokens
        )
        if (
            tokenizer.normalizer is not None
            and tokenizer.pre_tokenizer is not None
            and can_split_words
        ):
            self._spelling = {
                ord(letter): self._spelt_for_model(letter) for letter in _LETTERS
            }
            if self._encode_by_word(pa.array([_PROBE_TEXT])).equals(
                self._encode_whole(pa.array([_PROBE_TEXT]))
            ):
                self.encode = self._encode_by_word

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return _to_list_array(
            [
                _pack_ids(encode([text.as_py()], add_special_tokens=False)[0].ids)
                for text in texts
            ]
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        return _concat_lists(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
            words.offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        letters = pc.ascii_rtrim(words, _WORD_ENDINGS)
        suffix = pc.utf8_ltrim(words, _LETTERS)
        is_simple = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(suffix)),
            pc.binary_length(words),
        )
        heads = pc.utf8_lower(pc.if_else(is_simple, letters, "")).dictionary_encode()
        tails = pc.if_else(is_simple, suffix, words).dictionary_encode()
        parts = pa.concat_arrays(
            [
                self._encode_letters(heads.dictionary),
                self._encode_whole(tails.dictionary),
            ]
        )
        order = np.column_stack(
            [heads.indices.to_numpy(), tails.indices.to_numpy() + len(heads.dictionary)]
        ).ravel()
        return _concat_lists(
            parts.take(order), pa.array(np.arange(0, len(order) + 1, 2))
        )

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        cache = self._remembered
        words = words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, words))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            tokens = tokenize(
                word if word.isascii() else word.translate(self._spelling)
            )
            encoded[index] = _pack_ids([token.id for token in tokens])
        # Frequent words appear early, so a full cache stops accepting entries instead of evicting them.
        if len(cache) < _WORD_CACHE_SIZE:
            cache.update(zip(words, encoded))
        return _to_list_array(encoded)

    def _spelt_for_model(self, letter: str) -> str:
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            self._tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(part for part, _ in parts)


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _to_list_array(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.uint32))


def _concat_lists(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
