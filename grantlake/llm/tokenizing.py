"""Text encoding with a ``tokenizers`` vocabulary file, caching the token ids of each word."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# The word cache is cleared when it exceeds this many entries.
REMEMBERED_WORDS = 1 << 20
WORDS_PER_CALL = 1024

# Separates words in one tokenizer call. If a word contains its token, each is encoded separately.
WORD_SEPARATOR = "~"


class TextEncoder:
    """Encodes text like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Set ``by_word`` only if the tokenizer drops ASCII whitespace and no token spans it, as with
    vocabularies that use end-of-word markers. A text's ids are then its words' ids concatenated.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._divider = self._ids(WORD_SEPARATOR)
        self.forget()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the uint32 token ids of each UTF-8 text."""
        if not self._by_word:
            return [self._ids(text.decode()) for text in texts]
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        distinct = words.flatten().dictionary_encode()
        encoded = self._recall(distinct.dictionary).take(distinct.indices)
        offsets = encoded.offsets.to_numpy()[words.offsets.to_numpy()]
        return np.split(encoded.flatten().to_numpy(), offsets[1:-1])

    def forget(self) -> None:
        """Clear the word cache and release its memory, since workers are reused across tasks."""
        self._words = pa.array([], pa.string())
        self._encoded = pa.array([], pa.list_(pa.uint32()))
        pa.default_memory_pool().release_unused()

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self.forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            uncached.slice(i, WORDS_PER_CALL)
            for i in range(0, len(uncached), WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, uncached])
        self._encoded = pa.concat_arrays(
            [self._encoded, *map(self._encode_words, batches)]
        )
        return self._encoded.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.to_numpy(zero_copy_only=False)
        ids = self._ids(f" {WORD_SEPARATOR} ".join(words))
        separator_indices = np.flatnonzero(np.isin(ids, self._divider))
        if len(self._divider) != 1 or len(separator_indices) != len(words) - 1:
            return pa.array([self._ids(word) for word in words], self._encoded.type)
        offsets = np.r_[0, np.r_[separator_indices, len(ids)] - np.arange(len(words))]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, separator_indices)
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )
