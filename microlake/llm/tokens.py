"""Turn texts into token ids inside Spark tasks, with each distinct word encoded once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words remembered between batches. Beyond them, words are encoded again in each batch.
KEPT_WORDS = 1 << 20


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every stretch, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class TextEncoder:
    """Ids of texts by a tokenizer file.

    With ``words_apart``, texts are cut at white space and each distinct word is encoded once. That
    gives the same ids only for tokenizers that drop white space; leave it off for others.
    """

    def __init__(self, file: str, words_apart: bool) -> None:
        # Spark runs a task on every core, so the tokenizer needs no threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(file)
        self._words_apart = words_apart
        self._words = pa.array([], pa.string())
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has. NULL has none."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._words_apart:
            cut = pc.ascii_split_whitespace(texts)
            words, held = cut.flatten(), pc.list_value_length(cut).to_numpy()
        else:
            words, held = texts, np.ones(len(texts), np.int64)
        words = words.dictionary_encode()
        place = pc.index_in(words.dictionary, value_set=self._words)
        new = words.dictionary.filter(pc.is_null(place))
        found = self._tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)
        found = [word.ids for word in found]
        lengths = np.concatenate([self._lengths, np.fromiter(map(len, found), np.int64, len(found))])
        flat = np.fromiter((i for word in found for i in word), np.uint32)
        ids = np.concatenate([self._ids, flat])

        missing = pc.is_null(place).to_numpy(zero_copy_only=False)
        place = place.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        place[missing] = len(self._words) + np.arange(len(new))
        if self._words_apart and len(lengths) <= KEPT_WORDS:
            self._words = pa.concat_arrays([self._words, new])
            self._lengths, self._ids = lengths, ids

        place = place[words.indices.to_numpy()]
        starts = np.cumsum(lengths) - lengths
        of_word = lengths[place]
        upto = np.concatenate([[0], np.cumsum(of_word)])
        bounds = upto[np.concatenate([[0], np.cumsum(held)])]
        return ids[spread(starts[place], of_word)], np.diff(bounds)


@lru_cache(maxsize=4)
def text_encoder(file: str, words_apart: bool) -> TextEncoder:
    """The encoder of a file, kept by a worker for its later tasks."""
    return TextEncoder(file, words_apart)
