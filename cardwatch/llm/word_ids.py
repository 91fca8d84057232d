"""Token ids of many texts for byte-level tokenizers, each distinct word encoded once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwatch.llm.token_counts import load_tokenizer

# Between a visible character and a space before another, such a tokenizer always splits.
_SAFE = re.compile(r"(?<=\S)(?= \S)")
# The sign that stands for a space in the vocabulary of byte-level tokenizers.
_SPACE = "Ġ"
_ID_BYTES = 4
# Words encoded in one call.
_WORDS = 1 << 15
# Bytes of words and their ids after which a Python worker starts afresh.
_REMEMBERED = 1 << 24


class WordIds:
    """Ids as little-endian unsigned 32-bit numbers, equal to those of the whole text encoded at once.

    For tokenizers whose splitting keeps one space with the word behind it and
    that change no characters first (the usual byte-level BPE).
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self._forget()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith(_SPACE) for i in range(size)])

    def _forget(self) -> None:
        self.words, self.coded = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _learn(self, words: pa.Array) -> pa.Array:
        """The ids of new words, each with a space before it.

        They are encoded in long lines: the tokens that start with a space tell the words apart.
        """
        known = words.to_pylist()
        lines = (" " + " ".join(known[at : at + _WORDS]) for at in range(0, len(known), _WORDS))
        ids = np.concatenate([self._ids([line])[0] for line in lines])
        return _binaries(ids, np.append(np.flatnonzero(self.opens[ids]), len(ids)))

    def _ids(self, parts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in encoded]

    def _has_special(self, strings: pa.Array) -> np.ndarray:
        found = np.zeros(len(strings), dtype=bool)
        for special in self.special:
            found |= pc.match_substring(strings, special).to_numpy(zero_copy_only=False)
        return found

    def _careful(self, text: str) -> bytes:
        """The ids of a text with runs of white space or special strings: split only where that is safe."""
        parts = [text] if any(special in text for special in self.special) else _SAFE.split(text)
        return np.concatenate(self._ids(parts)).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, whole; an empty or null text has none."""
        if not len(texts):
            return []
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        split = pc.split_pattern(texts, " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        words = split.flatten()
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        blank = pc.or_(pc.equal(distinct, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(distinct, 0, 1)))
        apart = ~(blank.to_numpy(zero_copy_only=False) | self._has_special(distinct))
        # Words that depend on their neighbours are looked up as any other word, and their texts encoded with care.
        distinct = pc.if_else(pa.array(apart), distinct, "x")
        if self.words.nbytes + self.coded.nbytes > _REMEMBERED:
            self._forget()
        places = pc.index_in(distinct, self.words)
        unknown = np.flatnonzero(places.is_null().to_numpy(zero_copy_only=False))
        places = pc.fill_null(places, 0).to_numpy().copy()
        known = self.coded
        if len(unknown):
            new = distinct.take(pa.array(unknown)).dictionary_encode()
            numbers = new.indices.to_numpy()
            learned = self._learn(new.dictionary)
            places[unknown] = len(known) + numbers
            known = pa.concat_arrays([known, learned])
            # Most words are rare: only those met again are worth remembering, as every call searches the memory.
            uses = np.bincount(coded.indices.to_numpy(), minlength=len(distinct))[unknown]
            often = pa.array(np.bincount(numbers, uses) > 1)
            self.words = pa.concat_arrays([self.words, new.dictionary.filter(often)])
            self.coded = pa.concat_arrays([self.coded, learned.filter(often)])
        # A text's first word has no space before it.
        firsts = self._ids(words.take(pa.array(bounds[:-1])).to_pylist())
        firsts = _binaries(np.concatenate(firsts), np.cumsum([0, *map(len, firsts)]))
        table = pa.concat_arrays([known.take(pa.array(places)), firsts])
        codes = coded.indices.to_numpy().copy()
        codes[bounds[:-1]] = len(distinct) + np.arange(len(texts))
        ids = table.take(pa.array(codes))
        apart = np.concatenate([apart, np.ones(len(texts), dtype=bool)])[codes]
        whole = np.logical_and.reduceat(apart, bounds[:-1]) & ~self._has_special(texts)
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[bounds].tolist()
        data = memoryview(ids.buffers()[2])
        return [
            bytes(data[ends[i] : ends[i + 1]]) if whole[i] else self._careful(texts[i].as_py())
            for i in range(len(texts))
        ]


def _binaries(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The ids from each start to the next as one binary value."""
    buffers = [None, pa.py_buffer(starts.astype(np.int64) * _ID_BYTES), pa.py_buffer(ids)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, buffers)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The word memory of a Python worker, which serves one task after another."""
    return WordIds(path)
