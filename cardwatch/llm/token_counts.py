"""Exact token counts of whole texts, huge ones included, with a bounded amount of text encoded at once.

A huge text is encoded in overlapping chunks with offsets. Two neighbouring
chunks are spliced at a boundary that both encodings share and that follows
white space: the tokenizer's splitting never crosses white space, so from such
a boundary on the encoding depends only on the text behind it. Where the overlap
holds no such boundary, it is widened until it does or reaches the text's end.
Shorter texts are counted word by word; a word met before is looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import tidy

# Characters encoded at once, and the first overlap of neighbouring chunks.
CHUNK = 1 << 15
OVERLAP = 1 << 9
# Bytes of remembered words, about, after which a Python worker starts afresh.
_REMEMBERED = 1 << 28
_WORD_BYTES = 150


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a .json file, loaded once in each Python worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _starts(tokenizer, text: str, at: int, end: int) -> np.ndarray:
    """Offsets in ``text`` at which the tokens of text[at:end] start."""
    encoded = tokenizer.encode(text[at:end], add_special_tokens=False)
    return np.array([start for start, _ in encoded.offsets], dtype=np.int64) + at


def count_spliced(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in overlapping chunks of about ``chunk`` characters.

    Equal to the length of one encoding of the whole text, for tokenizers that
    split at white space and drop it.
    """
    total, begin = 0, 0
    end = min(len(text), chunk)
    left = _starts(tokenizer, text, 0, end)
    while end < len(text):
        width = overlap
        while True:
            start = max(begin, end - width)
            reach = min(len(text), start + max(chunk, 2 * width))
            right = _starts(tokenizer, text, start, reach)
            shared = np.intersect1d(left[left > start], right[right < end])
            stable = [p for p in shared.tolist() if text[p - 1] in " \n"]
            if stable or start == begin:
                break
            width *= 2
        # Without a stable boundary the chunk was encoded again from its own start, only longer.
        splice = stable[len(stable) // 2] if stable else begin
        total += int((left < splice).sum())
        begin, end, left = splice, reach, right[right >= splice]
    return total + len(left)


class WordCounts:
    """Tokens of short texts as the sum over their words, each distinct word encoded once."""

    def __init__(self, tokenizer):
        self.tokenizer, self.known, self.held = tokenizer, {"": 0}, 0

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. White space is dropped by the tokenizer and always splits."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if self.held > _REMEMBERED:
            self.known, self.held = {"": 0}, 0
        new = list(set().union(*words) - self.known.keys())
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, (len(e.ids) for e in encoded)))
        self.held += sum(map(len, new)) + _WORD_BYTES * len(new)
        return [sum(map(self.known.__getitem__, of)) for of in words]


@lru_cache(maxsize=1)
def word_counts(path: str) -> WordCounts:
    """The word memory of a Python worker, which serves one task after another."""
    return WordCounts(load_tokenizer(path))


def count_tokens(docs: DataFrame, text: str, tokenizer_path: str, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    One row for each row of ``docs``; a null text counts as empty. Special
    strings inside a text count as the tokenizer's special tokens; no begin or
    end token is added. ``tokenizer_path`` names a .json file, present on every
    executor, whose tokenizer drops white space.
    """
    chosen = docs.select(*keep, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                         F.col(text).alias("__text"))
    names = chosen.columns[:-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        words = word_counts(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [t or "" for t in part.column(len(names)).to_pylist()]
                tokens = words.count([t if len(t) <= CHUNK else "" for t in texts])
                tokens = [count_spliced(tokenizer, t) if len(t) > CHUNK else n for t, n in zip(texts, tokens)]
                columns = [part.column(i) for i in range(len(names))]
                yield pa.record_batch([*columns, pa.array(tokens, pa.int64())], [*names, "n_tokens"])

    return chosen.mapInArrow(tidy(count), chosen.select(names).schema.add("n_tokens", "long"))
