"""Words of whole texts as flat arrays, for vectorised work inside tasks.

A word is a maximal run of characters other than the six ASCII white-space
characters. Texts arrive in Arrow batches of any size and are cut into slices of a
few megabytes, so a task's memory does not depend on the batch size; only a single
text longer than that makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """text: UTF-8 bytes with one space behind each word. starts: the first byte of each
    word, and the end of text. first: the first word of each row, and the number of words."""

    text: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def values(self) -> pa.Array:
        """Each word with the space behind it, without a copy."""
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1,
                                     [None, pa.py_buffer(self.starts), pa.py_buffer(self.text)])

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal for equal words, and the distinct words."""
        coded = self.values().dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text, null counting as empty; lower changes A-Z only."""
    empty, space = pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary())
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), empty), empty, space)
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    space = SPACE[data]
    after_space = np.concatenate(([True], space[:-1]))[:len(data)]
    begins = np.flatnonzero(~space & after_space)
    first = np.searchsorted(begins, offsets - offsets[0])
    kept = ~space | ~after_space
    text = data[kept]
    text[space[kept]] = 32
    if lower:
        text = LOWER[text]
    starts = np.concatenate((np.cumsum(kept)[begins] - 1, [len(text)])).astype(np.int64)
    return Words(text, starts, first.astype(np.int64))


def slices(batches: Iterable[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of a slice stay within size, or are a single one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths.astype(np.int64))
        begin = 0
        while begin < len(total):
            done = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, done + size, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


POWERS = np.multiply.accumulate(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty value of a large binary array, the same in every task."""
    if not len(values):
        return np.zeros(0, np.uint64)
    starts = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2], np.uint8)[starts[0]:starts[-1]]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    return mixed(np.add.reduceat((data + np.uint64(1)) * POWERS[place % len(POWERS)], starts[:-1]))
