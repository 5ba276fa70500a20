"""Views of an Arrow batch of texts as flat arrays of bytes and words, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_LETTER_OR_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)


def slice_by_bytes(texts: pa.Array, text_bytes: int = 1024 * 1024) -> Iterator[slice]:
    """Cut a batch into runs of rows with about so many bytes of text, which bounds the memory of the work on them.

    Afterwards freed memory goes back to the system, since a worker outlives its task and would otherwise sit on it.
    """
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64)
    cuts = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // text_bytes)) + 1
    ).tolist()
    yield from map(slice, [0, *cuts], [*cuts, len(texts)])
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_padded_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each between ``before`` and ``after``, and the offsets that part them. Null is empty."""
    parts = (pa.scalar(before), texts.fill_null("").cast(pa.binary()), pa.scalar(after))
    _, offsets, data = pc.binary_join_element_wise(*parts, b"").buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return np.frombuffer(data, np.uint8, bounds[-1]), bounds


def bytes_to_texts(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The texts between consecutive offsets of UTF-8 bytes."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lower-case the texts and turn ASCII digits, punctuation and control characters into spaces."""
    data, bounds = to_padded_bytes(pc.utf8_lower(texts))
    return bytes_to_texts(data.tobytes().translate(_LETTER_OR_SPACE), bounds)


def group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each element's group, and its place within it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


class WordStarts:
    """Where the words of some texts begin. A word is anything between ASCII white space.

    ``data`` holds the texts, each followed by a space and parted by ``bounds``. Words are numbered through all
    texts: text ``i`` has the ``counts[i]`` words from ``firsts[i]`` on, and word ``j`` begins at ``starts[j]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = to_padded_bytes(texts, after=b" ")
        self.blank = (self.data == SPACE) | (
            (self.data >= ord("\t")) & (self.data <= ord("\r"))
        )
        self.starts = np.flatnonzero(~self.blank & np.roll(self.blank, 1))
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.firsts)


class Words:
    """The words of some texts with one space after each, numbered as in :class:`WordStarts`."""

    def __init__(self, texts: pa.Array):
        found = WordStarts(texts)
        spaced = np.maximum(found.data, found.blank * np.uint8(SPACE))[
            ~(found.blank & np.roll(found.blank, 1))
        ]
        self.firsts = found.firsts
        self.counts = found.counts
        self._spaced = spaced.tobytes()
        self._offsets = np.concatenate([[0], np.flatnonzero(spaced == SPACE) + 1])

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number among the distinct words, and these."""
        encoded = bytes_to_texts(self._spaced, self._offsets).dictionary_encode()
        return np.asarray(encoded.indices), pc.ascii_rtrim(encoded.dictionary, " ")

    def phrases(self, first: np.ndarray, length: np.ndarray) -> list[bytes]:
        """The ``length`` words from word ``first`` on, joined by spaces, as UTF-8."""
        spaced = self._spaced
        begins = self._offsets[first]
        ends = self._offsets[first + length] - 1
        return [spaced[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())]
