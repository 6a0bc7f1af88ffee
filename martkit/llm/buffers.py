"""NumPy views of Arrow batches, chunked so task working memory does not grow with text length."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20


@dataclass(frozen=True)
class CharacterWindow:
    """A contiguous range of characters from a batch of texts.

    `positions` holds each character's byte offset in the batch. `text_starts` holds the character
    index of each text that starts in the window, beginning with row `first_row`. Empty texts
    produce duplicate start indices.
    """

    code_points: np.ndarray
    positions: np.ndarray
    first_row: int
    text_starts: np.ndarray
    is_last: bool


@dataclass(frozen=True)
class Texts:
    """Strings stored in a contiguous buffer: string n is `data[offsets[n]:offsets[n + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, bounds: np.ndarray) -> pa.Array:
        """Return zero-copy byte slices between consecutive `bounds`."""
        buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)

    def windows(self, size: int = WINDOW_BYTES) -> Iterator[CharacterWindow]:
        """Decode valid UTF-8 in windows of about `size` bytes, regardless of text boundaries."""
        start = 0
        while start < len(self.data):
            end = min(start + size, len(self.data))
            while end < len(self.data) and _is_continuation_byte(self.data[end]):
                end += 1
            chunk = self.data[start:end]
            code_points = np.frombuffer(str(chunk, "utf-8").encode("utf-32-le"), "<u4")
            positions = start + np.flatnonzero(~_is_continuation_byte(chunk))
            first_row, end_row = np.searchsorted(self.offsets, [start, end])
            text_starts = np.searchsorted(positions, self.offsets[first_row:end_row])
            yield CharacterWindow(
                code_points, positions, first_row, text_starts, end == len(self.data)
            )
            start = end


def _is_continuation_byte(byte):
    return byte & 0xC0 == 0x80


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most WINDOW_BYTES of `column`; an oversized row gets its own batch."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            Texts.of(batch[column]).offsets, WINDOW_BYTES
        ):
            yield batch.slice(start, end - start)


def split_ranges_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield item ranges totalling at most `max_size`; an oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (n, k) with k < counts[n] as two parallel arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(counts)[group_indices],
    )


def prefix_scan(
    items: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive scan of `items` with an associative, vectorised `combine(left, right)`.

    Uses the work-efficient parallel scan: about 2 * len(items) operations at logarithmic depth.
    """
    if len(items) < 2:
        return items
    pair_prefixes = prefix_scan(combine(items[:-1:2], items[1::2]), combine)
    prefixes = np.empty_like(items)
    prefixes[0], prefixes[1::2] = items[0], pair_prefixes
    prefixes[2::2] = combine(pair_prefixes[: (len(items) - 1) // 2], items[2::2])
    return prefixes


def all_unicode_characters() -> pa.Array:
    """Return one string per code point for building lookup tables. Surrogates map to U+FFFD."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    bounds = np.append(np.flatnonzero(~_is_continuation_byte(data)), len(data))
    return Texts(data, bounds).slices(bounds).cast(pa.large_string())
