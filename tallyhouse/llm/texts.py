"""Text batches backed by a single byte buffer, for vectorised splitting and hashing of words and lines."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    sizes_to_bounds,
    run_start_mask,
    combine_hashes,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
    row_sums,
)

# Word separators: either ASCII whitespace or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LANE = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE + 1)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each terminated by a newline. Text `i` starts at byte offset `bounds[i]`."""

    buffer: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Iterable[str | None]) -> Texts:
        """Build a batch from the given texts, treating nulls as empty strings."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        encoded = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so that eight-byte reads of the last word stay in bounds.
        buffer = b"\n".join([*encoded, b" " * _LANE])
        return cls(
            buffer,
            sizes_to_bounds(np.array([len(text) + 1 for text in encoded], np.int64)),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        """The buffer as an array of bytes."""
        return np.frombuffer(self.buffer, np.uint8)

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased. Byte offsets are unchanged."""
        return Texts(self.buffer.lower(), self.bounds)

    def flags(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that are in `byte_values`."""
        table = np.zeros(256, np.uint8)
        table[list(byte_values)] = 1
        return np.frombuffer(self.buffer.translate(table.tobytes()), bool)

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `byte_values`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.flags(byte_values)), self.bounds)
        )

    def whole(self) -> Spans:
        """Return each text as a single span."""
        return Spans(self, self.bounds[:-1], self.bounds[1:] - 1)

    def words(self, separators: bytes = WHITE_SPACE) -> Spans:
        """Split the texts into non-empty words on `separators`, which must include space and newline."""
        boundaries = np.flatnonzero(np.diff(self.flags(separators), prepend=True))
        return Spans(self, boundaries[0::2].copy(), boundaries[1::2].copy())

    def plain_words(self) -> Spans:
        """Lowercase ASCII letters and split the texts into words on non-alphanumeric ASCII bytes."""
        return self.lower().words(NOT_ALPHANUMERIC)

    def lines(self) -> Spans:
        """Split the texts on newlines, keeping empty lines."""
        ends = np.flatnonzero(self.codes == ord("\n"))
        return Spans(self, np.concatenate(([0], ends + 1))[:-1], ends)


@dataclass(frozen=True)
class Spans:
    """Ordered substrings of a text batch, such as its words, stored as byte offsets into its buffer."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Row bounds, such that text `i` contains spans `bounds[i]:bounds[i + 1]`."""
        return np.searchsorted(self.starts, self.texts.bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return bounds_to_row_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's full contents."""
        buffer = self.texts.buffer
        sizes = self.ends - self.starts
        lanes = np.ndarray(len(buffer) - _LANE + 1, "<u8", buffer, strides=(1,))
        hash_sums = mix64(lanes[self.starts] & _LANE_MASKS[np.minimum(sizes, _LANE)])
        long_spans = np.flatnonzero(sizes > _LANE)
        extra_lane_counts = (sizes[long_spans] - 1) // _LANE
        offsets = (
            concat_ranges(np.ones_like(extra_lane_counts), extra_lane_counts) * _LANE
        )
        lane_sizes = np.minimum(
            np.repeat(sizes[long_spans], extra_lane_counts) - offsets, _LANE
        )
        lane_values = (
            lanes[np.repeat(self.starts[long_spans], extra_lane_counts) + offsets]
            & _LANE_MASKS[lane_sizes]
        )
        hash_sums[long_spans] += row_sums(
            combine_hashes(mix64(lane_values), offsets),
            sizes_to_bounds(extra_lane_counts),
        )
        return combine_hashes(hash_sums, sizes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` spans that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def contents(self) -> pa.LargeBinaryArray:
        """Return the bytes of each span."""
        offsets = np.append(
            np.column_stack((self.starts, self.ends)).ravel(), len(self.texts.buffer)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.buffer)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return spans_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end index of each run of spans selected by `mask` within one text."""
        run_starts = np.flatnonzero(run_start_mask(mask, self.owners))
        return (
            run_starts[mask[run_starts]],
            np.append(run_starts, len(self))[1:][mask[run_starts]],
        )

    def cut(self, mask: np.ndarray) -> pa.StringArray:
        """Return the texts without the spans selected by `mask` or the gaps between adjacent selected spans."""
        run_starts, run_ends = self.stretches(mask)
        keep_starts = np.sort(
            np.concatenate((self.texts.bounds[:-1], self.ends[run_ends - 1]))
        )
        keep_ends = np.sort(
            np.concatenate((self.starts[run_starts], self.texts.bounds[1:] - 1))
        )
        data = b"".join(
            self.texts.buffer[start:end]
            for start, end in zip(keep_starts.tolist(), keep_ends.tolist())
        )
        offsets = sizes_to_bounds(keep_ends - keep_starts)[
            np.searchsorted(keep_starts, self.texts.bounds)
        ].astype(np.int32)
        return pa.Array.from_buffers(
            pa.string(),
            len(self.texts),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
