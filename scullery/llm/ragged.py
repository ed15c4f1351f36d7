"""Ragged arrays: variable-length sequences in one flat array, for vectorized processing of text batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, counts_to_offsets(lengths))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype),
            np.fromiter(map(len, rows), np.int64),
        )

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each given position in the flat array."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an array aligned with ``values``."""
        totals = np.zeros(len(self), np.result_type(per_value, np.int64))
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            per_value, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return a ragged array with one row per ``[start, end)`` range of ``values``."""
        return Ragged.of_lengths(
            self.values[concat_ranges(starts, ends - starts)], ends - starts
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return self.slices(self.offsets[row_indices], self.offsets[row_indices + 1])

    def parts(self, max_values: int) -> Iterator["Ragged"]:
        """Yield chunks of whole rows with at most ``max_values`` values. A longer row gets its own chunk."""
        start_row = 0
        while start_row < len(self):
            end_row = max(
                start_row + 1, self.row_at(self.offsets[start_row] + max_values)
            )
            offsets = self.offsets[start_row : end_row + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            start_row = end_row

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array of each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``counts``, followed by the total."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges of a flat array that belong to the same row."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    row_ids = row_ids[order]
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts[1:] > ends[:-1]) | (row_ids[1:] != row_ids[:-1])
    return starts[is_new_range], ends[np.roll(is_new_range, -1)], row_ids[is_new_range]


def factorize_keys(*keys: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each distinct key combination. Keys must be small non-negative integers."""
    combined = keys[0].astype(np.int64)
    for key in keys[1:]:
        radix = int(key.max(initial=0)) + 1
        if (int(combined.max(initial=0)) + 1) * radix >= 2**63:
            combined = factorize_keys(combined)
        combined = combined * radix + key
    return pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each byte range as a signed integer."""
    raw = data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = (
        hash_fn(raw[start:end], seed)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_list_array(items: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
