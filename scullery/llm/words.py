"""Split a batch of texts into words and process each distinct word only once."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np

from scullery.llm.ragged import Ragged, factorize_keys


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters A-Z in a byte array."""
    return data | ((data >= 0x41) & (data <= 0x5A)).view(np.uint8) << 5


def byte_counts(texts: Ragged) -> np.ndarray:
    """Return a histogram of the 256 byte values for each text."""
    counts = np.zeros((len(texts), 256), np.int64)
    for row, (start, end) in enumerate(pairwise(texts.offsets.tolist())):
        counts[row] = np.bincount(texts.values[start:end], minlength=256)
    return counts


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. ``starts`` has one row per text with each word's byte offset in the batch."""

    starts: Ragged
    spellings: Ragged

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray | None = None) -> "Words":
        """Split texts into contiguous runs of bytes selected by ``word_mask``, which defaults to non-whitespace."""
        is_word = ~is_space(texts.values) if word_mask is None else word_mask
        is_continuation = np.zeros(len(is_word) + 1, bool)
        is_continuation[1:-1] = is_word[1:] & is_word[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(is_word & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word & ~is_continuation[1:]) + 1
        word_bytes = Ragged.of_lengths(texts.values[is_word], ends - starts)
        return cls(Ragged(starts, np.searchsorted(starts, texts.offsets)), word_bytes)

    def coded(self) -> tuple[Ragged, np.ndarray]:
        """Dictionary-encode the words, returning each text's indices and the batch's distinct words as ``bytes``."""
        encoded = self.spellings.to_binary().dictionary_encode()
        codes = Ragged(encoded.indices.to_numpy().astype(np.int64), self.starts.offsets)
        return codes, encoded.dictionary.to_numpy(zero_copy_only=False)


def repeated_ngram_mask(codes: Ragged, ngram_size: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    text_indices = codes.owners()
    num_windows = max(0, len(codes.values) - ngram_size + 1)
    starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[ngram_size - 1 :]
    )
    ngram_ids = factorize_keys(
        text_indices[starts],
        *(codes.values[starts + offset] for offset in range(ngram_size))
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(text_indices), bool)
    for offset in range(ngram_size):
        mask[repeated_starts + offset] = True
    return mask


class WordCache:
    """Caches a row of integers per word. When full, evicts the newer half, since common words are seen early."""

    def __init__(
        self, compute: Callable[[list[str]], Ragged], max_bytes: int = 96 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._rows: dict[bytes, int] = {}
        self._table = compute([])

    def look_up(self, words: np.ndarray) -> Ragged:
        """Return the row for each word, computing it on a cache miss. ``words`` must be distinct."""
        while self._estimated_bytes() > self._max_bytes:
            self._halve()
        row_indices = np.fromiter(
            map(self._rows.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(self._table) + np.arange(len(misses))
        new_rows = self._compute(
            [word.decode(errors="replace") for word in words[misses]]
        )
        self._table = Ragged.stack([self._table, new_rows])
        self._rows.update(zip(words[misses], row_indices[misses].tolist()))
        return self._table.take(row_indices)

    def _estimated_bytes(self) -> int:
        return 140 * len(self._rows) + 2 * self._table.values.nbytes

    def _halve(self) -> None:
        new_size = len(self._rows) // 2
        while len(self._rows) > new_size:
            self._rows.popitem()
        self._table = Ragged(
            self._table.values[: self._table.offsets[new_size]],
            self._table.offsets[: new_size + 1],
        )
