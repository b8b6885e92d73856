"""Numbers for the words of whole texts, worked out once per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered between batches by one worker process. A full table is
#: emptied; results do not depend on it.
REMEMBERED = 400_000


class WordTable:
    """Turns each word into a list of numbers; words are separated by ASCII white space.

    ``encode`` takes a list of words and returns their numbers in a row, and
    how many each word has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.numbers = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A code for each word of all texts in a row, and where each text's begin. Codes hold until the next call."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.place) + len(words) > REMEMBERED:
            self._forget()
        fresh = [w for w in words if w not in self.place]
        if fresh:
            numbers, sizes = self.encode(fresh)
            self.place.update(zip(fresh, range(len(self.place), len(self.place) + len(fresh)), strict=True))
            self.numbers = np.concatenate([self.numbers, numbers.astype(np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        place = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        return place[coded.indices.to_numpy()], split.offsets.to_numpy().astype(np.int64)

    def expand(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all coded words in a row, and where each word's begin."""
        size = np.diff(self.starts)[codes]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[codes] - (ends - size), size)
        return self.numbers[at], np.concatenate([[0], ends])
