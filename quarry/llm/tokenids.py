"""Token ids of whole texts, worked out once for each different piece of text.

A text is cut where its tokenizer never joins what stands on both sides. Each different piece is
encoded once while the cache has room, and a text's ids are those of its pieces. A full stop or comma
that ends a word is a piece of its own, which saves most of the different pieces. Pieces are told apart by
64-bit hashes of their exact bytes.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from quarry.llm.wordarrays import TextBlock, Words, text_blocks

CACHED_PIECES = 1_000_000
BLOCK_BYTES = (1 << 20) - 1

_JOINED = 1_000
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".,")] = True


class PieceTokenizer:
    """Encodes texts by their pieces. Subclasses say where to cut and how ids show where a piece begins."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._vocabulary = self._tokenizer.get_vocab()
        self._forget()

    def _cut(self, block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every piece, in order."""
        raise NotImplementedError

    def _line(self, pieces: list[str]) -> str:
        """One text that holds the pieces as they stand in texts."""
        raise NotImplementedError

    def _can_join(self, piece: str) -> bool:
        raise NotImplementedError

    def _heads(self, ids: np.ndarray) -> np.ndarray:
        """Places of the ids that begin a piece of a line."""
        raise NotImplementedError

    def _marked(self, marked) -> np.ndarray:
        """For every id, whether its token is marked."""
        found = np.zeros(max(self._vocabulary.values()) + 1, bool)
        found[[i for token, i in self._vocabulary.items() if marked(token)]] = True
        return found

    def _forget(self) -> None:
        self._known, self._place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces. Those that can be joined go in as long lines, which are split by their ids."""
        joined, alone = [], []
        for at, piece in enumerate(pieces):
            (joined if self._can_join(piece) else alone).append(at)
        order, ids, counts = [], [], []
        for at in range(0, len(joined), _JOINED):
            line = joined[at : at + _JOINED]
            found = self._tokenizer.encode_batch_fast([self._line([pieces[k] for k in line])], add_special_tokens=False)[0].ids
            heads = self._heads(np.array(found, np.uint32))
            if len(heads) == len(line):
                order += line
                ids.append(found)
                counts.append(np.diff(heads, append=len(found)))
            else:
                alone += line
        each = [e.ids for e in self._tokenizer.encode_batch_fast([pieces[k] for k in alone], add_special_tokens=False)]
        keys = keys[np.array(order + alone, np.int64)]
        places = np.arange(len(keys)) + len(self._bounds) - 1
        lengths = np.concatenate((*counts, [len(x) for x in each])).astype(np.int64)
        self._bounds = np.concatenate((self._bounds, np.cumsum(lengths) + self._bounds[-1]))
        self._ids = np.concatenate((self._ids, *(np.array(x, np.uint32) for x in ids), np.fromiter(chain.from_iterable(each), np.uint32)))
        known = np.concatenate((self._known, keys))
        by_key = np.argsort(known, kind="stable")
        self._known, self._place = known[by_key], np.concatenate((self._place, places))[by_key]

    def _block(self, block: TextBlock, end_id: int) -> list[np.ndarray]:
        words = Words(block, fold_case=False)
        start, end, row = self._cut(block, words)
        which, keys = pd.factorize(words.hashes(start, end))
        first = np.zeros(len(keys), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        if len(self._known):
            new = self._known[np.minimum(np.searchsorted(self._known, keys), len(self._known) - 1)] != keys
        else:
            new = np.ones(len(keys), bool)
        if new.any():
            raw = block.data.tobytes()
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        place = self._place[np.searchsorted(self._known, keys)][which]
        begins = self._bounds[place]
        counts = self._bounds[place + 1] - begins
        done = np.cumsum(counts)
        ids = self._ids[np.arange(done[-1] if len(done) else 0) + np.repeat(begins - done + counts, counts)]
        totals = np.bincount(row, counts, minlength=len(block)).astype(np.int64)
        return [np.append(part, np.uint32(end_id)) for part in np.split(ids, np.cumsum(totals)[:-1])]

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """The ids of each text, with ``end_id`` after them."""
        found = []
        for block in text_blocks(texts, BLOCK_BYTES):
            if len(self._known) > CACHED_PIECES:
                self._forget()
            found += self._block(block, end_id)
        return found


class WordTokenizer(PieceTokenizer):
    """For tokenizers that drop white space, mark word ends and never join letters with marks."""

    def __init__(self, path: str):
        super().__init__(path)
        self._ends_word = self._marked(lambda token: token.endswith("</w>"))

    def _cut(self, block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marked = _before_stop(block.data, words)
        stop, ends = words.end[marked] - 1, words.end.copy()
        ends[marked] -= 1
        # A stop comes right after its word: it sorts behind it by where it starts.
        start, end = np.concatenate((words.start, stop)), np.concatenate((ends, words.end[marked]))
        row, order = np.concatenate((words.row, words.row[marked])), np.argsort(start, kind="stable")
        return start[order], end[order], row[order]

    def _line(self, pieces: list[str]) -> str:
        return " ".join(pieces)

    def _can_join(self, piece: str) -> bool:
        return piece.isalpha()

    def _heads(self, ids: np.ndarray) -> np.ndarray:
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return np.concatenate(([0], ends[:-1])) if len(ends) and ends[-1] == len(ids) else ends[:0]


class SpacedTokenizer(PieceTokenizer):
    """For byte-level tokenizers that keep white space and put a space at the front of the word after it.

    A piece is a word with the white space before it. Their patterns look at white space as a whole, so a
    text isn't cut between white space of ASCII and other white space.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._spaced = self._marked(lambda token: token.startswith("Ġ"))  # how the vocabulary writes a space

    def _cut(self, block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ends = words.end[~_ends_in_wide_space(block.data, words.end)]
        bounds = np.sort(np.concatenate((block.offsets, ends, words.end[_before_stop(block.data, words)] - 1)))
        bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        return bounds[:-1], bounds[1:], np.searchsorted(block.offsets, bounds[:-1], "right") - 1

    def _line(self, pieces: list[str]) -> str:
        return "".join(pieces)

    def _can_join(self, piece: str) -> bool:
        return piece[0] == " " and piece.count(" ") == 1 and not piece[-1].isspace()

    def _heads(self, ids: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self._spaced[ids])


def _before_stop(data: np.ndarray, words: Words) -> np.ndarray:
    """Numbers of the words that end in a plain letter or digit and one full stop or comma."""
    stop = words.end - 1
    return np.flatnonzero(_STOPS[data[stop]] & (stop > words.start) & _ALNUM[data[np.maximum(stop - 1, 0)]])


def _ends_in_wide_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the bytes before each end are white space outside ASCII.

    In UTF-8 these are C2 85, C2 A0, E1 9A 80, E2 80 80 to 8A, E2 80 A8, A9 and AF, E2 81 9F and E3 80 80.
    """
    last, middle, first = (data[np.maximum(ends - k, 0)] for k in (1, 2, 3))
    two = (middle == 0xC2) & np.isin(last, [0x85, 0xA0])
    general = (first == 0xE2) & (middle == 0x80) & ((last <= 0x8A) | np.isin(last, [0xA8, 0xA9, 0xAF]))
    others = ((first == 0xE1) & (middle == 0x9A) | (first == 0xE3) & (middle == 0x80)) & (last == 0x80)
    return (ends >= 2) & two | (ends >= 3) & (general | others | (first == 0xE2) & (middle == 0x81) & (last == 0x9F))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@lru_cache(maxsize=2)
def spaced_tokenizer(path: str) -> SpacedTokenizer:
    return SpacedTokenizer(path)
