"""Token ids of many texts at once, through the tokenizers library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

from lakeward.llm.batches import ranges
from lakeward.llm.rolling import RollingHash

#: Different pieces remembered by one worker before it starts afresh, at about 40 bytes each.
MAX_PIECES = 3_000_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 13, 32])
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57))
_SOLID = ((_BYTES > 32) & (_BYTES < 127)) | (_BYTES >= 128)
#: Bytes that may end a space beyond ASCII, and those that may come before them in it.
_SPACE_END = np.isin(_BYTES, [*range(0x80, 0x8B), 0x8E, 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_SPACE_MIDDLE = np.isin(_BYTES, [0xC2, 0x80, 0x81, 0x9A, 0xA0])
_SPACE_LEAD = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The definition of tokenizer ``name``, from ``folder`` or from $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places to cut texts at without changing their tokens.

    Pre-tokenizers that split on white space and between letters and marks always end a
    token before a space that follows a visible character, before an ASCII mark that follows
    an ASCII letter, and around a single line feed between visible characters.
    """
    before = np.concatenate((data[:1], data[:-1]))
    earlier = np.concatenate((before[:1], before[:-1]))
    solid = _SOLID[before] & ~(_SPACE_END[before] & _SPACE_MIDDLE[earlier])
    cut = (_SPACE[data] & solid) | (_MARK[data] & _LETTER[before])
    after_feed = np.flatnonzero((before == 10) & _SOLID[data] & ~_SPACE_LEAD[data])
    cut[after_feed[(after_feed > 1) & cut[after_feed - 1]]] = True
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of every piece it has met."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self._forget()

    def _forget(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.at, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Add the sorted, so far unknown ``hashes`` with the ids of their ``pieces``."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.ids) + np.cumsum(size) - size
        where = np.searchsorted(self.known, hashes)
        self.slot = np.insert(self.slot, where, len(self.at) + np.arange(len(hashes)))
        self.known = np.insert(self.known, where, hashes)
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))))
        self.at, self.size = np.concatenate((self.at, at)), np.concatenate((self.size, size))

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts between ``bounds``, each followed by ``end_id``, and their offsets."""
        starts = piece_starts(data, bounds) if len(data) else np.zeros(0, np.int64)
        stops = np.concatenate((starts[1:], [len(data)])).astype(np.int64)
        of_text = np.searchsorted(starts, bounds)
        hashes, first, inverse = np.unique(RollingHash(data).of(starts, stops), return_index=True, return_inverse=True)
        if len(self.known) > MAX_PIECES:
            self._forget()
        where = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[where] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), stops[first[new]].tolist())
            self._learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        slot = self.slot[np.searchsorted(self.known, hashes)][inverse]
        size = self.size[slot]
        before = np.concatenate(([0], np.cumsum(size)))[of_text]
        offsets = before + np.arange(len(bounds))
        ids = np.full(int(offsets[-1]), end_id, np.uint32)
        inner = np.ones(len(ids), bool)
        inner[offsets[1:] - 1] = False
        ids[inner] = self.ids[ranges(self.at[slot], size)]
        return ids, offsets


@lru_cache(2)
def piece_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder, kept from task to task."""
    return PieceEncoder(definition)
