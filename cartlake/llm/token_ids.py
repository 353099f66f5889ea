"""Token ids of whole texts, encoding each distinct word once per worker.

Both supported kinds of tokenizer split texts at white space before they merge
characters, so a text is encoded as the pieces "white space, then other
characters" one after the other. A worker keeps the ids of the pieces it has met.
Texts that hold a special token's string or rare white space characters are given
to the tokenizer whole.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartlake.llm import hashing

#: Beyond this many pieces (about 40 MB) a worker forgets those it has not met again.
CACHED_PIECES = 1 << 20
#: Pieces given to the tokenizer at once; its results are large until their ids are copied.
ENCODED_AT_ONCE = 1 << 10
RARE_SPACES = (r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
               r"\x1c-\x1f]")


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes Arrow columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys = np.empty(0, np.uint64)
        self.slots = np.empty(0, np.int64)
        self.met_again = np.empty(0, bool)
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep the pieces met again since the last time, unless they alone fill half the room."""
        keep = self.met_again[self.slots]
        if 2 * np.count_nonzero(keep) > CACHED_PIECES:
            keep[:] = False
        self.ids, self.ends = self._ids_of(self.slots[keep])
        self.keys = self.keys[keep]
        self.slots = np.arange(len(self.keys))
        self.met_again = np.zeros(len(self.keys), bool)

    def _ids_of(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known pieces one after the other, and the pieces' offsets in them."""
        begin, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        after = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.repeat(begin - after[:-1], sizes) + np.arange(after[-1])], after

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add the ids of new pieces; ``keys`` ascend."""
        parts, sizes, text = [self.ids], [], data.tobytes()
        for i in range(0, len(keys), ENCODED_AT_ONCE):
            cuts = zip(starts[i:i + ENCODED_AT_ONCE].tolist(), ends[i:i + ENCODED_AT_ONCE].tolist())
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [text[a:b].decode() for a, b in cuts], add_special_tokens=False)]
            sizes += map(len, found)
            parts.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32))
        slots = np.arange(len(self.keys), len(self.keys) + len(keys))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.slots = np.insert(self.keys, at, keys), np.insert(self.slots, at, slots)
        self.met_again = np.concatenate((self.met_again, np.zeros(len(keys), bool)))
        self.ids = np.concatenate(parts)
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)))

    def _known(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        return known

    def _pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = hashing.text_bytes(column)
        if not len(data):
            return np.empty(0, np.uint32), offsets
        space = hashing.SPACES[data]
        begins = np.zeros(len(data), bool)
        begins[1:] = space[1:] & ~space[:-1]
        begins[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        starts = np.flatnonzero(begins)
        ends = np.concatenate((starts[1:], [len(data)]))
        keys, first, where = np.unique(hashing.substring_hashes(data, starts, ends),
                                       return_index=True, return_inverse=True)
        if len(self.keys) > CACHED_PIECES:
            self._forget()
        new = ~self._known(keys)
        self._learn(keys[new], data, starts[first[new]], ends[first[new]])
        slots = self.slots[np.searchsorted(self.keys, keys)]
        self.met_again[slots[~new]] = True
        ids, after = self._ids_of(slots[where])
        return ids, after[np.searchsorted(starts, offsets)]

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the offsets of the texts in them.

        Null counts as empty.
        """
        column = column.fill_null("")
        whole = pc.match_substring_regex(column, RARE_SPACES)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(column, token))
        ids, offsets = self._pieces(pc.if_else(whole, "", column))
        at = np.flatnonzero(np.asarray(whole))
        sizes = np.diff(offsets)
        if len(at):
            texts = column.take(pa.array(at)).to_pylist()
            own = {int(i): np.array(e.ids, np.uint32) for i, e in zip(
                at, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))}
            parts = [own[i] if i in own else ids[offsets[i]:offsets[i + 1]]
                     for i in range(len(sizes))]
            ids, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
        ends = np.cumsum(sizes)
        ids = np.insert(ids, ends, np.uint32(end_id))
        return ids, np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
