"""Byte-pair merges applied to many short sequences at once.

The sequences lie one after another in flat NumPy arrays.  Each round finds
every sequence's lowest-ranked pair and merges all its occurrences, in all
sequences simultaneously, until no sequence has a pair left."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

NONE = np.int32(np.iinfo(np.int32).max)


def byte_letters() -> list[str]:
    """The printable letter that vocabulary files write for each byte:
    printable Latin-1 characters stand for themselves, the others for
    code points from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Merges:
    """The merge table of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.config = json.load(f)
        model = self.config["model"]
        self.ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = np.array([self.ids[c] for c in letters], np.int32)
        self.final = np.array([self.ids[c + suffix] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([self.ids[a] for a, _ in pairs], np.int64)
        right = np.array([self.ids[b] for _, b in pairs], np.int64)
        self.product = np.array([self.ids[a + b] for a, b in pairs], np.int32)
        made = np.full(max(self.ids.values()) + 1, -1)
        made[self.product[::-1]] = np.arange(len(pairs))[::-1]
        if (np.maximum(made[left], made[right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge uses a symbol that only a later merge makes")
        self.parts = dict(zip(self.product.tolist(), zip(left.tolist(), right.tolist())))
        # an open-addressing table from pairs to ranks, at most a quarter full
        self.bits = max(10, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1)
        self.ranks = np.full(1 << self.bits, NONE)
        for rank, key in enumerate((left << 32 | right).tolist()):
            at = int(self._slot(np.array([key]))[0])
            while self.keys[at] not in (-1, key):
                at = (at + 1) % len(self.keys)
            if self.keys[at] == -1:
                self.keys[at], self.ranks[at] = key, rank

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or NONE."""
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.ranks[at], NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            at[open_] = (at[open_] + 1) % len(self.keys)
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[at[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out

    def symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The first symbols of all words, one per byte, and their counts.
        Words must not be empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        out = self.inner[data]
        last = np.cumsum(lengths) - 1
        out[last] = self.final[data[last]]
        return out, lengths

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every sequence to the end; none may be empty.  Returns the
        symbols that are left and how many each sequence has."""
        left = np.zeros(len(lengths), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []      # sequences and their symbols
        who = np.arange(len(lengths))
        starts = np.cumsum(lengths) - lengths
        rank = np.full(len(symbols), NONE)
        if len(symbols) > 1:
            rank[:-1] = self.rank(symbols[:-1], symbols[1:])
            rank[starts[1:] - 1] = NONE
        while len(who):
            low = np.minimum.reduceat(rank, starts)
            active = low != NONE
            if np.count_nonzero(active) < 0.8 * len(who):
                stays = np.repeat(active, lengths)
                done.append((who[~active], symbols[~stays]))
                left[who[~active]] = lengths[~active]
                who, lengths, low, symbols, rank = who[active], lengths[active], low[active], symbols[stays], rank[stays]
                starts = np.cumsum(lengths) - lengths
                if not len(who):
                    break
                active = active[active]
            hit = (rank == np.repeat(low, lengths)) & (rank != NONE)
            twice = hit[1:] & hit[:-1]
            if twice.any():         # a run of one symbol merges from the left
                run = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1]]))
                at = np.flatnonzero(hit)
                hit[at[(at - run[np.searchsorted(run, at, "right") - 1]) % 2 == 1]] = False
            symbols[hit] = self.product[rank[hit]]
            lengths = lengths - np.add.reduceat(hit, starts, dtype=np.int64)
            keep = np.concatenate([[True], ~hit[:-1]])
            symbols, rank, hit = symbols[keep], rank[keep], hit[keep]
            # where a merged pair ended its sequence, nothing follows now
            starts = np.cumsum(lengths) - lengths
            changed = hit.copy()
            changed[:-1] |= hit[1:]
            changed[starts + lengths - 1] = False
            rank[starts + lengths - 1] = NONE
            at = np.flatnonzero(changed)
            rank[at] = self.rank(symbols[at], symbols[at + 1])
        if not done:
            return symbols, left
        order = np.concatenate([w for w, _ in done])
        flat = np.concatenate([s for _, s in done])
        sizes = left[order]
        begins = np.empty(len(left), np.int64)
        begins[order] = np.cumsum(sizes) - sizes
        return flat[np.repeat(begins - (np.cumsum(left) - left), left) + np.arange(len(flat))], left


@lru_cache(maxsize=2)
def load(path: str) -> Merges:
    return Merges(path)
