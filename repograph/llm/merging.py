"""Byte-pair merging of many symbol sequences at once, in numpy.

All sequences lie in one ragged array.  Each pass finds every sequence's
lowest-rank pair and merges it everywhere in the sequence, until none is left.
"""

from __future__ import annotations

import numpy as np

NO_RANK = np.iinfo(np.int32).max
HASH = np.uint64(0x9E3779B97F4A7C15)


class PairMerger:
    """Merge rules as arrays: the pair's two symbols, its rank and the symbol it becomes."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray, symbols: int):
        self.base = np.int64(symbols)
        key = left.astype(np.int64) * self.base + right
        # An open-addressing table, at most an eighth full; -1 marks a free slot.
        self.shift = np.uint64(64 - int(len(key) * 8).bit_length())
        size = 1 << (64 - int(self.shift))
        self.key, self.rule = np.full(size + 64, -1, np.int64), np.zeros(size + 64, np.int32)
        rest, slot = np.arange(len(key)), self._slot(key)
        while len(rest):
            free = self.key[slot] < 0
            _, first = np.unique(np.where(free, slot, -1), return_index=True)
            first = first[free[first]]
            self.key[slot[first]], self.rule[slot[first]] = key[rest[first]], rest[first]
            left_over = np.ones(len(rest), bool)
            left_over[first] = False
            rest, slot = rest[left_over], slot[left_over] + 1
        self.rank, self.merged = rank.astype(np.int32), merged.astype(np.int32)
        # Merging everywhere at once equals merging one pair at a time from the left
        # only if the new symbol opens no better pair and the rank means one symbol.
        best = np.full(symbols, NO_RANK, np.int32)
        np.minimum.at(best, left, self.rank)
        np.minimum.at(best, right, self.rank)
        self.one_by_one = np.zeros(self.rank.max() + 1, bool)
        self.one_by_one[self.rank[best[self.merged] <= self.rank]] = True
        distinct = np.unique(np.stack([self.rank, self.merged]), axis=1)[0]
        self.one_by_one[np.flatnonzero(np.bincount(distinct) > 1)] = True

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * HASH) >> self.shift).astype(np.int64)

    def rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rule of each pair, or -1."""
        key = left * self.base + right
        slot = self._slot(key)
        there = self.key[slot]
        rule = np.where(there == key, self.rule[slot], -1)
        open_ = np.flatnonzero((there != key) & (there >= 0))
        while len(open_):
            slot[open_] += 1
            there = self.key[slot[open_]]
            hit = there == key[open_]
            rule[open_[hit]] = self.rule[slot[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return rule

    def merge(self, symbol: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every sequence; ``owner`` is the (sorted) sequence number of each
        symbol.  Returns the surviving symbols in order with their owners."""
        done_symbol, done_owner = [], []
        rule = np.full(len(symbol), -1, np.int32)
        joined = np.flatnonzero(owner[:-1] == owner[1:])
        rule[joined] = self.rules(symbol[joined], symbol[joined + 1])
        while len(symbol):
            rank = np.where(rule >= 0, self.rank[rule], NO_RANK)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            least = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(least, np.diff(np.r_[starts, len(owner)]))
            active = lowest < NO_RANK
            if not active.all():
                done_symbol.append(symbol[~active])
                done_owner.append(owner[~active])
                symbol, owner, rule, rank, lowest = (x[active] for x in (symbol, owner, rule, rank, lowest))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == lowest)
            # Of overlapping pairs every other one merges, from the left.
            fresh = np.r_[True, np.diff(at) > 1]
            run_start = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
            first = np.r_[True, owner[at][1:] != owner[at][:-1]]
            at = at[np.where(self.one_by_one[rank[at]], first, (at - run_start) % 2 == 0)]
            symbol[at] = self.merged[rule[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbol, owner, rule = symbol[keep], owner[keep], rule[keep]
            touched = np.zeros(len(symbol) + 1, bool)
            touched[at] = touched[at - 1] = True  # the last place stands for "before the first"
            changed = np.flatnonzero(touched[:-1])
            rule[changed] = -1
            changed = changed[changed < len(symbol) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            rule[changed] = self.rules(symbol[changed], symbol[changed + 1])
        if not done_owner:
            return symbol, owner
        symbol, owner = np.concatenate(done_symbol), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return symbol[order], owner[order]
