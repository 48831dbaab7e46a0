"""Minimal perfect hashing of 64-bit keys: n keys get the numbers 0 to n-1, other keys get none."""

from __future__ import annotations

import numpy as np

from martwright.llm.words import mix

_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """The numbers of a fixed set of keys.

    Every key looks for a place of its own in a bit array twice as long as
    there are keys. Keys that meet others there try again in a next, shorter
    array, and so on. A key's number is the count of taken places before its
    own. The keys are kept by number, so that keys outside the set are told
    apart.
    """

    def __init__(self, keys: np.ndarray):
        rest, levels, self.sizes = np.unique(keys), [], []
        self.keys = np.zeros(len(rest), np.uint64)
        while len(rest):
            size = 64 * -(-len(rest) // 32)
            place = self._place(rest, len(self.sizes), size)
            met = np.bincount(place, minlength=size)
            levels.append(np.packbits(met == 1, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            rest = rest[met[place] > 1]
        self.bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])[:-1]
        known = np.unique(keys)
        self.keys[self._numbers(known)] = known

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * _STEP % (1 << 64))
        return (mix(keys + salt) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = start + self._place(keys[left], level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            taken = (word >> bit & np.uint64(1)).astype(bool)
            below = word[taken] & ((np.uint64(1) << bit[taken]) - np.uint64(1))
            numbers[left[taken]] = self.before[place[taken] >> 6] + np.bitwise_count(below)
            left, start = left[~taken], start + size
        return numbers

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not in the set."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        numbers = self._numbers(keys)
        return np.where((numbers >= 0) & (self.keys[numbers] == keys), numbers, -1)
