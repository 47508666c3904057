"""Words of texts as arrays of 64-bit codes, for operators that compare word sequences."""

from __future__ import annotations

import numpy as np

# Texts are read as UTF-8. bytes.split() cuts at the space and the characters
# 9 to 13, and bytes.lower() changes A to Z only.
_LOWER = bytes(range(256)).lower()
# Letters and digits stay; other ASCII characters separate words.
PLAIN_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in _LOWER)

_STEP = 0x9E3779B97F4A7C15 | 1


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes spread evenly over 64 bits, one to one."""
    x = codes ^ (codes >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# Codes of words are sums over their bytes, each times a power of this number by its place.
_BASE = 0xD1342543DE82EF95
# Bytes looked at together; longer texts are read piece by piece.
_PIECE = 1 << 15


def _powers(base: int) -> np.ndarray:
    factors = np.full(_PIECE, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _byte_codes(fold: bytes) -> np.ndarray:
    """A code for each byte after ``fold``; 0 for those that separate words."""
    codes = mixed(np.frombuffer(fold, np.uint8).astype(np.uint64) + np.uint64(1))
    codes[[not bytes([c]).strip() for c in fold]] = 0
    return codes


# Words between white space as they are, the same in lower case, and PLAIN_WORDS.
AS_WRITTEN, LOWER_CASE, PLAIN = _byte_codes(bytes(range(256))), _byte_codes(_LOWER), _byte_codes(PLAIN_WORDS)


def word_codes(text: bytes | None, kind: np.ndarray) -> np.ndarray:
    """A code for every word of a text, equal for equal words; ``kind`` says what a word is."""
    data = np.frombuffer(text or b"", np.uint8)
    found, length = [np.zeros(0, np.uint64)], 0
    for begin in range(0, len(data), _PIECE):
        part = kind[data[begin:begin + _PIECE]]
        inside = part != 0
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if not len(starts):
            length = 0
            continue
        codes = np.add.reduceat(part * _POWERS[:len(part)], starts) * _INVERSES[starts]
        if length and inside[0]:
            # The piece before ended within this word.
            found[-1][-1:] += codes[:1] * np.uint64(pow(_BASE, length, 1 << 64))
            codes = codes[1:]
        else:
            length = 0
        length = (length if starts[-1] == 0 else 0) + len(part) - int(starts[-1]) if inside[-1] else 0
        if len(codes):
            found.append(codes)
    return mixed(np.concatenate(found))


def window_codes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A code for every run of ``size`` hashes; none if there are fewer.

    Codes of long runs are put together from those of runs half as long.
    """
    if len(hashes) < size:
        return hashes[:0]
    code, done, run, run_size = None, 0, hashes, 1
    while True:
        if size & run_size:
            if code is None:
                code = run
            else:
                n = len(hashes) - done - run_size + 1
                code = code[:n] * np.uint64(pow(_STEP, run_size, 1 << 64)) + run[done:done + n]
            done += run_size
            if done == size:
                return mixed(code)
        run = run[:-run_size] * np.uint64(pow(_STEP, run_size, 1 << 64)) + run[run_size:]
        run_size *= 2


def ranges(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """``many`` whole numbers from each ``first`` on, one range after the other."""
    return np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
