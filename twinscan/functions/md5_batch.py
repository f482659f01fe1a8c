"""MD5 of many short messages at once, in NumPy.

MinHash signing hashes every distinct token with every salt, so the cost is
tokens x salts digests of short messages. This computes the first 8 digest
bytes of each message ``token + decimal(salt)``,
lane-parallel over uint32 arrays, grouping messages of equal length so
they share a block layout. The algorithm is the MD5 of RFC 1321.
"""

from __future__ import annotations

import math

import numpy as np

# per-round shift amounts and additive constants of MD5 (RFC 1321)
_SHIFTS = [7, 12, 17, 22] * 4 + [5, 9, 14, 20] * 4 + [4, 11, 16, 23] * 4 + [6, 10, 15, 21] * 4
_K = [int(abs(math.sin(i + 1)) * 2 ** 32) & 0xFFFFFFFF for i in range(64)]
_INIT = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


def _word_index(i: int) -> int:
    if i < 16:
        return i
    if i < 32:
        return (5 * i + 1) % 16
    if i < 48:
        return (3 * i + 5) % 16
    return (7 * i) % 16


_G = [_word_index(i) for i in range(64)]


def _compress(state: list[np.ndarray], words: np.ndarray) -> None:
    """One MD5 compression of 64-byte blocks, given as an (n, 16) uint32
    array, into ``state`` [a, b, c, d] in place."""
    n = words.shape[0]
    cols = np.ascontiguousarray(words.T)   # one row per message word
    # short messages leave most words zero; adding them can be skipped
    live = [bool(col.any()) for col in cols]
    a, b, c, d = (x.copy() for x in state)
    f = np.empty(n, dtype=np.uint32)
    t = np.empty(n, dtype=np.uint32)
    for i in range(64):
        if i < 16:
            np.bitwise_and(b, c, out=f)
            np.invert(b, out=t)
            np.bitwise_and(t, d, out=t)
            np.bitwise_or(f, t, out=f)
        elif i < 32:
            np.bitwise_and(d, b, out=f)
            np.invert(d, out=t)
            np.bitwise_and(t, c, out=t)
            np.bitwise_or(f, t, out=f)
        elif i < 48:
            np.bitwise_xor(b, c, out=f)
            np.bitwise_xor(f, d, out=f)
        else:
            np.invert(d, out=t)
            np.bitwise_or(b, t, out=t)
            np.bitwise_xor(c, t, out=f)
        np.add(f, a, out=f)
        np.add(f, np.uint32(_K[i]), out=f)
        if live[_G[i]]:
            np.add(f, cols[_G[i]], out=f)
        shift = _SHIFTS[i]
        np.left_shift(f, np.uint32(shift), out=t)
        np.right_shift(f, np.uint32(32 - shift), out=f)
        np.bitwise_or(f, t, out=f)
        np.add(f, b, out=f)
        # rotate the state; the old a buffer is free for the next round
        a, b, c, d, f = d, f, b, c, a
    for x, y in zip(state, (a, b, c, d)):
        np.add(x, y, out=x)


def _first8(blocks: np.ndarray) -> np.ndarray:
    """First 8 digest bytes, little-endian signed, of padded messages given
    as an (n, n_blocks, 16) uint32 array."""
    n = blocks.shape[0]
    state = [np.full(n, v, dtype=np.uint32) for v in _INIT]
    for blk in range(blocks.shape[1]):
        _compress(state, blocks[:, blk, :])
    lo = state[0].astype(np.uint64)
    hi = state[1].astype(np.uint64)
    return (lo | (hi << np.uint64(32))).view(np.int64)


def salted_hashes(tokens: list[str], salts: list[int]) -> np.ndarray:
    """Matrix of the first 8 bytes of MD5(token + decimal(salt)), read as
    little-endian signed int64: one row per token, one column per salt."""
    out = np.empty((len(tokens), len(salts)), dtype=np.int64)
    if not tokens or not salts:
        return out
    encoded = [t.encode("utf-8", "surrogatepass") for t in tokens]
    salt_bytes = [str(s).encode("ascii") for s in salts]
    by_digits: dict[int, list[int]] = {}
    for j, sb in enumerate(salt_bytes):
        by_digits.setdefault(len(sb), []).append(j)
    by_len: dict[int, list[int]] = {}
    for i, e in enumerate(encoded):
        by_len.setdefault(len(e), []).append(i)
    for length, rows in by_len.items():
        for digits, cols in by_digits.items():
            total = length + digits
            n_blocks = (total + 8) // 64 + 1
            width = 64 * n_blocks
            tok = np.frombuffer(b"".join(encoded[i] for i in rows), dtype=np.uint8).reshape(len(rows), length)
            sal = np.frombuffer(b"".join(salt_bytes[j] for j in cols), dtype=np.uint8).reshape(len(cols), digits)
            # lanes of at most ~16k messages keep the working set in cache
            step = max(1, (1 << 14) // len(cols))
            for start in range(0, len(rows), step):
                tk = tok[start:start + step]
                block = np.zeros((tk.shape[0], len(cols), width), dtype=np.uint8)
                block[:, :, :length] = tk[:, None, :]
                block[:, :, length:total] = sal[None, :, :]
                block[:, :, total] = 0x80
                block[:, :, width - 8:] = np.frombuffer((total * 8).to_bytes(8, "little"), dtype=np.uint8)
                words = block.reshape(-1, n_blocks, 64).view("<u4")
                vals = _first8(words).reshape(tk.shape[0], len(cols))
                out[np.ix_(np.asarray(rows[start:start + step]), np.asarray(cols))] = vals
    return out
