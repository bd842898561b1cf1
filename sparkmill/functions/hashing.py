"""Repeatable uniform draws from keyed hashing.

``rand(seed)`` depends on how rows happen to be partitioned, so a recomputed
task or a different cluster size would draw different numbers.  Here a draw
is a pure function of a seed and the row's own keys: the first 32 bits of
``md5("seed:key1:key2...")`` mapped to the open interval (0, 1).  The same
formula is easy to state in SQL engines, which makes resampling testable.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2 ** 32)


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    if isinstance(value, str):
        return F.col(value).cast("string")
    return F.lit(str(value))


def hash_uniform(seed, *keys) -> Column:
    """Uniform(0, 1) draw determined by ``seed`` and the key columns or literals.

    ``keys`` may be column names, Columns or Python literals.  Use integers and
    strings as keys; floating-point text differs between engines.
    """
    parts = [F.lit(str(seed))] + [_as_col(k) for k in keys]
    h = F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_32)


def hash_uniform_sql(seed, *key_sql: str) -> str:
    """The same draw as a DuckDB SQL expression, for oracle queries in tests."""
    inner = " || ':' || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return f"((('0x' || substr(md5({inner}), 1, 8))::BIGINT + 0.5) / 4294967296.0)"


# MD5 turns each of its 64 steps by so many bits and adds a part of a sine to it.
TURNS = [turn for row in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for turn in row * 4]
SINES = [int(abs(math.sin(i + 1)) * 2 ** 32) for i in range(64)]
# Texts hashed at a time, so that they stay in the processor's cache.
HASHED_AT_ONCE = 1 << 13


def hash_uniforms(prefix: str, keys: np.ndarray) -> np.ndarray:
    """The draws of :func:`hash_uniform` for many keys at once, inside a task; ``prefix`` is the seed and the keys before.

    ``keys`` are byte strings.  Prefix and key may have 55 bytes together.
    """
    start, width = len(prefix), keys.dtype.itemsize
    if start + width > 55:
        keys = keys.astype(f"S{max(int(np.strings.str_len(keys).max(initial=1)), 1)}")
        width = keys.dtype.itemsize
        if start + width > 55:
            raise ValueError("prefix and key are longer than 55 bytes")
    heads = np.empty(len(keys), np.uint32)
    for at in range(0, len(keys), HASHED_AT_ONCE):
        part = np.ascontiguousarray(keys[at:at + HASHED_AT_ONCE])
        ends = start + np.strings.str_len(part)
        text = np.zeros((len(part), 64), np.uint8)
        text[:, :start] = np.frombuffer(prefix.encode(), np.uint8)
        text[:, start:start + width] = part.view(np.uint8).reshape(len(part), width)
        text[np.arange(len(part)), ends] = 0x80
        words = np.ascontiguousarray(text.view("<u4").T)
        words[14] = 8 * ends
        first = np.uint32(0x67452301)
        a, b, c, d = (np.full(len(part), x, np.uint32) for x in (first, 0xEFCDAB89, 0x98BADCFE, 0x10325476))
        for i, (turn, sine) in enumerate(zip(TURNS, SINES)):
            if i < 16:
                mixed, word = d ^ (b & (c ^ d)), i
            elif i < 32:
                mixed, word = c ^ (d & (b ^ c)), 5 * i + 1
            elif i < 48:
                mixed, word = b ^ c ^ d, 3 * i + 5
            else:
                mixed, word = c ^ (b | ~d), 7 * i
            mixed += a
            mixed += words[word % 16]
            mixed += np.uint32(sine)
            a, d, c, b = d, c, b, b + ((mixed << np.uint32(turn)) | (mixed >> np.uint32(32 - turn)))
        heads[at:at + len(part)] = (a + first).byteswap()
    return (heads + 0.5) / TWO_32
