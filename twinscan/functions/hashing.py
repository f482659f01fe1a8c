"""The salted 64-bit token hash used by every MinHash signature.

h(token, salt) is the MD5 digest of the UTF-8 bytes of ``token`` followed at
once by the decimal digits of ``salt``, with the first 8 digest bytes read as a
little-endian signed 64-bit integer. Two forms exist: a Spark column
expression (JVM side, for hash tables) and a NumPy form used inside Arrow
tasks when signing texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinscan.functions.md5_batch import salted_hashes


def salted_hash(token: Column, salt: Column) -> Column:
    """Column form of h(token, salt) as a signed bigint."""
    digest = F.md5(F.concat(token, salt.cast("string")))
    # bytes 8..1 of the hex digest, in that order, give the little-endian value
    little_endian = F.concat(*[F.substring(digest, i, 2) for i in (15, 13, 11, 9, 7, 5, 3, 1)])
    return F.conv(little_endian, 16, -10).cast("long")


def hash_value(token: str, salt: int) -> int:
    """Python form of h(token, salt) for one token."""
    digest = hashlib.md5((token + str(salt)).encode("utf-8")).digest()
    return int.from_bytes(digest[:8], "little", signed=True)


def hash_rows(tokens: list[str], salts: list[int]) -> np.ndarray:
    """Matrix of h(token, salt): one row per token, one column per salt
    (lane-parallel MD5 in NumPy)."""
    return salted_hashes(tokens, salts)


def hash_rows_hashlib(tokens: list[str], salts: list[int]) -> np.ndarray:
    """The same matrix digest by digest with hashlib."""
    md5 = hashlib.md5
    suffixes = [str(s).encode("ascii") for s in salts]
    out = np.empty((len(tokens), len(salts)), dtype=np.int64)
    for i, token in enumerate(tokens):
        prefix = token.encode("utf-8", "surrogatepass")
        out[i] = np.frombuffer(b"".join([md5(prefix + x).digest()[:8] for x in suffixes]), dtype="<i8")
    return out
