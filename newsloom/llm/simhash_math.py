"""Fingerprints of shingled texts and the byte arithmetic on them (NumPy, no Spark)."""

from __future__ import annotations

import numpy as np
import xxhash

#: Shingles turned into bit counts at a time, which bounds memory on very long texts.
SLICE = 1 << 14

_SEED = 42


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 of every `size`-word shingle, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with
    fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return np.array([digest(b" ".join(words), _SEED)], np.uint64)
    shingles = zip(*(words[k:] for k in range(size)))
    return np.fromiter((digest(s, _SEED) for s in map(b" ".join, shingles)),
                       np.uint64, len(words) - size + 1)


def fingerprint(text: str | None, size: int) -> int:
    """64-bit SimHash: a bit is 1 if it is set in over half of the shingle hashes."""
    hashes = shingle_hashes(text, size)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SLICE):
        part = hashes[start:start + SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")
