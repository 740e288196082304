"""Hashes of word sequences for many texts at once, as array operations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and of its inverse."""
    return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(length, b % 2**64, np.uint64)]))
                 for b in (_BASE, pow(_BASE, -1, 2**64)))


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def span_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of a byte array; equal bytes have equal hashes wherever they stand."""
    up, down = _powers(1 << max(21, int(letters.size).bit_length()))
    total = np.zeros(letters.size + 1, np.uint64)
    np.cumsum(_letters()[letters] * up[:letters.size], out=total[1:])
    return scramble((total[ends] - total[starts]) * down[starts])


def chunks(texts: Sequence[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in runs of about ``most`` bytes, each with the place of its first text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= most:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def shingle_sets(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word sequences.

    A to Z count as lower case, words end at ASCII white space.  A text of fewer words is
    one sequence; one without words has none.
    """
    split = [t.lower().split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    letters = np.frombuffer(b" ".join(b" ".join(w) for w in split if w), np.uint8)
    if not letters.size:
        return [np.empty(0, np.uint64) for _ in texts]
    gaps = np.flatnonzero(letters == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [letters.size]])
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    edge = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(edge[-1]) - np.repeat(edge[:-1] - first, made)
    last = at + np.repeat(np.minimum(counts, size) - 1, made)
    hashes = span_hashes(letters, starts[at], ends[last])
    return [np.unique(hashes[a:b]) for a, b in zip(edge[:-1], edge[1:], strict=True)]


def sets_of_texts(texts: Sequence[str | None]) -> list[np.ndarray]:
    """``shingle_sets`` of any number of texts, whose letters are hashed in runs of bounded size."""
    return [s for _, run in chunks(texts) for s in shingle_sets(run)]
