"""Word shingles of whole texts as 64-bit hashes, and their SuperMinHash signatures.

Everything here works on one Arrow batch of documents at a time with numpy, so a task's memory
is bounded by the batch, and no Python code runs per word.
"""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that end a word: space, and tab to carriage return.
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True
#: Bytes A-Z map to a-z, all others to themselves.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finisher: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A code for each byte, that of a-z for A-Z, and 0 for those that end a word.
_BYTE_CODES = np.where(_SPACES, np.uint64(0), mix((_LOWER.astype(np.uint64) + np.uint64(1)) * _GOLDEN))
_RAW_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
_BASE = 0x5851F42D4C957F2D
#: Texts are hashed together up to about so many bytes, which keeps the arrays in the CPU's cache.
_CHUNK_BYTES = 1 << 18
_powers: dict[bool, np.ndarray] = {}


def _base_powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to size - 1 of the hash base, or of its inverse, modulo 2**64."""
    known = _powers.get(inverse)
    if known is None or len(known) < size:
        size = max(size, 2 * _CHUNK_BYTES)
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = _powers[inverse] = np.multiply.accumulate(known)
    return known


def _first_bytes(inside: np.ndarray, starts: np.ndarray, count: int):
    """For the first, second, ... byte of all words: where it is, and which words have it."""
    alive = np.ones(len(starts), bool)
    for i in range(count):
        at = np.minimum(starts + i, len(inside) - 1)
        alive = alive & inside[at] & (starts + i < len(inside))
        yield at, alive


def word_hashes(text: bytes, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z folded to a-z, and the byte at which the word starts. With
    ``stem``, only the first so many bytes of each word count."""
    raw = np.frombuffer(text, np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~_SPACES[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    # A polynomial over all bytes, cut at the words and moved back to power 0.
    powered = _BYTE_CODES[raw] * _base_powers(len(raw))[: len(raw)]
    if stem:
        sums = sum(np.where(alive, powered[at], np.uint64(0)) for at, alive in _first_bytes(inside, starts, stem))
    else:
        sums = np.add.reduceat(powered, starts)
    return mix(sums * _base_powers(len(raw), inverse=True)[starts]), starts


def prefix_sums(text: bytes) -> np.ndarray:
    """Sums from which ``substring_hashes`` gets the hash of any part of a text."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_RAW_CODES[np.frombuffer(text, np.uint8)] * _base_powers(len(text))[: len(text)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end; equal strings have equal hashes."""
    return mix((sums[ends] - sums[starts]) * _base_powers(len(sums), inverse=True)[starts])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def _chunks(texts: list[bytes]):
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > _CHUNK_BYTES:
            yield texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield texts[start:]


def words_of_texts(texts: list[bytes | None], stem: int = 0):
    """Chunk by chunk of texts, the hashes of all their words, or stems of them, and where each text's
    words begin, with the end as last entry."""
    for chunk in _chunks([text or b"" for text in texts]):
        hashed, starts = word_hashes(b" ".join(chunk), stem)
        lengths = np.array([len(text) + 1 for text in chunk])
        yield hashed, np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words. A text with fewer
    words gives its whole word sequence as one shingle; one without words, or null, gives none."""
    out = []
    for hashed, cuts in words_of_texts(texts):
        runs = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
        for i in range(words):
            runs = runs * _GOLDEN + hashed[i : i + len(runs)]
        runs = mix(runs + np.uint64(words))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a >= words:
                out.append(_distinct(runs[a : b - words + 1]))
            else:
                whole = np.zeros(min(1, b - a), np.uint64)
                for value in hashed[a:b]:
                    whole = whole * _GOLDEN + value
                out.append(mix(whole + np.uint64(b - a)))
    return out


def set_key(shingles: np.ndarray) -> bytes:
    """16 bytes that stand for a whole set of shingles, whatever its order."""
    return shingles.sum(dtype=np.uint64).tobytes() + mix(shingles ^ _GOLDEN).sum(dtype=np.uint64).tobytes()


def super_minhash(sets: list[np.ndarray], slots: int = 128) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values per set.

    Each element visits every slot once, in a pseudo-random order of its own; at its k-th visit it
    offers the value k + r with r in [0, 1), and a slot keeps the least value offered. As the ranks
    of one element are a permutation, its values in different slots are negatively correlated, and
    estimates vary less than with independent hash functions. A set is finished at the first rank
    that no slot can still improve on, which for large sets is after a few visits.
    """
    if slots & (slots - 1) or slots > 128:
        raise ValueError("slots must be a power of two, 128 at most")
    out = np.full(len(sets) * slots, 0xFFFFFFFF, np.uint32)
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return out.reshape(-1, slots)
    items = np.concatenate(sets)
    home = np.repeat(np.arange(len(sets), dtype=np.int64) * slots, sizes)
    first = mix(items + _GOLDEN)
    stride = (first >> np.uint64(32)) | np.uint64(1)
    steps = np.arange(2, slots + 2, dtype=np.uint64) * _GOLDEN
    for rank in range(slots):
        slot = ((first + stride * np.uint64(rank)) & np.uint64(slots - 1)).astype(np.int64)
        fraction = (mix(items + steps[rank]) >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(out, home + slot, (np.uint32(rank << 24) | fraction))
        unfinished = out.reshape(-1, slots).max(axis=1) >= np.uint32(min((rank + 1) << 24, 0xFFFFFFFF))
        stay = unfinished[home // slots]
        if not stay.all():
            items, home, first, stride = items[stay], home[stay], first[stay], stride[stay]
            if not len(items):
                break
    return out.reshape(-1, slots)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; equal keys mean equal bands."""
    bands = signatures.reshape(len(signatures), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys * _GOLDEN + bands[:, :, i])
    return keys.view(np.int64)
