"""Hashing the words of many texts at once with array arithmetic.

Texts are handled as the bytes of Arrow string arrays. A word is a run of
bytes of one class (letters, digits or other signs; bytes of non-ASCII
characters count as letters). On request, scripts written without spaces are
cut into characters instead. A word's hash comes from the difference of two prefix
sums of a polynomial over the bytes, so no word becomes a Python object. The
polynomial is taken modulo a prime at two points: modulo a power of two, some long
words of two letters would have the hash of their mirror image, whatever the point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds memory; a longer text is one slice.
SLICE_BYTES = 1 << 20

SPACE, LETTER, DIGIT, SIGN = range(4)

_PRIME = (1 << 31) - 1
#: Where the polynomial is taken.
_POINTS = (0x1E3779B9, 0x5A7C15F3)

_CLASS = np.full(256, SIGN, np.uint8)
_CLASS[:33] = SPACE
_CLASS[127] = SPACE
_CLASS[128:] = LETTER
_CLASS[[*range(65, 91), *range(97, 123)]] = LETTER
_CLASS[48:58] = DIGIT

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes as read for language: lower-cased letters, all else blank.
LETTERS = np.where(_CLASS == LETTER, LOWER, 32).astype(np.uint8)

#: By code point below 65,536: characters of scripts without spaces between words, and the signs used with them.
_UNSPACED, _UNSPACED_SIGN = np.zeros(1 << 16, bool), np.zeros(1 << 16, bool)
# Thai, Lao, Tibetan, Myanmar, Khmer; Chinese and Japanese; their compatible and half-width forms.
for _first, _last in ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F)):
    _UNSPACED[_first : _last + 1] = True
for _first, _last in ((0x0F0B, 0x0F14), (0x104A, 0x104F), (0x17D4, 0x17DA), (0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)):
    _UNSPACED_SIGN[_first : _last + 1] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo the prime."""
    own = _powers.get(base, np.ones(1, np.uint64))
    while len(own) < n:
        own = np.concatenate([own, own * np.uint64(pow(base, len(own), _PRIME)) % np.uint64(_PRIME)])
    _powers[base] = own
    return own[:n]


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, or that plus a little: below 2 ** 32."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive slices of about ``most`` bytes."""
    size = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    start, total = 0, np.concatenate([[0], np.cumsum(size)])
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + most, side="right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts (one more entry for the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    own = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return own, offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of every stretch of one class within one text, blanks left out; ``kind`` is the class of each byte."""
    new = np.empty(len(data), bool)
    new[:1] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(data))
    real = kind[start] != SPACE
    return start[real], end[real]


def hashed(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each stretch of bytes."""
    own, out = data.astype(np.uint64) + np.uint64(1), np.zeros(len(start), np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    for point in _POINTS:
        # Sums of terms below 2 ** 40 have room for 16 million bytes; longer texts take smaller terms.
        terms = own * _power(point, len(data))
        np.cumsum(terms if len(data) < 1 << 23 else _reduced(terms), out=total[1:])
        down = _power(pow(point, -1, _PRIME), len(data) + 1)[start]
        out = (out << np.uint64(31)) | ((total[end] - total[start]) % np.uint64(_PRIME) * down % np.uint64(_PRIME))
    return mix(out)


def outer_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch's length and its first and last 8 bytes, which are all of a short one."""
    window = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    size = end - start
    first, last = (np.ascontiguousarray(window[at]).view("<u8").ravel() for at in (start, np.maximum(start, end - 8)))
    # Of a stretch below 8 bytes, what follows it is cut off.
    kept = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (8 - np.minimum(size, 8)).astype(np.uint64))
    return chain(chain(mix(first & kept), last & kept), size.astype(np.uint64))


def unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, length) of each character of a script without spaces, and the first bytes of the signs used with them (three bytes each)."""
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[lead < len(data) - 2]
    first, second, third = (data[lead + i].astype(np.int64) for i in range(3))
    code = (first & 15) << 12 | (second & 63) << 6 | third & 63
    short = first < 0xF0
    # Four bytes from F0 A0 on are rarer Chinese characters.
    rare = (first == 0xF0) & (second >= 0xA0) & (lead < len(data) - 3)
    sign = short & _UNSPACED_SIGN[code]
    own = (short & _UNSPACED[code] & ~sign) | rare
    return np.stack([lead[own], 3 + rare[own]]), lead[sign]


def words(texts: pa.Array, signs: bool = True, characters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, start byte in the slice) of every word, lower-cased in ASCII, in order.

    Without ``signs``, of letters and digits alone. With ``characters``, each
    character of a script that puts no spaces between words is a word.
    """
    data, offsets = text_bytes(texts)
    kind = _CLASS[data]
    if characters:
        (first, length), other = unspaced(data)
        for i in range(4):
            # Neighbours are of different classes and so are cut apart.
            own = np.flatnonzero(length > i)
            kind[first[own] + i] = SIGN + 1 + own % 2
            if i < 3:
                kind[other + i] = SIGN
    start, end = runs(data, offsets, kind)
    if not signs:
        kept = kind[start] != SIGN
        start, end = start[kept], end[kept]
    return hashed(LOWER[data], start, end), np.searchsorted(offsets, start, side="right") - 1, start


def chain(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of runs of words, each one word longer than ``before``."""
    return mix(before * np.uint64(0xA24BAED4963EE407) + word)


def ngrams(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of ``n`` words within one text."""
    if len(hashes) < n:
        return hashes[:0], row[:0]
    m = len(hashes) - n + 1
    out = hashes[:m].copy()
    for i in range(1, n):
        out = chain(out, hashes[i : i + m])
    whole = row[:m] == row[n - 1 :]
    return out[whole], row[:m][whole]
