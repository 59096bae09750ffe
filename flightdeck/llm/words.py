"""Words of whole texts as 64-bit hashes, computed with numpy for a run of texts at a time.

A word is a maximal run of word bytes in the text's UTF-8 form.  Its hash is a
sum of one random 64-bit value per byte times a power of an odd base; the sums
of all words come from one cumulative sum, so no Python code runs per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

#: Bytes hashed at once; bounds the temporary arrays (about 50 bytes for each byte of text).
RUN_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Letters, digits and every byte of a non-ASCII character: punctuation and spaces separate words.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Everything but ASCII white space: punctuation stays part of the word it touches.
NOT_SPACE = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, RUN_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible shift-multiply finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of about ``RUN_BYTES``: the first text's index, the UTF-8 bytes, and where in them each text begins and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _span_hashes(values: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the values from each start to its end, once for each given array of ends."""
    n = len(values)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:], dtype=np.uint64)
    return [mix((sums[end] - sums[starts]) * down[starts] + np.uint64(k)) for k, end in enumerate(ends)]


@dataclass
class HashedWords:
    """Words of the texts ``first_row .. first_row + rows``; ``bounds[i]:bounds[i + 1]`` are text ``i``'s."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    prefixes: np.ndarray | None

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end, given which bytes belong to words and where each text begins and ends."""
    n = len(inside)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(n + 1, bool)
    after[: n - 1] = inside[1:]
    after[offsets[1:] - 1] = False
    return np.flatnonzero(inside & ~before[:n]), np.flatnonzero(inside & ~after[:n]) + 1


def hashed_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC, prefix_bytes: int = 0) -> Iterator[HashedWords]:
    """Hash the words of each text, a null counting as empty, in runs of about ``RUN_BYTES``.

    ``prefix_bytes`` also hashes that many leading bytes of every word (the
    whole word if it is shorter).
    """
    for row, data, offsets in text_runs(texts):
        starts, ends = word_spans(word_bytes[data], offsets)
        hashes, *prefixes = _span_hashes(_BYTE_VALUES[data], starts, ends, *[np.minimum(ends, starts + prefix_bytes)] * bool(prefix_bytes))
        yield HashedWords(row, np.searchsorted(starts, offsets), hashes, prefixes[0] if prefixes else None)


#: Writing systems that put no spaces between words.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_APART, _WORD, _ALONE = 0, 1, 2


@lru_cache(maxsize=1)
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it separates words, belongs to one or is one, and a random value."""
    kinds, characters = np.full(0x110000, _APART, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in ((_WORD, r"[\p{L}\p{M}\p{N}]"), (_ALONE, rf"[{UNSPACED}&&[\p{{L}}\p{{M}}\p{{N}}]]")):
        for found in regex.finditer(f"(?V1){pattern}+", characters):
            kinds[found.start() : found.end()] = kind
    return kinds, np.random.default_rng(7).integers(1, 1 << 63, 0x110000, dtype=np.uint64)


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of texts, accents composed, and where each text's begin."""
    written = data.tobytes()
    if written.isascii():
        return data, offsets
    try:
        text = written.decode()
        plain = unicodedata.is_normalized("NFC", text)
    except UnicodeDecodeError:
        plain = False
    if plain:
        bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    else:
        texts = [unicodedata.normalize("NFC", written[a:b].decode("utf-8", "replace")) for a, b in zip(offsets, offsets[1:])]
        text, bounds = "".join(texts), np.cumsum([0, *map(len, texts)])
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), bounds


def hashed_language_words(texts: pa.Array) -> Iterator[HashedWords]:
    """Hash the words of texts in any language, a null counting as empty, in runs of about ``RUN_BYTES``.

    A word is a run of letters, marks and digits; every other character
    separates words, whatever its form.  In scripts without spaces between
    words each character is a word.
    """
    kinds, values = _character_tables()
    for row, data, offsets in text_runs(texts):
        characters, bounds = _characters(data, offsets)
        kind = kinds[characters]
        alone, inside = kind == _ALONE, np.zeros(len(kind) + 2, bool)
        inside[1:-1] = kind == _WORD
        first, last = ~inside[:-2], ~inside[2:]
        first[bounds[:-1][bounds[:-1] < len(kind)]] = True
        last[bounds[1:][bounds[1:] > 0] - 1] = True
        starts = np.flatnonzero(alone | inside[1:-1] & first)
        ends = np.flatnonzero(alone | inside[1:-1] & last) + 1
        (hashes,) = _span_hashes(values[characters], starts, ends)
        yield HashedWords(row, np.searchsorted(starts, bounds), hashes, None)


def shingles(words: HashedWords, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and, as bounds, which text each belongs to.

    A text of one to ``n - 1`` words has one shingle: all its words.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    at = np.arange(len(h))
    total = np.zeros(len(h), np.uint64)
    for k in range(n):
        part = np.zeros(len(h), np.uint64)
        part[: max(0, len(h) - k)] = h[k:] * np.uint64(pow(int(_BASE), k, 1 << 64))
        part[at + k >= ends] = 0
        total += part
    keep = at + n <= ends
    keep[bounds[:-1][counts > 0]] = True
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]
