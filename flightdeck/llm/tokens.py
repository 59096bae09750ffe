"""Byte-level BPE token ids of whole texts, each distinct word going through a tokenizer library once.

Byte-level BPE splits a text into words before it merges anything, so a text
may be cut wherever two such words are sure to meet, and the pieces encoded
apart.  ``IdTable`` cuts and looks up all pieces of a run of texts with numpy;
only pieces that the worker has not met before reach the library.  The ids are
the library's own.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from flightdeck.llm.words import mix, text_runs

#: Packed ids are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
#: Bytes of a word that fit into two 64-bit integers beside its length.
SHORT = 15
#: Bytes of the longest word whose ids are kept.
LONGEST = 128
_KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_ASCII_SPACE = np.array([b in b" \t\n\r\x0b\x0c" for b in range(256)])
_ASCII_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
#: Last bytes of non-ASCII white space in UTF-8, and first bytes of such characters.
_SPACE_TAIL = _ASCII_SPACE | np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_SPACE_HEAD = _ASCII_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the bytes of texts may be cut for the split pattern of byte-level BPE.

    Cuts lie where white space begins, after a lone line break or tab, and
    between a letter and a full stop or comma.  A place that might belong to
    one longer run of white space is left whole.
    """
    n = len(data)
    shifted = np.zeros(n + 2, np.uint8)
    shifted[2:] = data
    last, second_last = shifted[1 : n + 1], shifted[:n]
    latin = (second_last >= 0xC3) & (second_last < 0xE0)  # the last character has two bytes and is no white space
    solid = ~_SPACE_TAIL[last] | latin
    space = _ASCII_SPACE[data]
    cut = space & solid
    lone = np.zeros(n, bool)
    lone[1:] = cut[:-1] & (data[:-1] != 0x20)
    cut |= lone & ~_SPACE_HEAD[data]
    letter = _ASCII_LETTER[last] | (second_last == 0xC3) & (last != 0x97) & (last != 0xB7)
    cut |= letter & ((data == ord(".")) | (data == ord(",")))
    cut[offsets[:-1][offsets[:-1] < n]] = True
    return np.flatnonzero(cut)


def short_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of at most ``SHORT`` bytes as two integers that hold all their bytes and their number."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    eight = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))  # the eight bytes from every place on
    low = eight[starts] & _KEPT[np.minimum(lengths, 8)]
    high = eight[np.minimum(starts + 8, len(data))] & _KEPT[np.maximum(lengths - 8, 0)]
    return low, high | lengths.astype(np.uint64) << np.uint64(56)


class IdTable:
    """Ids of words that were met before.

    Words of up to ``SHORT`` bytes stand in numpy arrays, each at one of two
    places, and are compared in full; one that loses both places to others is
    encoded again when it returns.  Longer words are kept by their text, those
    over ``LONGEST`` bytes not at all.  The table starts afresh after
    ``max_words`` words or ``max_ids`` ids.
    """

    def __init__(self, encode_word: Callable[[str], list[int]], bits: int = 20, max_words: int = 1_000_000, max_ids: int = 1 << 23):
        self.encode_word, self.bits, self.max_words, self.max_ids = encode_word, np.uint64(bits), max_words, max_ids
        self._reset()

    def _reset(self) -> None:
        self.entries = np.zeros((2, 1 << int(self.bits)), np.int32)
        self.low, self.high = np.zeros((2, 1 << 14), np.uint64)
        self.ids, self.starts = np.zeros(1 << 16, ID_TYPE), np.zeros(1 << 14, np.int64)
        self.words = 1  # entry 0 is no word: no word has zero bytes
        self.long: dict[bytes, int] = {}

    def _add(self, words: list[bytes]) -> int:
        """Encode words and give them the next entries; returns the first one."""
        encoded = [self.encode_word(word.decode()) for word in words]
        first, self.words = self.words, self.words + len(words)
        ends = self.starts[first] + np.cumsum([len(ids) for ids in encoded], dtype=np.int64)
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.starts) <= self.words:
            self.starts, self.low, self.high = (np.concatenate([a, np.zeros_like(a)]) for a in (self.starts, self.low, self.high))
        self.ids[self.starts[first] : ends[-1]] = [i for ids in encoded for i in ids]
        self.starts[first + 1 : self.words + 1] = ends
        return first

    def _find_short(self, text: bytes, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        low, high = short_words(data, starts, lengths)
        hashes = mix(low * np.uint64(0x9E3779B97F4A7C15) + high)
        places = hashes >> (np.uint64(64) - self.bits), hashes & np.uint64((1 << int(self.bits)) - 1)
        found = self.entries[0][places[0]]
        missing = np.flatnonzero((self.low[found] != low) | (self.high[found] != high))
        found[missing] = self.entries[1][places[1][missing]]
        missing = missing[(self.low[found[missing]] != low[missing]) | (self.high[found[missing]] != high[missing])]
        if len(missing):
            new: dict[bytes, int] = {}
            which = [new.setdefault(text[a : a + n], len(new)) for a, n in zip(starts[missing].tolist(), lengths[missing].tolist())]
            first = self._add(list(new))
            found[missing] = np.array(which, np.int32) + first
            _, one_of = np.unique(which, return_index=True)
            at = missing[one_of]
            self.low[first : self.words], self.high[first : self.words] = low[at], high[at]
            free = self.entries[0][places[0][at]] == 0
            self.entries[0][places[0][at[free]]] = found[at[free]]
            self.entries[1][places[1][at[~free]]] = found[at[~free]]
        return found

    def _find_long(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[int]:
        words = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        new = [word for word in dict.fromkeys(words) if word not in self.long]
        if new:
            first = self._add(new)
            self.long.update(zip(new, range(first, self.words)))
        found = [self.long[word] for word in words]
        for word in new:
            if len(word) > LONGEST:
                del self.long[word]
        return found

    def _find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths, text = ends - starts, data.tobytes()
        long = np.flatnonzero(lengths > SHORT)
        if not len(long):
            return self._find_short(text, data, starts, lengths)
        found, short = np.zeros(len(starts), np.int32), np.flatnonzero(lengths <= SHORT)
        found[short] = self._find_short(text, data, starts[short], lengths[short])
        found[long] = self._find_long(text, starts[long], ends[long])
        return found

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the first one's index, all their ids, and bounds of each text's ids.  Null counts as empty."""
        for row, data, offsets in text_runs(texts):
            if self.words > self.max_words or self.starts[self.words] > self.max_ids:
                self._reset()
            cuts = word_cuts(data, offsets)
            found = self._find(data, cuts, np.append(cuts[1:], len(data)))
            starts = self.starts[found]
            lengths = self.starts[found + 1] - starts
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
            yield row, ids, ends[np.searchsorted(cuts, offsets)]


def _byte_characters() -> dict[int, str]:
    """Byte-level BPE writes a byte as itself where it prints, else as the next character from U+0100."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(0x100 + k) for k, b in enumerate(b for b in range(256) if b not in prints)}


@lru_cache(maxsize=2)
def tokenizer_table(tokenizer_file: str) -> IdTable:
    """This worker's table for a byte-level BPE file of the ``tokenizers`` library.

    Special tokens written out in a text are ordinary text.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    settings = json.loads(definition)
    split = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split["add_prefix_space"]:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenize, characters = tokenizer.model.tokenize, _byte_characters()

    def encode_word(word: str) -> list[int]:
        if word.isalpha() or word[0] == " " and word[1:].isalpha():
            return [token.id for token in tokenize(word.encode().decode("latin-1").translate(characters))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return IdTable(encode_word)


def joined_bytes(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens one after another, and where each token's begin; the last bound ends them."""
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def decode_tokens(ids: np.ndarray, vocabulary: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that ids stand for, and where each id's begin; the last bound ends them."""
    data, starts = vocabulary
    lengths = starts[ids + 1] - starts[ids]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.repeat(starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])], ends


@lru_cache(maxsize=2)
def tokenizer_bytes(tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every id of a byte-level BPE file of the ``tokenizers`` library, as ``joined_bytes`` gives them."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    special = tokenizer.get_added_tokens_decoder()
    bytes_of = {ord(character): b for b, character in _byte_characters().items()}
    tokens = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = token.encode() if i in special else token.translate(bytes_of).encode("latin-1")
    return joined_bytes(tokens)
