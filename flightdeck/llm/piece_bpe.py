"""Byte-level BPE run by the ``sentencepiece`` library, straight from a vocabulary of ranks.

A rank file lists byte strings in order of merging.  Written as a
``sentencepiece`` model, every byte is one character, each byte string is a
piece whose score is its negative rank, and nothing is normalised: the library
then merges the same pairs in the same order, and a piece's id is its rank.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.llm.tokens import IdTable, decode_tokens, joined_bytes

#: How a text is split before merging: contractions, letters, digits, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte ``b`` is written as the character ``chr(FIRST_CHARACTER + b)``: letters that the library treats like any other.
FIRST_CHARACTER = 0x4E00
#: Ids decoded in one step.
DECODED_AT_ONCE = 1 << 19
_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (base64 and rank on each line), by rank."""
    with open(path, "rb") as f:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, f))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _written(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTERS)


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised ``sentencepiece`` BPE model whose piece ids are the tokens' ranks."""
    from sentencepiece import sentencepiece_model_pb2 as messages

    model = messages.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_written(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=messages.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = messages.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=2)
def rank_table(path: str) -> IdTable:
    """This worker's table for a rank file."""
    from sentencepiece import SentencePieceProcessor

    tokens = read_ranks(path)
    known = {token: rank for rank, token in enumerate(tokens)}
    encode = SentencePieceProcessor(model_proto=piece_model(tokens)).encode
    words = regex.compile(SPLIT_PATTERN).findall

    def encode_word(text: str) -> list[int]:
        # A split part that is itself in the vocabulary is one token, whatever the merges would give.
        parts = [word.encode() for word in words(text)]
        return list(chain.from_iterable([known[part]] if part in known else encode(_written(part)) for part in parts))

    return IdTable(encode_word)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    return joined_bytes(read_ranks(path))


def _decode(ids: np.ndarray, bounds: np.ndarray, path: str) -> pa.Array:
    """Bytes of the ids between each two bounds."""
    decoded, ends = decode_tokens(ids, _token_bytes(path))
    offsets = ends[bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(decoded)])


def encode_text(text: Column, rank_file: str) -> Column:
    """Token ids of a whole text, a null counting as empty; strings of special tokens are ordinary text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        runs = [(ids.astype(np.int32), np.diff(bounds)) for _, ids, bounds in rank_table(rank_file).encode(texts)]
        ids = np.concatenate([ids for ids, _ in runs]) if runs else np.zeros(0, np.int32)
        ends = np.concatenate([[0], *[counts for _, counts in runs]]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

    return encode(text)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """Bytes that token ids stand for; a null array has none."""

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        bounds, values, decoded, row = arrays.offsets.to_numpy(), arrays.values.to_numpy(zero_copy_only=False), [], 0
        while row < len(arrays):  # some texts at a time, so that memory doesn't grow with the batch
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + DECODED_AT_ONCE, "right")) - 1)
            decoded.append(_decode(values[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row], rank_file))
            row = end
        return pa.concat_arrays(decoded) if decoded else pa.array([], pa.binary())

    return decode(ids)
