"""Byte-level BPE through a sentencepiece model made from a rank file.

The vocabulary's byte strings become sentencepiece entries in which each byte
is one letter, scored by negative rank, so that merging the best-scored pair
is merging the lowest-ranked one.  Pieces of the split pattern are encoded one
by one; decoding looks the ids' bytes up again.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from costwise.llm.pieces import parts
from costwise.llm.shipping import ship

#: Pieces of a text that are encoded on their own: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_CACHED_PIECES = 400_000
#: The letter for each byte; plain letters, so no normalisation or white space rule applies.
_LETTERS = "".join(chr(0x100 + b) for b in range(256))


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 text and rank on each line), by rank."""
    with open(path, "rb") as file:
        rows = [line.split() for line in file if line.strip()]
    tokens = {int(rank): base64.b64decode(text) for text, rank in rows}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def _number(value: int) -> bytes:
    """Protocol-buffer variable-length integer (64-bit two's complement if negative)."""
    value &= (1 << 64) - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _entry(tag: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field."""
    if isinstance(value, float):
        return _number(tag << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _number(tag << 3) + _number(value)
    return _number(tag << 3 | 2) + _number(len(value)) + value


def sentencepiece_model(tokens: Iterable[bytes]) -> bytes:
    """A serialised sentencepiece BPE model; entry 0 is the unknown piece, entry r + 1 has rank r."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_entry(1, _entry(1, b"<unk>") + _entry(2, 0.0) + _entry(3, unknown))]
    for rank, token in enumerate(tokens):
        letters = codecs.charmap_decode(token, "strict", _LETTERS)[0].encode()
        pieces.append(_entry(1, _entry(1, letters) + _entry(2, -float(rank)) + _entry(3, normal)))
    no_begin_end_pad = _entry(41, -1) + _entry(42, -1) + _entry(43, -1)
    trainer = _entry(3, bpe) + _entry(4, len(pieces)) + _entry(40, 0) + no_begin_end_pad
    identity = _entry(1, b"identity") + _entry(3, 0) + _entry(4, 0) + _entry(5, 0)
    return b"".join([*pieces, _entry(2, trainer), _entry(3, identity)])


@dataclass
class ByteBpe:
    """Encodes texts to ids (ranks) and back, for byte strings listed by rank."""

    tokens: list[bytes]
    pattern: str = SPLIT_PATTERN
    _ids: dict[str, bytes] = field(default_factory=dict)

    def __reduce__(self):
        return ByteBpe, (self.tokens, self.pattern)

    @cached_property
    def _split(self):
        return regex.compile(self.pattern)

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))

    def _encode_piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        if (whole := self._ranks.get(raw)) is not None:
            return struct.pack("<I", whole)
        ids = self._model.encode(codecs.charmap_decode(raw, "strict", _LETTERS)[0])
        return (np.array(ids, "<u4") - np.uint32(1)).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        out = []
        for part in parts(text or ""):
            pieces = self._split.findall(part)
            if len(self._ids) > _CACHED_PIECES:
                self._ids.clear()
            for piece in set(pieces).difference(self._ids):
                self._ids[piece] = self._encode_piece(piece)
            out.append(b"".join(map(self._ids.__getitem__, pieces)))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_byte_bpe(spark: SparkSession, ranks: str):
    """Shipped encoder for a rank file on the machine that plans the job."""
    return ship(spark, ByteBpe(read_ranks(ranks)))


def encode_texts(docs: DataFrame, encoder, column: str = "token_ids") -> DataFrame:
    """Add the ids of the whole ``text`` as binary, four little-endian bytes each.

    Null and empty texts have no ids.  A column of the same name is replaced;
    other columns and repeated rows stay.
    """
    encode = F.pandas_udf(lambda texts: pd.Series([encoder().encode(t) for t in texts], dtype=object), "binary")
    return docs.withColumn(column, encode.asNondeterministic()("text"))


def encoding_digests(docs: DataFrame, encoder) -> DataFrame:
    """Add ``n_tokens`` and the lowercase SHA-256 of the ids and of the bytes decoded from them.

    Encoding and decoding share a task, so the ids aren't carried anywhere.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids = encoder().encode(text)
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder().decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = docs.withColumn("__ids", digest.asNondeterministic()("text"))
    for name in ("n_tokens", "ids_sha256", "decoded_sha256"):
        found = found.withColumn(name, F.col(f"__ids.{name}"))
    return found.drop("__ids")
