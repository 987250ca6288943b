"""Byte-level BPE over text columns: token ids with character offsets, and back to text.

A vocabulary is a rank file: one token per line, its bytes in base 64 and its id. Texts are cut
by the split pattern; every piece is merged on its own by the ``tokenizers`` library, and pieces
seen before come from a memory of bounded size.

* A NULL text encodes like an empty one: no tokens.
* A token that holds part of a character has that whole character as its span.
* Decoding joins the tokens' bytes first, so characters split over tokens come back whole.
  Bytes that are not UTF-8 on their own (a cut-off sequence of ids) become U+FFFD in text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces remembered per Python worker, and texts encoded at a time.
MEMORY, SLICE = 500_000, 200

TOKENS = "token_ids array<int>, starts array<int>, ends array<int>"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(other)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one rank file's content."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, rank_lines.splitlines())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            tokens[i] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(t) for t in tokens], np.int64)
        self._starts = self._sizes.cumsum() - self._sizes
        self._findall = regex.compile(pattern).findall
        character = byte_characters()
        written = {t: "".join(character[b] for b in t) for t in self.ranks}
        merges = [
            (written[token[:k]], written[token[k:]])
            for token in sorted(self.ranks, key=self.ranks.get)
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        ]
        self._library = Tokenizer(models.BPE({written[t]: i for t, i in self.ranks.items()}, merges))
        self._library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._memory: dict[str, bytes] = {}

    def _merge(self, pieces: list[str]) -> dict[str, bytes]:
        """Each piece's token ids, packed as 32-bit integers."""
        found = self._library.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        packed = np.array(found.ids, dtype="<u4").tobytes()
        ends = np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(pieces) + 1)) * 4
        return {p: packed[a:b] for p, a, b in zip(pieces, ends.tolist(), ends[1:].tolist())}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = list(map(self._findall, texts))
        packed = [list(map(self._memory.get, pieces)) for pieces in split]
        new = {p for pieces, ids in zip(split, packed) if None in ids for p, x in zip(pieces, ids) if x is None}
        if new:
            merged = self._merge(list(new))
            if len(self._memory) < MEMORY:
                self._memory.update(merged)
            for pieces, ids in zip(split, packed):
                if None in ids:
                    ids[:] = [merged[p] if x is None else x for p, x in zip(pieces, ids)]
        return [np.frombuffer(b"".join(ids), dtype="<u4") for ids in packed]

    def forget(self) -> None:
        """Give back the memory of known pieces, so that an idle worker does not hold it."""
        self._memory.clear()

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of each token, where ``ids`` are the tokens of ``text``."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = (data & 0xC0 != 0x80).cumsum(dtype=np.int32)
        ends = self._sizes[ids].cumsum()
        return character[ends - self._sizes[ids]] - 1, character[ends - 1]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        sizes = self._sizes[ids]
        ends = sizes.cumsum()
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[ids] - (ends - sizes), sizes)
        return self._bytes[at].tobytes()


@lru_cache(maxsize=1)
def byte_bpe(rank_lines: bytes) -> ByteBpe:
    """The encoder of a rank file; a Python worker keeps it, and the pieces it knows, from task to task."""
    return ByteBpe(rank_lines)


def _slices(array: pa.Array) -> Iterator[pa.Array]:
    return (array.slice(i, SLICE) for i in range(0, len(array), SLICE))


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file: by default the multilingual one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encoder(rank_lines: bytes) -> Column:
    """A function of a text column: a struct of token ids and their character spans."""

    @F.arrow_udf(T._parse_datatype_string(TOKENS))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = byte_bpe(rank_lines)
        for array in batches:
            found = []
            for part in _slices(array):
                texts = [t or "" for t in part.to_pylist()]
                found += [(ids, *bpe.spans(t, ids)) for t, ids in zip(texts, bpe.encode(texts))]
            bounds = np.concatenate(([0], np.cumsum([len(x[0]) for x in found]))).astype(np.int32)
            none = np.empty(0, np.int32)
            lists = [
                pa.ListArray.from_arrays(bounds, np.concatenate([none, *(x[k] for x in found)]).astype(np.int32))
                for k in range(3)
            ]
            yield pa.StructArray.from_arrays(lists, ["token_ids", "starts", "ends"])
        bpe.forget()

    return encode


def encode(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id`` and the columns ``token_ids``, ``starts`` and ``ends`` of every whole text."""
    tokens = docs.select("doc_id", encoder(rank_lines)("text").alias("tokens"))
    return tokens.select("doc_id", "tokens.token_ids", "tokens.starts", "tokens.ends")


def decoder(rank_lines: bytes) -> Column:
    """A function of a column of token ids: the text they stand for (NULL: NULL)."""

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = byte_bpe(rank_lines)
        for ids in batches:
            yield pa.array(
                [None if x is None else bpe.decode(np.array(x, np.int64)).decode("utf-8", "replace") for x in ids.to_pylist()],
                pa.string(),
            )

    return decode


def digest_round_trip(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Encode every text, decode the ids, and keep a digest of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers)
    and ``decoded_sha256`` (of the decoded bytes). The ids stay in the worker, a slice at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_lines)
        for batch in batches:
            for part in _slices(batch):
                rows = []
                for ids in bpe.encode([t or "" for t in part["text"].to_pylist()]):
                    rows.append((len(ids), sha256(ids.tobytes()).hexdigest(), sha256(bpe.decode(ids)).hexdigest()))
                n, of_ids, of_bytes = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_bytes)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
