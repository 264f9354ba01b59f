"""Byte-level BPE encoding and decoding as a reduction over a tree of halves."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from encore.llm.corpus import ids_and_texts, read

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The end of a match: white space follows another character.
SAFE_CUT = regex.compile(r"\S(?=\s)")
LAST_SAFE_CUT = regex.compile(r"(?r)\S(?=\s)")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Texts up to this many characters, and pieces up to this many bytes, are leaves.
LEAF = 2048


class ByteBpe:
    """Encoder and decoder for one table of ranks; leaves are encoded by tiktoken.

    A text is halved where white space follows another character. No match of
    the split pattern spans such a place, so the ids of the halves join as they
    are. A longer run without white space is split into its matches, and the
    bytes of a long match are halved anywhere. Such halves are joined by encoding
    a window around their boundary anew. A sequence of tokens is the encoding
    of its bytes exactly when each adjacent pair is the encoding of the pair's
    bytes. So a join is final once the pairs at both edges of the window pass
    that test; until then the window grows on the side that fails.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf: int = LEAF):
        self.leaf = leaf
        self.tokens = {i: t for t, i in ranks.items()}
        self.split = regex.compile(pattern)
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._merge = self.library._encode_single_piece

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as f:
            return cls({base64.b64decode(t): int(i) for t, i in (line.split() for line in f if line.strip())})

    def _fits(self, a: int, b: int) -> bool:
        return self._merge(self.tokens[a] + self.tokens[b]) == [a, b]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        a = b = 1  # tokens of each side inside the window
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self._merge(self.decode(left[len(left) - a :] + right[:b]))
            left_ok = a == len(left) or self._fits(left[-a - 1], window[0])
            right_ok = b == len(right) or self._fits(window[-1], right[b])
            if left_ok and right_ok:
                return left[: len(left) - a] + window + right[b:]
            a, b = (a if left_ok else 2 * a), (b if right_ok else 2 * b)

    def _encode_piece(self, data: bytes) -> list[int]:
        if len(data) <= self.leaf:
            return self._merge(data)
        half = len(data) // 2
        return self._join(self._encode_piece(data[:half]), self._encode_piece(data[half:]))

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.library.encode_ordinary(text)
        half = len(text) // 2
        # With no such place behind the middle, the last one before it sets the long run apart.
        cut = SAFE_CUT.search(text, half) or LAST_SAFE_CUT.search(text, 0, half + 1)
        if cut:
            return self.encode(text[: cut.end()]) + self.encode(text[cut.end() :])
        return [i for piece in self.split.findall(text) for i in self._encode_piece(piece.encode())]

    def decode(self, ids: list[int]) -> bytes:
        """Join the bytes of both halves, down to short runs of tokens."""
        if len(ids) <= self.leaf:
            return b"".join([self.tokens[i] for i in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(2)
def load(path: str) -> ByteBpe:
    """The encoder of a rank file, read once per worker."""
    return ByteBpe.from_file(path)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: token ids of each text, and their bytes again.

    ``rank_file`` must be readable on every worker. A missing or empty text
    has no ids. Rows are treated one by one: repeated ones repeat.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(rank_file)
        for b in batches:
            ids = [bpe.encode(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    return ids_and_texts(docs).mapInPandas(run, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each document.

    Digests are lowercase hex, over the ids as little-endian unsigned 32-bit
    integers and over the decoded bytes. Made inside the encoding tasks, so
    no ids travel.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(path)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                ids = bpe.encode(text)
                packed = np.array(ids, dtype="<u4").tobytes()
                rows.append(
                    (doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
                )
            out = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
            yield out.astype({"doc_id": "Int64"})

    return ids_and_texts(docs).mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def corpus_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of all documents of a data folder."""
    return token_digests(read(spark, data_dir, "documents"))
