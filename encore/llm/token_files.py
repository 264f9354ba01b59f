"""Token ids in compressed blocks with an offset index, for access to single documents.

A set of files has two Parquet tables. ``dictionary`` has one row: the
zstandard dictionary and its hash. ``blocks`` has many documents per row:
each one's ids (little-endian unsigned 32-bit) compressed on their own, joined
in ``payload``, with the offset index in ``doc_ids``, ``offsets`` and
``n_tokens``. Blocks are sorted by id, so a reader finds a document's block by
``first_id`` and ``last_id``, and inflates that document alone.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.corpus import ids_and_texts, read
from encore.llm.labelled import hashed_sample, with_texts
from encore.session import new_run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: The dictionary is trained on this many documents at most, and on this much of each.
DICTIONARY_ROWS = 1000
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 65_536
#: A block is closed once its payload has this size.
BLOCK_BYTES = 4 << 20
#: Words whose ids a worker remembers, about 200 bytes each.
CACHED_WORDS = 500_000

BLOCKS = (
    "part int, block int, first_id long, last_id long, doc_ids array<long>, offsets array<long>, "
    "n_tokens array<long>, dictionary_hash string, payload binary"
)


@lru_cache(2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = False
    return tokenizer


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    The tokenizer never joins characters across blanks, tabs and line ends, so the
    ids of a text are those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        # On bytes, split() cuts at blanks and 0x09-0x0D alone.
        words = text.encode().split()
        new = [w for w in set(words) if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = list(set(words))
        for at in range(0, len(new), 1000):
            part = new[at : at + 1000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(part, found))
        return b"".join(map(self.known.__getitem__, words))


#: One encoder per tokenizer and worker process, kept for all its tasks.
_encoder = lru_cache(2)(WordEncoder)


def _serialized(path: str, texts: list[str], end_id: int) -> Iterator[bytes]:
    end = np.array([end_id], dtype="<u4").tobytes()
    for text in texts:
        yield _encoder(path).encode(text) + end


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of id arrays; too few samples serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes):
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode all documents and write them to the new folder ``path`` in ascending id order.

    Every document ends with ``end_id``; a missing text has only that. Rows with
    the same ``doc_id`` are ordered by their text, and other columns are ignored. Spark
    writes the files, so lost tasks are repeated and any shared store will do.
    """
    spark = docs.sparkSession
    texts = ids_and_texts(docs)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"ids": [s[:SAMPLE_BYTES] for s in _serialized(tokenizer_file, list(b["text"]), end_id)]})

    chosen = with_texts(hashed_sample(docs.select("doc_id").distinct(), DICTIONARY_ROWS), texts)
    data = train_dictionary(sorted(bytes(r.ids) for r in chosen.mapInPandas(sample, "ids binary").collect()))
    digest = hashlib.sha256(data).hexdigest()
    spark.createDataFrame([(digest, data)], "dictionary_hash string, dictionary binary").write.parquet(f"{path}/dictionary")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block = TaskContext.get().partitionId(), 0
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(data))
        ids, offsets, counts, frames, size = [], [], [], [], 0

        def closed() -> pd.DataFrame:
            known = [i for i in ids if i is not None]
            row = (part, block, min(known, default=None), max(known, default=None), ids, offsets, counts, digest, b"".join(frames))
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for b in batches:
            for doc_id, raw in zip(b["doc_id"], _serialized(tokenizer_file, list(b["text"]), end_id)):
                frame = compressor.compress(raw)
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                offsets.append(size), counts.append(len(raw) // 4), frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield closed()
                    block += 1
                    ids, offsets, counts, frames, size = [], [], [], [], 0
        if ids:
            yield closed()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, BLOCKS).write.parquet(f"{path}/blocks")


def _inflate(batches: Iterator[pd.DataFrame], data: bytes) -> Iterator[tuple[pd.Series, int, bytes]]:
    decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(data))
    for b in batches:
        for _, row in b.iterrows():
            ends = [*row["offsets"][1:], len(row["payload"])]
            for k, (start, end) in enumerate(zip(row["offsets"], ends)):
                yield row, k, decompressor.decompress(row["payload"][start:end])


def _read_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The ids of one document; only its block is read, and only its bytes are inflated."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    at = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    found = blocks.where(F.col("first_id").between(-(2**63), doc_id) & (F.col("last_id") >= doc_id)).where(at > 0)
    start = F.element_at("offsets", at)
    end = F.coalesce(F.try_element_at("offsets", at + 1), F.length("payload"))
    frame = found.select(F.substring("payload", (start + 1).cast("int"), (end - start).cast("int")).alias("f")).first()
    if frame is None:
        raise KeyError(doc_id)
    raw = zstandard.ZstdDecompressor(dict_data=_dictionary(_read_dictionary(spark, path))).decompress(bytes(frame["f"]))
    return np.frombuffer(raw, dtype="<u4").tolist()


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all files back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it. The files' totals are
    summed first, then the blocks inside each file, so no task sees all rows.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    data = _read_dictionary(spark, path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, last = 0, None
        rows: list[tuple] = []
        for row, k, raw in _inflate(batches, data):
            if last != (row["part"], row["block"]):
                before, last = 0, (row["part"], row["block"])
                if rows:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            rows.append((row["part"], row["block"], row["doc_ids"][k], before, len(raw) // 4, zlib.crc32(raw)))
            before += len(raw) // 4
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    columns = ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"]
    docs = blocks.mapInPandas(run, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("part_n"))  # one row per file
    parts = parts.select("part", (F.sum("part_n").over(Window.orderBy("part")) - F.col("part_n")).alias("part_start"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = sizes.withColumn("block_start", inside).join(parts, "part")
    return docs.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def corpus_token_index(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents of a data folder as token files and index them from there."""
    tokenizer = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = new_run_dir(spark, "token_files")
    write_token_files(read(spark, data_dir, "documents"), path, tokenizer)
    return token_index(spark, path)
