"""Store the token ids of a corpus so that any token can be read by its position.

A store is a folder with two Parquet tables.  ``segments`` holds the ids of a few
megabytes of text each, as directly addressable codes (``direct_codes``), in
ascending order of the documents' keys over shards and segments; ``index`` says
at which position of the whole corpus each segment begins.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.direct_codes import DirectCodes, encode
from riskloom.llm.text import blocks, cut_before, sums_by_text
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table

END_ID = 1
# Encoded pieces that a worker keeps; beyond that it encodes them anew.
KEPT_PIECES = 400_000

SEGMENTS = ("shard int, segment int, keys array<bigint>, lengths array<bigint>, n_tokens bigint, "
            "codes binary")

_WHITE, _LETTER, _MARK, _JOINED = range(4)


def _byte_kinds() -> np.ndarray:
    """White space, ASCII letters, marks that never join letters, and bytes that may join anything."""
    kinds = np.full(256, _JOINED, np.uint8)
    for byte in range(0x21, 0x7F):
        kinds[byte] = _LETTER if chr(byte).isalpha() else _MARK
    kinds[list(b"'<|>")] = _JOINED  # contractions and special tokens
    kinds[list(b" \t\n\r")] = _WHITE
    return kinds


_KINDS = _byte_kinds()


def _piece_begins(data: np.ndarray) -> np.ndarray:
    kinds = _KINDS[data]
    begins = kinds == _WHITE
    begins[1:] &= kinds[:-1] != _WHITE
    begins[1:] |= (kinds[1:] ^ kinds[:-1]) == (_LETTER ^ _MARK)
    return begins


class PieceEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and splits words from marks.

    For such a tokenizer the ids of a text are those of its pieces in a row, so
    that each distinct piece is encoded once.  ``array`` typecode I is 32 bits.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        probe = ["They're", " 42", "\n", "km", "/", "h", ",", " <|x|>"]
        if self._ids("".join(probe)) != [i for piece in probe for i in self._ids(piece)]:
            raise ValueError(f"{tokenizer_file}: its ids depend on more than a word or mark")

    def _ids(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _encode(self, piece: str) -> bytes:
        word = piece.strip(" \t\n\r")
        if word.isascii() and word.isalpha():  # one word for the model, as it is
            return array("I", [t.id for t in self.words.tokenize(word.lower())]).tobytes()
        return array("I", self._ids(piece)).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end_id``, and their number for each text."""
        pieces = cut_before(texts, _piece_begins)
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        found = []
        for piece in pieces.vocabulary.to_pylist():
            ids = self.known.get(piece)
            if ids is None:
                ids = self.known[piece] = self._encode(piece)
            found.append(ids)
        found.append(array("I", [end_id]).tobytes())
        flat = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        codes = np.insert(pieces.codes.astype(np.int64), pieces.starts[1:], len(found) - 1)
        each = sizes[codes]
        shift = (np.cumsum(sizes) - sizes)[codes] - (np.cumsum(each) - each)
        ids = flat[np.repeat(shift, each) + np.arange(each.sum())]
        return ids, sums_by_text(each, pieces.starts + np.arange(len(pieces.starts)))


_encoders: dict[str, PieceEncoder] = {}


def _encoder(tokenizer_file: str) -> PieceEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_tokens(df: DataFrame, path: str, tokenizer_file: str, text: str = "text",
                 key: str = "doc_id", end_id: int = END_ID) -> None:
    """Encode whole texts and write them to a new store at ``path``.

    Null and empty texts hold the end id only.  Rows without a key come first;
    rows that share a key follow each other, ordered by a hash of their text.
    Other columns are ignored, and an empty table makes an empty store.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for segment, block in enumerate(blocks(batches, "text")):
            ids, lengths = _encoder(tokenizer_file).encode(block.column("text"), end_id)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "segment": segment, "keys": block.column("key").to_pylist(),
                "lengths": lengths, "n_tokens": len(ids), "codes": encode(ids)}], schema=schema)

    schema = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("keys", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("codes", pa.binary())])
    spark = df.sparkSession
    ordered = (df.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text")))
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(os.path.join(path, "segments"))

    sizes = spark.read.schema(SEGMENTS).parquet(os.path.join(path, "segments")).select(
        "shard", "segment", "n_tokens")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("first"))
    within = F.coalesce(F.sum("n_tokens").over(before.partitionBy("shard").orderBy("segment")), F.lit(0))
    (sizes.join(shards, "shard").select("shard", "segment", "n_tokens", (F.col("first") + within).alias("start"))
     .write.parquet(os.path.join(path, "index")))


def _index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("shard int, segment int, n_tokens bigint, start bigint").parquet(
        os.path.join(path, "index"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids before it in the corpus) and ``ids`` (unsigned 32-bit, little-endian)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, segment, keys, lengths, codes = (batch.column(i)[row] for i in range(5))
                ids = DirectCodes(codes.as_py()).decode().astype("<u4")
                ends = np.cumsum(lengths.values.to_numpy())
                n = len(ends)
                offsets = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, shard.as_py(), np.int32)), pa.array(np.full(n, segment.as_py(), np.int32)),
                    keys.values, pa.array(offsets[:-1]),
                    pa.Array.from_buffers(pa.binary(), n, [
                        None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)])],
                    ["shard", "segment", "key", "inside", "ids"])

    stored = spark.read.schema(SEGMENTS).parquet(os.path.join(path, "segments"))
    rows = stored.select("shard", "segment", "keys", "lengths", "codes").mapInArrow(
        documents, "shard int, segment int, key bigint, inside bigint, ids binary")
    return rows.join(_index(spark, path), ["shard", "segment"]).select(
        "key", (F.col("start") + F.col("inside")).alias("start"), "ids")


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The id at one position of the whole corpus, without decoding any other."""
    found = _index(spark, path).where(
        (F.col("start") <= position) & (position < F.col("start") + F.col("n_tokens"))).first()
    if found is None:
        raise IndexError(position)
    codes = spark.read.schema(SEGMENTS).parquet(os.path.join(path, "segments")).where(
        (F.col("shard") == found["shard"]) & (F.col("segment") == found["segment"])).first()["codes"]
    return DirectCodes(bytes(codes))[position - found["start"]]


def tokenize_documents(spark: SparkSession, docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write a store of ``docs`` in the session's shared folder and describe it from what it holds."""
    path = scratch_path(spark, f"tokens-{uuid.uuid4().hex}")
    write_tokens(docs, path, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    stored = read_documents(spark, path).select("key", "start", (F.octet_length("ids") / 4).cast("long").alias(
        "n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return stored.withColumnRenamed("key", "doc_id")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document: position in the store, number and checksum as read back."""
    return tokenize_documents(spark, read_table(spark, folder, "documents"))
