"""Cut whole texts into words with array operations, one Arrow batch at a time.

A word gets a small integer code and the distinct words of the batch are listed
once, so per-word Python work happens per distinct word only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that is processed at once; a longer document is a block of its own.
BLOCK_BYTES = 8_000_000

SPACE = 0x20
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def lower_table(separators: bytes = b"") -> bytes:
    """Byte table that lower-cases A-Z and turns ``separators`` into spaces."""
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def blocks(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches evenly so that each holds at most about ``max_bytes`` of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        share = ends[-1] / max(1, -(-ends[-1] // max_bytes))
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + share + 1, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and the offsets at which each begins (null counts as empty)."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def _strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int32)), pa.py_buffer(data)])


def _coded(words: pa.Array, starts: np.ndarray) -> Words:
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary)


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Words between runs of ASCII white space, after the byte table has been applied."""
    data, offsets = utf8(texts)
    lists = pc.ascii_split_whitespace(_strings(data.tobytes().translate(table), offsets))
    words = lists.values
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return _coded(words.filter(full), before[lists.offsets.to_numpy()])


def cut_before(texts: pa.Array, begins) -> Words:
    """Pieces that together make up the whole text.

    ``begins(data)`` marks the bytes at which a new piece starts; each text starts one as well.
    """
    data, offsets = utf8(texts)
    if not len(data):
        return Words(np.zeros(0, np.int32), np.zeros(len(offsets), np.int64), pa.array([], pa.string()))
    marks = begins(data)
    marks[offsets[:-1][offsets[:-1] < len(data)]] = True
    cuts = np.flatnonzero(marks)
    return _coded(_strings(data, np.append(cuts, len(data))), np.searchsorted(cuts, offsets))


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; an empty text has 0."""
    running = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return running[starts[1:]] - running[starts[:-1]]


def add_text_columns(df: DataFrame, text: str, keep: Sequence[str], new: str,
                     compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Columns ``keep`` of every row, and those that ``compute`` makes of a block of texts.

    ``new`` declares the made columns; a kept column of the same name gives way.
    """
    made = T.StructType.fromDDL(new)
    kept = [c for c in keep if c not in made.names]
    source = df.select(F.struct(*[F.col(c) for c in kept]).alias("row"),
                       F.col(text).cast("string").alias("text"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("row"), *compute(block.column("text"))],
                                             ["row", *made.names])

    out = source.mapInArrow(add, T.StructType([source.schema["row"], *made.fields]))
    return out.select(*[F.col("row")[c].alias(c) for c in kept], *made.names)
