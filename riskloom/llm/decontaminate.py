"""Find passages of evaluation sets inside documents by Wu-Manber search over words.

Every run of ``window`` consecutive words of an item is a search pattern; a
shorter item is one pattern as a whole.  For patterns of one length, a shift
table tells from the last few words at a position how far the next possible end
of an occurrence is, so that most words are never looked at.  Where the shift is
zero, the bucket of patterns with the same last words is compared word by word.

The evaluation sets are a stated query set: tasks compile them in blocks of bounded
size, and all documents are searched for one block after the other.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import Words, blocks, lower_table, split_words, sums_by_text
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table

WINDOW = 10
# Patterns that are compiled and sent to the workers together (about 25 MB).
BLOCK_PATTERNS = 250_000
# Bytes of text for each pattern, at least.
WORD_BYTES = 2
# Last words of a pattern that the shift table looks at.
SUFFIX_WORDS = 3
SHIFT_BITS = 20
# Positions that one lane of the vectorised scan walks through.
LANE = 64

# Words are runs of digits, ASCII letters and non-ASCII characters, in lower case.
WORD_TABLE = lower_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Patterns:
    """Distinct patterns of one length, sorted by the key of their last words."""

    length: int
    rows: np.ndarray
    keys: np.ndarray
    shift: np.ndarray
    items: list[list[str]]


@dataclass
class Block:
    """Patterns of some items; words are numbered from 1, and 0 is any other word."""

    words: dict[str, int] = field(default_factory=dict)
    patterns: list[Patterns] = field(default_factory=list)

    def packed(self) -> bytes:
        return pickle.dumps((self.words, [vars(p) for p in self.patterns]))

    @classmethod
    def unpacked(cls, data: bytes) -> Block:
        words, patterns = pickle.loads(data)
        return cls(words, [Patterns(**p) for p in patterns])


def _keys(ids: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """One number for the ``width`` words up to each end."""
    key = np.zeros(len(ends), np.uint64)
    for back in range(width - 1, -1, -1):
        key = (key + ids[ends - back].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def _compile(found: dict[tuple[int, ...], set[str]], words: dict[str, int]) -> Block:
    by_length: dict[int, list[tuple[int, ...]]] = {}
    for pattern in found:
        by_length.setdefault(len(pattern), []).append(pattern)
    block = Block(words)
    for length, patterns in sorted(by_length.items()):
        rows = np.array(sorted(patterns), np.int32)
        width = min(SUFFIX_WORDS, length)
        flat, first = rows.ravel(), np.arange(len(rows)) * length
        shift = np.full(1 << SHIFT_BITS, length - width + 1, np.uint8 if length < 256 else np.int32)
        for end in range(width - 1, length):
            np.minimum.at(shift, _slot(_keys(flat, first + end, width)), length - 1 - end)
        keys = _keys(flat, first + length - 1, width)
        order = np.argsort(keys, kind="stable")
        block.patterns.append(Patterns(length, rows[order], keys[order], shift,
                                       [sorted(found[tuple(rows[i].tolist())]) for i in order]))
    return block


def compile_items(items: Iterable[tuple[str, str]], window: int = WINDOW,
                  block_patterns: int = BLOCK_PATTERNS) -> Iterator[Block]:
    """Blocks of at most ``block_patterns`` patterns from (item id, text) pairs."""
    words: dict[str, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        split = split_words(pa.array([text], pa.string()), WORD_TABLE)
        spelled = split.vocabulary.to_pylist()
        codes = split.codes.tolist()
        for start in range(max(1, len(codes) - window + 1) if codes else 0):
            if len(found) >= block_patterns:
                yield _compile(found, words)
                words, found = {}, {}
            pattern = tuple(words.setdefault(spelled[c], len(words) + 1) for c in codes[start:start + window])
            found.setdefault(pattern, set()).add(item)
    if found:
        yield _compile(found, words)


def _scan(ids: np.ndarray, starts: np.ndarray, patterns: Patterns) -> np.ndarray:
    """Ends at which the shift table lets a pattern end."""
    length, width = patterns.length, min(SUFFIX_WORDS, patterns.length)
    ends = np.maximum(np.diff(starts) - length + 1, 0)
    lanes = -(-ends // LANE)
    text = np.repeat(np.arange(len(ends)), lanes)
    number = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = starts[text] + length - 1 + number * LANE
    stop = np.minimum(at + LANE, starts[text + 1])
    hits = []
    while len(at):
        shift = patterns.shift[_slot(_keys(ids, at, width))]
        hits.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    return np.concatenate(hits) if hits else np.zeros(0, np.int64)


def _occurrences(ids: np.ndarray, starts: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First words of occurrences and the patterns that occur there."""
    ends = _scan(ids, starts, patterns)
    keys = _keys(ids, ends, min(SUFFIX_WORDS, patterns.length))
    low = np.searchsorted(patterns.keys, keys, "left")
    bucket = np.searchsorted(patterns.keys, keys, "right") - low
    first = np.repeat(ends - patterns.length + 1, bucket)
    which = np.repeat(low - (np.cumsum(bucket) - bucket), bucket) + np.arange(bucket.sum())
    for word in range(patterns.length):
        same = ids[first + word] == patterns.rows[which, word]
        first, which = first[same], which[same]
    return first, which


def search(words: Words, block: Block, covered: np.ndarray) -> list[set[str]]:
    """The items that occur in each text; the words inside occurrences are marked in ``covered``."""
    borders = np.zeros(len(words.codes) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(words.starts) - 1)]
    spelled = words.vocabulary.to_pylist()
    ids = np.fromiter((block.words.get(w, 0) for w in spelled), np.int32, len(spelled))[words.codes]
    for patterns in block.patterns:
        first, which = _occurrences(ids, words.starts, patterns)
        np.add.at(borders, first, 1)
        np.add.at(borders, first + patterns.length, -1)
        text = np.searchsorted(words.starts, first, "right") - 1
        for t, w in set(zip(text.tolist(), which.tolist())):
            items[t].update(patterns.items[w])
    covered |= np.cumsum(borders[:-1]) > 0
    return items


def _compiled(items: DataFrame, item_id: str, item_text: str, window: int, block_patterns: int) -> DataFrame:
    """The items' blocks, compiled by Spark's tasks and written to the shared folder, one per row."""
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                        F.coalesce(F.col(item_text).cast("string"), F.lit("")).alias("text"))

    def compile_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()))
        for number, block in enumerate(compile_items(pairs, window, block_patterns)):
            place = (TaskContext.get().partitionId() << 32) + number
            yield pa.RecordBatch.from_arrays([pa.array([place]), pa.array([block.packed()], pa.binary())], ["place", "block"])

    # No more patterns than words, so a task fills about one block.
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    path = scratch_path(items.sparkSession, f"passages-{uuid.uuid4().hex}")
    rows.repartition(1 + size // (WORD_BYTES * block_patterns)).mapInArrow(compile_part, "place bigint, block binary").write.parquet(path)
    return items.sparkSession.read.schema("place bigint, block binary").parquet(path)


def _find_block(searched: DataFrame, sent: Broadcast) -> DataFrame:
    """Add what occurs of one block to the words covered and the items found so far."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = split_words(batch.column("text"), WORD_TABLE)
            earlier = b"".join(c or b"" for c in batch.column("covered").to_pylist())
            covered = np.frombuffer(earlier, bool).copy() if earlier else np.zeros(len(words.codes), bool)
            items = search(words, sent.value, covered)
            marks = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer(words.starts.astype(np.int32)), pa.py_buffer(covered.tobytes())])
            found = [sorted(new.union(old)) for new, old in zip(items, batch.column("items").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("text"), marks, pa.array(np.diff(words.starts)),
                pa.array(sums_by_text(covered.astype(np.int64), words.starts)), pa.array(found, pa.list_(pa.string()))],
                batch.schema.names)

    return searched.mapInArrow(find, searched.schema)


def find_passages(df: DataFrame, items: DataFrame, text: str = "text", keep: list[str] | None = None, item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_patterns: int = BLOCK_PATTERNS) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` (sorted ids as strings) to every row of ``df``.

    ``keep`` names the columns of ``df`` to return (default: all).  Null and empty
    texts have no words and no hits; items without words are never found.  An
    item without an id goes by the empty string.  Repeated items count once.
    """
    context = df.sparkSession.sparkContext
    compiled = _compiled(items, item_id, item_text, window, block_patterns)
    places = [r["place"] for r in compiled.select("place").orderBy("place").collect()]
    kept = [c for c in keep or df.columns if c not in ("n_words", "n_hit", "items")]
    found = df.select(F.struct(*[F.col(c) for c in kept]).alias("row"), F.col(text).cast("string").alias("text"),
                      F.lit(None).cast("binary").alias("covered"), F.lit(0).cast("bigint").alias("n_words"),
                      F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    sent = None
    for place in places or [None]:
        if sent:  # one block at a time: what it found is kept before the next one comes
            found = found.checkpoint()
            sent.unpersist()
        stored = compiled.where(F.col("place") == place).first()
        sent = context.broadcast(Block.unpacked(stored["block"]) if stored else Block())
        found = _find_block(found, sent)
    return found.select(*[F.col("row")[c].alias(c) for c in kept], "n_words", "n_hit", "items")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they come from."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                          keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
