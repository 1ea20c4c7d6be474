"""Group documents whose SimHash fingerprints differ in a few bits.

Fingerprints are looked up in an inverted index of their byte positions.  Two
64-bit fingerprints that differ in at most two bits share at least six of their
eight bytes in place, so a posting list is kept for every choice of six byte
positions: only pairs that reach the six matches meet in one, and the tally of
all eight positions never has to be built up pair by pair.  The two bytes that
are left free bound a posting list to 2**16 distinct fingerprints.  In a list,
links are verified by the number of differing bits, and each group in it is
returned as a star rather than as pairs.

Identical fingerprints are folded before the search, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import smallest_reachable
from riskloom.llm.text import SPACE, add_text_columns, lower_table, utf8
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

BYTES = 8
# Lists of up to this many fingerprints are compared pair by pair, longer ones by looking up
# every value within reach.
SHORT_LIST = 128
# Counts of this many shingles fit into one byte each.
BYTE_COUNTS = 255

_LOWER = lower_table(b"\x09\x0a\x0b\x0c\x0d")
# For each byte, its eight bits as one byte each, lowest first.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _single_spaced(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with one space between them; begin and end of each; first word of each text."""
    data, offsets = utf8(texts)
    data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    word = data != SPACE
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = word[heads]
    first = np.flatnonzero(begins)
    starts = np.searchsorted(first, offsets)
    # Before each byte of a word stand the bytes of earlier words and one space for each of them.
    place = np.cumsum(word) - 1 + np.cumsum(begins) - 1
    out = np.full(place[-1] + 1 if len(first) else 0, SPACE, np.uint8)
    out[place[word]] = data[word]
    begin = place[first]
    end = np.append(begin[1:] - 1, len(out)) if len(first) else begin
    return out.tobytes(), begin, end, starts


def fingerprints(texts: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text over shingles of ``width`` words, repeats included.

    A text of fewer words is one shingle; one without words has the fingerprint zero.
    """
    flat, begin, end, starts = _single_spaced(texts)
    words = np.diff(starts)
    shingles = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    text = np.repeat(np.arange(len(words)), shingles)
    before = np.concatenate([[0], np.cumsum(shingles)])
    head = starts[text] + np.arange(len(text)) - before[text]
    last = np.minimum(head + width, starts[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(flat[b:e], SEED) for b, e in zip(begin[head].tolist(), end[last].tolist())),
                         np.uint64, len(text))
    result = np.zeros(len(words), np.uint64)
    full = np.flatnonzero(shingles)
    if not len(full):
        return result
    # Sum bits as bytes over up to 255 shingles, then those sums over each text.
    runs = -(-shingles[full] // BYTE_COUNTS)
    owner = np.repeat(np.arange(len(full)), runs)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    spread = _SPREAD[hashes.astype("<u8").view(np.uint8)].reshape(-1, BYTES)
    partial = np.add.reduceat(spread, before[full][owner] + inside * BYTE_COUNTS, axis=0)
    counts = np.add.reduceat(partial.view(np.uint8).astype(np.int64), np.cumsum(runs) - runs, axis=0)
    bits = (2 * counts > shingles[full][:, None])
    result[full] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return result


def _free_positions(max_bits: int) -> list[int]:
    """For each choice of positions that may differ, the mask of the bytes that must match."""
    everything = (1 << 64) - 1
    return [everything ^ sum(0xFF << 8 * p for p in free) for free in combinations(range(BYTES), max_bits)]


def _reach(mask: int, max_bits: int) -> np.ndarray:
    """All ways to flip one to ``max_bits`` of the bits outside ``mask``."""
    bits = [1 << b for b in range(64) if not mask >> b & 1]
    return np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)], np.uint64)


def _links(values: np.ndarray, mask: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked fingerprints in one posting list (sorted, distinct)."""
    if len(values) <= SHORT_LIST:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
        return np.nonzero(np.triu(near, 1))
    reach = _reach(mask, max_bits)
    left, right = [], []
    for flip in reach:
        other = values ^ flip
        place = np.minimum(np.searchsorted(values, other), len(values) - 1)
        found = np.flatnonzero((values[place] == other) & (values < other))
        left.append(found)
        right.append(place[found])
    return np.concatenate(left), np.concatenate(right)


def _star(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest place that each place is linked with, directly or through others."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _posting_links(batches: Iterator[pa.RecordBatch], masks: list[int], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Stars of the posting lists in rows sorted by list and fingerprint."""
    held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    mask_of = np.array(masks, np.uint64)

    def stars(which: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        values = prints.view(np.uint64)
        kept = values & mask_of[which]
        new = np.flatnonzero(np.append(True, (which[1:] != which[:-1]) | (kept[1:] != kept[:-1])))
        size = np.diff(np.append(new, len(which)))
        members, hubs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        pairs = new[size == 2]
        near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
        members.append(prints[near + 1])
        hubs.append(prints[near])
        for begin, length in zip(new[size > 2].tolist(), size[size > 2].tolist()):
            own = np.sort(values[begin:begin + length])
            label = _star(length, *_links(own, masks[which[begin]], max_bits))
            leaf = np.flatnonzero(label != np.arange(length))
            members.append(own[leaf].view(np.int64))
            hubs.append(own[label[leaf]].view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(members)), pa.array(np.concatenate(hubs))],
                                          ["src", "dst"])

    for batch in batches:
        which = np.concatenate([held[0], batch.column(0).to_numpy().astype(np.int64)])
        prints = np.concatenate([held[1], batch.column(1).to_numpy()])
        if not len(which):
            continue
        kept = prints.view(np.uint64) & mask_of[which]
        same = (which == which[-1]) & (kept == kept[-1])
        cut = len(which) - int(np.argmin(same[::-1])) if not same.all() else 0
        held = (which[cut:], prints[cut:])  # the last list may go on in the next batch
        if cut:
            yield stars(which[:cut], prints[:cut])
    if len(held[0]):
        yield stars(*held)


def link_fingerprints(prints: DataFrame, column: str = "print", max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src``, ``dst`` that join all distinct fingerprints within reach of each other."""
    masks = _free_positions(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = prints.select(column).distinct().select(
        F.posexplode(F.array(*[F.col(column).bitwiseAND(F.lit(m)) for m in signed])).alias("which", "kept"),
        F.col(column).alias("print"))
    return (lists.repartition("which", "kept").sortWithinPartitions("which", "kept", "print")
            .select("which", "print")
            .mapInArrow(lambda batches: _posting_links(batches, masks, max_bits), "src bigint, dst bigint")
            .distinct())


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", width: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` (hex), ``component_id`` (the smallest key reachable), ``text_hash``, ``stays``.

    Rows link when their fingerprints differ in at most ``max_bits`` bits, and
    through other rows.  Null and empty texts share the fingerprint zero.  A
    null key names a group only if all of its keys are null.  Other columns are
    ignored.  Every row is returned; ``stays`` marks the row of a group that stays,
    the smallest by key and then by hash of its text, and exact repeats of it.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    printed = add_text_columns(rows, "text", ["key", "text_hash"], "print bigint",
                               lambda texts: [pa.array(fingerprints(texts, width).view(np.int64))]).checkpoint()
    links = link_fingerprints(printed, "print", max_bits)
    name = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")
    first = printed.groupBy("print").agg(F.min(name).alias("first"))
    groups = smallest_reachable(links, first, "print", "first").checkpoint()
    return printed.join(groups, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.key").alias("component_id"), "text_hash", name.eqNullSafe(F.col("first")).alias("stays"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by three-word shingles and two bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
