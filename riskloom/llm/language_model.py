"""Score documents with a weighted backoff automaton learnt from the corpus.

Every word seen in training is a state, and so are the end of a document and a
root.  Every word pair seen in training has an arc with its smoothed
log-probability; any other word takes the failure arc to the root, which adds
the state's backoff weight to the word's own log-probability.  One pass from left
to right carries the state along and adds the weights up.

Pair and word counts grow with the corpus and never gather in one place.  Texts
are coded once, in blocks of a few megabytes.  Each block sends its distinct pairs
and words, cut into parts by ranges of their hashes; what all blocks sent for a part
is summed there, and each block gets the totals of its own pairs and words back.
With these it walks through its slice of the automaton.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import blocks, lower_table, split_words, sums_by_text
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table

# Added to the count of each word, and of one unknown word.
ADDED = 0.1
# Taken off the count of each seen pair and given to the failure arc.
DISCOUNT = 0.75
# One in so many documents is held out, by a checksum of its key.
HELD_OUT = 10

BLOCK_BYTES = 6_000_000
_LOWER = lower_table()
# Stands for the end of a document; no word contains white space.
_END = xxhash.xxh64_intdigest("\n")
# Odd, so that the hash of a pair depends on the order of its words.
_FIRST = np.uint64(0x9E3779B97F4A7C15)

CODED = "block bigint, keys array<bigint>, held array<boolean>, starts array<bigint>, codes binary, words array<bigint>"
# Hashes of a block in one part, in order, with one or two counts each.
SENT = "part bigint, block bigint, hashes binary, counts binary"
# Sums over all blocks in the same order, and which hashes this block is the first to have seen in training.
SUMMED = "part bigint, block bigint, totals binary, first binary, n_first bigint, n_own bigint"


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with all lowest bytes first, then all second ones, and so on; this compresses well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def _from_planes(data: pa.Buffer, kind: type | np.dtype) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes as the largest needs; the first byte tells how many."""
    kind = np.min_scalar_type(int(counts.max()))
    return bytes([kind.itemsize]) + _planes(np.ascontiguousarray(counts, kind).ravel())


def _unpacked(data: pa.Buffer) -> np.ndarray:
    return _from_planes(data[1:], np.dtype(f"u{data[0]}")).astype(np.int64)


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: texts as codes, and the distinct words as 64-bit hashes, the end last."""
    first = TaskContext.get().partitionId() << 32
    for number, block in enumerate(blocks(batches, "text", BLOCK_BYTES)):
        split = split_words(block.column("text"), _LOWER)
        spelled = split.vocabulary.to_pylist()
        words = np.fromiter(map(xxhash.xxh64_intdigest, spelled), np.uint64, len(spelled))
        words = np.append(words, np.uint64(_END)).view(np.int64)
        codes = np.insert(split.codes, split.starts[1:], len(spelled)).astype(np.int32)
        starts = split.starts + np.arange(len(split.starts))
        row = [pa.array([first + number]), *[pa.ListArray.from_arrays([0, len(x)], x) for x in (
            block.column("key"), block.column("held"), pa.array(starts))], pa.array([_planes(codes)], pa.binary()),
            pa.ListArray.from_arrays([0, len(words)], pa.array(words))]
        yield pa.RecordBatch.from_arrays(row, ["block", "keys", "held", "starts", "codes", "words"])


class Block:
    """Coded texts with the distinct pairs of neighbouring words; each text is read from the end state."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, held: np.ndarray, words: np.ndarray):
        self.codes, self.starts, self.held, self.words = codes, starts, held, words
        self.before = np.append(np.int32(0), codes[:-1])
        self.before[starts[:-1]] = len(words) - 1
        pairs, self.place = np.unique(self.before.astype(np.int64) * len(words) + codes, return_inverse=True)
        self.context, after = np.divmod(pairs, len(words))
        self.pairs = words[self.context] * _FIRST + words[after]

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table, i: int) -> Block:
        starts, held, words = (row.column(c)[i].values.to_numpy(zero_copy_only=False)
                               for c in ("starts", "held", "words"))
        return cls(_from_planes(row.column("codes")[i].as_buffer(), np.int32), starts, held, words.view(np.uint64))

    def training(self, values: np.ndarray, size: int) -> np.ndarray:
        """How often each value below ``size``, one per token, occurs in the training texts."""
        return np.bincount(values[np.repeat(~self.held, np.diff(self.starts))], minlength=size)


def _send(block: int, parts: int, hashes: np.ndarray, *counts: np.ndarray) -> pa.RecordBatch:
    """Distinct hashes with their counts, one row for each part that has any."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    rows = [slice(*x) for x in zip(begins, np.append(begins[1:], len(part)))]
    sorted_counts = [c[order] for c in counts]
    return pa.RecordBatch.from_arrays([
        pa.array(part[begins].astype(np.int64)), pa.array(np.full(len(rows), block)),
        pa.array([_planes(np.diff(hashes[r], prepend=np.uint64(0))) for r in rows], pa.binary()),
        pa.array([_packed(np.concatenate([c[r] for c in sorted_counts])) for r in rows], pa.binary())],
        ["part", "block", "hashes", "counts"])


def _sum(sent: pa.Table) -> pa.Table:
    """Totals of one part over all blocks, for each block in the order in which it sent its hashes."""
    hashes = [np.cumsum(_from_planes(x.as_buffer(), np.uint64), dtype=np.uint64) for x in sent.column("hashes")]
    counts = [_unpacked(x.as_buffer()).reshape(-1, len(h)) for x, h in zip(sent.column("counts"), hashes)]
    ends = np.cumsum([len(h) for h in hashes])
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    own = np.concatenate(counts, axis=1)
    totals = np.zeros((len(own), len(distinct)), np.int64)
    for total, count in zip(totals, own):
        np.add.at(total, place, count)
    seen = np.flatnonzero(own[0])
    first = np.zeros(len(place), bool)
    first[seen[np.unique(place[seen], return_index=True)[1]]] = True
    rows = [slice(*x) for x in zip(np.append(0, ends[:-1]), ends)]
    return pa.table([
        sent.column("part"), sent.column("block"),
        pa.array([_packed(totals[:, place[r]]) for r in rows], pa.binary()),
        pa.array([np.packbits(first[r]).tobytes() for r in rows], pa.binary()),
        pa.array([int(first[r].sum()) for r in rows]), pa.array([int(own[0, r].sum()) for r in rows])],
        ["part", "block", "totals", "first", "n_first", "n_own"])


def _received(summed: pa.Table, hashes: np.ndarray, counts: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals, one row for each of the ``counts``, and first marks of a block's hashes, in the block's own order."""
    summed = summed.sort_by("part")
    totals = [_unpacked(x.as_buffer()).reshape(counts, -1) for x in summed.column("totals")]
    first = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=t.shape[1])
             for x, t in zip(summed.column("first"), totals)]
    order = np.argsort(hashes)
    out = np.empty((counts, len(hashes)), np.int64), np.empty(len(hashes), np.uint8)
    out[0][:, order], out[1][order] = np.concatenate(totals, axis=1), np.concatenate(first)
    return out


def _pair_sender(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = Block.of(batch, i)
                yield _send(batch.column("block")[i].as_py(), parts, b.pairs, b.training(b.place, len(b.pairs)))
    return send


def _word_sender(parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(coded: pa.Table, pairs: pa.Table) -> pa.Table:
        """Words with their counts, and with the successors that no earlier block has reported."""
        b = Block.of(coded, 0)
        _, first = _received(pairs, b.pairs, 1)
        successors = np.bincount(b.context[first == 1], minlength=len(b.words))
        return pa.Table.from_batches([_send(coded.column("block")[0].as_py(), parts, b.words,
                                            b.training(b.codes, len(b.words)), successors)])
    return send


def _walk(b: Block, counts: np.ndarray, successors: np.ndarray, pair_counts: np.ndarray, tokens: int,
          distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each token by itself, and along the automaton."""
    word = (counts + ADDED) / (tokens + ADDED * (distinct + 1))
    # An unseen word has no arcs, so all of its mass goes to the root.
    backoff = np.where(counts > 0, DISCOUNT * successors / np.maximum(counts, 1), 1.0)
    seen = np.maximum(pair_counts - DISCOUNT, 0) / np.maximum(counts, 1)[b.context]
    return np.log10(word)[b.codes], np.log10(seen[b.place] + backoff[b.before] * word[b.codes])


SCORES = ("key bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")


def _scorer(tokens: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(coded: pa.Table, summed: pa.Table) -> pa.Table:
        b = Block.of(coded, 0)
        is_pair = summed.column("is_pair")
        (pair_counts,), _ = _received(summed.filter(is_pair), b.pairs, 1)
        (counts, successors), _ = _received(summed.filter(pc.invert(is_pair)), b.words, 2)
        alone, along = _walk(b, counts, successors, pair_counts, tokens, distinct)
        known = (counts > 0).astype(np.int64)[b.codes]
        return pa.table([coded.column("keys")[0].values, pa.array(b.held), pa.array(np.diff(b.starts)),
                         *[pa.array(sums_by_text(x, b.starts)) for x in (known, alone, along)]],
                        ["key", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_documents(df: DataFrame, text: str = "text", key: str = "doc_id", held_out: int = HELD_OUT) -> DataFrame:
    """Log-probability (base 10) of every text, words lower-cased and an end after each document.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (words alone) and ``score`` (the automaton).  Documents whose
    key's checksum is a multiple of ``held_out`` are scored but not learnt from.
    Null and empty texts have the end only.  A null key counts as empty text for
    the checksum.  Repeated rows are learnt from and returned as often as they come.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, f"language-model-{uuid.uuid4().hex}")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    checksum = F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")))
    coded = written(df.select(F.col(key).cast("bigint").alias("key"), (checksum % held_out == 0).alias("held"),
                              F.col(text).cast("string").alias("text")).mapInArrow(_code, CODED), "coded")
    parts = max(1, coded.count())  # so a part is about as large as a block
    texts = coded.drop("keys")

    pairs = written(texts.mapInArrow(_pair_sender(parts), SENT).groupBy("part").applyInArrow(_sum, SUMMED), "pairs")
    sent = texts.groupBy("block").cogroup(pairs.select("part", "block", "totals", "first").groupBy("block"))
    words = written(sent.applyInArrow(_word_sender(parts), SENT).groupBy("part").applyInArrow(_sum, SUMMED), "words")
    tokens, distinct = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_own", "n_first")]).first()

    summed = [x.select("part", "block", "totals", "first", F.lit(x is pairs).alias("is_pair")) for x in (pairs, words)]
    scored = coded.groupBy("block").cogroup(summed[0].union(summed[1]).groupBy("block")).applyInArrow(
        _scorer(tokens, distinct), SCORES)
    return scored.select(F.col("key").alias(key), "held_out", "n_tokens", "n_known",
                         F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learnt from nine tenths of them."""
    return score_documents(read_table(spark, folder, "documents"))
