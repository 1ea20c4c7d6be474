"""Rank all documents for each item of a query set by weighted term matches.

Documents are indexed in blocks of a few megabytes.  Inside a block they are ordered
by length, so that those with an equal normaliser form a stratum, and the postings
of a term follow strata and, inside one, occurrences.  A match's impact depends on
the stratum and the number of occurrences only and is computed once for each such
pair.  The best impact of every term in a stratum bounds what its documents can
score.  Strata are visited from the highest bound down, and passed over once no item
can gain from them.

The index is written to the shared folder.  Items are searched in groups of bounded
size, one group after the other; each task keeps the best documents of every item.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.text import blocks, lower_table, split_words
from riskloom.session import checkpoint_dir, scratch_path
from riskloom.sources.tables import read_table

# Documents that are listed for each item.
TOP = 50
# Items that are searched together.  Their terms go to every worker.
GROUP_ITEMS = 400
# Documents whose scores are computed at once, so that later ones meet a higher bar.
VISITED = 1_000

# Terms are runs of digits, ASCII letters and non-ASCII characters, in lower case.
TERM_TABLE = lower_table(bytes(b for b in range(128) if not chr(b).isalnum()))

# Stands for a missing key inside the index.
NO_KEY = -(1 << 63)

INDEX = ("keys array<bigint>, lengths array<bigint>, terms array<bigint>, held array<bigint>, "
         "documents binary, occurrences binary, n_documents bigint, n_terms bigint")
FOUND = "item bigint, key bigint, score bigint"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs; the first byte tells how many."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    data = data.as_buffer()
    return np.frombuffer(data[1:], f"u{data[0]}").astype(np.int64)


def _hashes(terms: list[str]) -> np.ndarray:
    """Terms are told apart by 64-bit hashes."""
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms)).view(np.int64)


def _index_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Postings by term, then by length of the document, then by occurrences."""
    words = split_words(block.column("text"), TERM_TABLE)
    lengths = np.diff(words.starts)
    order = np.argsort(lengths, kind="stable")
    order = order[np.searchsorted(lengths[order], 1):]  # documents without terms are never found
    place = np.zeros(len(lengths), np.int64)
    place[order] = np.arange(len(order))
    hashes = _hashes(words.vocabulary.to_pylist())
    by_hash = np.argsort(hashes)
    rank = np.empty(len(hashes), np.int64)
    rank[by_hash] = np.arange(len(hashes))
    pairs, tf = np.unique(rank[words.codes] * len(lengths) + np.repeat(place, lengths), return_counts=True)
    term, document = np.divmod(pairs, max(1, len(lengths)))
    lengths = lengths[order]
    by_stratum = np.lexsort((tf, lengths[document], term))
    columns = [[block.column("key").take(pa.array(order))], [lengths], [hashes[by_hash]], [np.bincount(term, minlength=len(hashes))]]
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays([0, len(c[0])], pa.array(c[0]) if isinstance(c[0], np.ndarray) else c[0]) for c in columns]
        + [pa.array([_packed(document[by_stratum])], pa.binary()), pa.array([_packed(tf[by_stratum])], pa.binary()),
           pa.array([len(order)]), pa.array([int(lengths.sum())])],
        ["keys", "lengths", "terms", "held", "documents", "occurrences", "n_documents", "n_terms"])


def build_index(df: DataFrame, path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Index every row of ``df`` under ``path``, one row for each block of documents, and read it back.

    Null texts and texts without terms have no postings.  Repeated rows are indexed each.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_index_block, blocks(batches, "text"))

    known = F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY))
    built = df.select(known.alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(index, INDEX)
    built.write.parquet(path)
    return df.sparkSession.read.schema(built.schema).parquet(path)


@dataclass
class Items:
    """Items by term: term ``i`` is in items ``item[starts[i]:starts[i + 1]]``, with its own weight."""

    terms: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    count: int
    weight: np.ndarray | None = None

    @classmethod
    def of(cls, texts: list[str]) -> Items:
        words = split_words(pa.array(texts, pa.string()), TERM_TABLE)
        hashes = _hashes(words.vocabulary.to_pylist())
        owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))
        pairs = np.unique(np.stack([hashes[words.codes], owner]), axis=1)
        terms, starts = np.unique(pairs[0], return_index=True)
        return cls(terms, np.append(starts, pairs.shape[1]), pairs[1], len(texts))

    def sums(self, term: np.ndarray, place: np.ndarray, impact: np.ndarray, width: int) -> np.ndarray:
        """For each item and place, the weighted impacts of the item's terms there."""
        times = np.diff(self.starts)[term]
        first = np.repeat(self.starts[term] - np.cumsum(times) + times, times)
        cell = self.item[first + np.arange(len(first))] * width + np.repeat(place, times)
        total = np.zeros(self.count * width, np.int64)
        np.add.at(total, cell, np.repeat(self.weight[term] * impact, times))
        return total.reshape(self.count, width)


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return np.flatnonzero(new)


class Best:
    """The highest-scoring documents of each item so far, equal scores by ascending key."""

    def __init__(self, items: int, top: int):
        self.top, self.bar = top, np.ones(items, np.int64)
        self.item, self.key, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, item: np.ndarray, key: np.ndarray, score: np.ndarray) -> None:
        item, key, score = (np.concatenate(p) for p in ((self.item, item), (self.key, key), (self.score, score)))
        order = np.lexsort((key, -score, item))
        item, key, score = item[order], key[order], score[order]
        begins = _runs(item) if len(item) else np.zeros(0, np.int64)
        rank = np.arange(len(item)) - np.repeat(begins, np.diff(np.append(begins, len(item))))
        last = rank == self.top - 1
        self.bar[item[last]] = score[last]
        self.item, self.key, self.score = (x[rank < self.top] for x in (item, key, score))


def _search_block(items: Items, documents: int, terms: int, row: dict[str, pa.Scalar], best: Best) -> None:
    lengths, keys, known, held = (row[c].values.to_numpy() for c in ("lengths", "keys", "terms", "held"))
    at = np.searchsorted(known, items.terms)
    found = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == items.terms) if len(known) else at[:0]
    if not len(found):
        return
    ends, times = np.cumsum(held)[at[found]], held[at[found]]
    posting = np.repeat(ends - np.cumsum(times), times) + np.arange(times.sum())
    term = np.repeat(found, times)
    document, tf = (_unpacked(row[c])[posting] for c in ("documents", "occurrences"))

    normaliser = 50 + 50 * lengths * documents // terms
    strata = _runs(normaliser)
    stratum = (np.searchsorted(strata, document, "right") - 1).astype(np.int64)
    widest = int(tf.max()) + 1
    kinds, kind = np.unique(stratum * widest + tf, return_inverse=True)
    of, often = np.divmod(kinds, widest)
    impact = (1_000_000_000 * often // (1000 * often + 20 * normaliser[strata][of]))[kind]

    highest = _runs(term, stratum)
    bounds = items.sums(term[highest], stratum[highest], np.maximum.reduceat(impact, highest), len(strata))
    visits = np.argsort(-bounds.max(axis=0), kind="stable")
    sizes = np.diff(np.append(strata, len(lengths)))
    for visited in np.split(visits, np.flatnonzero(np.diff(np.cumsum(sizes[visits]) // VISITED)) + 1):
        visited = visited[(bounds[:, visited] >= best.bar[:, None]).any(axis=0)]
        if not len(visited):
            continue
        column = np.full(len(lengths), -1)
        chosen = np.flatnonzero(np.isin(np.repeat(np.arange(len(strata)), sizes), visited))
        column[chosen] = np.arange(len(chosen))
        inside = column[document] >= 0
        scores = items.sums(term[inside], column[document[inside]], impact[inside], len(chosen))
        item, place = np.nonzero(scores >= best.bar[:, None])
        best.add(item, keys[chosen[place]], scores[item, place])


def _search_group(index: DataFrame, texts: list[str], documents: int, terms: int, top: int) -> DataFrame:
    """The best documents of each task for the items, which are numbered in order."""
    context = index.sparkSession.sparkContext
    items = Items.of(texts)
    wanted = context.broadcast(items.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each of the items' terms."""
        total = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for known, held in zip(batch.column("terms"), batch.column("held")):
                known, held = known.values.to_numpy(), held.values.to_numpy()
                same, mine, theirs = np.intersect1d(wanted.value, known, assume_unique=True, return_indices=True)
                total[mine] += held[theirs]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "held"])

    held = np.zeros(len(items.terms), np.int64)
    for row in index.select("terms", "held").mapInArrow(count, "term bigint, held bigint").groupBy("term").agg(
            F.sum("held").alias("held")).toLocalIterator():
        held[row["term"]] = row["held"]
    items.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    sent = context.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(sent.value.count, top)
        for batch in batches:
            for i in range(batch.num_rows):
                _search_block(sent.value, documents, terms, {c: batch.column(c)[i] for c in batch.schema.names}, best)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.key), pa.array(best.score)], ["item", "key", "score"])

    return index.select("keys", "lengths", "terms", "held", "documents", "occurrences").mapInArrow(search, FOUND)


def rank_documents(df: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_id: str = "item_id",
                   item_text: str = "text", top: int = TOP, group_items: int = GROUP_ITEMS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``key`` and ``score`` of the best ``top`` rows of ``df`` for each item.

    Rows that share no weighted term with an item are not listed, so an item may have fewer
    rows or none.  Equal scores rank by ascending ``key``.  Items that repeat an id, null
    included, are one item with the terms of all its texts.  Repeated rows of ``df`` are
    ranked each; a null key comes before all others.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    folder = scratch_path(spark, f"search-{uuid.uuid4().hex}")
    index = build_index(df, f"{folder}/index", text, key)
    documents, terms = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    whole = items.groupBy(F.col(item_id).alias("id")).agg(
        F.array_join(F.array_sort(F.collect_set(F.col(item_text).cast("string"))), "\n").alias("text"))
    kind = whole.schema["id"].dataType.simpleString()
    groups = -(-whole.count() // group_items)
    grouped = whole.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(max(1, groups)))).checkpoint()
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("key").asc())
    found = spark.createDataFrame([], f"id {kind}, rank int, key bigint, score bigint")
    for number in range(groups if documents else 0):
        members = grouped.where(F.col("group") == number).select("id", "text").collect()
        ids = spark.createDataFrame([(i, m["id"]) for i, m in enumerate(members)], f"item bigint, id {kind}")
        listed = _search_group(index, [m["text"] for m in members], documents, terms, top).withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= top)
        # Written here, so that the group's items don't stay with the workers.
        listed.join(F.broadcast(ids), "item").select(found.columns).write.parquet(f"{folder}/found/{number}")
        found = found.union(spark.read.parquet(f"{folder}/found/{number}"))
    return found.select(F.col("id").alias(item_id), "rank", F.nullif("key", F.lit(NO_KEY)).alias(key), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most similar to each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
