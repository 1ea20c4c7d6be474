"""Score texts for quality with kernel ridge regression on document statistics.

Each text is described by shares of character classes and by how its words and
lines repeat.  Random Fourier features of these approximate a Gaussian kernel, so
that ridge regression on them is a kernel method with a fixed number of weights.
Every partition adds up its part of the normal equations; only their sum reaches
the driver.  Labelled rows set aside from the fit calibrate the scores by isotonic
regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import Words, add_text_columns, lower_table, split_words, sums_by_text, utf8
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

FOURIER_FEATURES = 256
# Width of the Gaussian kernel over standardised statistics.
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
SEED = 11
# One labelled row in so many calibrates the scores.
CALIBRATION_PART = 5
SCORE_BINS = 2000
# Share of the uncalibrated score in the result; it keeps the order inside the steps.
ORDER_SHARE = 1e-3

_LOWER = lower_table()
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t", "line": b"\n", "stop": b".,;:?'\"()-", "shout": b"!", "table": b"|<>{}[]\\/_=~^`",
    "sign": b"@#$%&*+", "other": bytes(range(128, 256)),
}
STATISTICS = (*_CLASSES, "length", "word_length", "long_words", "distinct_words", "repeated_words",
              "top_word", "words_per_line", "distinct_pairs")


def _per_text(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct codes of each text, and how often its most frequent one occurs."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    if not len(codes):
        return np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
    ordered = np.sort(text * (int(codes.max()) + 1) + codes)
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    owner = ordered[new] // (int(codes.max()) + 1)
    most = np.zeros(len(starts) - 1)
    np.maximum.at(most, owner, np.diff(np.append(new, len(ordered))))
    return np.bincount(owner, minlength=len(starts) - 1), most


def describe(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; all zero for an empty one."""
    data, offsets = utf8(texts)
    size = np.maximum(np.diff(offsets), 1)
    kind = np.full(256, len(_CLASSES), np.uint8)
    for number, members in enumerate(_CLASSES.values()):
        kind[list(members)] = number
    kinds = kind[data]
    columns = [sums_by_text((kinds == k).astype(np.int64), offsets) / size for k in range(len(_CLASSES))]
    lines = columns[list(_CLASSES).index("line")] * size + 1

    words: Words = split_words(texts, _LOWER)
    n = np.diff(words.starts)
    some = np.maximum(n, 1)
    lengths = np.fromiter(map(len, words.vocabulary.to_pylist()), np.int64, len(words.vocabulary))[words.codes]
    same = np.zeros(len(words.codes), np.int64)
    same[1:] = words.codes[1:] == words.codes[:-1]
    distinct, most = _per_text(words.codes, words.starts)
    pair = np.zeros(len(words.codes), np.int64)
    pair[1:] = (words.codes[:-1].astype(np.int64) * 1_000_003 + words.codes[1:]) % (1 << 31)
    pairs, _ = _per_text(pair, words.starts)
    columns += [np.log1p(np.diff(offsets)), sums_by_text(lengths, words.starts) / some,
                sums_by_text((lengths > 12).astype(np.int64), words.starts) / some, distinct / some,
                sums_by_text(same, words.starts) / some, most / some, np.log1p(n / lines), pairs / some]
    return np.stack(columns, axis=1)


@dataclass
class Model:
    """Standardisation, random directions and phases, ridge weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(SEED)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (len(self.mean), FOURIER_FEATURES))
        phases = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        waves = np.cos((statistics - self.mean) / self.scale @ directions + phases)
        return np.hstack([waves * np.sqrt(2 / FOURIER_FEATURES), np.ones((len(statistics), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.raw(statistics)
        return (1 - ORDER_SHARE) * np.interp(raw, *self.curve) + ORDER_SHARE * raw


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _fit_ridge(labelled: DataFrame, model: Model) -> np.ndarray:
    """Weights from normal equations that are added up by partition and then by row."""
    size = FOURIER_FEATURES + 1

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch.column("statistics")))
                total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total))], ["i", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = _matrix(rows.column("sums").combine_chunks()).sum(axis=0)
        return pa.table({"i": rows.column("i").slice(0, 1), "sums": pa.array([total])})

    kind = "i bigint, sums array<double>"
    rows = labelled.select("statistics", "label").mapInArrow(part, kind).groupBy("i").applyInArrow(add, kind).collect()
    sums = np.zeros((size, size + 1))
    for row in rows:
        sums[row["i"]] = row["sums"]
    count = max(sums[-1, -2], 1)
    return np.linalg.solve(sums[:, :-1] + RIDGE * count / FOURIER_FEATURES * np.eye(size), sums[:, -1])


def isotonic_curve(x: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve closest to the rates at ascending ``x``, pooling where they fall."""
    pools: list[list[float]] = []
    for at, yes, n in zip(x, positives, counts):
        pools.append([at * n, yes, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return (np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools]))


def _apply(df: DataFrame, model: Model, method: str, keep: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = getattr(model, method)(_matrix(batch.column("statistics")))
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], ["row", "score"])

    source = df.select(F.struct(*keep).alias("row"), "statistics")
    fields = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(run, f"row {fields}, score double").select("row.*", "score")


def train(described: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> Model:
    """Fit on the rows of ``described`` that have a label.

    A key that is labelled repeatedly counts once, by majority; null labels and
    keys are left out.  Without any labelled row every score is one half.
    """
    truth = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        (F.avg(label) >= 0.5).cast("double").alias("label"))
    apart = F.pmod(F.xxhash64("key"), F.lit(CALIBRATION_PART)) == 0
    labelled = (described.select(F.col(key).alias("key"), "statistics").join(truth, "key")
                .withColumn("apart", apart).checkpoint())
    of = [F.get("statistics", F.lit(i)) for i in range(len(STATISTICS))]
    found = labelled.agg(*[F.avg(x) for x in of], *[F.stddev_pop(x) for x in of], F.count(F.lit(1))).first()
    if not found[-1]:
        return Model(np.zeros(len(of)), np.ones(len(of)), np.append(np.zeros(FOURIER_FEATURES), 0.5),
                     (np.array([0.0]), np.array([0.5])))
    mean, spread = np.array(found[:len(of)], float), np.array(found[len(of):-1], float)
    model = Model(mean, np.where(spread > 1e-9, spread, 1.0))
    model.weights = _fit_ridge(labelled.where(~F.col("apart")), model)
    bins = (_apply(labelled.where("apart"), model, "raw", ["label"])
            .groupBy(F.round(F.col("score") * SCORE_BINS).alias("bin"))
            .agg(F.avg("score").alias("x"), F.sum("label").alias("yes"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect())
    model.curve = isotonic_curve(*[np.array([b[c] for b in bins], float) for c in ("x", "yes", "n")])
    return model


def held_out(key: str, parts: int = 3, part: int = 1) -> Column:
    """Whether a key's checksum sets its row aside for evaluation."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts == part


def score_quality(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                  keep: list[str] | None = None, label: str = "quality") -> DataFrame:
    """Columns ``keep`` (default: all), ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Held-out rows are scored but never learnt from.  Null and empty texts have
    statistics of zero and are scored by them.  Repeated rows get equal scores.
    """
    checkpoint_dir(df.sparkSession)
    kept = [c for c in dict.fromkeys([key, *(keep or df.columns)]) if c not in ("held_out", "score", "predicted")]
    described = add_text_columns(df, text, kept, "statistics array<double>",
                                 lambda texts: [pa.array(list(describe(texts)), pa.list_(pa.float64()))])
    described = described.withColumn("held_out", held_out(key)).checkpoint()
    model = train(described.where(~F.col("held_out")).select(F.col(key), "statistics"), labels, key, label)
    scored = _apply(described, model, "score", [*kept, "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                         keep=["doc_id"])
