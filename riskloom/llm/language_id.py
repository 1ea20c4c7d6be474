"""Recognise the language of texts by Kneser-Ney models of their letters.

Each language gets a model of the letters inside words, up to a few letters long.
A model interpolates all lengths: what absolute discounting takes from seen runs of
letters goes to the next shorter ones, which count in how many different places a
letter occurs rather than how often.  The weights are kept in arrays sorted by the
hash of the run.  A text goes to the language whose model needs the fewest bits for
each letter.

Labelled texts set aside from the models calibrate two things: how sure a choice is,
given its lead over the second language, and from how many bits on a text is in none
of the known languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.quality import isotonic_curve
from riskloom.llm.text import add_text_columns, lower_table, split_words, sums_by_text
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

# Longest run of letters that a model looks at.
ORDER = 4
DISCOUNT = 0.75
# Share of a letter that no model has seen.
UNSEEN = 1e-5
# The models are fitted on a sample of the labelled texts, drawn by a hash of their content:
# so many whole texts for each language, and so many bytes for all languages together.
SAMPLE_TEXTS = 1_000
PRESELECTED = 4
SAMPLE_BYTES = 32_000_000
# With up to so many languages, the list of drawn texts goes to every worker.
FEW_LANGUAGES = 1_000
# No single text may take more than this part of its language's bytes.
TEXT_PART = 8
# One in so many sampled texts calibrates the scores and is not learnt from.
CALIBRATION_PART = 5
# Share of texts in a known language that may be taken for another one's.
REJECTED = 0.002
# Weight of the lead itself in a score, so that equally likely choices still differ.
ORDER_SHARE = 0.01
LEAD_BINS = 20

UNKNOWN = "und"
# Words are runs of ASCII letters and non-ASCII characters, in lower case.
LETTER_TABLE = lower_table(bytes(b for b in range(128) if not chr(b).isalpha()))
# Odd, so that the hash of a run depends on the order of its letters.
_BASE = 0x9E3779B97F4A7C15

FITTED = "lang string, runs array<binary>, shares array<binary>, passed array<binary>"
CHOSEN = "best string, lead double, bits double"


class Letters:
    """Letters of distinct words, with borders before and one behind, and the hashes of runs that end at each."""

    def __init__(self, words: pa.Array):
        words = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+", " ")
        words = pc.binary_join_element_wise(pa.scalar(" " * (ORDER - 1)), words, pa.scalar(" "), "")
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.starts = np.cumsum(sizes) - sizes
        place = np.arange(len(letters)) - np.repeat(self.starts, sizes)
        self.own = np.flatnonzero(place >= ORDER - 1)
        self.word = np.repeat(np.arange(len(sizes)), sizes)[self.own]
        self.runs = [np.zeros(len(letters), np.uint64)]
        for back in range(ORDER):
            longer = self.runs[-1].copy()
            longer[back:] += letters[:len(letters) - back] * np.uint64(pow(_BASE, back, 1 << 64))
            self.runs.append(longer)


def fit_language(words: pa.Array, times: np.ndarray) -> dict[str, list[bytes]]:
    """For each length, sorted hashes of runs, their discounted shares, and what each leaves to shorter runs."""
    letters = Letters(words)
    ends, weights = letters.own, times[letters.word]
    fitted: dict[str, list[bytes]] = {"runs": [], "shares": [], "passed": []}
    left: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    found = {}
    for length in range(ORDER, 0, -1):
        runs, first, place = np.unique(letters.runs[length][ends], return_index=True, return_inverse=True)
        # The longest runs count as often as they occur, shorter ones in how many places they do.
        count = np.bincount(place, weights)
        ends, weights = ends[first], np.ones(len(first))
        contexts, place = np.unique(letters.runs[length - 1][ends - 1], return_inverse=True)
        total, taken = np.bincount(place, count), np.minimum(DISCOUNT, count)
        found[length] = runs, (count - taken) / total[place]
        left[length - 1] = contexts, np.bincount(place, taken) / total
    left[ORDER] = np.zeros(0, np.uint64), np.zeros(0)
    found[0] = np.zeros(1, np.uint64), np.zeros(1)
    for length in range(ORDER + 1):
        runs = np.union1d(found[length][0], left[length][0])
        share, passed = np.zeros(len(runs), np.float32), np.ones(len(runs), np.float32)
        share[np.searchsorted(runs, found[length][0])] = found[length][1]
        passed[np.searchsorted(runs, left[length][0])] = left[length][1]
        for name, values in (("runs", runs), ("shares", share), ("passed", passed)):
            fitted[name].append(values.tobytes())
    return fitted


@dataclass
class Language:
    name: str
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _bits(letters: Letters, languages: list[Language]) -> Iterator[np.ndarray]:
    """Bits that each language's model needs for every word."""
    distinct = [np.unique(runs, return_inverse=True) for runs in letters.runs]
    for language in languages:
        share = np.full(len(letters.own), UNSEEN)
        before = None
        for (runs, place), (known, shares, passed) in zip(distinct, language.tables):
            at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            seen = known[at] == runs
            if before is not None:
                share = np.where(seen, shares[at], 0)[place[letters.own]] + before * share
            before = np.where(seen, passed[at], 1)[place[letters.own - 1]]
        yield np.bincount(letters.word, -np.log2(share), len(letters.starts))


def choose(texts: pa.Array, languages: list[Language]) -> list[pa.Array]:
    """The language with the fewest bits a letter, its lead over the second one, and its bits.

    The lead grows with the text's length, as chance evens out.  A lone language is compared
    with letters drawn at random.
    """
    words = split_words(texts, LETTER_TABLE)
    letters = Letters(words.vocabulary)
    sizes = sums_by_text(np.bincount(letters.word, minlength=len(words.vocabulary))[words.codes], words.starts)
    best = np.full(len(texts), -1)
    least, second = np.full(len(texts), np.inf), np.full(len(texts), np.inf)
    for number, bits in enumerate(_bits(letters, languages)):
        bits = sums_by_text(bits[words.codes], words.starts) / np.maximum(sizes, 1)
        lower = (bits < least) & (sizes > 0)
        second = np.where(lower, least, np.minimum(second, bits))
        best, least = np.where(lower, number, best), np.where(lower, bits, least)
    least, second = (np.where(np.isinf(bits), -np.log2(UNSEEN), bits) for bits in (least, second))
    names = pa.array([language.name for language in languages], pa.string())
    return [names.take(pa.array(best, mask=best < 0)), pa.array(np.maximum(second - least, 0) * np.sqrt(sizes)), pa.array(least)]


def _sample(labelled: DataFrame) -> DataFrame:
    """Distinct texts of each language, in the order of their hashes, up to the two limits."""
    sized = labelled.groupBy("lang", "hash").agg(F.max(F.octet_length("text")).alias("size")).checkpoint()
    counts = sized.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    languages = counts.count()
    budget = SAMPLE_BYTES // max(1, languages)
    # A few times as many as are drawn, so that no task has to order all texts of a language.
    chance = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    sized = sized.join(counts, "lang").where(chance * F.col("texts") <= PRESELECTED * SAMPLE_TEXTS)
    order = Window.partitionBy("lang").orderBy("hash")
    drawn = (sized.where(F.col("size") <= budget // TEXT_PART)
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE_TEXTS)
             .withColumn("sum", F.sum("size").over(order)).where(F.col("sum") <= budget)
             .select("lang", "hash"))
    texts = labelled.join(F.broadcast(drawn) if languages <= FEW_LANGUAGES else drawn, ["lang", "hash"], "left_semi").dropDuplicates(["lang", "hash"])
    return texts.withColumn("apart", F.pmod(F.xxhash64("hash"), F.lit(CALIBRATION_PART)) == 0).checkpoint()


def _fit(texts: pa.Table) -> pa.Table:
    words = split_words(texts.column("text").combine_chunks(), LETTER_TABLE)
    fitted = fit_language(words.vocabulary, np.bincount(words.codes, minlength=len(words.vocabulary)))
    return pa.table({"lang": texts.column("lang").slice(0, 1)} | {k: pa.array([v], pa.list_(pa.binary())) for k, v in fitted.items()})


@dataclass
class Model:
    languages: list[Language]
    curve: tuple[np.ndarray, np.ndarray]
    limits: dict[str, float]


def train(labelled: DataFrame) -> Model:
    """Fit one model for each value of ``lang`` on a sample of the rows; ``text`` must hold a letter."""
    sample = _sample(labelled.withColumn("hash", F.xxhash64("text")))
    rows = sample.where(~F.col("apart")).select("lang", "text").groupBy("lang").applyInArrow(_fit, FITTED).collect()
    kinds = (np.uint64, np.float32, np.float32)
    languages = [Language(row["lang"], list(zip(*[[np.frombuffer(x, kind) for x in row[column]]
                                                  for column, kind in zip(("runs", "shares", "passed"), kinds)])))
                 for row in sorted(rows, key=lambda row: row["lang"])]
    tried = add_text_columns(sample.where("apart"), "text", ["lang"], CHOSEN, _chooser(sample.sparkSession, languages)).checkpoint()
    limits = dict(tried.where("best = lang").groupBy("lang").agg(F.percentile_approx("bits", 1 - REJECTED)).collect())
    # About equally many texts in each bin.
    cuts = [-1.0, *sorted({*tried.approxQuantile("lead", [i / LEAD_BINS for i in range(1, LEAD_BINS)], 0.001)})]
    number = sum([(F.col("lead") > cut).cast("int") for cut in cuts], F.lit(0))
    bins = tried.groupBy(number.alias("bin")).agg(
        F.avg("lead").alias("lead"), F.sum((F.col("best") == F.col("lang")).cast("int")).alias("right"),
        F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    # One text more, half of it right, so that few texts don't make a score certain.
    curve = isotonic_curve(*[np.array(x, float) for x in (
        [b["lead"] for b in bins], [b["right"] + 0.5 for b in bins], [b["n"] + 1 for b in bins])])
    return Model(languages, curve, limits)


def _chooser(spark: SparkSession, languages: list[Language]) -> Callable[[pa.Array], list[pa.Array]]:
    sent = spark.sparkContext.broadcast(languages)
    return lambda texts: choose(texts, sent.value)


def held_out(key: str, parts: int = 5) -> Column:
    """Whether a key's checksum sets its row aside for evaluation."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts == 0


def recognise_languages(df: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang") -> DataFrame:
    """``key``, ``held_out``, ``lang_pred``, ``score`` and ``rejected`` of every row.

    The models learn from the rows that are not held out and have a ``lang``; repeated texts
    of a language count once.  ``score`` is how likely the choice is right for a text in one of
    the known languages.  ``rejected`` tells that the text looks like none of them.  Null texts
    and texts without a letter get ``und`` and a score of 0, as do all if there is nothing to
    learn from.  Repeated rows get equal results.
    """
    checkpoint_dir(df.sparkSession)
    lettered = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    marked = df.select(F.col(key), held_out(key).alias("held_out"), F.col(lang).cast("string").alias("known_lang"),
                       F.when(lettered, F.col(text).cast("string")).alias("whole_text"))
    model = train(marked.where("NOT held_out AND known_lang IS NOT NULL AND whole_text IS NOT NULL")
                  .select(F.col("known_lang").alias("lang"), F.col("whole_text").alias("text")))
    chooser = _chooser(df.sparkSession, model.languages)

    def predict(texts: pa.Array) -> list[pa.Array]:
        best, lead, bits = chooser(texts)
        lead = lead.to_numpy()
        sure = (1 - ORDER_SHARE) * np.interp(lead, *model.curve) + ORDER_SHARE * lead / (1 + lead)
        limit = np.array([model.limits.get(name, np.inf) for name in best.to_pylist()])
        return [pc.fill_null(best, UNKNOWN), pa.array(np.where(best.is_valid(), sure, 0.0)), pa.array(bits.to_numpy() > limit)]

    return add_text_columns(marked, "whole_text", [key, "held_out"], "lang_pred string, score double, rejected boolean", predict)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those with a known one."""
    return recognise_languages(read_table(spark, folder, "documents"))
