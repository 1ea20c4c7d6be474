"""Recognise licences by a digest of their canonical text.

Case, punctuation, copyright lines and spellings that mean the same are made
alike; what remains is hashed as a whole and looked up among the digests of known
licences and notices.  A text is looked up as a whole, by paragraphs and line by line,
since works often end with a one-line notice and source files start with a longer one.  The known digests are a fixed list of this
library, so they are sent to every worker and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.licence_texts import HEADERS, LICENCES, NAMES, NOTICES
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

# Not where a sentence about copyright, or item (c) of a list, happens to start a line.
COPYRIGHT_LINE = (r"^\W*(?:copyright\b(?!\W+(?:holder|owner|notice|license|disclaimer|doctrine|interest|permission|"
                  r"statement|treaty|(?:also|and|are|if|law|laws|like|line|on|patent|those)\b|the (?:software|library)\b))|©|"
                  r"\(c\)(?!\s+(?:representations|the licenses|under|you)\b)|all rights reserved).*$")

# Spellings that mean the same, after punctuation has become spaces.
SAME_WORDS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "sub licence": "sublicense",
    "copyright owner": "copyright holder", "non commercial": "noncommercial", "non infringement": "noninfringement",
    "organisation": "organization", "favour": "favor", "behaviour": "behavior", "fulfil ": "fulfill ",
    "merchantibility": "merchantability", "per cent": "percent", "whilst": "while", "under the terms of ": "under ",
    "under the ": "under ", " v2": " version 2", " v3": " version 3",
    "https ": "http ",
    # Earlier addresses in the GNU licences.
    "59 temple place suite 330 boston ma 02111 1307 usa": "51 franklin street fifth floor boston ma 02110 1301 usa",
    "675 mass ave cambridge ma 02139 usa": "51 franklin street fifth floor boston ma 02110 1301 usa",
}


def canonical_lines(text: Column) -> Column:
    """Lines of a text with case, punctuation and copyright lines out of the way; some may be empty."""
    lines = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"\R", -1)
    return F.transform(lines, lambda line: F.trim(
        F.regexp_replace(F.regexp_replace(line, COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}]+", " ")))


def _digest(words: Column) -> Column:
    """Digest of a passage in its usual spelling, wherever its lines were broken."""
    for spelling, usual in SAME_WORDS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return F.sha2(words, 256)


def _digests(df: DataFrame, keep: list[str], text: str) -> DataFrame:
    """``whole`` digest of the text and those of its ``lines`` and paragraphs; no words, no digest."""
    lines = df.select(*keep, canonical_lines(F.col(text)).alias("canonical"))
    full = F.filter("canonical", lambda line: line != "")
    paragraphs = F.filter(F.split(F.array_join("canonical", "\n"), "\n{2,}"), lambda p: F.trim(p, F.lit("\n")).contains("\n"))
    joined = F.transform(paragraphs, lambda p: F.replace(F.trim(p, F.lit("\n")), F.lit("\n"), F.lit(" ")))
    return lines.select(*keep, F.when(F.size(full) > 0, _digest(F.array_join(full, " "))).alias("whole"),
                        F.transform(F.concat(full, joined), _digest).alias("lines"))


def known_digests(spark: SparkSession) -> DataFrame:
    """``digest`` and ``license_id`` of every known licence and notice."""
    texts = [(name, text) for name, texts in LICENCES.items() for text in texts]
    texts += [(name, text) for name, headers in HEADERS.items() for text in headers]
    texts += [(name, f"{notice} {called}") for name, names in NAMES.items() for called in names for notice in NOTICES]
    return (_digests(spark.createDataFrame(texts, "license_id string, text string"), ["license_id"], "text")
            .groupBy(F.col("whole").alias("digest")).agg(F.min("license_id").alias("license_id")))


def find_licences(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``digest``, ``license_id`` of the whole text, and ``notices`` of its lines and paragraphs.

    ``license_id`` is null for a text that is no known licence or notice, and
    ``notices`` (distinct, sorted) is empty where no line is one.  Null and empty
    texts, and those of punctuation alone, have no digest.  Every row is returned.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    rows = _digests(df.select(F.col(key).alias("key"), F.col(text).alias("text")), ["key"], "text").checkpoint()
    known = F.broadcast(known_digests(spark))
    per_line = (rows.select("key", "whole", F.explode("lines").alias("digest")).join(known, "digest")
                .groupBy("key", "whole").agg(F.array_sort(F.collect_set("license_id")).alias("notices")))
    whole = rows.select("key", "whole").join(known.withColumnRenamed("digest", "whole"), "whole", "left").alias("a")
    found = whole.join(per_line.alias("b"), F.col("a.key").eqNullSafe(F.col("b.key"))
                       & F.col("a.whole").eqNullSafe(F.col("b.whole")), "left")
    return found.select(F.col("a.key").alias(key), F.col("a.whole").alias("digest"), "license_id",
                        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence that each document is, or that its lines name."""
    return find_licences(read_table(spark, folder, "documents"))
