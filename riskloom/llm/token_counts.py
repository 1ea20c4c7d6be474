"""Count tokens of whole texts from the counts of their pieces.

A piece is a run of spaces with the word behind it, or one line break; no token of
the vocabulary reaches across such a border, which is checked when the model is
loaded.  The tokenizer itself encodes each distinct piece, and a worker keeps the
number of tokens.  It depends on whether the piece starts a text, where the
tokenizer puts a space of its own, or stands inside one.  Sums over the pieces give
the counts of texts of any length.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import SPACE, add_text_columns, cut_before, sums_by_text
from riskloom.sources.tables import read_table

# Tokens in a model's context; longer documents are flagged.
TOKEN_LIMIT = 4096
# Transitions that a worker keeps; beyond that it compiles them anew.
KEPT_TRANSITIONS = 400_000

NEW_LINE = 0x0A
_WORD_MARK = "▁"


class CountingTransducer:
    """Transitions are compiled when a piece is first seen, from the tokenizer's own output."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        tokens = map(self.model.id_to_piece, range(len(self.model)))
        if any("\n" in t or _WORD_MARK in t.lstrip(_WORD_MARK) for t in tokens):
            raise ValueError(f"{model_file}: tokens reach across words or lines")
        self.line_break = len(self.model.encode("\n"))
        self.inner: dict[str, int] = {}

    def from_start(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self.model.encode(pieces, num_threads=1)), np.int64, len(pieces))

    def from_inside(self, pieces: list[str]) -> np.ndarray:
        """Tokens that each piece emits behind other text."""
        if len(self.inner) > KEPT_TRANSITIONS:
            self.inner.clear()
        new = [p for p in pieces if p not in self.inner]
        if new:
            counts = self.from_start(["\n" + p for p in new]) - self.line_break
            self.inner.update(zip(new, counts.tolist()))
        return np.fromiter(map(self.inner.__getitem__, pieces), np.int64, len(pieces))

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = pc.replace_substring(pc.fill_null(texts, ""), _WORD_MARK, " ")
        pieces = cut_before(texts, _piece_begins)
        emitted = self.from_inside(pieces.vocabulary.to_pylist())[pieces.codes]
        full = np.flatnonzero(np.diff(pieces.starts))
        first = pieces.starts[full]
        emitted[first] = self.from_start(pieces.vocabulary.take(pa.array(pieces.codes[first])).to_pylist())
        return sums_by_text(emitted, pieces.starts)


def _piece_begins(data: np.ndarray) -> np.ndarray:
    space, line = data == SPACE, data == NEW_LINE
    begins = line | space
    begins[1:] &= ~(space[1:] & space[:-1])
    begins[1:] |= line[:-1]
    return begins


_transducers: dict[str, CountingTransducer] = {}


def _transducer(model_file: str) -> CountingTransducer:
    if model_file not in _transducers:
        _transducers[model_file] = CountingTransducer(model_file)
    return _transducers[model_file]


def count_tokens(df: DataFrame, model_file: str, text: str = "text", key: str = "doc_id",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per input row: ``key``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    Null and empty texts have no bytes and no tokens.  Repeated rows are counted
    each; other columns are ignored.  ``model_file`` is a sentencepiece model that
    every worker can open.
    """
    sized = df.withColumn("n_bytes", F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0))
                          .cast("long"))
    counted = add_text_columns(sized, text, [key, "n_bytes"], "n_tokens bigint",
                               lambda texts: [pa.array(_transducer(model_file).count(texts))])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model)
