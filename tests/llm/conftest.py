import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, items string, text_hash int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, or (id, text) pairs, with columns named like results."""
    def make(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", f"src{n % 3}", None, "own", "own", 7)
                                      for n, (i, t) in enumerate(pairs)], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, repeated, very long, and with unusual characters."""
    return [None, "", " \t\n", "One two three four.", "one  two\nthree four.", "One two three four.",
            "word " * 40_000, "x" * 50_000, "日本語 テキスト é é \U0001f600 end", "a▁b  <s> don't 3x4 <|endoftext|>",
            " 　", "The end\r\n\r\nof it"]
