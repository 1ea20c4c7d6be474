"""The Merkle manifest against a tree built by recursion over plain lists."""

import random
import zlib
from hashlib import sha256

import pytest

from riskloom.llm import merkle_manifest as merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root, and for each node its siblings from the bottom to the top, as (siblings, place) pairs."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
    root, above = tree([digest("".join(r)) for r in runs])
    return root, [[(r[1 - i:2 - i] if len(r) == 2 else [], i)] + above[n] for n, r in enumerate(runs) for i in range(len(r))]


def fold(node, path):
    for siblings, place in path:
        node = digest("".join(siblings[:place] + [node] + siblings[place:]))
    return node


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        own = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[name] = own, *tree([leaf(*r) for r in own])
    root, tops = tree([trees[name][1] for name in names])
    for name, top in zip(names, tops):
        own, subroot, paths = trees[name]
        for row, path in zip(own, paths):
            seen = list(row)
            if zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[0] is not None and row[3] is not None:
                seen[3] += 1
            folded = fold(leaf(*seen), path + top)
            proof = digest("".join(s for siblings, _ in path + top for s in siblings))
            yield row[0], leaf(*row), subroot, root, proof, folded, folded == root


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_a_plain_tree(spark, tmp_path, levels):
    draw = random.Random(5)
    sizes = {"en": 37, "de": 16, None: 5, "": 1, "é": 4, "fr": 17}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    ids = draw.sample(range(1000), len(langs))
    rows = [(i, draw.choice([None, "a", "b:"]), lang, draw.choice([None, 2 ** 63 - 1, 5]), draw.choice([None, "", "tëxt " * 9]))
            for i, lang in zip(ids, langs)]
    rows += [rows[0], rows[0][:4] + ("same id, other text",)]  # repeated and clashing rows
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    clashing = df.selectExpr("*", "'own' AS leaf", "'own' AS root", "1 AS place")
    clashing.write.parquet(str(tmp_path / "documents.parquet"))
    found = merkle.document_manifest(spark, str(tmp_path), levels).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows))
    assert 0 < sum(not r.verified for r in found) < len(rows) / 3


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(4, "en", "ab", "ab")], "id long, lang string, leaf string, claimed string")
    assert [tuple(r) for r in merkle.prove_rows(one, "id", "lang", "leaf", "claimed").collect()] == [
        (4, "ab", "ab", "ab", digest(""), "ab", True)]
    assert merkle.prove_rows(one.limit(0), "id", "lang", "leaf", "claimed").collect() == []
