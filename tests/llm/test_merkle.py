from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.conftest import ODD

from feedloom.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(level):
    """All levels of a tree, built plainly."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        first = at // 8 * 8
        found += [d for i, d in enumerate(level[first : first + 8], first) if i != at]
        at //= 8
    return found


def plain_leaf(doc_id, text, lang, source):
    values = [doc_id, source, lang, None, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    """(leaf, subroot, root, digest of the proof) of each row, sorted."""
    groups = {}
    for doc_id, text, lang, source in rows:
        groups.setdefault((lang is not None, (lang or "").encode()), []).append((doc_id is not None, doc_id or 0, plain_leaf(doc_id, text, lang, source)))
    trees = [climb([leaf for *_, leaf in sorted(groups[key])]) for key in sorted(groups)]
    top = climb([t[-1][0] for t in trees])
    return sorted(
        (leaf, tree[-1][0], top[-1][0], digest(*siblings(tree, i), *siblings(top, place)))
        for place, tree in enumerate(trees)
        for i, leaf in enumerate(tree[0])
    )


def proven(table, rows):
    docs = table(rows).withColumn("n_chars", F.lit(None).cast("long"))
    found = merkle.prove(docs.withColumn("leaf", merkle.leaf_digest()).select("doc_id", "lang", "leaf"))
    return found.select("leaf", "subroot", "root", merkle.path_digest(F.col("path")), merkle.fold(F.col("leaf"), F.col("path"))).collect()


def test_every_address_is_used_once():
    for levels in range(1, 6):
        found = [merkle.address(d, np.arange(8**d), levels) for d in range(levels)]
        assert sorted(np.concatenate(found)) == list(range(merkle.nodes_in(levels)))


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_equal_a_plainly_built_tree(table, monkeypatch, height):
    # Low blocks make a few hundred rows take several layers.
    monkeypatch.setattr(merkle, "HEIGHT", height)
    many = [(i, f"text {i}", "en", "a") for i in range(520)] + [(i, "x", f"l{i}", None) for i in range(600, 612)]
    for rows in (ODD + many, ODD, [(1, "one", "en", "a")], []):
        found = proven(table, rows)
        assert sorted(tuple(r[:4]) for r in found) == expected(rows)
        assert all(r[4] == r[2] for r in found)


def test_an_altered_document_is_found(spark, odd):
    rows = merkle.tamper_check(spark, odd).collect()
    texts = {(d.doc_id, d.text) for d in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len({r.root for r in rows}) == 1
    assert {r.verified for r in rows} == {True, False}
    assert all(r.verified == (r.folded_root == r.root) for r in rows)
    same = {i for i, t in texts if t is None or not any("A" <= c <= "Z" for c in t)}
    assert all(r.verified for r in rows if r.doc_id in same)
