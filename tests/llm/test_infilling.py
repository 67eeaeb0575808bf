import re
from hashlib import sha256

import numpy as np
import pytest
from tests.llm.conftest import ODD

from feedloom.llm.infilling import WaveletMatrix, fill_in_middle, restore
from pyspark.sql import functions as F

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")

MORE = [(i, t, "en", "a") for i, t in enumerate(
    ["a", " a", "a ", " \n", "é ü  ß ", "has <S> mark", "x<S y z<", "日本 語 \x0b 𝄞𝄞 end", "one\n\ntwo three four  five six\t"] * 12, 100)]


def plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    key = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
def test_rank_counts_each_class(size):
    classes = np.random.default_rng(size).integers(0, 8, size).astype(np.uint8)
    matrix, places = WaveletMatrix(classes), np.arange(size + 1)
    for c in range(8):
        assert matrix.rank(c, places).tolist() == [0, *np.cumsum(classes == c)]


def test_examples_equal_plain_cuts_and_can_be_restored(table, no_docs):
    rows = ODD + MORE
    found = fill_in_middle(table(rows)).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r[:6]) for r in found))) == sorted(repr(plainly(i, t)) for i, t, *_ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t, *_ in rows)
    assert fill_in_middle(no_docs).collect() == []
