import hashlib
import random
import re

import numpy as np
from tests.llm.conftest import ODD

from feedloom.llm.exact_dedup import PatriciaTrie, exact_duplicates, without_exact_duplicates
from feedloom.llm.simhash import BKTree, fingerprint, fingerprint_links, near_duplicates, without_near_duplicates


def test_trie_finds_every_string_even_when_it_spills():
    rng = random.Random(3)
    keys = [bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    trie, expected = PatriciaTrie(most_bytes=8000), {}
    for i, key in enumerate(keys):
        trie.insert(key, (i,))
        first, many = expected.get(key, (i, 0))
        expected[key] = first, many + 1
    assert {key: (owner[0], many) for key, owner, many, _ in trie.owners()} == expected


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text, *_ in ODD]
    found = exact_duplicates(odd_docs).collect()
    assert sorted(r.text_sha256 for r in found) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts)
    for text in set(texts):
        digest = hashlib.sha256(text.encode()).hexdigest()
        ids = [i for (i, *_), t in zip(ODD, texts, strict=True) if t == text]
        group = [r for r in found if r.text_sha256 == digest]
        keep = min((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in group} == {(keep, len(ids))}
        assert [r.doc_id for r in group if r.kept] == [keep]
    kept = without_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(texts))
    assert exact_duplicates(no_docs).count() == without_exact_duplicates(no_docs).count() == 0


def test_bk_tree_equals_brute_force():
    rng = random.Random(5)
    values = [rng.getrandbits(10) for _ in range(300)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert set(tree.within(v, 2)) == {o for o in values if (o ^ v).bit_count() <= 2}


def test_links_keep_components_whole_with_small_shards(spark):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(30)}

    def components(pairs):
        group = {p: p for p in prints}

        def top(p):
            while group[p] != p:
                p = group[p]
            return p

        for a, b in pairs:
            group[top(a)] = top(b)
        return {frozenset(q for q in prints if top(q) == top(p)) for p in prints}

    expected = components([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2])
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for shard_size in (3, 4096):
        links = fingerprint_links(df, 2, shard_size).collect()
        assert components([(r.src % 2**64, r.dst % 2**64) for r in links]) == expected


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == len(ODD)
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {1}  # null, empty and blank texts
    assert {r.component_id for r in found if r.fingerprint == f"{fingerprint(b'one two three'):016x}"} == {4}
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len({r.fingerprint for r in found})  # none of these texts is near another
    assert near_duplicates(no_docs).count() == 0
