import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.conftest import ODD
from tokenizers import Tokenizer

from feedloom.llm.encoding import TextEncoder, default_tokenizer, tokenizer_json
from feedloom.llm.packing import pack_documents, plan
from feedloom.llm.token_store import PerfectHash, read_token_store, token_offsets, write_token_store

TEXTS = [t or "" for _, t, *_ in ODD] + ["  a  b\n c", "\t x   y ", "a ", " ", "é ́x", "a\0b \0 c", "<|endoftext|> hi", "don't  stop\r\n\r\n now 's"]


def direct(name, text):
    tokenizer = Tokenizer.from_file(default_tokenizer(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_words_equals_encoding_whole_texts(name):
    ids, bounds = TextEncoder(tokenizer_json(default_tokenizer(name)), most_words=3).encode(pa.array(TEXTS))
    for text, a, b in zip(TEXTS, bounds, bounds[1:], strict=False):
        assert ids[a:b].tolist() == direct(name, text), text


def test_plan_equals_best_fit_decreasing_one_by_one():
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(2000)]
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(64 - length)
    places = plan({n: lengths.count(n) for n in set(lengths)}, 64)
    counts = {n: lengths.count(n) for n in set(lengths)}
    used = {}
    for length, many in counts.items():
        own = sorted(r for r in places.tolist() if r[0] == length)
        for number in range(many):
            _, first, each, sequence, offset = max(r for r in own if r[1] <= number)
            at = number - first
            used.setdefault(sequence + at // each, []).append((offset + at % each * length, length))
    assert len(used) == len(rooms)
    assert sorted(64 - sum(n for _, n in parts) for parts in used.values()) == sorted(rooms)


def test_packing_fills_sequences_without_gaps(odd_docs, no_docs):
    rows = pack_documents(odd_docs, default_tokenizer("word_bpe_49k.json"), capacity=64).collect()
    assert sum(r.length for r in rows) == sum(len(direct("word_bpe_49k.json", t or "")) + 1 for _, t, *_ in ODD)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(no_docs, default_tokenizer("word_bpe_49k.json")).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000)).view(np.uint64)
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))


def test_token_store_round_trip(spark, odd_docs, no_docs, scratch_dir):
    path = f"{scratch_dir}/store"
    write_token_store(odd_docs, path, default_tokenizer("byte_bpe_50k.json"), shard_ids=40)
    rows = token_offsets(read_token_store(spark, path)).orderBy("start").collect()
    expected = [(i, [*direct("byte_bpe_50k.json", t or ""), 0]) for i, t, *_ in ODD]
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in rows) == sorted(
        (i or 0, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in expected
    )
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id or 0 for r in rows] == sorted(i or 0 for i, _ in expected)
    found = read_token_store(spark, path, keys=[4, 7, 99], with_ids=True).collect()
    assert sorted((r.doc_id, r.ids) for r in found) == sorted((i, ids) for i, ids in expected if i in (4, 7))
    write_token_store(no_docs, f"{scratch_dir}/none", default_tokenizer("byte_bpe_50k.json"))


def test_many_words_are_encoded_in_small_steps():
    encoder, most = TextEncoder(tokenizer_json(default_tokenizer("word_bpe_49k.json"))), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            most.append(sum(map(len, texts)))
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Watched()
    text = " ".join(f"w{i}" for i in range(100_000))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == direct("word_bpe_49k.json", text)
    assert max(most) < len(text) / 5


def test_ids_of_packed_pieces_stay_out_of_python_workers(odd_docs):
    packed = pack_documents(odd_docs, default_tokenizer("word_bpe_49k.json"), with_ids=True)
    plan_text = packed._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan_text
    expected = sorted(direct("word_bpe_49k.json", t or "") + [0] for i, t, *_ in ODD if i in (4, 5))
    assert sorted(r.ids for r in packed.where("doc_id in (4, 5)").collect()) == expected
