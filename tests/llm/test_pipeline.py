"""The whole corpus pipeline, from documents to sequences of token ids."""

from tokenizers import Tokenizer

import corpus_pipeline
from feedloom.llm.encoding import default_tokenizer


def test_sequences_hold_the_kept_documents(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, sf001).collect()
    sequences, texts = {}, {}
    for r in pieces:
        assert len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.ids))
        texts.setdefault(r.doc_id, {})[r.start] = r.ids
    for parts in sequences.values():
        parts.sort(key=lambda part: part[0])
        joined = [i for _, ids in parts for i in ids]
        assert len(joined) <= 2048
        assert [offset for offset, _ in parts] == [sum(len(ids) for _, ids in parts[:k]) for k in range(len(parts))]
    tokenizer = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    assert 0.3 * len(docs) < len(texts) < len(docs)
    for doc_id, parts in texts.items():
        ids = [i for start in sorted(parts) for i in parts[start]]
        assert ids == [*tokenizer.encode(docs[doc_id], add_special_tokens=False).ids, 0]
    # Of equal texts at most one is left.
    kept = [docs[i] for i in texts]
    assert len(set(kept)) == len(kept)
