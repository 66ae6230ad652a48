"""The whole preparation of training sequences, on the small tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from cinerank.llm import jobs


def test_pipeline_packs_each_kept_document_whole(spark, sf_small):
    pieces = corpus_pipeline.run(spark, sf_small).collect()
    by_document, sequences = {}, {}
    for p in pieces:
        by_document.setdefault(p["doc_id"], []).append((p["start"], p["length"], p["doc_tokens"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in [*by_document.values(), *sequences.values()]:
        end = 0
        for start, length, *_ in sorted(parts):
            assert start == end and length > 0
            end += length
    assert all(sum(p[1] for p in parts) == parts[0][2] for parts in by_document.values())
    assert all(sum(n for _, n in parts) <= 2048 for parts in sequences.values())
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, sf_small, "documents").collect()}
    assert set(by_document) <= set(texts) and len(by_document) > len(texts) / 2
    long_enough = Counter(texts[d] for d in by_document if len((texts[d] or "").split()) >= 5)
    assert max(long_enough.values()) == 1  # one document of each group of copies stays
