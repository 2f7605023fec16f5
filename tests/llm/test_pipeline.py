"""The whole corpus pipeline over a small corpus."""

from __future__ import annotations

import corpus_pipeline


def test_kept_documents_are_whole_and_no_copies(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}
    pieces: dict[int, list] = {}
    for r in corpus_pipeline.run(spark, root).select("doc_id", "start", "length").collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    assert pieces.keys() <= docs.keys() and 0.1 * len(docs) < len(pieces) < 0.9 * len(docs)
    for parts in pieces.values():
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length

    sets = {}
    for k in pieces:
        words = docs[k].lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}
    kept = sorted(sets)
    for n, a in enumerate(kept):
        for b in kept[n + 1:]:
            assert 100 * len(sets[a] & sets[b]) < 80 * len(sets[a] | sets[b]), (a, b)
