"""The corpus pipeline over a small folder of tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages_keep_columns_and_every_token(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows, sizes = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.stored(stage(spark, rows, small_dir), "stage")
        assert rows.columns == docs.columns
        sizes.append(rows.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-2] == sizes[-1] > 0
    packed = corpus_pipeline.run(spark, small_dir).collect()
    lengths = Counter()
    for piece in packed:
        lengths[piece["doc_id"]] += piece["length"]
    assert lengths == {p["doc_id"]: p["doc_tokens"] for p in packed}
    assert len(lengths) == sizes[-1]
