"""The whole pipeline on documents with further columns.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_documents_may_have_any_further_columns(spark, scratch):
    draw = random.Random(3)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))

    base = prose(200)
    texts = [base, base, base + " end", "", None, *[prose(60) for _ in range(15)]]
    secret = "A" * 3 + "b7" * 12
    texts.append(prose(40) + f" password = {secret} " + prose(20))
    rows = [(i, t, "xx", "s", len(t or ""), 7, i, 0.5, "n", "h") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "label int, _id long, _score double, node string, _hash string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(scratch, "labels.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    left = {r["doc_id"]: r for r in kept.collect()}
    # Of equal texts the larger id stays; of the near copies 1 and 2 the smaller one does; 3 and 4 are both empty.
    assert set(left) == set(range(len(texts))) - {0, 2, 3}
    last = left[len(texts) - 1]
    assert secret not in last["text"] and last["n_chars"] == len(last["text"])
    assert all((r["label"], r["_id"], r["_score"], r["node"]) == (7, i, 0.5, "n") for i, r in left.items())
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect()} == set(left)
