"""The stages of the corpus pipeline together."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    first = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert docs.columns == first.columns
        if name == "near_dedup":
            plain = Counter(re.sub(r"\s", "", r.text) for r in docs.collect())
            assert max(plain.values()) == 1 and len(plain) > 0.7 * first.count()
    assert docs.where("length > 2048 or length < 1").count() == 0 < docs.count()
