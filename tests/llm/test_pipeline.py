"""Every stage of the corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import corpus_pipeline
from fundflow.llm.jobs import SHARDS
from fundflow.sources.storage import new_table_dir
from tests.llm.test_operators import words


def test_each_stage_takes_effect(spark):
    # Made-up insults stand in for toxic text.
    calm = {i: " ".join(words(i, 40)) for i in range(400)}
    toxic = {i: f"{' '.join(words(i, 20))}. You blorgface, you snivelwit! {' '.join(words(-i, 20))}" for i in range(400, 480)}
    item = " ".join(words(9999, 15))
    texts = calm | toxic
    texts |= {500: calm[7], 501: calm[8] + " more", 502: f"{calm[9][:100]} {item} end", 503: None, 504: ""}
    rows = [(i, t, "web" if i % 3 else "books", "kept") for i, t in texts.items()]
    rows += [rows[20], rows[20], (None, "without an id", None, "kept")]
    folder = new_table_dir(spark, "test_pipeline")
    spark.createDataFrame(rows, "doc_id long, text string, source string, toxicity string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*calm, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    got = corpus_pipeline.run(spark, folder).collect()
    ids = [r["doc_id"] for r in got]
    assert sorted(i for i in ids if i is not None) == [*calm, 503, 504]
    assert ids.count(None) == 1
    assert all(r["toxicity"] == "kept" for r in got)
    assert {r["shard"] for r in got} <= set(range(SHARDS))
    for shard in range(SHARDS):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
