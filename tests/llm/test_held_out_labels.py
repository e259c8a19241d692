"""No score depends on the labels of the held-out fold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundflow.llm import jobs
from fundflow.llm.text import in_held_out_fold
from fundflow.sources.storage import new_table_dir


@pytest.mark.parametrize("job", [jobs.toxicity, jobs.quality])
def test_turned_labels_of_the_held_out_fold_change_no_score(spark, sf001, job):
    folder = new_table_dir(spark, "test_labels")
    jobs.table(spark, sf001, "documents").write.parquet(f"{folder}/documents.parquet")
    held_out = in_held_out_fold(F.col("doc_id"))
    turned = {c: F.when(held_out, 1 - F.col(c)).otherwise(F.col(c)) for c in ("quality", "toxic")}
    jobs.table(spark, sf001, "labels").withColumns(turned).write.parquet(f"{folder}/labels.parquet")
    known, changed = ({r["doc_id"]: (r["held_out"], round(r["score"], 9), r["predicted"]) for r in job(spark, root).collect()} for root in (sf001, folder))
    assert known == changed and 0 < sum(k[0] for k in known.values()) < len(known)
