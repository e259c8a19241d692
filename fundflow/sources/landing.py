"""Land delivered extract files (ZIP archives or bare CSV files) as rows of the landing table.

Delivered files are read with Spark's ``binaryFile`` source. A ZIP archive
cannot be split, so each archive is opened by one task on an executor
(``mapInPandas``, Arrow batches) and every member becomes one row with its
whole text; a file that is not a ZIP is a bare CSV and becomes one row with no
member name. This is the only step that runs Python on executors: the JVM has
no ZIP codec for ``binaryFile`` content. Everything after it (record split,
typing, filtering) runs on the JVM from ``fundflow.sources.extracts``.

The output has the landing-table shape: ``delivery_id, archive_name,
member_name, member_index, received_at, content``. Delivery id and arrival
time come from the delivery log, matched on the delivered file name.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.sources.tables import broadcast_if_small

MEMBER_SCHEMA = "archive_name string, member_name string, member_index int, content string"


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, data in zip(batch["path"], batch["content"]):
            name = os.path.basename(path)
            blob = bytes(data)
            if zipfile.is_zipfile(io.BytesIO(blob)):
                with zipfile.ZipFile(io.BytesIO(blob)) as z:
                    for i, info in enumerate(z.infolist()):
                        if info.is_dir():
                            continue
                        text = z.read(info).decode("utf-8", errors="replace")
                        out.append((name, info.filename, i, text))
            else:
                out.append((name, None, 0, blob.decode("utf-8", errors="replace")))
        yield pd.DataFrame(out, columns=["archive_name", "member_name", "member_index", "content"])


def land_files(spark: SparkSession, path: str, deliveries: DataFrame | None = None) -> DataFrame:
    """Landing-table rows for every delivered file under ``path`` (a folder or glob).

    With ``deliveries`` the rows carry the delivery id and arrival time of the
    delivery whose ``file_name`` is the file's name; otherwise both are null.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    members = files.mapInPandas(_members, MEMBER_SCHEMA)
    if deliveries is None:
        tags = None
    else:
        tags = broadcast_if_small(
            deliveries.where(F.col("file_name").isNotNull()).select(
                F.col("file_name").alias("archive_name"), "delivery_id", "received_at"
            )
        )
    if tags is None:
        members = members.withColumns(
            {"delivery_id": F.lit(None).cast("long"), "received_at": F.lit(None).cast("timestamp_ntz")}
        )
    else:
        members = members.join(tags, "archive_name", "left")
    return members.select("delivery_id", "archive_name", "member_name", "member_index", "received_at", "content")
