"""Training samples for text classifiers, and scoring whole tables with them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagecast.llm.frames import free_name, with_text_columns


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, rows: int) -> tuple[list[str], np.ndarray]:
    """At most `rows` labelled texts, evenly spread over doc_id by its hash.

    Documents without a label or text are left out. Only the sample's texts
    reach the driver.
    """
    labelled = labels.where(F.col(column).isNotNull()).select(F.col("doc_id").alias("label_id"), F.col(column).alias("label"))
    chosen = labelled.orderBy(F.xxhash64("label_id"), "label").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).where("text is not null")
    table = found.select("label_id", "text", "label").toArrow().sort_by([("label_id", "ascending")])
    return table.column("text").to_pylist(), table.column("label").to_numpy().astype(float)


def with_scores(docs: DataFrame, model) -> tuple[DataFrame, str]:
    """Every row with the model's score of its whole text, and the new column's name.

    Null and empty texts get the score of a text without features.
    """
    name, shared = free_name(docs, "score"), docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, lambda texts: [shared.value.score(texts).astype(float)], f"{name} double"), name
