"""The model store: fitted models as rows of a Parquet table.

A row holds the model family, its key (namespace and metric, either may be
NULL), the settings as JSON text, the lag set or window shape, and the
fitted state (weights, scalers, vocabulary) as JSON text. Saving replaces
the rows of the families being saved; loading filters by family and key, so
a forecast job reads only the models it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagecast.sources.sinks import replace_partitions

MODEL_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("state", T.StringType()),
])


def save_models(models: DataFrame, path: str) -> None:
    """Store model rows, replacing the stored rows of the same families."""
    replace_partitions(models.select(*[f.name for f in MODEL_SCHEMA.fields]), path, ["family"])


def load_models(spark: SparkSession, path: str, family: str) -> DataFrame:
    return (spark.read.schema(MODEL_SCHEMA).parquet(path)
            .where(F.col("family") == family))
