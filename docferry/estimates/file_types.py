"""Predict a file's content type from its name and size, before it is downloaded.

The model is a decision list (Rivest, 1987; Yarowsky, 1994). Each context, such as an extension or an
extension with a size class, predicts its most frequent type, and the matching rule with the highest
confidence is applied. Training only counts examples, so it takes one pass for any number of types.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract, when

from docferry.functions.paths import extension, lower_ascii
from docferry.operators.rows import build_lookup_table
from docferry.runtime import write_parquet

_SCHEMA = "context string, detail int, predicted_type string, confidence double"
_FEATURES = ["extension", "first_word", "size_class"]

# Detail 0 is the fallback for an unseen extension; detail 2 combines the extension with other features.
_CONTEXTS = """
    stack(5,
        0, '',
        1, to_json(struct(extension)),
        2, to_json(struct(extension, first_word)),
        2, to_json(struct(extension, size_class)),
        2, to_json(struct(extension, first_word, size_class))
    ) AS (detail, context)
"""

# Minimum support for a detail 2 rule, so that it doesn't override the extension-only rule by chance.
_MIN_EXAMPLES = 20


@dataclass(frozen=True)
class FileTypeModel:
    """A decision list stored as a DataFrame with one rule per context."""

    rules: DataFrame

    @classmethod
    def train(cls, labelled_files: DataFrame, path: str) -> FileTypeModel:
        """Train on manifest rows with a detected ``content_type`` and save the model to a new path."""
        example_counts = (
            _with_features(labelled_files).groupBy(*_FEATURES, "content_type").count()
        )
        grouped_counts = example_counts.selectExpr(
            "content_type", "count", _CONTEXTS
        ).groupBy("context", "detail", "content_type")
        rules = (
            grouped_counts.agg(F.sum("count").alias("votes"))
            .groupBy("context", "detail")
            .agg(
                expr(
                    "min_by(content_type, struct(-votes, content_type)) AS predicted_type"
                ),
                expr("(max(votes) + 1) / (sum(votes) + 2) AS confidence"),
                expr("sum(votes) AS examples"),
            )
            .filter(f"detail < 2 OR examples >= {_MIN_EXAMPLES}")
        )
        return cls(write_parquet(rules.drop("examples"), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FileTypeModel:
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def predict(self, files: DataFrame) -> DataFrame:
        """Add ``predicted_type`` and ``confidence``. A model trained on empty input returns no rows."""
        featurized_files = _with_features(files)
        contexts = (
            featurized_files.select(*_FEATURES).distinct().selectExpr("*", _CONTEXTS)
        )
        matching_rules = contexts.join(self.rules, ["context", "detail"])
        best_rules = build_lookup_table(
            matching_rules,
            _FEATURES,
            rule="max(struct(detail > 0, confidence, -detail, predicted_type))",
        )
        return featurized_files.join(best_rules, _FEATURES).select(
            *files.columns, "rule.predicted_type", "rule.confidence"
        )


def split_by_time(
    file_manifest: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the manifest into training and holdout sets, adding ``actual_type`` where it is known.

    The training set contains the copied files with a detected type that were staged before the cutoff.
    """
    files = file_manifest.withColumn(
        "actual_type", when(col("processed"), col("content_type"))
    )
    is_training = col("actual_type").isNotNull() & (col("exported_at") < cutoff)
    return files.filter(is_training), files.filter(~is_training)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of predictions that have an ``actual_type``, and their accuracy."""
    return predictions.agg(
        expr("count(actual_type) AS held_out_files"),
        expr("avg(int(predicted_type = actual_type)) AS accuracy"),
    )


def _with_features(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            "extension": extension(),
            "first_word": lower_ascii(regexp_extract("filename", r"^\p{L}*", 0)),
            "size_class": expr("if(size_bytes >= 0, int(log(4, size_bytes + 1D)), -1)"),
        }
    )
