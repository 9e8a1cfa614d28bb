"""Scoring new samples as they are submitted."""

from __future__ import annotations

from tabular_insights.operators.softmax import SoftmaxModel
from pyspark.sql import DataFrame

from tabular_insights.operators.classify import predict
from tabular_insights.streaming.runner import drain


def score_new_samples(model: SoftmaxModel, stream: DataFrame, table_dir: str, checkpoint_dir: str):
    """Append ``sample_id``, ``submitted_at`` and ``prediction`` for every arriving sample.

    The model is fitted once before the stream starts; the file sink and the checkpoint make
    every sample appear exactly once, also across restarts. Late submissions are scored like
    any other, so no watermark is needed.
    """
    scored = predict(model, stream).select("sample_id", "submitted_at", "prediction")
    writer = scored.writeStream.format("parquet").outputMode("append").option("path", table_dir)
    return drain(writer, checkpoint_dir)
