"""Verdicts as JSON: the prediction and the class-probability vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dense ML vectors serialise as {"type": 1, "values": [...]}.
DENSE_VECTOR_TYPE = 1


def verdict_json(prediction: Column | str = "prediction", p_positive: Column | str = "p_positive") -> Column:
    """JSON text ``{"prediction": p, "probability": {"type": 1, "values": [1 - q, q]}}``."""
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    q = F.col(p_positive) if isinstance(p_positive, str) else p_positive
    probability = F.struct(
        F.lit(DENSE_VECTOR_TYPE).alias("type"),
        F.array(F.lit(1.0) - q, q).alias("values"),
    )
    return F.to_json(F.struct(pred.alias("prediction"), probability.alias("probability")))


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines to a new folder."""
    df.write.mode("errorifexists").json(path)
    return path
