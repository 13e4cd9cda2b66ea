"""Predicting all genres of a title from its text.

A title with several genres is an example of each of them, so the model's probabilities say how a title's genres share
its text. The prediction is the most probable genre, with all others that come near it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.ml import classifier as K

# Share of the highest probability from which a genre is predicted as well.
NEAR = 0.5


def fit(train: DataFrame, settings: dict | None = None) -> PipelineModel:
    """A model from ``text, genres`` rows; rows without genres teach nothing."""
    settings = {**K.DEFAULTS, **(settings or {})}
    examples = train.select("text", F.explode("genres").alias("label"))
    return K.fit(examples, K.label_indexer(examples), settings["reg_param"], settings["max_iter"], settings["max_len"])


def predict(model: PipelineModel, rows: DataFrame, near: float = NEAR) -> DataFrame:
    """``rows`` with ``predicted``: one or more of the model's genres, in code-point order."""
    labels = F.array(*map(F.lit, K.labels_of(model)))
    scored = model.transform(rows).select(*rows.columns, vector_to_array("probability").alias("_shares"))
    likely = F.filter(F.arrays_zip(labels.alias("genre"), F.col("_shares").alias("share")), lambda g: g["share"] >= near * F.array_max("_shares"))
    return scored.select(*rows.columns, F.array_sort(F.transform(likely, lambda g: g["genre"])).alias("predicted"))
