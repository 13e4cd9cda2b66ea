"""The genre model: an MLlib pipeline from text to one label.

Stages: a SQL step that tokenizes the text and keeps its first ``max_len - 2``
tokens (so the cut travels with the saved model), hashed token counts without
the features that no training text has, IDF weights, multinomial logistic
regression and the mapping from index back to label.  Every token counts,
however rare, and no vocabulary passes the driver: the full vocabulary is saved
as a table beside the model.  Executors compute features and gradients; the
driver only holds coefficients.
"""

from __future__ import annotations

import json
import random
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, SQLTransformer, StringIndexer, VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text import TOKEN_PATTERN
from cinelake.ml.examples import MAX_LEN, hash_bucket
from cinelake.sources import storage

# Token counts are hashed into two to four features for each distinct token, but by default no more than this many in
# all; tokens may share a feature, none is left out.
MAX_FEATURES = 1 << 16
DEFAULTS = {"reg_param": 0.01, "max_iter": 50, "max_len": MAX_LEN}
# Search space: regularization log-uniform in [1e-4, 1], iterations, token cut.
REG_RANGE = (1e-4, 1.0)
ITER_CHOICES = (25, 50, 100)
LEN_CHOICES = (128, 256, 512)
TUNE_SEED = 42
TRIALS = 3
VALIDATION_PERCENT = 20


def _tokens_sql(max_len: int) -> str:
    pattern = TOKEN_PATTERN.replace("\\", "\\\\")
    return (
        "SELECT *, slice(transform(regexp_extract_all(coalesce(text, ''), '"
        + pattern
        + f"', 0), t -> lower(t)), 1, {max_len - 2}) AS tokens FROM __THIS__"
    )


def label_indexer(examples: DataFrame):
    """Label numbering over all examples, in code-point order (0..k-1)."""
    return StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc").fit(examples)


def fit(train: DataFrame, indexer, reg_param: float, max_iter: int, max_len: int, max_features: int = MAX_FEATURES) -> PipelineModel:
    """Fit the pipeline on ``text, label`` rows; the texts are tokenized once.

    ``max_features`` bounds the hashed features, and with them the model: the driver holds a coefficient for each feature
    and label. With fewer features than distinct tokens, tokens share features; a larger bound keeps them apart.
    Features that are the same in every training text would have no weight; they are left out before the regression, as
    each of its steps sends the driver a number for every feature and label.
    """
    tokenizer = SQLTransformer(statement=_tokens_sql(max_len))
    tokens = tokenizer.transform(indexer.transform(train.select("text", "label"))).select("tokens", "label_idx").persist()
    try:
        distinct = tokens.select(F.explode("tokens").alias("token")).agg(F.approx_count_distinct("token")).first()[0]
        hashing = HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=min(max_features, 2 << distinct.bit_length()))
        varying = VarianceThresholdSelector(featuresCol="hashed", outputCol="tf", varianceThreshold=0.0).fit(hashing.transform(tokens))
        counting = PipelineModel([hashing, varying]) if varying.selectedFeatures else hashing.setOutputCol("tf")
        counted = counting.transform(tokens)
        idf = IDF(inputCol="tf", outputCol="features").fit(counted)
        regression = LogisticRegression(
            featuresCol="features", labelCol="label_idx", family="multinomial", regParam=float(reg_param),
            maxIter=int(max_iter), elasticNetParam=0.0).fit(idf.transform(counted))
    finally:
        tokens.unpersist()
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel([tokenizer, counting, idf, regression, names])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``text`` (and anything else) plus ``predicted``."""
    return model.transform(rows).select(*rows.columns, "predicted")


def loss_history(model: PipelineModel) -> list[float]:
    """Training objective per iteration of the fitted regression."""
    lr = model.stages[3]
    return list(lr.summary.objectiveHistory) if lr.hasSummary else []


def labels_of(model: PipelineModel) -> list[str]:
    return list(model.stages[4].getLabels())


def save(model: PipelineModel, folder: str, settings: dict, losses: list[float], vocabulary: DataFrame,
         predictions: DataFrame | None = None) -> str:
    """Save the pipeline, its settings and the vocabulary it was trained on under a new attempt folder.

    Held-out ``predictions`` made before saving may be kept beside the model.
    """
    spark = SparkSession.getActiveSession()
    path = f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
    model.write().save(f"{path}/pipeline")
    vocabulary.write.mode("errorifexists").parquet(f"{path}/vocabulary")
    if predictions is not None:
        predictions.write.mode("errorifexists").parquet(f"{path}/predictions")
    meta = {**settings, "labels": labels_of(model), "training_loss": losses}
    storage.write_text(spark, f"{path}/settings.json", json.dumps(meta))
    storage.write_text(spark, f"{path}/_COMPLETE", "")
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Weights, vocabulary, label list and max_len all present."""
    needed = ["_COMPLETE", "settings.json", "pipeline/metadata", "vocabulary"]
    if not all(storage.exists(spark, f"{path}/{n}") for n in needed):
        return False
    settings = json.loads(storage.read_text(spark, f"{path}/settings.json"))
    if not settings.get("labels") or not settings.get("max_len"):
        return False
    stages = [f"{path}/pipeline/stages/{n}" for n in storage.list_names(spark, f"{path}/pipeline/stages")]
    nested = [s for s in stages if "PipelineModel" in s]
    inner = [f"{s}/stages/{n}" for s in nested for n in storage.list_names(spark, f"{s}/stages")]
    fitted = [s for s in stages + inner if any(kind in s for kind in ("IDF", "LogisticRegression", "VarianceThresholdSelector"))]
    tables = [f"{path}/vocabulary", *(f"{s}/metadata" for s in stages + inner), *(f"{s}/data" for s in fitted)]
    return len(stages) == 5 and len(inner) == 2 * len(nested) and len(fitted) == 2 + len(nested) and all(
        any(n.startswith("part-") for n in storage.list_names(spark, t)) for t in tables)


def find_complete(spark: SparkSession, folder: str) -> str | None:
    for name in sorted(storage.list_names(spark, folder)):
        if name.startswith("attempt-") and is_complete(spark, f"{folder.rstrip('/')}/{name}"):
            return f"{folder.rstrip('/')}/{name}"
    return None


def load(path: str) -> tuple[PipelineModel, dict]:
    spark = SparkSession.getActiveSession()
    model = PipelineModel.load(f"{path}/pipeline")
    settings = json.loads(storage.read_text(spark, f"{path}/settings.json"))
    return model, settings


def accuracy(predictions: DataFrame) -> DataFrame:
    """``n_test, n_correct, accuracy`` of ``label`` against ``predicted``."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label") == F.col("predicted")).cast("bigint").alias("n_correct"),
    ).select(
        "n_test", "n_correct",
        F.coalesce(F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")),
                   F.lit(0.0)).alias("accuracy"),
    )


def report(predictions: DataFrame) -> DataFrame:
    """Per true class precision, recall, F1 and support, plus macro and weighted means.

    Built from the (label, predicted) contingency counts, one small row per
    pair; a zero denominator gives 0.
    """
    pairs = predictions.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("c"))
    support = pairs.groupBy("label").agg(F.sum("c").alias("support"))
    predicted = pairs.groupBy(F.col("predicted").alias("label")).agg(F.sum("c").alias("n_pred"))
    hits = pairs.where(F.col("label") == F.col("predicted")).select("label", F.col("c").alias("tp"))
    per = (
        support.join(predicted, "label", "left").join(hits, "label", "left")
        .select("label", "support", F.coalesce("n_pred", F.lit(0)).alias("n_pred"), F.coalesce("tp", F.lit(0)).alias("tp"))
    )
    zero = F.lit(0.0)
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred").cast("double")), zero)
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), zero)
    per = per.select("label", p.alias("precision"), r.alias("recall"), F.col("support").cast("bigint"))
    per = per.withColumn(
        "f1",
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero),
    )
    total = F.sum("support")
    means = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"),
        total.cast("bigint").alias("n"),
    )
    macro = means.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted = means.select(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                            F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support"))
    cols = ["label", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(macro).unionByName(weighted)


def sample_trials(n: int = TRIALS, seed: int = TUNE_SEED) -> list[dict]:
    """Seeded settings: log-uniform regularization, an iteration count and a token cut."""
    rng = random.Random(seed)
    lo, hi = REG_RANGE
    import math

    out = []
    for i in range(n):
        reg = math.exp(rng.uniform(math.log(lo), math.log(hi)))
        out.append({"trial": i + 1, "reg_param": reg, "max_iter": rng.choice(ITER_CHOICES),
                    "max_len": rng.choice(LEN_CHOICES)})
    return out


def tune(train: DataFrame, indexer, trials: list[dict], parallelism: int = TRIALS) -> list[dict]:
    """Fit each trial on a seeded 80% of ``train`` and score accuracy on the other 20%.

    Trials are independent Spark jobs, submitted from a few driver threads so
    small fits share the cluster instead of running one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    bucket = hash_bucket(F.col("id"), "tune")
    inner = train.where(bucket >= VALIDATION_PERCENT)
    holdout = train.where(bucket < VALIDATION_PERCENT)

    def run(t: dict) -> dict:
        model = fit(inner, indexer, t["reg_param"], t["max_iter"], t["max_len"])
        acc = accuracy(predict(model, holdout)).first()["accuracy"]
        return {**t, "accuracy": float(acc)}

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, trials))
    best = max(results, key=lambda r: (r["accuracy"], -r["trial"]))
    for r in results:
        r["chosen"] = r["trial"] == best["trial"]
    return results
