"""Genre classifier jobs: examples, split, encoding, training, evaluation, tuning and scoring."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.ml import classifier as K
from cinelake.ml import examples as X
from cinelake.ml import genre_sets
from cinelake.functions.genres import UNKNOWN
from cinelake.operators.catalog import title_genres
from cinelake.session import configure, run_folder, shared_root
from cinelake.sources import storage, tables
from cinelake.sources.tables import read_table


def _examples(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return X.training_examples(read_table(spark, root, "catalog_media"), read_table(spark, root, "genre_map"))


def _split_examples(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Examples with ``is_test``, written once so every later step reads the same rows."""
    path = tables.write_version(X.split(_examples(spark, root)), f"{folder}/examples", 0)
    return spark.read.parquet(path)


def training_examples(spark: SparkSession, root: str) -> DataFrame:
    return _examples(spark, root)


def label_index(spark: SparkSession, root: str) -> DataFrame:
    return X.label_index(_examples(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return X.split(_examples(spark, root)).select("id", "is_test")


def encode_text(spark: SparkSession, root: str) -> DataFrame:
    """Token ids and masks per example, from the vocabulary of the training rows."""
    ex = _split_examples(spark, root, run_folder(spark, "encode_text"))
    vocab = X.vocabulary(ex.where(~F.col("is_test")))
    return X.encode(ex, vocab, X.label_index(ex), X.MAX_LEN)


def train_and_save(ex: DataFrame, folder: str, home: str, settings: dict | None = None) -> str:
    """Fit on the training rows and save the model under ``home``, with its settings, vocabulary and predictions.

    Accuracy and report of the held-out rows go to ``folder``. Returns the model's own folder.
    """
    settings = {**K.DEFAULTS, **(settings or {})}
    spark = ex.sparkSession
    indexer = K.label_indexer(ex)
    train = ex.where(~F.col("is_test"))
    model = K.fit(train, indexer, settings["reg_param"], settings["max_iter"], settings["max_len"])
    test = ex.where(F.col("is_test")).select("id", "text", "label")
    predictions = K.predict(model, test).select("id", "label", "predicted")
    path = K.save(model, home, settings, K.loss_history(model), X.vocabulary(train), predictions)
    predictions = spark.read.parquet(f"{path}/predictions")
    tables.write_version(K.accuracy(predictions), f"{folder}/accuracy", 0)
    tables.write_version(K.report(predictions), f"{folder}/report", 0)
    return path


def train_genre_classifier(spark: SparkSession, root: str) -> DataFrame:
    """``id, label, predicted`` for the held-out rows, from the one model fitted for these tables."""
    _, predictions = _saved_predictions(spark, root)
    return predictions


def _saved_predictions(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    configure(spark)
    path = ensure_model(spark, root)
    return path, spark.read.parquet(f"{path}/predictions")


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the saved model's held-out predictions."""
    _, predictions = _saved_predictions(spark, root)
    return K.accuracy(predictions)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class report of the saved model's held-out predictions."""
    _, predictions = _saved_predictions(spark, root)
    return K.report(predictions)


def training_loss(spark: SparkSession, root: str) -> DataFrame:
    """``iteration, loss``: the training objective per iteration of the saved model's fit."""
    configure(spark)
    _, settings = K.load(ensure_model(spark, root))
    losses = settings.get("training_loss", [])
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "iteration int, loss double")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions made before saving, against those of the model loaded afresh from its folder."""
    configure(spark)
    path, predictions = _saved_predictions(spark, root)
    model, _ = K.load(path)
    test = X.split(_examples(spark, root)).where(F.col("is_test")).select("id", "text")
    after = K.predict(model, test).select("id", F.col("predicted").alias("predicted_after"))
    return predictions.select("id", F.col("predicted").alias("predicted_before")).join(after, "id")


def tune_genre_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Trials on the training rows only; the best settings are refit on all training rows and saved."""
    folder = run_folder(spark, "tune_genre_classifier")
    ex = _split_examples(spark, root, folder)
    train = ex.where(~F.col("is_test"))
    results = K.tune(train, K.label_indexer(ex), K.sample_trials())
    best = next(r for r in results if r["chosen"])
    train_and_save(ex, folder, f"{folder}/model", {k: best[k] for k in ("reg_param", "max_iter", "max_len")})
    return spark.createDataFrame(
        [(r["trial"], float(r["reg_param"]), r["max_iter"], r["max_len"], r["accuracy"], r["chosen"]) for r in results],
        "trial int, reg_param double, max_iter int, max_len int, accuracy double, chosen boolean",
    )


def fill_unknown(examples: DataFrame, settings: dict | None = None) -> DataFrame:
    """A genre for every example labelled 'Unknown', and for held-out ones as a check: ``id, label, predicted``.

    The model learns from the other examples that are not held out, so it never answers 'Unknown'. ``label`` is null for
    the titles to be filled. Without any example to learn from there is no prediction.
    """
    settings = {**K.DEFAULTS, **(settings or {})}
    known = F.col("label") != UNKNOWN
    train = examples.where(known & ~F.col("is_test"))
    asked = examples.where(~known | F.col("is_test")).select("id", "text", F.when(known, F.col("label")).alias("label"))
    if train.isEmpty():
        return asked.select("id", "label", F.lit(None).cast("string").alias("predicted"))
    model = K.fit(train, K.label_indexer(train), settings["reg_param"], settings["max_iter"], settings["max_len"])
    return K.predict(model, asked).select("id", "label", "predicted")


def fill_unknown_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genres predicted from the text of every catalog title that has none."""
    configure(spark)
    return fill_unknown(_split_examples(spark, root, run_folder(spark, "fill_unknown_genres")))


def predict_genre_sets(examples: DataFrame, home: str) -> DataFrame:
    """``id, genres, predicted`` for the held-out rows of ``id, text, genres, is_test``; the model is saved under ``home``.

    Without a training row there is nothing to predict, and the result is empty.
    """
    train = examples.where(~F.col("is_test"))
    asked = examples.where("is_test").select("id", "text", "genres")
    if train.isEmpty():
        return asked.select("id", "genres", F.col("genres").alias("predicted")).limit(0)
    model = genre_sets.fit(train)
    path = K.save(model, home, K.DEFAULTS, K.loss_history(model), X.vocabulary(train), genre_sets.predict(model, asked).drop("text"))
    return examples.sparkSession.read.parquet(f"{path}/predictions")


def predict_all_genres(spark: SparkSession, root: str) -> DataFrame:
    """All genres of each held-out title that has any, as predicted from its text."""
    configure(spark)
    folder = run_folder(spark, "predict_all_genres")
    known = title_genres(read_table(spark, root, "catalog_media"), read_table(spark, root, "genre_map")).where(F.col("genre") != UNKNOWN)
    genres = known.groupBy("id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    examples = X.split(_examples(spark, root)).select("id", "text", "is_test").join(genres, "id")
    return predict_genre_sets(spark.read.parquet(tables.write_version(examples, f"{folder}/examples", 0)), f"{folder}/model")


def model_home(spark: SparkSession, root: str) -> str:
    """Model folder for the current contents of the input tables (a new folder when they change)."""
    inputs = [f"{root.rstrip('/')}/{name}.parquet" for name in ("catalog_media", "genre_map")]
    return f"{shared_root(spark)}/cinelake/genre_model/{storage.fingerprint(spark, inputs)}"


def ensure_model(spark: SparkSession, root: str) -> str:
    """Path of a complete saved model for these tables; export and train one if there is none."""
    home = model_home(spark, root)
    found = K.find_complete(spark, home)
    if found is not None:
        return found
    folder = f"{home}/build-{uuid.uuid4().hex[:12]}"
    catalog, genre_map = read_table(spark, root, "catalog_media"), read_table(spark, root, "genre_map")
    from cinelake.plans.elt import export_catalog

    export_catalog(catalog, genre_map, f"{folder}/export")
    ex = tables.write_version(X.split(X.training_examples(catalog, genre_map)), f"{folder}/examples", 0)
    return train_and_save(spark.read.parquet(ex), folder, home)


def score_requests(model, requests: DataFrame) -> DataFrame:
    """``request_id, predicted_genre``; a null synopsis is scored as ''."""
    rows = requests.select("request_id", F.coalesce(F.col("synopsis"), F.lit("")).alias("text"))
    return K.predict(model, rows).select("request_id", F.col("predicted").alias("predicted_genre"))


def score_synopses(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    model, _ = K.load(ensure_model(spark, root))
    return score_requests(model, read_table(spark, root, "synopsis_requests"))


def train_or_score(spark: SparkSession, root: str) -> DataFrame:
    """Load the saved model if complete, else export, train and save one; then score every request."""
    configure(spark)
    model, _ = K.load(ensure_model(spark, root))
    folder = run_folder(spark, "train_or_score")
    path = tables.write_version(score_requests(model, read_table(spark, root, "synopsis_requests")),
                                f"{folder}/scores", 0)
    return spark.read.parquet(path)
