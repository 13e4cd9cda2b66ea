"""Classifier metrics on fixed predictions, and a real fit on the test catalog."""

import json
import math
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from cinelake.ml import classifier as K
from cinelake.ml import examples as X
from cinelake.sources.tables import read_table


def test_report_vector(spark):
    preds = spark.createDataFrame([("a", "a"), ("a", "c"), ("b", "a")], "label string, predicted string")
    rows = {r.label: r for r in K.report(preds).collect()}
    assert set(rows) == {"a", "b", "macro avg", "weighted avg"}
    a, b = rows["a"], rows["b"]
    assert (a.precision, a.recall, a.f1, a.support) == (0.5, 0.5, 0.5, 2)
    assert (b.precision, b.recall, b.f1, b.support) == (0.0, 0.0, 0.0, 1)
    assert math.isclose(rows["macro avg"].f1, 0.25) and rows["macro avg"].support == 3
    assert math.isclose(rows["weighted avg"].precision, 1 / 3)
    assert tuple(K.accuracy(preds).first()) == (3, 1, 1 / 3)


def test_empty_accuracy(spark):
    preds = spark.createDataFrame([], "label string, predicted string")
    assert tuple(K.accuracy(preds).first()) == (0, 0, 0.0)


def test_example_text_and_label(spark):
    catalog = spark.createDataFrame(
        [("tvmaze_1", "T", None, [], "tvmaze"), ("tmdb_2", None, "S", ["28"], "tmdb"), ("tmdb_3", "", "", None, "tmdb")],
        "id string, title string, summary string, genres array<string>, source string")
    genre_map = spark.createDataFrame([(28, "Action")], "genre_id int, name string")
    got = {r.id: (r.text, r.label) for r in X.training_examples(catalog, genre_map).collect()}
    assert got == {"tvmaze_1": ("T ", "Unknown"), "tmdb_2": (" S", "Action"), "tmdb_3": (" ", "Unknown")}


def test_encoding_layout(spark):
    ex = spark.createDataFrame([("a", "b b c", "x"), ("b", "c d", "y"), ("c", "", "x")], "id string, text string, label string")
    vocab = X.vocabulary(ex.where(F.col("id") != "b"))
    assert {r.token: r.token_id for r in vocab.collect()} == {"b": 4, "c": 5}
    rows = {r.id: r for r in X.encode(ex, vocab, X.label_index(ex), max_len=6).collect()}
    assert rows["a"].input_ids == [1, 4, 4, 5, 2, 0] and rows["a"].attention_mask == [1, 1, 1, 1, 1, 0]
    assert rows["b"].input_ids == [1, 5, 3, 2, 0, 0] and rows["b"].label_index == 1
    assert rows["c"].input_ids == [1, 2, 0, 0, 0, 0]


def test_fit_beats_majority_and_reloads(spark, sf001, tmp_path):
    ex = X.split(X.training_examples(read_table(spark, sf001, "catalog_media"), read_table(spark, sf001, "genre_map")))
    ex.write.parquet(str(tmp_path / "ex"))
    ex = spark.read.parquet(str(tmp_path / "ex"))
    indexer = K.label_indexer(ex)
    model = K.fit(ex.where(~F.col("is_test")), indexer, 0.01, 50, 256)
    test = ex.where(F.col("is_test")).select("id", "text", "label")
    preds = K.predict(model, test)
    acc = K.accuracy(preds).first().accuracy
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority
    assert len(K.loss_history(model)) > 1
    path = K.save(model, str(tmp_path / "model"), K.DEFAULTS, K.loss_history(model), X.vocabulary(ex))
    assert K.is_complete(spark, path)
    again, settings = K.load(path)
    assert settings["max_len"] == 256 and settings["labels"] == K.labels_of(model)
    before = {r.id: r.predicted for r in preds.collect()}
    after = {r.id: r.predicted for r in K.predict(again, test).collect()}
    assert before == after


def test_saved_model_without_a_part_is_incomplete(spark, tmp_path):
    ex = spark.createDataFrame([("cat sat once", "x"), ("dog ran", "y"), ("cat", "x")], "text string, label string")
    model = K.fit(ex, K.label_indexer(ex), 0.01, 5, 64)
    path = Path(K.save(model, str(tmp_path), K.DEFAULTS, [], X.vocabulary(ex)))
    assert K.is_complete(spark, str(path))
    assert {r.token for r in spark.read.parquet(f"{path}/vocabulary").collect()} == {"cat", "sat", "once", "dog", "ran"}
    settings = json.loads((path / "settings.json").read_text())
    weights = next((path / "pipeline/stages").glob("*LogisticRegression*")) / "data"
    for part in (weights, path / "vocabulary"):
        part.rename(tmp_path / "aside")
        assert not K.is_complete(spark, str(path))
        (tmp_path / "aside").rename(part)
    for key in ("labels", "max_len"):
        lacking = tmp_path / f"without-{key}"
        shutil.copytree(path, lacking, ignore=shutil.ignore_patterns("*.crc"))
        (lacking / "settings.json").write_text(json.dumps({k: v for k, v in settings.items() if k != key}))
        assert not K.is_complete(spark, str(lacking))


def test_rare_tokens_count_and_classes_are_the_labels(spark):
    ex = spark.createDataFrame([("cat sat once", "x"), ("dog ran", "y"), ("cat", "x")], "text string, label string")
    model = K.fit(ex, K.label_indexer(ex), 0.01, 5, 64)
    features = [r.features for r in model.transform(spark.createDataFrame([("once",), ("",)], "text string")).collect()]
    assert [f.numNonzeros() for f in features] == [1, 0]
    assert model.stages[3].numClasses == 2


def test_scoring_uses_one_saved_model(spark, sf001, monkeypatch):
    from cinelake.plans import learning

    requests = read_table(spark, sf001, "synopsis_requests")
    scored = {r.request_id: r.predicted_genre for r in learning.train_or_score(spark, sf001).collect()}
    monkeypatch.setattr(K, "fit", None)  # a second run trains nothing
    assert scored == {r.request_id: r.predicted_genre for r in learning.score_synopses(spark, sf001).collect()}
    assert len(scored) == requests.count()
    assert set(scored.values()) <= {r.label for r in learning.label_index(spark, sf001).collect()}
    losses = [r.loss for r in learning.training_loss(spark, sf001).orderBy("iteration").collect()]
    assert losses[-1] < losses[0]


def test_model_roundtrip_job_predicts_the_same(spark, sf001):
    from cinelake.plans import learning

    rows = learning.model_roundtrip(spark, sf001).collect()
    labels = {r.label for r in learning.label_index(spark, sf001).collect()}
    assert rows and all(r.predicted_before == r.predicted_after for r in rows)
    assert {r.predicted_before for r in rows} <= labels
    n_test = learning.train_test_split(spark, sf001).where("is_test").count()
    assert learning.holdout_accuracy(spark, sf001).first().n_test == n_test == len(rows)


def test_label_numbering_same_for_window_and_distributed_sort(spark, monkeypatch):
    rows = [(str(i), "t", lab) for i, lab in enumerate(["b", "a", "Unknown", "b", "é", "A", "a"])]
    ex = spark.createDataFrame(rows, "id string, text string, label string")
    small = sorted(map(tuple, X.label_index(ex).collect()))
    monkeypatch.setattr(X, "SMALL_LABEL_LIMIT", 0)
    large = sorted(map(tuple, X.label_index(ex).collect()))
    assert small == large == [("A", 0), ("Unknown", 1), ("a", 2), ("b", 3), ("é", 4)]


def test_unknown_genres_are_filled(spark):
    """Made-up texts in which one word tells the genre."""
    from cinelake.plans import learning

    rows = [(f"{g}{i}", f"{word} film number {i}", g, i % 4 == 0) for g, word in (("Drama", "tears"), ("Comedy", "jokes")) for i in range(20)]
    rows += [("u1", "tears again", "Unknown", False), ("u2", "JOKES", "Unknown", True), ("u3", " ", "Unknown", False), ("u4", " ", "Unknown", True)]
    ex = spark.createDataFrame(rows, "id string, text string, label string, is_test boolean")
    found = {r.id: (r.label, r.predicted) for r in learning.fill_unknown(ex).collect()}
    assert len(found) == 14 and found["u1"] == (None, "Drama") and found["u2"] == (None, "Comedy")
    assert all(label == predicted for label, predicted in found.values() if label)
    assert found["u3"] == found["u4"] and found["u3"][1] in ("Drama", "Comedy")
    nothing_to_learn = learning.fill_unknown(ex.where("label = 'Unknown'")).collect()
    assert {(r.label, r.predicted) for r in nothing_to_learn} == {(None, None)} and len(nothing_to_learn) == 4


def test_more_features_keep_tokens_apart(spark):
    """Made-up texts of one word each: with two features words share them, with many they don't."""
    ex = spark.createDataFrame([(f"w{i}", f"g{i}") for i in range(8)], "text string, label string")
    right = lambda n: K.predict(K.fit(ex, K.label_indexer(ex), 0.0001, 20, 64, max_features=n), ex).where("label = predicted").count()
    assert right(2) < 8 and right(1 << 12) == 8


def test_coefficients_only_for_features_of_training_texts(spark):
    """Made-up texts; hashing 20 tokens gives 64 features, most of which no text has."""
    ex = spark.createDataFrame([(f"w{i} w{i + 1}", f"g{i % 2}") for i in range(19)], "text string, label string")
    model = K.fit(ex, K.label_indexer(ex), 0.01, 5, 64)
    assert 2 <= model.stages[3].numFeatures <= 20


def test_texts_that_do_not_differ(spark):
    """Made-up texts without any difference to learn from: the most frequent label is the best answer."""
    ex = spark.createDataFrame([("same words", "x"), ("same words", "y"), ("same words", "y")], "text string, label string")
    for rows in (ex, ex.limit(1)):
        expected = "y" if rows is ex else rows.first().label
        model = K.fit(rows, K.label_indexer(rows), 0.01, 5, 64)
        assert {r.predicted for r in K.predict(model, ex).collect()} == {expected}


def test_streamed_scores_come_from_a_model_without_unused_features(spark, sf001):
    from cinelake.plans import learning, streams

    streamed = sorted(map(tuple, streams.stream_score_synopses(spark, sf001).collect()))
    assert streamed == sorted(map(tuple, learning.score_synopses(spark, sf001).collect()))
    path = learning.ensure_model(spark, sf001)
    assert K.load(path)[0].stages[3].numFeatures <= spark.read.parquet(f"{path}/vocabulary").count()
