"""Predictions of all genres of a title. The titles of the small test are made up."""

from collections import Counter

from cinelake.ml import classifier as K
from cinelake.plans import analytics, learning
from cinelake.sources import storage


def overlap(pairs):
    pairs = list(pairs)
    return 2 * sum(len(set(a) & set(b)) for a, b in pairs) / sum(len(a) + len(b) for a, b in pairs)


def test_both_genres_of_mixed_texts(spark, tmp_path):
    kinds = {"tears": ["Drama"], "jokes": ["Comedy"], "tears and jokes": ["Comedy", "Drama"], "swords": ["Action"]}
    rows = [(f"{text}{i}", text, genres, i == 0) for text, genres in kinds.items() for i in range(20)]
    ex = spark.createDataFrame(rows, "id string, text string, genres array<string>, is_test boolean")
    found = learning.predict_genre_sets(ex, f"{tmp_path}/model").collect()
    assert len(found) == 4 and all(r.genres == r.predicted for r in found)
    saved = K.find_complete(spark, f"{tmp_path}/model")
    assert K.labels_of(K.load(saved)[0]) == ["Action", "Comedy", "Drama"] and storage.exists(spark, f"{saved}/settings.json")
    assert learning.predict_genre_sets(ex.where("is_test"), f"{tmp_path}/none").count() == 0


def test_better_than_any_fixed_list(spark, sf001):
    found = {r.id: (r.genres, r.predicted) for r in learning.predict_all_genres(spark, sf001).collect()}
    held_out = {r.id for r in learning.train_test_split(spark, sf001).where("is_test").collect()}
    own = {}
    for r in analytics.title_genres(spark, sf001).where("genre != 'Unknown'").collect():
        own.setdefault(r.id, set()).add(r.genre)
    assert {i: g for i, (g, _) in found.items()} == {i: sorted(g) for i, g in own.items() if i in held_out}
    assert all(p and p == sorted(set(p)) for _, p in found.values())
    # For each length, the best fixed list holds the most frequent genres.
    frequent = [g for g, _ in Counter(g for genres, _ in found.values() for g in genres).most_common()]
    best = max(overlap((g, frequent[:n]) for g, _ in found.values()) for n in range(1, len(frequent) + 1))
    reached = overlap(found.values())
    print(f"overlap {reached:.3f}, best fixed list {best:.3f}")
    assert reached > best
