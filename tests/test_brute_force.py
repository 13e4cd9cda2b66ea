"""JSON-side jobs against plain-Python statements of their rules (tests/brute.py) on real tables."""

import datetime
import json

import pytest
import regex

import brute
from cinelake.plans import elt, learning

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_movie_and_show_records(spark, root):
    want = brute.page_records(root)
    films = {(r.run_id, r.page, r.position): (r.raw_id, r.title, json.loads(r.record))
             for r in elt.movie_page_records(spark, root).collect()}
    shows = {(r.run_id, r.page, r.position): (r.raw_id, r.name, json.loads(r.record))
             for r in elt.show_page_records(spark, root).collect()}
    exp_films, exp_shows = {}, {}
    for run_id, source, page, _, pos, e in want:
        raw_id = e.get("id") if brute.is_int(e.get("id")) else None
        if source == "tmdb":
            exp_films[(run_id, page, pos)] = (raw_id, e.get("title") if isinstance(e.get("title"), str) else None, e)
        else:
            exp_shows[(run_id, page, pos)] = (raw_id, e.get("name") if isinstance(e.get("name"), str) else None, e)
    assert films == exp_films
    assert shows == exp_shows


def test_page_prefix(spark, root):
    got = {(r.run_id, r.source, r.page): r.n_records for r in elt.page_prefix(spark, root).collect()}
    assert got == brute.kept_pages(root)


def test_published_messages(spark, root):
    got = {}
    for r in elt.publish_landed_pages(spark, root).collect():
        value = json.loads(r.value)
        value["_extracted_at"] = datetime.datetime.fromisoformat(value["_extracted_at"])
        got[(r.run_id, r.source, r.page, r.position)] = (r.raw_id, value)
    want = {(a, b, c, d): (e, f) for a, b, c, d, e, f in brute.published(root)}
    assert got == want


def test_normalize_and_reject(spark, root):
    want, rejected = brute.normalized(root)
    got = {r.id: tuple(r) for r in elt.unified_catalog(spark, root).collect()}
    assert got == want
    got_rejected = {(r.source, r.id): r.reason for r in elt.rejected_records(spark, root).collect()}
    assert got_rejected == rejected


def test_genre_dimension(spark, root):
    got = {r.genre_id: (r.name, r.from_response) for r in elt.genre_dimension(spark, root).collect()}
    assert got == brute.genre_dimension(root)


def test_enrich_raw_movies(spark, root):
    got = {r.id: r.genre_names for r in elt.enrich_raw_movies(spark, root).collect()}
    assert got == brute.enriched(root)


def test_csv_roundtrip_keeps_values(spark, root):
    exported = {r.id: tuple(r) for r in elt.export_catalog_csv(spark, root).collect()}
    back = {r.id: tuple(r) for r in elt.csv_roundtrip(spark, root).collect()}
    assert back == {k: tuple(None if v == "" else v for v in row) for k, row in exported.items()}


def test_encode_text(spark, root):
    ex = {r.id: (r.text, r.label) for r in learning.training_examples(spark, root).collect()}
    test_ids = {r.id for r in learning.train_test_split(spark, root).collect() if r.is_test}
    labels = {r.label: r.label_index for r in learning.label_index(spark, root).collect()}

    def tokens(text):
        return [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text)]

    counts = {}
    for i, (text, _) in ex.items():
        if i not in test_ids:
            for t in tokens(text):
                counts[t] = counts.get(t, 0) + 1
    ranked = sorted(counts, key=lambda t: (-counts[t], t))
    ids = {t: n + 4 for n, t in enumerate(ranked)}
    got = {r.id: r for r in learning.encode_text(spark, root).collect()}
    assert set(got) == set(ex)
    for i, (text, label) in ex.items():
        body = [ids.get(t, 3) for t in tokens(text)[:254]]
        want = [1] + body + [2] + [0] * (254 - len(body))
        assert got[i].input_ids == want
        assert got[i].attention_mask == [1 if x else 0 for x in want]
        assert got[i].label_index == labels[label]


def test_catalog_upsert_and_counts(spark, root):
    updates, _ = brute.normalized(root)
    target = brute.catalog(root)
    got = {r.id: tuple(r) for r in elt.normalize_lake_to_catalog(spark, root).collect()}
    assert got == brute.upsert(target, updates)
    stats = elt.catalog_upsert_stats(spark, root).first()
    matched = [i for i in updates if i in target]
    assert (stats.inserted, stats.matched) == (len(updates) - len(matched), len(matched))
    assert stats.modified == sum(1 for i in matched if updates[i] != target[i])


def test_daily_run(spark, root):
    ordered = sorted(brute.published(root), key=lambda p: (p[5]["_extracted_at"], p[0], p[2], p[3], p[1]))
    extra = []
    for *_, value in ordered:
        value = dict(value)
        value["_extracted_at"] = value["_extracted_at"].isoformat()
        extra.append(json.dumps(value))
    raw = brute.merge(root, extra)
    docs = [(src, i, json.dumps(d)) for (src, i), d in raw.items()]
    updates, _ = brute.normalized(root, docs)
    got = {r.id: tuple(r) for r in elt.daily_elt_run(spark, root).collect()}
    assert got == brute.upsert(brute.catalog(root), updates)
