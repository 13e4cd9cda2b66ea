import re
from pathlib import Path

import pytest

from cinelake.llm import license_texts
from cinelake.llm.license_texts import TEMPLATES
from cinelake.llm.licenses import find_licenses


def pairs(text):
    words = re.sub("[^a-z0-9]+", " ", (text or "").lower()).split()
    return list(zip(words, words[1:], strict=False))


KNOWN = [(name, set(pairs(text))) for name, text in TEMPLATES]


def brute(text):
    """The best similarity of any run of words for each licence, without regard to overlaps."""
    own, out = pairs(text), {}
    for name, known in KNOWN:
        if len(known & set(own)) < 0.66 * len(known):
            continue
        for start in (i for i, p in enumerate(own) if p in known):
            found, others = set(), 0
            for p in own[start : start + 4 * len(known)]:
                if p in known:
                    found.add(p)
                else:
                    others += 1
                dice = 2 * len(found) / (len(found) + others + len(known))
                if dice >= 0.8 - 1e-9:
                    out[name] = max(dice, out.get(name, 0))
    return out


def test_every_template_is_found_wherever_it_stands(make_docs, odd_texts):
    long = "\n\n".join(f"The river {i} ran past the stone and over the light of the hill." for i in range(300))
    rows = list(odd_texts)
    for n, (_, text) in enumerate(TEMPLATES):
        rows += [(1000 + n, text), (1100 + n, f"{long}\n\n{text}\n\n{long}"), (1200 + n, text.upper().replace(",", " ")), (1300 + n, f"{text}\n\n{long}"),
                 (1400 + n, f"{long} This library, by A. Person, is old. {text} It has {long}")]
    got = {(r.doc_id, r.license): r.similarity for r in find_licenses(make_docs(rows)).collect()}
    assert got == pytest.approx({(i + n, name): 1.0 for i in range(1000, 1500, 100) for n, (name, _) in enumerate(TEMPLATES)})


def test_found_exactly_if_some_run_is_similar(make_docs):
    notices = [t for _, t in TEMPLATES if len(t) < 200]
    short = [t for _, t in TEMPLATES if len(t) < 2000]
    texts = [
        "This library is released under the MIT License.",
        "The river was licensed under the stone bridge, and version 3 of it stood.",
        "It is under the old MIT rules, and released under the new MIT License, or under the MIT License.",
        "Licensed under the Apache License, and Version 2.0. " * 3,
        *(re.sub(r"\b(software|copies)\b", "work", t) for t in short),
        *("Some words. " + " ".join(w for i, w in enumerate(t.split()) if i % 17) + " More words." for t in short),
    ]
    got = {}
    for r in find_licenses(make_docs([*enumerate(texts), (1000, "\n".join(notices)), (1001, "\n".join(notices[::-1]))])).collect():
        got.setdefault(r.doc_id, {})[r.license] = r.similarity
    for i, text in enumerate(texts):
        want = brute(text)
        assert bool(want) == (i in got), text
        assert all(0.8 - 1e-9 <= s <= want[name] + 1e-9 for name, s in got.get(i, {}).items()), text
    assert got[1000] == got[1001] == {name: 1.0 for name, t in TEMPLATES if t in notices}


def test_lines_paragraphs_and_texts_that_resemble_a_template_are_found(make_docs):
    rows = []
    for n, (_, text) in enumerate(TEMPLATES):
        rows += [(n, f"some words\n{text}\nother words here"), (100 + n, "Copyright 2020 A. Person. " + text)]
    got = {(r.doc_id, r.license): r.similarity for r in find_licenses(make_docs(rows)).collect()}
    for i, text in rows:
        for passage in {*re.split(r"[\r\n]+", text), *re.split(r"\n[\x20\t\r]*\n\s*", text), text}:
            own = set(pairs(passage))
            dice, name = max((2 * len(own & t) / (len(own) + len(t)), name) for name, t in KNOWN)
            assert dice < 0.8 or got[i, name] >= dice - 1e-9


def test_common_licences_are_known(make_docs):
    """Published texts whole, with preamble and instructions, and wordings that no template has."""
    files = {p.stem: p.read_text() for p in Path(license_texts.__file__).with_name("license_files").glob("*.txt")}
    notices = {
        "GPL-3.0": "You may use it under the GNU General Public License version 3 only.", "GPL": "The code is under the GNU General Public License, says its author.",
        "BSD-3-Clause": "We release this under the BSD 3-Clause License.", "CC-BY-NC-SA-4.0": "All text here is licensed under CC BY-NC-SA 4.0 since May."}
    rows = [*files.items(), *notices.items()]
    got = {}
    for r in find_licenses(make_docs([(i, f"The river ran.\n\n{t}\n\nThe stone stood.") for i, (_, t) in enumerate(rows)])).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    assert {i: name for i, (name, _) in enumerate(rows) if name not in got.get(i, ())} == {}
    assert {"BSD-2-Clause", "AGPL-3.0", "Unlicense", "LGPL-2.1"} <= {name for name, _ in TEMPLATES}


def test_no_documents(make_docs):
    assert find_licenses(make_docs([])).count() == 0
