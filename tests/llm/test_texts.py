"""Operators on text, against plain versions of what they find."""

import collections
import hashlib
import random
import re
import textwrap

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotestar.llm import decontamination, language, licenses, mixing, repeated_passages, secrets, similar_texts

COPIES = [(901, None), (902, ""), (903, " \n\t"), (904, "One two"), (905, "one  TWO"), (906, "one two three"), (906, "one two three")]


def _words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def test_secrets_match_plain_patterns_and_are_judged_by_owner(documents):
    # All credentials here are made up for the test.
    lone, shared = "Zq9-Xw8_Lm7Rt6Yp5Kd4Bn3Vc2", "Ab1-Cd2_Ef3Gh4Ij5Kl6Mn7Op8"
    texts = ['é token = "0123abcd" pass', "TOKEN: short", "api_key:abcdefgh secret='x' PassWd=12345678",
             "AKIA" + "A1" * 8, "f" * 31 + " " + "0a" * 20, f"use {lone} now", f"see {shared}", f"see {shared}", None, ""]
    texts += [f"page {n} shows {shared}" for n in range(8)]
    docs = documents([(i, t, "en", f"s{i}") for i, t in enumerate(texts)])
    rows = {r["doc_id"]: r for r in secrets.find_secrets(docs).collect()}
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    for i, text in enumerate(texts):
        t = text or ""
        want = [("assign", m.start(), m.end()) for m in assign.finditer(t) if len(m[2]) >= 8]
        want += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 16]
        want += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 32]
        assert [(s["kind"], s["start"], s["end"]) for s in rows[i]["base"]] == want
    assert [s["value"] for s in rows[5]["added"]] == [lone] and not rows[6]["added"] and rows[6]["n_widely_held"] == 1
    clean = {r["doc_id"]: r for r in secrets.redact_secrets(docs).collect()}
    assert clean[0]["text"] == f'é {secrets.REDACTED}" pass' and clean[0]["spans"] == "kept" and clean[8]["text"] is None
    assert clean[5]["text"] == f"use {secrets.REDACTED} now" and clean[5]["n_chars"] == len(clean[5]["text"])
    assert secrets.find_secrets(documents([(1, "a")]).limit(0)).count() == 0


def test_secrets_in_copied_texts_stay_secret(documents):
    # The credential is made up for the test.
    key = "Zq9-Xw8_Lm7Rt6Yp5Kd4Bn3Vc2"
    rows = [(i, f"use {key} now", "en", f"s{i}") for i in range(9)] + [(9, f"or {key}", "en", "s9")]
    found = secrets.find_secrets(documents(rows)).collect()
    assert all([s["value"] for s in r["added"]] == [key] and r["most_repositories"] == 2 for r in found) and len(found) == 10
    assert all(key not in r["text"] for r in secrets.redact_secrets(documents(rows)).collect())
    one_owner = documents([(i, f"{i} {key}", "en", "s") for i in range(9)])
    assert all(r["added"] for r in secrets.find_secrets(one_owner).collect())


def test_all_holders_of_a_string_count(documents):
    # The string is made up for the test.  Six texts hold it; each is copied by six owners, so no owner may be left out.
    shared = "Ab1-Cd2_Ef3Gh4Ij5Kl6Mn7Op8"
    for salt in range(4):
        rows = [(6 * t + o, f"page {salt} {t} shows {shared}", "en", f"s{o}") for t in range(6) for o in range(6)]
        found = secrets.find_secrets(documents(rows)).collect()
        assert len(found) == 36 and all(not r["added"] and r["n_widely_held"] == 1 for r in found)


def test_benchmark_passages_are_found_with_words_replaced(spark, documents):
    rng = random.Random(1)
    items = [_words(rng, 20, 10**6) for _ in range(4)]
    changed = items[1].split()
    changed[3], changed[14] = "other", "words"
    texts = [_words(rng, 50, 10**6) + " " + items[0].upper() + "! end", "x, " + " ".join(changed), _words(rng, 300, 10**6),
             " ".join(items[2].split()[:6]) + " " + _words(rng, 30, 10**6), items[3], None, ""]
    docs = documents([*enumerate(texts), (4, items[3]), (None, items[0])])
    benchmark = spark.createDataFrame([*enumerate(items), (9, items[0]), (None, None), (8, "short item")], "item_id bigint, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (4, 3)} and len(found) == 3
    kept = decontamination.without_benchmark_passages(docs, benchmark)
    assert sorted(r[0] for r in kept.where("doc_id is not null").select("doc_id").collect()) == [2, 3, 5, 6]
    assert kept.columns == docs.columns
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_short_quotes_are_found(spark, documents):
    rng = random.Random(8)
    fill = lambda n=40: _words(rng, n, 10**6)
    item = fill(40)
    quotes = {n: fill() + " " + " ".join(item.split()[15:15 + n]) + " " + fill() for n in (8, 11, 12, 14)}
    texts = {1: f"{fill()} What is the capital of France? {fill()}", 2: "what is the capital of", 3: "Q: Who wrote Hamlet?\nA: He did.",
             4: "I forgot who wrote Hamlet back then", 5: "Who wrote Hamlet", 6: None, 7: "", **{20 + n: t for n, t in quotes.items()}}
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Who wrote Hamlet?"), (3, item), (4, "?"), (5, None)],
                                      "item_id bigint, text string")
    found = decontamination.benchmark_overlaps(documents([*texts.items()]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (3, 2), (5, 2), (31, 3), (32, 3), (34, 3)} and len(found) == 6
    assert {r["doc_id"]: r["doc_word"] for r in found if r["doc_id"] < 6} == {1: 40, 3: 1, 5: 0}


def test_licences_are_recognised_by_sentences_in_order(documents):
    full = ("/*\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in\n"
            " * compliance with the License.\n */")
    mit = "\n\n".join(licenses.SENTENCES[s] + "." for s in ("mit-grant", "mit-notice", "mit-asis"))
    turned = "\n\n".join(licenses.SENTENCES[s] + "." for s in ("mit-asis", "mit-notice", "mit-grant"))
    docs = documents([(1, "Text without stop\nReleased under the MIT Licence.\nmore"), (2, full), (3, mit), (4, turned),
                      (5, "We licensed a song."), (6, None), (7, ""),
                      (8, "This project is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0.")])
    found = {(r["doc_id"], r["license"]) for r in licenses.licenses_in(docs).collect()}
    assert found == {(1, "MIT"), (2, "Apache-2.0"), (3, "MIT"), (8, "GPL-3.0"), (8, "CC-BY-NC-4.0")}
    assert all(any(m in s.lower().replace("licence", "license") for m in licenses.MARKS) or i in ("gpl-later2",)
               for i, s in licenses.SENTENCES.items())


def test_licences_are_found_in_wrapped_and_commented_headers(documents):
    gnu = ("Foo is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
           "the Free Software Foundation{} either version {}, or (at your option) any later version.\n\nFoo is distributed in the hope "
           "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY.")
    known = lambda *ids: "\n\n".join(licenses.SENTENCES[i] + "." * (licenses.SENTENCES[i][-1] not in ":/") for i in ids)
    bsd = (licenses.SENTENCES["bsd-use"] + " 1. Redistributions of source code must retain the above copyright notice.\n\n2. "
           + known("bsd-binary") + "\n\n{}" + known("bsd-asis").replace("COPYRIGHT HOLDERS", "AUTHOR"))
    mpl = known("mpl2-terms") + " " + known("mpl2-copy")
    texts = [
        ("MPL-2.0", mpl), ("MPL-2.0", mpl.replace("https", "http")), ("BSD-2-Clause", bsd.format("")),
        ("BSD-3-Clause", bsd.format("3. " + known("bsd-endorse").replace("the copyright holder", "Foo Inc.") + "\n\n")),
        ("GPL-2.0-or-later", gnu.format(";", "General", ";", "2 of the License")), ("GPL-2.0-or-later", gnu.format(";", "General", ";", "2")),
        ("GPL-3.0-or-later", gnu.format(":", "General", ",", "3 of the License")),
        ("GPL-3.0-or-later", gnu.format(";", "General", ";", "3 of the License")),
        ("LGPL-2.1-or-later", gnu.format(";", "Lesser General", ";", "2.1 of the License")),
        ("LGPL-3.0-or-later", gnu.format(":", "Lesser General", ",", "3 of the License")),
        ("AGPL-3.0-or-later", gnu.format(":", "Affero General", ",", "3 of the License")),
        ("Apache-2.0", known("apache2-full")[:-1] + "; " + known("apache2-use", "apache2-asis")),
        ("MIT", known("mit-grant", "mit-notice", "mit-asis")), ("ISC", known("isc-grant")), ("Unlicense", known("public-domain")),
        ("MIT", "SPDX-License-Identifier: MIT"), ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note"),
    ]
    rows, want = [], set()
    for name, text in texts:
        for start, mark, end in (("", "", ""), ("/*\n", " * ", "\n */"), ("", "// ", ""), ("", "# ", ""), ("", ";; ", "")):
            for width in (50, 72):
                lines = [line for part in text.split("\n\n") for line in [*textwrap.wrap(part, width), ""]][:-1]
                want.add((len(rows), name))
                rows.append((len(rows), start + "\n".join((mark + line).rstrip() for line in lines) + end + "\n\ncode = 1\n"))
    rows.append((len(rows), "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-2-Clause. More text"))
    want |= {(len(rows) - 1, name) for name in ("MIT", "Apache-2.0", "BSD-2-Clause")}
    found = {(r["doc_id"], r["license"]) for r in licenses.licenses_in(documents(rows)).collect()}
    assert found == want


def test_languages_are_labelled_by_span(documents):
    rng = random.Random(2)
    sound = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["да", "не", "мо", "ли"]}
    text = lambda lang, n: " ".join("".join(rng.choices(sound[lang], k=rng.randint(1, 3))) for _ in range(n))
    learned = documents([(i, text(l, 60), l, "s") for i, l in enumerate(["aa", "bb", "cc"] * 15)] + [(99, None, "aa", "s"), (98, "x", None, "s")])
    model = language.learn(learned)
    mixed = text("aa", 30) + ". " + text("bb", 40)
    docs = documents([(1, text("aa", 20)), (2, text("cc", 1)), (3, mixed), (4, None), (5, "12 + 3 = ?"), (6, text("bb", 9000))])
    got = {r["doc_id"]: r["language"] for r in language.identify(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 7)] == ["aa", "cc", "bb", "und", "und", "bb"]
    assert [s["lang"] for s in got[3]["spans"]] == ["aa", "bb"] and len(got[6]["spans"]) == 1
    assert abs(got[3]["spans"][1]["start"] - mixed.index(". ") - 2) < 12 and 0.5 < got[3]["score"] < 0.9
    assert language.learn(learned.limit(0))["names"] == []
    three = documents([(97, " ".join([text("aa", 40), text("bb", 30), text("cc", 60)]), "aa", "s"), (96, "1 + 2", "aa", "s")])
    assert max(r["language"]["score"] for r in language.identify(three, model).collect()) < 0.5
    assert [r["doc_id"] for r in language.with_known_language(learned.union(three)).where("doc_id in (96, 97)").collect()] == [97]
    kept = language.with_known_language(learned)
    assert kept.columns == learned.columns and kept.where("text is null").count() == 0


def test_rates_bring_domains_to_their_targets(documents):
    rng = random.Random(4)
    rows = [(i, _words(rng, 40, 50) + (" spam" * 3 if i % 4 == 0 else " ham")) for i in range(400)] + [(900, None), (901, "")]
    docs = documents(rows)
    labelled = docs.where("doc_id < 200").select("doc_id", "text", F.when(F.col("doc_id") % 4 == 0, "spam").otherwise("ham").alias("domain"))
    mixed = mixing.mix(docs, labelled, {"ham": 0.5, "spam": 0.5}).collect()
    assert len(mixed) == 402 and all(r["rate"] >= 0 for r in mixed)
    total = sum(r["tokens"] for r in mixed)
    for domain in ("ham", "spam"):
        assert abs(sum(r["tokens"] * r["rate"] * r["posterior"][domain] for r in mixed) / total - 0.5) < 0.01
    unseen = [r for r in mixed if 200 <= r["doc_id"] < 400]
    assert sum((r["posterior"]["spam"] > 0.5) == (r["doc_id"] % 4 == 0) for r in unseen) > 0.95 * len(unseen)
    assert {r["rate"] for r in mixing.mix(docs, labelled.limit(0)).collect()} == {1.0}


def _set(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_texts_form_the_components_of_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(similar_texts, "COMMON", 20)
    monkeypatch.setattr(similar_texts, "PART", 30)
    rng, rows = random.Random(5), []
    passage = _words(rng, 60)
    for _ in range(40):
        base = _words(rng, rng.choice([3, 9, 40, 150])).split()
        for _ in range(rng.choice([1, 2, 4, 30])):
            copy = [_words(rng, 1) if rng.random() < rng.choice([0, 0.01, 0.04]) else w for w in base]
            rows.append((len(rows), " ".join(copy) + (" " + passage if rng.random() < 0.3 else "")))
    rows += COPIES
    sets = {i: _set(t) for i, t in rows}
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                least[b] = a
    docs = documents(rows)
    got = similar_texts.link_texts(docs).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(s), root(i)) for i, s in sets.items()}
    kept = similar_texts.one_of_each_group(docs)
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if root(i) == i} and kept.columns == docs.columns
    assert similar_texts.link_texts(docs.limit(0)).count() == 0


def test_short_texts_of_common_shingles_still_link(documents, monkeypatch):
    monkeypatch.setattr(similar_texts, "COMMON", 20)
    notice = "all rights are reserved by us".split()
    rows = [(i, " ".join(notice + [f"a{i}", f"b{i}", f"c{i}"])) for i in range(100, 140)]
    rows += [(1, " ".join(notice + ["a100", "b100"])), (2, " ".join(notice)), (3, " ".join(notice[:5] + ["x"]))]
    docs = documents([(i, t, "en", "s") for i, t in rows])
    got = {r["doc_id"]: r["component_id"] for r in similar_texts.link_texts(docs).collect()}
    assert got == {i: 1 if i == 100 else i for i, _ in rows}
    quoted = documents([(i, " ".join(f"w{w}" for w in range(8 + i % 2)) + f" u{i}" * (i > 1), "en", "s") for i in range(60)])
    assert {r["component_id"] for r in similar_texts.link_texts(quoted).where("doc_id < 2").collect()} == {0}


def test_repeated_passages_are_those_of_all_byte_strings(documents, monkeypatch):
    rng = random.Random(6)
    passages = [_words(rng, n, 10**6) for n in (45, 60, 90, 200)]
    rows = []
    for i in range(120):
        text = _words(rng, rng.randrange(90), 10**6) + " é"
        for _ in range(rng.choice([0, 1, 1, 2])):
            part = rng.choice(passages)
            text += part[rng.choice([0, 0, 37]):] + _words(rng, rng.randrange(40), 10**6)
        rows.append((i, text + ("For " * 300 if i == 5 else "")))
    rows += [*COPIES[:6], (950, rows[3][1]), (951, rows[3][1])]
    for full, keep_first in ((3000, False), (10, False), (3000, True)):
        monkeypatch.setattr(repeated_passages, "FULL", full)
        strings, first = collections.Counter(), {}
        for i, text in sorted(rows):
            raw = (text or "").encode()
            for a in range(len(raw) - 399):
                strings[raw[a:a + 400]] += 1
                first.setdefault(raw[a:a + 400], (i, a))
        want = {}
        for i, text in rows:
            raw = (text or "").encode()
            gone = set()
            for a in range(len(raw) - 399):
                if strings[raw[a:a + 400]] > 1 and not (keep_first and first[raw[a:a + 400]] == (i, a)):
                    gone.update(range(a, a + 400))
            want[i] = (len(gone), sum(b - 1 not in gone for b in gone),
                       hashlib.sha256(bytes(c for b, c in enumerate(raw) if b not in gone)).hexdigest())
        docs = documents(rows)
        found = repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs, keep_first=keep_first))
        assert {r["doc_id"]: (r["kept"]["n_removed"], r["kept"]["n_spans"], hashlib.sha256(r["kept"]["bytes"]).hexdigest())
                for r in found.collect()} == want
    assert found.columns == [*docs.columns, "kept"]
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_stay_apart_among_millions_of_different_strings():
    rng = np.random.default_rng(7)
    filler = rng.integers(0, 250, 2_300_000, np.uint8).tobytes()
    ends = [b"\xff" * 8 + rng.integers(0, 250, 384, np.uint8).tobytes() for _ in range(40)]
    near = [filler[i * 50:i * 50 + 7] + bytes([last]) + end for i, end in enumerate(ends) for last in (251, 252)]
    rows = pd.DataFrame({"row": range(len(near) + 2), "doc": range(len(near) + 2), "first": 0,
                         "bytes": [filler, *near, near[0]]})
    for keep_first, want in ((False, {1, len(near) + 1}), (True, {len(near) + 1})):
        found = repeated_passages._copies(rows, keep_first)
        assert set(found["row"]) == want and not found["first"].any() and not found["last"].any()


def test_previous_factors_equal_those_of_all_pairs():
    rng = np.random.default_rng(8)
    for letters, part in ((1, 5), (2, 40), (4, 300), (200, 450)):
        pieces = [rng.integers(0, letters, part, np.uint8) for _ in range(3)]
        joined = np.concatenate([pieces[i] for i in rng.integers(0, 3, 1200 // part + 2)])
        starts = np.arange(0, len(joined) - repeated_passages.LENGTH + 1, 3)
        order, factor, source = repeated_passages._previous_factors(joined, starts)
        strings = {a: joined[a:a + repeated_passages.LENGTH] for a in starts}
        common = lambda a, b: int(np.append(strings[a] != strings[b], True).argmax())
        assert sorted(order) == list(starts)
        for a, length, other in zip(order, factor, source):
            assert length == max((common(a, b) for b in starts if b < a), default=0)
            assert not length or (other < a and common(a, other) == length)


def test_words_are_hashed_in_small_groups_of_characters(monkeypatch):
    texts, sizes = pd.Series([f"one two w{n} " * 400 for n in range(300)]), []
    points = mixing.characters.code_points
    monkeypatch.setattr(mixing.characters, "code_points", lambda parts: sizes.append(sum(map(len, parts))) or points(parts))
    found = lambda: sorted(zip(*(np.concatenate(x).tolist() for x in list(zip(*mixing._words(texts)))[:2])))
    small = found()
    assert len(sizes) > 1 and max(sizes) < 300_000
    monkeypatch.setattr(mixing, "GROUP", 10_000_000)
    assert found() == small and len(small) == 1200
    monkeypatch.undo()
    assert sum(len(row) for row, _, _ in mixing._words(pd.Series(["one two " * 80_000]))) == 2  # a long text stays in one group


def test_only_wanted_sets_are_dealt_out(spark, monkeypatch):
    described = spark.createDataFrame([(bytes([i % 5]), i % 5, b"c", b"s") for i in range(20)],
                                      "same binary, n bigint, counts binary, shingles binary")
    wanted = described.where("n in (1, 3)").select("same")
    for few in (similar_texts.FEW_SETS, 0):
        monkeypatch.setattr(similar_texts, "FEW_SETS", few)
        assert sorted(r["n"] for r in similar_texts._sets(described, wanted).collect()) == [1, 3]
