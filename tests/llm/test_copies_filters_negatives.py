"""Exact copies, filter audits and hard negatives, against plain versions of what they find."""

import collections
import hashlib
import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from quotestar.llm import exact_copies, filter_audit, hard_negatives


def _copies(rows):
    groups = collections.defaultdict(list)
    for n, (i, text) in enumerate(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0, n, i))
    out = []
    for text, members in groups.items():
        first = min(members)
        out += [(i, first[4], len(members), n == first[3], hashlib.sha256(text.encode()).hexdigest()) for *_, n, i in members]
    return collections.Counter(out)


def test_copies_are_found_whatever_their_white_space(documents, monkeypatch):
    rows = [(i, f"text number {i}") for i in range(400)] + [(1000 + i, "a hot text" + " " * (i % 7)) for i in range(300)]
    rows += [(2000, None), (2001, ""), (2002, " \t\n\x0b\f\r"), (2003, "é ü"), (2004, "éü"), (2005, " éü"), (None, "text number 5  "),
             (7, "text number 7"), (2006, "w " * 50_000), (2007, "w" * 50_000)]
    docs = documents(rows)
    found = lambda: collections.Counter(tuple(r) for r in exact_copies.find_copies(docs).collect())
    assert found() == _copies(rows)
    # Small filters in several rounds, and only the hottest group broadcast.
    monkeypatch.setattr(exact_copies, "TEXTS", 50)
    monkeypatch.setattr(exact_copies, "SEGMENTS", 2)
    monkeypatch.setattr(exact_copies, "LARGE", 2)
    assert found() == _copies(rows)
    assert exact_copies.find_copies(docs.limit(0)).count() == 0


def test_documents_without_copies(documents):
    docs = documents([(1, "a b"), (2, "ab"), (3, "c"), (3, "c"), (None, "d"), (None, "d"), (4, "a  b")])
    kept = exact_copies.without_copies(docs)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 3, 3, 4] and kept.columns == docs.columns


def test_filters_are_audited_in_every_order(spark, documents):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (2, long), (3, long + " #"), (4, "short"), (5, None), (6, ""), (7, "AB " * 60), (8, long.upper()), (9, long.upper()),
            (10, "same " * 70), (11, "same " * 70 + "|"), (12, long, "en", None), (13, long + "x", "en", ""), (14, "é " * 30, "en", "s2")]
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(1, 12)] + [(1, 0, 1), (99, 1, 1), (2, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    seen, failed = set(), []
    for row in rows:
        i, text, source = row[0], row[1] or "", row[3] if len(row) > 2 else "s1"
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), text in seen)
        seen.add(text)
        failed.append((source or "", {f for f, x in zip("ABCDE", fails) if x}, i < 12 and i % 2 == 1, i == 1 or i < 12 and i % 3 == 0))
    want, removed = {}, collections.Counter()
    for part in {"s1", "s2", ""}:
        for order in itertools.permutations("ABCDE"):
            left = everyone = [d for d in failed if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                removed[part, f] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), sum(f in d[1] for d in everyone) - len(gone),
                                                    sum(d[1] == {f} for d in everyone), sum(d[2] for d in gone), sum(d[3] for d in gone)]
    cells = filter_audit.failure_cells(documents(rows), labels)
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit(cells, "ABCDE").collect()}
    assert got == {k: v + [removed[k[0], k[1][k[2] - 1]]] for k, v in want.items()} and len(got) == 3 * 600
    assert filter_audit.audit(filter_audit.failure_cells(documents(rows).limit(0), labels), "ABCDE").count() == 0


def _negatives(ids, labels, x, anchors, k):
    out = []
    for i in anchors:
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i]
        for j in [j for j in order if labels[j] == labels[i]][:k]:
            near = [n for n in order if labels[n] != labels[i] and 80 * score[j] <= 100 * score[n] <= 100 * score[j]][:k]
            out += [(ids[i], ids[j], r, ids[n], score[j], score[n]) for r, n in enumerate(near, 1)]
    return sorted(tuple(map(int, r)) for r in out)


def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    ids, labels = rng.permutation(600), rng.integers(0, 3, 600)
    vectors = rng.standard_normal((8, 20))[rng.integers(0, 8, 600)] + rng.standard_normal((600, 20)) / 4
    vectors[::9] = np.round(vectors[::9])  # ties
    vectors[1::50] = vectors[1]
    rows = [(int(i), int(c), v.tolist(), 0) for i, c, v in zip(ids, labels, vectors)]
    odd = [(600, 1, None, 0), (610, 1, [float("nan")] * 20, 0), (620, 1, [None, 1.0], 0), (630, None, rows[0][2], 0), (None, 1, rows[0][2], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, label int, embedding array<double>, score int").repartition(3)
    is_anchor = F.col("vec_id") % 10 == 0
    found = lambda t, k: sorted(tuple(r) for r in hard_negatives.hard_negatives(t, is_anchor, k, k).collect())
    want = lambda k: _negatives(ids, labels, np.floor(vectors * 256).astype(int), np.flatnonzero(ids % 10 == 0), k)
    assert found(table, 5) == want(5) and len(want(5)) > 200
    monkeypatch.setattr(hard_negatives, "BLOCK", 70)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 9)
    assert found(table, 2) == want(2)
    assert found(table.limit(0), 5) == []


def test_vectors_of_other_lengths_count_as_filled_up(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 1.0]), (1, 1, [1.0]), (2, 2, [1.0, 0.0, 5.0]), (3, 2, [])],
                                  "vec_id bigint, label int, embedding array<float>")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 256, 256 * 256)]
