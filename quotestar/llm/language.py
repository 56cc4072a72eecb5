"""Language identification by word, so that texts in several languages are labelled span by span.

Every word gets a score per language from its three-letter sequences; the script it
is written in rules out languages that do not use it.  The best path through
the words pays a penalty for each change of language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import characters
from quotestar.llm.tables import read_table

#: First code point of each range, and its script; a range ends where the next starts.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "latin"), (0xFB07, "other"),
]
#: Labelled texts that the word scores are learned from, at most.
SAMPLE = 4_000
#: Cost of changing the language between two words, in units of log likelihood.
SWITCH = 10.0
#: A language keeps a script in which at least this share of its letters is written.
LEAST_SCRIPT_SHARE = 0.01
UNKNOWN = "und"
FOUND = "lang_pred string, score double, spans array<struct<lang:string,start:bigint,end:bigint>>"


@cache
def _scripts() -> np.ndarray:
    starts = np.array([s for s, _ in SCRIPT_RANGES])
    names = list(dict.fromkeys(n for _, n in SCRIPT_RANGES))
    ids = np.array([names.index(n) for _, n in SCRIPT_RANGES], np.uint8)
    return ids[np.searchsorted(starts, np.arange(0x10000), "right") - 1]


def _letters_of(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points, starts = characters.code_points(parts)
    is_letter = characters.letters()[points]
    return np.where(is_letter, points, 0), is_letter, starts


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE) -> dict:
    """Word-score tables from about ``sample`` labelled rows, chosen by hash; null labels and texts are passed over."""
    rows = (labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
            .select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key, text).alias("draw")))
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000).drop("draw")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                grams, scripts = np.zeros(1 << characters.GRAM_BITS, np.int64), np.zeros(256, np.int64)
                for group in characters.groups(characters.pieces(texts)):
                    points, is_letter, _ = _letters_of([p for *_, p in group])
                    grams += np.bincount(characters.grams(points)[is_letter], minlength=len(grams))
                    scripts += np.bincount(_scripts()[points[is_letter]], minlength=256)
                counts = np.concatenate([grams, scripts])
                seen = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": name, "slot": seen, "n": counts[seen]})

    counted = (chosen.mapInPandas(count, "lang string, slot bigint, n bigint")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counted["lang"].to_pylist()))
    totals = np.zeros((len(names), (1 << characters.GRAM_BITS) + 256))
    totals[np.searchsorted(names, counted["lang"].to_numpy(zero_copy_only=False).astype(str)) if names else [],
           counted["slot"].to_numpy()] = counted["n"].to_numpy()
    grams, scripts = totals[:, :-256] + 0.5, totals[:, -256:]
    return {"names": names, "table": np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32),
            "scripts": (scripts >= LEAST_SCRIPT_SHARE * scripts.sum(1, keepdims=True)).T & (scripts.sum(1) > 0)}


def _best_path(scores: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi over many word sequences side by side: the label of every word."""
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    back = np.zeros(scores.shape, np.uint8)
    value = np.zeros((len(lengths), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    for t, n in enumerate(active):
        v, at = value[:n], first[:n] + t
        best = v.argmax(1)
        other = v[np.arange(n), best][:, None] - (SWITCH if t else 0)
        back[at] = np.where(v >= other, own, best[:, None])
        value[:n] = np.maximum(v, other) + scores[at]
    path, label = np.zeros(len(scores), np.uint8), value.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n, at = active[t], first[:active[t]] + t
        path[at] = label[:n]
        label[:n] = back[at, label[:n]]
    return path


def _label(parts: list[str], model: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word of the parts: its part, start, end and label."""
    points, is_letter, starts = _letters_of(parts)
    edges = np.diff(np.concatenate(([0], is_letter.view(np.int8), [0])))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(begin):
        return begin, begin, begin, begin
    at = np.flatnonzero(is_letter)
    offsets = np.cumsum(end - begin) - (end - begin)
    scores = np.add.reduceat(model["table"][characters.grams(points)[at]], offsets, axis=0)
    allowed = model["scripts"][_scripts()[points[begin]]]
    scores = np.where(allowed | ~allowed.any(1, keepdims=True), scores, scores.min(1, keepdims=True) - 20)
    part = np.searchsorted(starts, begin, "right") - 1
    present, first, lengths = np.unique(part, return_index=True, return_counts=True)
    return part, begin - starts[part], end - starts[part], _best_path(scores, first, lengths)


def identify(docs: DataFrame, model: dict, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` of ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters, ``score`` its share of them, and ``spans``
    the stretches in one language as code-point ranges.  A text that is null or has no letter gets
    ``und``, score 0 and no spans; so does every text if the model has learned no language.
    """
    names = model["names"]

    @F.pandas_udf(FOUND)
    def run(texts: pd.Series) -> pd.DataFrame:
        weight = np.zeros((len(texts), max(1, len(names))))
        spans = [[] for _ in texts]
        for group in characters.groups(characters.pieces(texts.fillna(""))) if names else ():
            rows, offsets = np.array([g[0] for g in group]), np.array([g[1] for g in group])
            part, begin, end, label = _label([g[2] for g in group], model)
            if not len(part):
                continue
            np.add.at(weight, (rows[part], label), end - begin)
            new = np.flatnonzero(np.concatenate(([True], (np.diff(part) != 0) | (np.diff(label.astype(int)) != 0))))
            last = np.concatenate((new[1:], [len(part)])) - 1
            for a, b in zip(new, last):
                row, name, own = rows[part[a]], names[label[a]], offsets[part[a]]
                if spans[row] and spans[row][-1]["lang"] == name:
                    spans[row][-1]["end"] = int(own + end[b])
                else:
                    spans[row].append({"lang": name, "start": int(own + begin[a]), "end": int(own + end[b])})
        total, best = weight.sum(1), weight.argmax(1)
        return pd.DataFrame({"lang_pred": [names[b] if n else UNKNOWN for b, n in zip(best, total)],
                             "score": weight.max(1) / np.maximum(total, 1), "spans": spans})

    return docs.withColumn(into, run.asNondeterministic()(text))  # so a filter on it does not run it again


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = learn(docs.where(~F.col("held_out")))
    return identify(docs, model).select("doc_id", "held_out", "language.*")


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without texts labelled ``und``; a text may be in any number of languages.

    If no row says its language, none can be learned, and all texts stay.
    """
    model = learn(docs)
    if not model["names"]:
        return docs
    found = identify(docs, model, into="found language")
    return found.where(F.col("found language.lang_pred") != UNKNOWN).select(*docs.columns)
