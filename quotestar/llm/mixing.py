"""Mixing documents to target weights per domain, where a document may belong to several domains in part.

A classifier trained on a labelled table gives every document its chances of belonging to
each domain.  Projected gradient steps then find a non-negative rate per document
so that the expected tokens of every domain meet their targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import characters
from quotestar.llm.tables import read_table, stored

#: Labelled texts that the classifier is trained on, about.
SAMPLE = 4_000
#: Slots that words and runs of signs are hashed to, and the least training texts a slot must occur in.
WORD_BITS = 17
LEAST_TEXTS = 4
#: Characters handled at once.  Each takes about 60 bytes while words are hashed, in every task.
GROUP = 250_000
#: Gradient steps of the classifier.
STEPS = 100
#: Projected gradient steps of the fit.
ROUNDS = 20
#: Share of tokens that each domain of the documents should have.
TARGETS = {"good": 0.85, "poor": 0.14, "toxic": 0.01}

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return np.cumprod(np.full(n, _BASE)), np.cumprod(np.full(n, inverse))


def _words(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: row and slot of every distinct word or run of signs, and the row of every word."""
    for group in characters.groups(characters.pieces(texts), GROUP):
        rows = np.array([g[0] for g in group])
        points, starts = characters.code_points([g[2] for g in group])
        kind = np.where(characters.letters()[points], 2, np.where(points > 32, 1, 0)).astype(np.int8)
        edges = np.flatnonzero(np.diff(kind, prepend=0, append=0))
        begin, end = edges[:-1], edges[1:]
        begin, end = begin[kind[begin] > 0], end[kind[begin] > 0]
        power, inverse = _powers(len(points))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(points.astype(np.uint64) * power)))
        slot = (((sums[end] - sums[begin]) * inverse[begin]) * _BASE) >> np.uint64(64 - WORD_BITS)
        row = rows[np.searchsorted(starts, begin, "right") - 1]
        pairs = np.unique((row.astype(np.int64) << WORD_BITS) | slot.astype(np.int64))
        yield pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1), row[kind[begin] == 2]


def learn_domains(labelled: DataFrame, text: str = "text", domain: str = "domain", key: str = "doc_id",
                  sample: int = SAMPLE) -> dict:
    """A softmax classifier over the distinct words of about ``sample`` labelled rows; null labels and texts are passed over."""
    rows = (labelled.where(F.col(domain).isNotNull() & F.col(text).isNotNull())
            .select(F.col(domain).alias("domain"), F.col(text).alias("text"), F.xxhash64(key, text).alias("draw")))
    share = min(1.0, sample / max(1, rows.count()))

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, slot, _ in _words(batch["text"]):
                yield pd.DataFrame({"draw": batch["draw"].to_numpy()[row], "domain": batch["domain"].to_numpy()[row],
                                    "slot": slot})

    seen = (rows.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)
            .mapInPandas(slots, "draw bigint, domain string, slot int").toArrow())
    names = sorted(set(seen["domain"].to_pylist()))
    weights = np.zeros((1 << WORD_BITS, max(1, len(names))), np.float32)
    bias = np.zeros(weights.shape[1])
    if names:
        texts, first, text_of = np.unique(seen["draw"].to_numpy(), return_index=True, return_inverse=True)
        truth = np.eye(len(names))[np.searchsorted(names, np.array(seen["domain"].take(first).to_pylist(), str))]
        slot = seen["slot"].to_numpy()
        common = np.bincount(slot, minlength=len(weights))[slot] >= LEAST_TEXTS
        used, column = np.unique(slot[common], return_inverse=True)
        text_of = text_of[common]
        w, rate = np.zeros((len(used), len(names))), np.zeros((len(used), 1))
        size = np.sqrt(np.maximum(1, np.bincount(text_of, minlength=len(texts))))[:, None]
        bias = np.log(truth.mean(0))
        for _ in range(STEPS):
            logits = np.stack([np.bincount(text_of, w[column, k], len(texts)) for k in range(len(names))], 1) + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - truth) / size
            step = np.stack([np.bincount(column, error[text_of, k], len(used)) for k in range(len(names))], 1) + 0.02 * w
            rate += (step ** 2).sum(1, keepdims=True)
            w -= 0.3 * step / np.sqrt(rate + 1e-6)
        weights[used] = w
    return {"names": names, "weights": weights, "bias": bias}


def domain_posteriors(docs: DataFrame, model: dict, text: str = "text", into: str = "membership") -> DataFrame:
    """``docs`` with a struct ``into`` of ``tokens`` (words of letters) and ``posterior`` (a chance per domain, in name order)."""

    @F.pandas_udf("tokens bigint, posterior array<double>")
    def run(texts: pd.Series) -> pd.DataFrame:
        tokens, logits = np.zeros(len(texts), np.int64), np.tile(model["bias"], (len(texts), 1)).astype(float)
        for row, slot, words in _words(texts.fillna("")):
            tokens += np.bincount(words, minlength=len(texts))
            for k in range(logits.shape[1]):
                logits[:, k] += np.bincount(row, model["weights"][slot, k], len(texts))
        chance = np.exp(logits - logits.max(1, keepdims=True)) if logits.size else logits
        return pd.DataFrame({"tokens": tokens, "posterior": list(chance / chance.sum(1, keepdims=True))})

    return docs.withColumn(into, run.asNondeterministic()(text))


def _dot(posterior: Column, by: np.ndarray) -> Column:
    return sum((F.get(posterior, F.lit(k)) * float(v) for k, v in enumerate(by)), F.lit(0.0))


def fit_rates(members: DataFrame, names: list[str], targets: dict[str, float], within: str = "") -> Column:
    """The rate of a row as an expression over its ``posterior``, a field of the struct ``within`` if that is given.

    Minimises the squared relative distance of each domain's expected tokens from its
    target, over rates of zero or more, from rates of one.  The targets are shares of all tokens.  A round
    sums one number per domain over the table; nothing else leaves the executors.
    """
    tokens, posterior = (F.col(within)[c] if within else F.col(c) for c in ("tokens", "posterior"))
    total = lambda rate: np.array([x or 0.0 for x in members.agg(
        *[F.sum(tokens * rate * F.get(posterior, F.lit(k))) for k in range(len(names))]).first()])
    rate = F.lit(1.0)
    now = total(rate) if names else np.zeros(0)
    if not now.sum():
        return rate
    want = np.array([targets.get(n, 0.0) for n in names]) * now.sum()
    unit = np.maximum(now, 1e-3 * now.sum())
    for _ in range(ROUNDS):
        step = (now - want) / unit
        if np.abs(now - want).max() < 1e-3 * want.sum():
            break
        rate = F.greatest(F.lit(0.0), rate - _dot(posterior, step))
        now = total(rate)
    return rate


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``doc_id, tokens, posterior, rate`` per row of ``docs``: how often to take each document in expectation.

    ``labelled`` has ``doc_id, text, domain``.  Texts without words have no tokens and
    leave the totals alone; their rate follows from the shares of the domains.  Domains without a target get
    none of the tokens.  Without labels every rate is one.
    """
    model = learn_domains(labelled)
    members = stored(domain_posteriors(docs, model, into="membership").select("doc_id", "membership.*"), "memberships")
    return members.select("doc_id", "tokens", F.map_from_arrays(
        F.array(*map(F.lit, model["names"])).cast("array<string>"), F.slice("posterior", 1, len(model["names"]))
    ).alias("posterior"), fit_rates(members, model["names"], targets).alias("rate"))


def with_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` with the ``rate`` that ``mix`` gives each row, in place of a column of that name."""
    model = learn_domains(labelled)
    members = stored(domain_posteriors(docs, model, into="document membership"), "mixed-documents")
    rate = fit_rates(members, model["names"], targets, within="document membership")
    return members.select(*[c for c in docs.columns if c != "rate"], rate.alias("rate"))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of the labelled documents with their domain: toxic, else good or poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document for the default targets."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mix(docs, labelled_domains(docs, read_table(spark, folder, "labels")))
