"""Passages that stand more than once in the corpus, found by suffix arrays over buckets of it.

Every start of a passage goes to the bucket of the least hash inside the passage, so equal passages
meet there, and neighbouring starts travel together as one stretch of text.  In the suffix order of a
bucket, the previous and next smaller positions give the longest string at each start that also stands earlier.
A start whose longest previous factor fills a whole passage is a later copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import hashing
from quotestar.llm.tables import read_table, stored

LENGTH = 400
#: Bytes under one of the hashes that choose a bucket.
GRAM = 160
#: Different stretches of one bucket that a suffix array takes; starts of fuller buckets are dealt out one by one.
FULL = 3_000
#: Stretches that one suffix array takes on average.
ROWS = 1_500

_STRETCH = "row bigint, doc bigint, bucket bigint, content bigint, first int, last int"


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    padded = np.concatenate((values, np.full(-len(values) % width, np.iinfo(np.uint64).max))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _stretches(text: str) -> tuple[np.ndarray, ...] | None:
    """Bucket, content hash, first and last start of the stretches of a text."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if len(raw) < LENGTH:
        return None
    sums = hashing.running_sums(hashing.byte_codes()[raw])
    at = np.arange(len(raw) - GRAM + 1)
    grams = hashing.stretches(sums, at, at + GRAM)
    places = np.uint64((1 << max(24, len(raw).bit_length())) - 1)  # the first of equal hashes is the least
    least = _least_in_window((grams & ~places) | at.astype(np.uint64), LENGTH - GRAM + 1) & places
    begin = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.append(begin[1:], len(least)) - 1
    content = hashing.mixed(hashing.stretches(sums, begin, last + LENGTH) + (last - begin).astype(np.uint64))
    return grams[least[begin].astype(np.int64)].view(np.int64), content.view(np.int64), begin, last


def _all_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in range(0, len(batch), 500):
            rows = batch.iloc[part:part + 500]
            found = [(r, d, s) for r, d, t in zip(rows["row"], rows["doc"], rows["text"]) if t and (s := _stretches(t))]
            if found:
                n = [len(s[0]) for *_, s in found]
                bucket, content, first, last = (np.concatenate([s[i] for *_, s in found]) for i in range(4))
                yield pd.DataFrame({"row": np.repeat([r for r, *_ in found], n),
                                    "doc": pd.array(np.repeat(np.array([d for _, d, _ in found], object), n), "Int64"),
                                    "bucket": bucket, "content": content, "first": first, "last": last})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            raw = text.encode("utf-8", "surrogatepass")
            out = pd.DataFrame([w if isinstance(w, dict) else w.asDict() for w in wanted])
            yield out.assign(bytes=[raw[a:b + LENGTH] for a, b in zip(out["first"], out["last"])])


def _suffix_order(joined: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts in the order of the ``LENGTH`` bytes that follow, and how many of them each shares with the one before."""
    padded = np.concatenate((joined, np.zeros(8, np.uint8)))
    rank = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(joined)].copy().view(">u8").ravel()
    rank, known = np.unique(rank, return_inverse=True)[1], 8
    ranks = [(1, joined)]
    while known < LENGTH:  # ranks by the next bytes from the ranks of three parts
        ranks.append((known, rank))
        step = min(known, -(-(LENGTH - known) // 2))
        at = np.minimum(np.arange(len(rank))[:, None] + [0, step, 2 * step], len(rank) - 1)
        if known + 2 * step >= LENGTH:
            at = np.minimum(starts[:, None] + [0, step, LENGTH - known], len(rank) - 1)
        a, b, c = rank[at].T.astype(np.int64)
        bits = int(rank.max()).bit_length()
        pair = (a << bits) | b
        if 3 * bits > 63:  # a third rank does not fit beside two
            pair = np.unique(pair, return_inverse=True)[1]
        rank, known = np.unique((pair << bits) | c, return_inverse=True)[1], known + 2 * step
    order = starts[np.lexsort((starts, rank))]

    shared = np.zeros(len(order), np.int64)
    a, b = order[:-1], order[1:]
    wider = LENGTH + 1
    for width, rank in reversed(ranks):  # equal ranks are equal bytes, from the widest down
        for _ in range((wider - 1) // width):
            at = shared[1:]
            fits = at + width <= LENGTH
            same = rank[np.where(fits, a + at, 0)] == rank[np.where(fits, b + at, 0)]
            shared[1:] += width * (fits & same)
        wider = width
    return order, shared


def _smaller_before(positions: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in suffix order, the place of the nearest smaller position before it, and the bytes shared with that.

    Places that share nothing with any smaller position before them get 0 bytes.
    """
    before, length = np.arange(len(positions)) - 1, shared.copy()
    going = np.arange(len(positions))
    while True:
        going = going[length[going] > 0]
        going = going[positions[before[going]] > positions[going]]
        if not len(going):
            return before, length
        through = before[going]
        length[going], before[going] = np.minimum(length[going], length[through]), before[through]


def _previous_factors(joined: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts in suffix order, the longest previous factor of each, and a start that it is copied from.

    That factor is the longest string, ``LENGTH`` bytes at most, that also begins at an earlier start.  The nearest smaller
    positions before and after a start in suffix order share the most with it.
    """
    order, shared = _suffix_order(joined, starts)
    before, length = _smaller_before(order, shared)
    after, length_after = _smaller_before(order[::-1], np.concatenate((shared[:1], shared[:0:-1])))
    after, length_after = len(order) - 1 - after[::-1], length_after[::-1]
    source = np.where(length >= length_after, before, after)
    return order, np.maximum(length, length_after), order[np.clip(source, 0, len(order) - 1)]


def _copies(rows: pd.DataFrame, keep_first: bool) -> pd.DataFrame:
    """Runs of starts whose passages stand elsewhere in the bucket, or stand there earlier."""
    rows = rows.sort_values(["doc", "row", "first"], na_position="first")
    lengths = rows["bytes"].map(len).to_numpy()
    begin = np.cumsum(lengths) - lengths
    n = lengths - LENGTH + 1
    starts = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
    order, factor, source = _previous_factors(np.frombuffer(b"".join(rows["bytes"]), np.uint8), starts)
    found = np.zeros(lengths.sum() + 1, bool)
    found[order[factor >= LENGTH]] = True
    if not keep_first:
        found[source[factor >= LENGTH]] = True
    edges = np.flatnonzero(np.diff(found.view(np.int8), prepend=0))
    a, b = edges[::2], edges[1::2] - 1
    at = np.searchsorted(begin, a, "right") - 1
    shift = rows["first"].to_numpy()[at] - begin[at]
    return pd.DataFrame({"row": rows["row"].to_numpy()[at], "first": a + shift, "last": b + shift})


def _single_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row, doc, first, raw in zip(batch["row"], batch["doc"], batch["first"], batch["bytes"]):
            sums = hashing.running_sums(hashing.byte_codes()[np.frombuffer(raw, np.uint8)])
            at = np.arange(len(raw) - LENGTH + 1)
            yield pd.DataFrame({"row": row, "doc": pd.array([doc] * len(at), "Int64"), "first": first + at,
                                "passage": hashing.stretches(sums, at, at + LENGTH).view(np.int64)})


def _rows(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(F.xxhash64(key, text).alias("row"), F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", keep_first: bool = False) -> DataFrame:
    """``row, ranges``: per text, the byte ranges covered by passages of 400 bytes that stand elsewhere too.

    ``row`` is the hash of key and text.  With ``keep_first`` the copy that comes first by key and position is left
    out.  Passages do not cross texts; null and shorter texts have none.  Rows with equal key and text count as two texts
    and get the same ranges.
    """
    stretches = stored(_rows(docs, text, key).mapInPandas(_all_stretches, _STRETCH), "stretches")
    contents = stored(stretches.groupBy("bucket", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "row", "first", "last")).alias("one")), "stretch-contents")

    # Stretches that stand elsewhere as a whole.
    whole = stretches.join(contents.where("copies > 1"), ["bucket", "content"])
    if keep_first:
        whole = whole.where(~F.struct("doc", "row", "first", "last").eqNullSafe(F.col("one")))
    whole = whole.select("row", "first", "last")

    # Stretches that meet others in their bucket: one of each content.
    met = contents.groupBy("bucket").agg(F.count("*").alias("contents")).where("contents > 1")
    wanted = (contents.join(met, "bucket").select("one.row", F.struct(
        "one.row", "one.doc", "bucket", "copies", "contents", "one.first", "one.last").alias("w"))
        .groupBy("row").agg(F.collect_list("w").alias("wanted")))
    texts = _rows(docs, text, key).select("row", "text").where(F.octet_length("text") >= LENGTH)
    cut = stored(texts.join(wanted, "row").mapInPandas(
        _cut, "row bigint, doc bigint, bucket bigint, copies bigint, contents bigint, first int, last int, bytes binary"),
        "stretch-bytes")
    fitting = cut.where(F.col("contents") <= FULL)
    groups = max(1, fitting.count() // ROWS)
    partly = (fitting.groupBy(F.pmod("bucket", F.lit(groups)))
              .applyInPandas(lambda rows: _copies(rows, keep_first), "row bigint, first int, last int"))
    single = cut.where(F.col("contents") > FULL).mapInPandas(
        _single_starts, "row bigint, doc bigint, first int, passage bigint")
    often = single.groupBy("passage").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "row", "first")).alias("one"))
    dealt = single.join(often.where("copies > 1"), "passage")
    if keep_first:
        dealt = dealt.where(~F.struct("doc", "row", "first").eqNullSafe(F.col("one")))
    found = whole.union(partly).union(dealt.select("row", "first", F.col("first").alias("last")))
    return stored(found.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(
        F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")))).alias("ranges")), "repeated-ranges")


def without_passages(docs: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id",
                     into: str = "kept") -> DataFrame:
    """``docs`` with a struct ``into``: ``bytes`` that remain, ``n_bytes`` before, ``n_removed`` and ``n_spans`` (removed runs)."""

    @F.pandas_udf("bytes binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def run(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for body, found in zip(texts.fillna(""), ranges):
            raw, at, pieces, spans = body.encode("utf-8", "surrogatepass"), 0, [], 0
            end = -1
            for r in found if found is not None else ():
                spans += r["start"] > end
                pieces.append(raw[at:max(at, r["start"])])
                at = end = max(at, r["end"])
            kept = b"".join(pieces) + raw[at:]
            out.append((kept, len(raw), len(raw) - len(kept), spans))
        return pd.DataFrame(out, columns=["bytes", "n_bytes", "n_removed", "n_spans"])

    keyed = docs.withColumn("text row", F.xxhash64(key, text)).join(passages.toDF("text row", "text ranges"), "text row", "left")
    return keyed.withColumn(into, run.asNondeterministic()(text, "text ranges")).drop("text row", "text ranges")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those in repeated passages, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_passages(docs, repeated_passages(docs)).select(
        "doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256"))
