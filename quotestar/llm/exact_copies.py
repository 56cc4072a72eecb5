"""Exact copies of texts by two-pass Bloom filtering.

The first pass counts in a Bloom filter, up to two, how often each place is hit.  The second tests
every text: one whose places were all hit twice may be repeated.  Only those texts meet in a
shuffle, and the others pass straight through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.tables import read_table, stored

#: A filter is made of segments with so many places for so many texts.  With four places a text, about 1 in 40 texts that
#: stand alone is taken for repeated, and then found to be alone.
PLACES = 1 << 20
TEXTS = 1 << 17
HITS = 4
#: Segments in one filter, which bounds what is broadcast to 128 MB.  More texts are tested in several rounds.
SEGMENTS = 1 << 10
#: Hashes that a task holds back to send them by segment.
PENDING = 1 << 20
#: Groups with at least this share of the rows: at most as many as fit in a broadcast.
LARGE = 1_000

WHITE_SPACE = " \t\n\x0b\f\r"


def _places(keys: np.ndarray) -> np.ndarray:
    """The places of every hash in its segment; the odd step keeps the places of one hash apart."""
    first, step = keys & np.uint64(PLACES - 1), (keys >> np.uint64(20)) & np.uint64(PLACES - 1) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(HITS, dtype=np.uint64)) & np.uint64(PLACES - 1)).astype(np.int64)


def _segments(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) % np.uint64(segments)).astype(np.int64)


def _repeated_places(keys: DataFrame, segments: int) -> np.ndarray:
    """Bits of the places hit at least twice, by segment; ``keys`` has one column of 64-bit hashes."""

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def packed(parts: list[np.ndarray]) -> pd.DataFrame:
            # A hash counts twice at most, so one that most rows share takes no more room than others.
            distinct, times = np.unique(np.concatenate(parts), return_counts=True)
            distinct = np.repeat(distinct, np.minimum(times, 2))
            at = _segments(distinct, segments)
            order = np.argsort(at, kind="stable")
            found, starts = np.unique(at[order], return_index=True)
            return pd.DataFrame({"segment": found, "hashes": [p.tobytes() for p in np.split(distinct[order], starts[1:])]})

        pending, n = [], 0
        for batch in batches:
            pending.append(batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64))
            n += len(batch)
            if n >= PENDING:
                yield packed(pending)
                pending, n = [], 0
        if n:
            yield packed(pending)

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        hits = np.bincount(_places(np.frombuffer(b"".join(rows["hashes"]), np.uint64)).ravel(), minlength=PLACES)
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "bits": [np.packbits(hits > 1).tobytes()]})

    bits = np.zeros((segments, PLACES // 8), np.uint8)
    filled = (keys.mapInPandas(sent, "segment bigint, hashes binary").groupBy("segment")
              .applyInPandas(counted, "segment bigint, bits binary"))
    for row in filled.collect():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _tested(hashed: DataFrame, segments: int) -> DataFrame:
    """``hashed`` with ``repeated``: whether another row may have the same text."""
    spread = hashed.sparkSession.sparkContext.broadcast(_repeated_places(hashed.select("key"), segments))

    @F.pandas_udf("boolean")
    def may_be_repeated(column: pd.Series) -> pd.Series:
        keys, bits = column.to_numpy(np.int64).view(np.uint64), spread.value
        places = _places(keys)
        hit = bits[_segments(keys, segments)[:, None], places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1
        return pd.Series(hit.all(1))

    return hashed.withColumn("repeated", may_be_repeated("key"))


def find_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, keep_id, group_size, kept, text_sha256`` per row of ``docs``.

    Texts are equal if they are identical without their white space; a null text counts as empty.  Of equal texts the
    longest as written stays, then the one with the least key, a null key coming last.  Of rows that are equal in all
    of this one stays.  ``text_sha256`` is the hash of the text without white space.
    """
    written = F.coalesce(F.col(text), F.lit(""))
    hashed = stored(docs.select(
        F.col(key).alias("id"), F.char_length(written).alias("length"),
        F.unhex(F.sha2(F.translate(written, WHITE_SPACE, ""), 256)).alias("content"),
    ).withColumn("key", F.xxhash64("content")).withColumn("row", F.monotonically_increasing_id()), "text-hashes")
    segments = max(1, math.ceil(hashed.count() / TEXTS))
    rounds = math.ceil(segments / SEGMENTS)
    tested = reduce(DataFrame.union, [
        stored(_tested(hashed.where(F.pmod("key", F.lit(rounds)) == n), math.ceil(segments / rounds)), "tested-texts")
        for n in range(rounds)])
    alone = tested.where("not repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "content")
    return alone.union(_grouped(tested.where("repeated"))).select(
        F.col("id").alias(key), "keep_id", "group_size", "kept", F.lower(F.hex("content")).alias("text_sha256"))


def _grouped(rows: DataFrame) -> DataFrame:
    """Every row beside the row of its group that stays.

    A group with a thousandth of the rows or more is joined by broadcast, so its rows stay where they are.  There are a
    thousand such groups at most.  The rows of all others are dealt out by their content.
    """
    first = F.min_by(F.struct("id", "row"), F.struct(-F.col("length"), F.col("id").isNull(), "id", "row"))
    groups = stored(rows.groupBy("content").agg(F.count("*").alias("group_size"), first.alias("first")), "copy-groups")
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    is_large = F.col("group_size") * LARGE >= total
    large = F.broadcast(groups.where(is_large))
    joined = rows.join(large, "content").union(rows.join(large, "content", "left_anti").join(groups.where(~is_large), "content"))
    return joined.select("id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"),
                         "content")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies that ``find_copies`` finds.

    Of rows that share a ``doc_id``, all stay or all go, and rows without one stay.
    """
    found = stored(find_copies(docs), "copies")
    stay = found.where("kept").select("doc_id")
    gone = found.where("not kept").select("doc_id").join(stay, "doc_id", "left_anti").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of it that stays."""
    return find_copies(read_table(spark, folder, "documents"))
