"""How filters of a corpus interact: what each removes in every order in which they could be applied.

Documents are counted by the set of filters that they fail.  A Gray-code walk then visits every
subset of filters by switching one filter at a time.  For each set of failures it keeps how many of
its filters are switched on, and the survivors change by those sets alone whose number becomes or
ceases to be zero.  The survivors of all subsets are stored, and every step of every order is the
difference of two of them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.tables import read_table, stored

LEAST_WORDS = 50
#: In percent: distinct words of all words, capital letters of all characters.
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "[#$%&*|]"
#: What is counted in each set of failures.
COUNTED = ["documents", "good", "toxic"]

_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text is too short (A), repeats its words (B), is in capitals (C) or has symbols (D)."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
    characters = F.char_length(text)
    capitals = characters - F.char_length(F.translate(text, CAPITALS, ""))
    return {"A": F.size(words) < LEAST_WORDS, "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
            "C": 100 * capitals > MOST_CAPITALS * characters, "D": text.rlike(SYMBOLS)}


def _survivors(cells: np.ndarray) -> np.ndarray:
    """Survivors of every subset of filters, from ``cells`` (parts, sets of failures, counts)."""
    subsets = cells.shape[1]
    active = np.zeros(subsets, np.int64)
    running = cells.sum(1)
    states = np.empty_like(cells)
    states[:, 0] = running
    subset = 0
    for n in range(1, subsets):
        toggled = n & -n
        failing = (np.arange(subsets) & toggled) > 0
        subset ^= toggled
        if subset & toggled:
            running = running - cells[:, failing & (active == 0)].sum(1)
            active[failing] += 1
        else:
            active[failing] -= 1
            running = running + cells[:, failing & (active == 0)].sum(1)
        states[:, subset] = running
    return states


def _steps(cells: np.ndarray, names: str) -> pd.DataFrame:
    """Every step of every order of the filters ``names``, for all parts of ``cells``."""
    states = _survivors(cells)
    failing = [cells[:, [s for s in range(1 << len(names)) if s >> f & 1], 0].sum(1) for f in range(len(names))]
    out, total = [], {f: 0 for f in range(len(names))}
    for order in itertools.permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            lost = states[:, before] - states[:, after]
            total[f] = total[f] + lost[:, 0]
            out.append(("".join(names[i] for i in order), step, f, states[:, after, 0], lost[:, 0], failing[f] - lost[:, 0],
                        cells[:, 1 << f, 0], lost[:, 1], lost[:, 2]))
            before = after
    parts = len(cells)
    columns = {"filter_order": np.repeat([o[0] for o in out], parts), "step": np.repeat([o[1] for o in out], parts)}
    for at, name in enumerate(["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"], 3):
        columns[name] = np.concatenate([o[at] for o in out])
    return pd.DataFrame(columns | {"shapley": np.concatenate([total[o[2]] for o in out])})


def audit(cells: DataFrame, names: str) -> DataFrame:
    """Every order of the filters ``names`` (a letter each), applied step by step, for every part.

    ``cells`` has ``part, failed`` and the counts ``documents, good, toxic`` of the documents that fail exactly the
    filters whose bits are set in ``failed``.  There are n! orders, so five filters give 600 rows a part.  ``shapley`` is
    what a filter removes in all orders together.
    """
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTED)).alias("cells"))

    def walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 100):
                rows = batch.iloc[begin:begin + 100]
                full = np.zeros((len(rows), 1 << len(names), len(COUNTED)), np.int64)
                for at, part in enumerate(rows["cells"]):
                    for cell in part:
                        full[at, cell["failed"]] = [cell[c] for c in COUNTED]
                steps = _steps(full, names)
                steps.insert(0, "part", np.tile(rows["part"].to_numpy(), math.factorial(len(names)) * len(names)))
                yield steps

    return by_part.mapInPandas(walked, _STEPS)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents of every source by the filters they fail.

    Bits 0 to 3 of ``failed`` are the filters A to D of ``text_failures``.  Bit 4 is E: a smaller ``doc_id`` has the same
    text.  A null text counts as empty and a null source as an empty name.  A document without ``doc_id`` has no smaller one.
    A document is good or toxic if any label of its ``doc_id`` says so.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(text_failures(text).values())), F.lit(0))
    rows = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), bits.alias("failed"),
                              F.unhex(F.sha2(text, 256)).alias("content")), "failed-filters")
    firsts = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    flags = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (rows.join(firsts, ["doc_id", "content"], "left").join(flags, "doc_id", "left")
            .groupBy("part", (F.col("failed") + F.when(copied, 16).otherwise(0)).alias("failed"))
            .agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of the five filters over all documents, by source."""
    return audit(failure_cells(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")), "ABCDE")
