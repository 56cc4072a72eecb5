"""Finding benchmark passages in training text by spaced seeds.

A seed reads the words at the marked places of a short mask and ignores the
rest, so a passage with some words replaced still shares seeds with its original.
Seeds of documents and benchmark items are joined by hash, and the words
around every hit are then compared one by one.  Items too short for a seed are looked
up whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.tables import read_table, stored

#: Places of a seed that count; all masks span the same number of words.
MASKS = ("11101100111", "11011011011")
SPAN = len(MASKS[0])
#: Words compared on either side of a hit, and the share of them that must agree.
FLANK = 4
LEAST_AGREEING = 0.75
#: Shorter items may be everyday phrases, so they must stand as a sentence or line of their own.
PHRASE = 4


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(words: str, at: str) -> Column:
    """One hash per mask of the words under it, from position ``at``."""
    return F.array(*[F.xxhash64(F.lit(m), *[F.get(words, F.col(at) + i) for i, c in enumerate(mask) if c == "1"])
                     for m, mask in enumerate(MASKS)])


def _seeded(rows: DataFrame, *keys: str) -> DataFrame:
    places = F.sequence(F.lit(0), F.size("words") - SPAN)
    return (rows.where(F.size("words") >= SPAN).select(*keys, "words", F.explode(places).alias("at"))
            .select(*keys, "at", F.explode(_seeds("words", "at")).alias("seed")))


def _whole_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Where items shorter than a seed stand whole in a text; None if there are no such items."""
    items = items.where(F.size("words") < SPAN).select("item", "item_id", F.col("words").alias("item_words"))
    lengths = [n for n, in items.select(F.size("item_words")).distinct().collect()]  # below SPAN, so they are few
    if not lengths:
        return None
    texts = docs.where("doc_id is not null").select("doc_id", F.lower("text").alias("text"), _words(F.col("text")).alias("words"))
    places = (texts.select("doc_id", "words", F.explode(F.array(*map(F.lit, lengths))).alias("n"))
              .where(F.size("words") >= F.col("n"))
              .select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.size("words") - F.col("n")), lambda at: F.struct(
                  at.alias("at"), F.xxhash64(F.slice("words", at + 1, F.col("n"))).alias("item")))).alias("place"))
              .select("doc_id", "place.*"))
    found = stored(places.join(items, "item").groupBy("doc_id", "item_id", "item_words").agg(F.min("at").alias("doc_word")),
                   "whole-items")
    alone = F.concat(F.lit(r"(?:^|[.!?:;\n])[^\p{L}\p{N}.!?:;\n]*+"), F.array_join("item_words", r"[^\p{L}\p{N}]+"),
                     F.lit(r"[^\p{L}\p{N}.!?:;\n]*+(?:[.!?:;\n]|$)"))
    phrases = (found.where(F.size("item_words") < PHRASE).join(texts.select("doc_id", "text"), "doc_id")
               .where(F.rlike("text", alone)).select(*found.columns).distinct())
    return found.where(F.size("item_words") >= PHRASE).union(phrases).select(
        "doc_id", "item_id", "doc_word", F.lit(0).alias("item_word"), F.lit(1.0).alias("agreement"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_agreeing: float = LEAST_AGREEING) -> DataFrame:
    """One row per document and benchmark item that share a passage: ``doc_id, item_id, doc_word, item_word, agreement``.

    Words are runs of letters and digits in lower case.  The two positions are
    where the best agreeing stretch starts.  A passage is shared if enough of its words
    agree, or 11 words in a row.  Items under 11 words must stand whole in the text, those under
    4 as a sentence or line of their own.  Empty and null texts and items match nothing.  Equal items
    count as one with the least ``item_id``.  Documents with a null ``doc_id`` are left out.
    """
    items = (benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
             .groupBy("words").agg(F.min("item_id").alias("item_id")).withColumn("item", F.xxhash64("words")))
    texts = docs.where("doc_id is not null").select("doc_id", _words(F.col("text")).alias("words"))
    known = _seeded(items, "item").groupBy("seed", "item").agg(F.collect_set("at").alias("item_places"))
    hits = (_seeded(texts, "doc_id").join(known, "seed")
            .select("doc_id", "item", "at", F.explode("item_places").alias("item_at"))
            .groupBy("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.collect_set("item_at").alias("item_places")))
    hits = stored(hits.groupBy("doc_id").agg(F.collect_list(F.struct("item", "shift", "item_places")).alias("hits")),
                  "benchmark-hits")
    compared = (texts.join(hits, "doc_id").select("doc_id", "words", F.explode("hits").alias("hit"))
                .select("doc_id", "words", "hit.item", "hit.shift", F.explode("hit.item_places").alias("item_at"))
                .join(items.select("item", "item_id", F.col("words").alias("item_words")), "item"))
    first = F.greatest(F.col("item_at") - FLANK, F.lit(0), -F.col("shift"))
    last = F.least(F.col("item_at") + SPAN + FLANK, F.size("item_words"), F.size("words") - F.col("shift")) - 1
    agree = lambda i: F.get("words", i + F.col("shift")) == F.get("item_words", i)
    agreeing = F.size(F.filter(F.sequence(first, last), agree))
    unbroken = F.forall(F.sequence(F.col("item_at"), F.col("item_at") + SPAN - 1), agree)
    passages = (compared.select("doc_id", "item_id", first.alias("item_word"), (first + F.col("shift")).alias("doc_word"),
                            (agreeing / (last - first + 1)).alias("agreement"), unbroken.alias("unbroken"))
            .where((F.col("agreement") >= least_agreeing) | F.col("unbroken"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("agreement", -F.col("doc_word"), -F.col("item_word"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("doc_word"), (-F.col("best.col3")).alias("item_word"),
                    F.col("best.agreement").alias("agreement")))
    whole = _whole_items(docs, items)
    return passages if whole is None else passages.union(whole)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; those with a null ``doc_id`` stay."""
    found = stored(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
