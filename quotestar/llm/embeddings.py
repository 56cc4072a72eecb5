"""Near-duplicate vectors by random-hyperplane hashing and exact cosine.

The signs of a vector's products with random hyperplanes give its bucket in several
tables.  Vectors that share a bucket in any table are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.blocks import paired_parts
from quotestar.llm.components import connected_components
from quotestar.llm.tables import read_table, stored

LEAST_COSINE = 0.98
#: With buckets of up to 24 signs, 40 tables miss a pair at the least cosine less than once in 4,000 times.
TABLES = 40
#: Members of a bucket compared at once; larger buckets are split in parts and every two parts compared.
PART = 1_000
#: Rows that one call of the comparison handles on average.
ROWS = 8_000
SEED = 20


def _signs(dimensions: int, bits: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((dimensions, TABLES * bits))


def _first_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least index that each of ``n`` members reaches by the links ``a``-``b``."""
    reach = np.arange(n)
    while True:
        least = np.minimum(reach[a], reach[b])
        now = reach.copy()
        np.minimum.at(now, a, least)
        np.minimum.at(now, b, least)
        now = now[now]
        if (now == reach).all():
            return reach
        reach = now


def near_duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Only vectors of equal label and equal length are compared.  A null label, and a vector that is null, empty, zero or
    has null or non-finite parts, links with nothing.  Equal vectors are compared as one and counted one by one.
    """
    floats = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.coalesce(F.forall(floats, lambda x: F.abs(x) < float("inf")), F.lit(False))
              & F.coalesce(F.exists(floats, lambda x: x != 0), F.lit(False)))
    keyed = vectors.select("vec_id", "label", "embedding", F.when(usable, F.concat_ws(
        "-", F.xxhash64(F.lit(1), "label", "embedding"), F.xxhash64("embedding", "label", F.lit(2)))).alias("same"))
    distinct = stored(keyed.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").cast("array<double>").alias("vector")), "vectors")
    bits = min(24, max(6, math.ceil(math.log2(distinct.count() + 1))))

    @F.pandas_udf("array<int>")
    def buckets(column: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(column), dtype=object)
        for size, rows in column.groupby(column.map(len)):
            x = np.stack(rows.to_numpy())
            x = x / np.abs(x).max(1, keepdims=True)
            signs = ((x @ _signs(size, bits)) > 0).reshape(len(x), TABLES, bits)
            found = (signs * (1 << np.arange(bits))).sum(2).astype(np.int32)
            for at, row in zip(rows.index, found):
                out[at] = row
        return out

    hashed = stored(distinct.select("same", "id", "copies", "label", "vector", buckets("vector").alias("buckets")),
                    "hashed-vectors")
    places = hashed.select("same", F.struct("label", F.size("vector").alias("size")).alias("kind"),
                           F.posexplode("buckets").alias("nth", "bucket"))
    blocks = stored(paired_parts(places, ["kind", "nth", "bucket"], "same", PART)
                    .select("same", "nth", "own", "block", "within"), "vector-blocks")
    groups = max(1, blocks.count() // ROWS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, m in rows.groupby("block", sort=False):
            if len(m) < 2:
                continue
            x = np.stack(m["vector"].to_numpy())
            x = x / np.abs(x).max(1, keepdims=True)
            x /= np.sqrt((x * x).sum(1, keepdims=True))
            part, place = m["own"].to_numpy(), np.stack(m["buckets"].to_numpy())
            a, b = np.nonzero(np.triu(x @ x.T >= least_cosine, 1))
            if not m["within"].iloc[0]:
                a, b = a[part[a] != part[b]], b[part[a] != part[b]]
            if not len(a):
                continue
            ids, copies, nth = m["id"].to_numpy(), m["copies"].to_numpy(), m["nth"].iloc[0]
            new = np.concatenate([(place[a[i:i + 100_000], :nth] != place[b[i:i + 100_000], :nth]).all(1)
                                  for i in range(0, len(a), 100_000)])  # else counted in an earlier table
            n = np.bincount(a[new], copies[b[new]], len(m)) + np.bincount(b[new], copies[a[new]], len(m))
            linked = np.unique(np.concatenate((a, b)))
            out.append(pd.DataFrame({"id": ids[linked], "near": ids[_first_links(a, b, len(m))[linked]],
                                     "n": n[linked].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "near": [], "n": []}, dtype=np.int64)

    links = stored(blocks.join(hashed.select("same", "id", "copies", "vector", "buckets"), "same")
                   .withColumn("group", F.pmod("block", F.lit(groups))).groupBy("group")
                   .applyInPandas(compare, "id bigint, near bigint, n bigint"), "vector-links")
    components = connected_components(links, "id", "near")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    classes = (distinct.select("same", "id", "copies").join(counts, "id", "left").join(components, "id", "left")
               .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    return (keyed.select("vec_id", "same").join(classes, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
