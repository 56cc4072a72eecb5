"""Joining texts whose sets of five-word shingles are alike, by the counts of their shingle groups.

Every set is described by a vector that counts its shingles per hash group.  Two sets share
at most the sum of the smaller counts, so a tree over these vectors rules out most pairs
before the sets themselves are compared.  Texts meet in the search when they share one of
their least shingle hashes, as all alike texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import hashing
from quotestar.llm.blocks import paired_parts
from quotestar.llm.components import connected_components
from quotestar.llm.tables import read_table, stored

WORDS = 5
#: Least hashes of a set under which it is searched.  Each is shared with a chance of 3 in 4 or more by texts that link, so
#: a linked pair that shares 8 or fewer of 32 comes up less than once in 100 million pairs.
KEYS = 32
SPARE_KEYS = 8
#: A hash that more texts have is common, as in a passage that many quote.  Texts with few common hashes are searched
#: by their others alone, of which they share some with every text they link to.  In a short text few are less than
#: three quarters of its hashes, since a link may rest on that many.
COMMON = 500
#: Hash groups that shingles are counted in, and vectors under one leaf of the tree.
GROUPS = 128
LEAF = 16
PART = 1_000
ROWS = 4_000
#: So many wanted sets are named to every task, at about 20 bytes each.
FEW_SETS = 4_000_000


@cache
def _bytes() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: the code of its lower-case form, and whether it is white space."""
    lower = np.arange(256)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return hashing.byte_codes()[lower], space


def shingle_hashes(text: str) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a text with fewer words is one shingle, one without has none."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    codes, space = _bytes()
    edges = np.flatnonzero(np.diff(space[raw].view(np.int8), prepend=1, append=1))
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return np.zeros(0, np.uint64)
    words = hashing.stretches(hashing.running_sums(codes[raw]), begin, end)
    n = max(1, len(words) - WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        total = total * hashing.BASE + words[i:i + n]
    return np.unique(hashing.mixed(total + np.uint64(min(WORDS, len(words)))))


_SET = "n bigint, same binary, keys array<bigint>, counts binary, shingles binary"


def _described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        out = []
        for text in texts:
            hashes = shingle_hashes(text or "")
            counts = np.bincount((hashes & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
            same = np.array([hashes.sum(), hashing.mixed(hashes ^ hashing.BASE).sum(), len(hashes)], np.uint64)
            out.append((len(hashes), same.tobytes(), hashes[:KEYS].view(np.int64),
                        counts.astype(np.uint32 if counts.max() > 0xFFFF else np.uint16).tobytes(),
                        np.sort((hashes >> np.uint64(16)).astype(np.uint32)).tobytes()))
        yield pd.DataFrame(out, columns=["n", "same", "keys", "counts", "shingles"])


def _alike(shared: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets of sizes a and b with so many shared members have a similarity of 0.75."""
    return 100 * shared >= 75 * (a + b - shared)


def _shared(a: bytes, b: bytes) -> int:
    both = np.concatenate((np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)))
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _search(counts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every vector, the later ones that the sums of smaller counts leave possible.

    The tree packs vectors of like size and like first counts in leaves, each with its largest
    counts and its range of sizes.
    """
    order = np.lexsort((counts[:, 1], counts[:, 0], (np.log(sizes) * 8).astype(int)))
    counts, sizes = counts[order], sizes[order]
    starts = np.arange(0, len(sizes), LEAF)
    largest, least = np.maximum.reduceat(counts, starts), np.minimum.reduceat(sizes, starts)
    for i in range(len(sizes) - 1):
        first = (i + 1) // LEAF
        leaves = first + np.flatnonzero(_alike(np.minimum(largest[first:], counts[i]).sum(1), sizes[i], least[first:]))
        near = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        near = near[(near > i) & (near < len(sizes))]
        near = near[_alike(np.minimum(counts[near], counts[i]).sum(1), sizes[i], sizes[near])]
        if len(near):
            yield order[i], order[near]


def _candidates(m: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Possible links of one block between members that are not yet in one component."""
    counts = np.stack([np.frombuffer(c, np.uint16 if len(c) == 2 * GROUPS else np.uint32) for c in m["counts"]]).astype(np.int32)
    component, own, within = m["component"].to_numpy(), m["own"].to_numpy(), bool(m["within"].iloc[0])
    for i, near in _search(counts, m["n"].to_numpy()):
        near = near[(component[near] != component[i]) & (within | (own[near] != own[i]))]
        if len(near):
            yield i, near


def _open_members(rows: pd.DataFrame) -> pd.DataFrame:
    """Members that may link with another component."""
    out = []
    for block, m in rows.groupby("block", sort=False):
        found = np.zeros(len(m), bool)
        for i, near in _candidates(m):
            found[i] = found[near] = True
        out.append(m.loc[found, ["block", "own", "within", "id", "component"]])
    return pd.concat(out)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links found by comparing the sets; members already joined through others are not compared again."""
    out = []
    for _, m in rows.groupby("block", sort=False):
        component, joined = m["component"].to_numpy().copy(), m["component"].to_numpy()
        ids, n, sets = m["id"].to_numpy(), m["n"].to_numpy(), m["shingles"].to_numpy()
        for i, near in _candidates(m):
            for j in near:
                if component[i] != component[j] and _alike(_shared(sets[i], sets[j]), n[i], n[j]):
                    component[component == component[j]] = component[i]
                    out.append((ids[i], ids[j]))
    return pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)


def _linked(n: pd.Series, shingles: pd.Series, near_n: pd.Series, near_shingles: pd.Series) -> pd.Series:
    return pd.Series([bool(_alike(_shared(s, t), a, b)) for a, s, b, t in zip(n, shingles, near_n, near_shingles)])


def _sets(described: DataFrame, wanted: DataFrame) -> DataFrame:
    """The sets that ``wanted`` names by ``same``, each once.  Sets of other texts drop out before any are dealt out."""
    named = stored(wanted.select(F.xxhash64("same").alias("name")).distinct(), "wanted-sets")
    if named.count() <= FEW_SETS:
        named = F.broadcast(named)
    return described.join(named, F.xxhash64("same") == F.col("name"), "left_semi").select(
        "same", "n", "counts", "shingles").dropDuplicates(["same"])


def link_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n_shingles, component_id`` per row of ``docs``: the size of its set and the least key reachable by links.

    Words are runs without white space, with A to Z in lower case.  Texts link if their sets of five-word shingles
    have a Jaccard similarity of 0.75 or more.  Null and empty texts and rows with a null key link with nothing.
    Equal sets are searched as one.  Sets are compared by 32-bit hashes of their shingles.
    """
    described = stored(docs.select(F.col(key).alias("id"), F.pandas_udf(_described, _SET)(F.col(text)).alias("d")).select("id", "d.*"), "shingles")
    distinct = stored(described.where("n > 0 and id is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys")), "distinct-sets")

    # Where texts meet: the hashes that several of them are searched under.
    under = distinct.select("same", "id", "n", F.explode("keys").alias("key"))
    shared = under.groupBy("key").agg(F.count("*").alias("texts"), F.min("id").alias("least")).where("texts > 1")
    # One row per text holds its meetings, KEYS at most, so that the common ones are judged together.
    meetings = under.join(shared, "key").groupBy("same", "id", "n").agg(
        F.collect_list(F.struct("key", "least", (F.col("texts") > COMMON).alias("common"))).alias("met"))
    common = F.size(F.filter("met", lambda m: m["common"]))
    crowded = (common > SPARE_KEYS) | (4 * common >= 3 * F.col("n"))
    met = stored(meetings.select("same", "id", "n", F.inline(F.filter("met", lambda m: ~m["common"] | crowded))).drop("common"), "meetings")

    # Most links: every text against the least text it meets most often.  Texts that meet seldom are left to the search below.
    best = (met.where("id != least").groupBy("same", "id", "n", "least").count()
            .where((F.col("count") > SPARE_KEYS) | (4 * F.col("count") > F.col("n")))
            .groupBy("same", "id").agg(F.max_by("least", F.struct("count", -F.col("least"))).alias("near")))
    near = distinct.select(F.col("id").alias("near"), F.col("same").alias("near_same"))
    best = stored(best.join(near, "near"), "nearest-texts")
    sets = _sets(described, best.select("same").union(best.select("near_same")))
    pairs = best.join(sets.select("same", "n", "shingles"), "same").join(
        sets.select(F.col("same").alias("near_same"), F.col("n").alias("near_n"), F.col("shingles").alias("near_shingles")),
        "near_same")
    links = stored(pairs.where(F.pandas_udf(_linked, "boolean")("n", "shingles", "near_n", "near_shingles")).select(
        F.col("id").alias("a"), F.col("near").alias("b")), "text-links")
    component = connected_components(links)

    # The other links: where texts of several components still meet.
    placed = (met.select("same", "id", "key").join(component, "id", "left")
              .select("same", "id", "key", F.coalesce("component_id", "id").alias("component")))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("key")
    blocks = paired_parts(placed.join(open_keys, "key"), ["key"], "same", PART).drop("key")
    counts = described.select("same", "n", "counts").dropDuplicates(["same"])
    blocks = stored(blocks.join(counts, "same"), "text-blocks")
    in_groups = lambda rows: rows.withColumn("group", F.pmod("block", F.lit(max(1, rows.count() // ROWS)))).groupBy("group")
    still = stored(in_groups(blocks).applyInPandas(
        _open_members, "block bigint, own bigint, within boolean, id bigint, component bigint"), "open-texts")
    still = still.join(distinct.select("id", "same"), "id")
    still = stored(still.join(_sets(described, still), "same"), "open-sets")
    more = stored(in_groups(still).applyInPandas(_links, "a bigint, b bigint"), "more-text-links")
    component = connected_components(links.union(more)) if not more.isEmpty() else component

    classes = distinct.join(component, "id", "left").select("same", F.coalesce("component_id", "id").alias("component_id"))
    return described.select("id", "n", "same").join(classes, "same", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def similar_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document."""
    return link_texts(read_table(spark, folder, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that link to a document with a smaller ``doc_id``, directly or through others.

    Of rows that share a ``doc_id``, all stay or all go.
    """
    later = stored(link_texts(docs).where("component_id != doc_id").select("doc_id").distinct(), "later-copies")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
