"""Secret scanning: pattern matches, and long random-looking strings judged by who else holds them.

A string that few owners hold looks like a live credential.  One that many owners
hold in different texts is a copied example or a public identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.tables import read_table, stored

#: Kinds in their order at equal starts: (pattern, group whose length counts, least length).
PATTERNS = {
    "assign": (r"""(?=[AaPpSsTt])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Runs that may be credentials of no known form, before the test for mixed characters.
CANDIDATE = r"[A-Za-z0-9_+/-]{24,}"
OWNED = "owned"
LEAST_DISTINCT_CHARACTERS = 12
#: Owners or repositories that may hold a live credential in different texts.
MOST_HOLDERS = 5
REDACTED = "[REDACTED]"

_SPAN = "array<struct<start:bigint,kind_order:int,kind:string,end:bigint,value:string>>"


def _matches(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points, end exclusive.

    The pieces between the matches and the matches themselves add up to the text,
    so running sums of their lengths are the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    widths = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                        lambda gap, hit: F.struct(F.length(gap).cast("long").alias("gap"),
                                                  F.length(hit).cast("long").alias("hit")))
    starts = F.aggregate(
        widths, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts")),
        lambda acc, w: F.struct((acc["at"] + w["gap"] + w["hit"]).alias("at"),
                                F.concat(acc["starts"], F.array(acc["at"] + w["gap"])).alias("starts")),
        lambda acc: acc["starts"])
    spans = F.zip_with(starts, found, lambda start, hit: F.struct(
        start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
        (start + F.length(hit)).alias("end"),
        (F.regexp_extract(hit, pattern, group) if group else hit).alias("value")))
    kept = F.filter(spans, lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), kept).otherwise(F.array()).cast(_SPAN)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")


def find_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id",
                 key: str = "doc_id", most_holders: int = MOST_HOLDERS) -> DataFrame:
    """One row per row of ``docs``: its key, ``base`` and ``added`` spans, and how many are specific to few owners.

    ``base`` are the pattern matches.  ``added`` are other random-looking strings
    that at most ``most_holders`` different texts, owners or repositories hold in the whole table,
    so copies of one text never make a string widely held.  ``n_owner_specific``
    and ``n_widely_held`` count the distinct values of both by the same test.  Null text
    is empty; a null owner or repository counts as none, so a value held
    only there counts as owner-specific.  Repeated rows each get their own result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[_matches(body, kind, i, *rule) for i, (kind, rule) in enumerate(PATTERNS.items())])
    loose = F.filter(
        _matches(body, OWNED, len(PATTERNS), CANDIDATE, 0, 24),
        lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
        & (F.size(F.array_distinct(F.split(s["value"], ""))) >= LEAST_DISTINCT_CHARACTERS))
    scanned = stored(
        docs.select(F.col(key).alias("key"), F.col(owner).cast("string").alias("owner"),
                    F.col(repository).cast("string").alias("repository"), F.xxhash64(body).alias("text"), base.alias("base"), loose.alias("loose"))
        .withColumn("loose", F.filter("loose", lambda s: ~F.exists(
            "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
        .withColumn("row_id", F.monotonically_increasing_id()), "secret-spans")
    held = (scanned.where("size(base) + size(loose) > 0")
            .select("row_id", "owner", "repository", "text", F.explode(F.concat("base", "loose")).alias("span"))
            .withColumn("hash", F.sha2("span.value", 256)))
    spread = held.groupBy("hash").agg(
        F.count_distinct("text").alias("texts"), F.count_distinct("owner").alias("owners"),
        F.count_distinct("repository").alias("repositories"))
    judged = (held.join(spread, "hash").withColumn("live", F.least("texts", "owners", "repositories") <= most_holders)
              .groupBy("row_id").agg(
                  F.collect_list(F.when(F.col("live") & (F.col("span.kind") == OWNED), F.col("span"))).alias("added"),
                  F.count_distinct(F.when(F.col("live"), F.col("hash"))).alias("n_owner_specific"),
                  F.count_distinct(F.when(~F.col("live"), F.col("hash"))).alias("n_widely_held"),
                  F.max(F.least("texts", "repositories")).alias("most_repositories")))
    return scanned.join(judged, "row_id", "left").select(
        F.col("key").alias(key), "base", F.coalesce("added", F.array().cast(_SPAN)).alias("added"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_owner_specific", "n_widely_held", "most_repositories")])


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern matches and all spans as ``kind:start:end``."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in PATTERNS], F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.concat("base", "added")).alias("spans"), "n_owner_specific", "n_widely_held", "most_repositories")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every found secret replaced by a marker, and ``n_chars`` counted anew where text changed.

    Rows that share a key get the spans of all of them, at most hiding more text.
    Rows with a null key pass unchanged, as nothing can be attached to them.
    """
    spans = stored(find_secrets(docs).where("size(base) + size(added) > 0").groupBy("doc_id").agg(
        F.array_sort(F.flatten(F.collect_list(F.concat("base", "added")))).alias("secret spans")), "redactions")
    pieces = F.aggregate(
        "secret spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(
                acc["out"], F.substring("text", acc["at"].cast("int") + 1, (s["start"] - acc["at"]).cast("int")),
                F.lit(REDACTED))).otherwise(acc["out"]).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring("text", acc["at"].cast("int") + 1, F.length("text"))))
    changed = F.col("secret spans").isNotNull() & F.col("text").isNotNull()
    return (docs.join(spans, "doc_id", "left")
            .withColumn("text", F.when(changed, pieces).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                        .cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))
