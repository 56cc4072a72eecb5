"""From crawled documents to a training mixture: the corpus goes through the stages below, each on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestar.llm import decontamination, language, mixing, secrets, similar_texts
from quotestar.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in which no language is found."""
    return language.with_known_language(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near copies."""
    return similar_texts.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that quote a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a marker."""
    return secrets.redact_secrets(docs)


def weigh_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the rate at which the mixture takes each document."""
    return mixing.with_rates(docs, mixing.labelled_domains(docs, read_table(spark, sf_dir, "labels")))


STAGES = [
    ("known languages", keep_known_languages),
    ("one of similar texts", keep_one_of_similar),
    ("no benchmark passages", drop_benchmark_passages),
    ("no secrets", redact_secrets),
    ("mixture", weigh_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture made from the documents in ``sf_dir``; every stage's result is written before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
