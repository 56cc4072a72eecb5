import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars int, spans string, `row` int"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, lang, source); two more columns have names that operators use too."""
    def make(rows):
        full = [(*r, *("en", "s1")[len(r) - 2:])[:4] if len(r) < 4 else r for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or ""), "kept", 7) for r in full], DOCUMENT).repartition(3)
    return make
