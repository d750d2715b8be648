"""Every corpus operator and stage over made-up odd rows: nulls in any column, repeats, ties and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from grantscope.llm import decontamination, mixture, page_text, quality, repeats, url_filter

ITEM = " ".join(f"question{i}" for i in range(30))
CLEAN = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"term{i}" for i in range(70))
#: doc_id, text, lang, source, n_chars, and columns named like those that the operators make.
ROWS = [
    (1, CLEAN, "en", "a", 1), (1, CLEAN, "en", "a", 1), (2, CLEAN, None, None, None), (3, None, "en", "a", 0), (4, "", "de", None, 0),
    (5, ITEM, "en", "b", 9), (None, OTHER, "en", "b", 9), (None, None, None, None, None), (6, " \n", "en", "b", 2), (7, OTHER + " end", "en", "a", 9),
]
CLASHING = ["name", "size", "taken", "copies", "label", "score", "print", "root", "component_id", "findings", "key", "ranges", "row"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return rows.withColumns({name: F.lit("x") for name in CLASHING})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(1, 0, 0), (5, 1, None), (None, 1, 1), (7, None, 0), (7, None, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, ITEM), (None, ITEM), (None, None), (3, ""), (1, ITEM)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_repeats_of_texts_without_id_are_removed(docs):
    removed = {(r.doc_id, r.n_bytes): r.n_removed for r in repeats.remove_repeats(docs).collect()}
    assert removed[None, len(OTHER)] == len(OTHER) == removed[7, len(OTHER) + 4]


def test_page_operators(spark):
    rows = [(1, None, None), (None, "http://a.net/x", "<p>a"), (None, "http://a.net/x", "<p>a"), (2, "", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumns({n: F.lit("x") for n in ("host", "text", "key", "rule")})
    for operator in (page_text.extract_text, url_filter.judge_urls):
        assert operator(pages).count() == len(rows) and operator(pages.limit(0)).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages(spark, docs, folder, name, stage):
    kept = stage(spark, docs, folder)
    assert set(docs.columns) <= set(kept.columns) and len(set(kept.columns)) == len(kept.columns)
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    every = sorted((r[0] for r in ROWS), key=str)
    expected = {
        "near_duplicates": [1, 3, 4, 5, 6, 7, None, None], "decontamination": [i for i in every if i != 5],
    }
    if name == "mixture":
        assert set(ids) <= {1, 2, 5, 7, None} and len(ids) <= 6
    else:
        assert ids == expected.get(name, every)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_unique_texts_stay_when_a_copy_shares_their_id(spark):
    # Made-up sources that each count from 0.
    copied, unique, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("copied", "unique", "other"))
    rows = [(0, copied), (1, other), (1, copied), (2, copied), (2, unique), (2, unique)]
    kept = corpus_pipeline.remove_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, copied), (1, other), (2, unique)]
