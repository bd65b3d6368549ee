import pytest

import corpus_pipeline


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns


def test_each_text_is_judged_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert plan_of(corpus_pipeline.keep_good(spark, docs, sf0001)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stages_take_odd_and_empty_tables(spark, sf0001, number):
    """Made-up rows: NULLs, repeats, a long text, and columns named like the results."""
    rows = [(1, "A text.", "en", "web"), (1, "A text.", "en", "web"), (None, None, None, None), (2, "", "de", None), (3, "word " * 50_000, "en", "web"), (4, "\u00b2 \u00bd", "en", "web")]
    schema = "doc_id long, text string, lang string, source string, mix int, site_quality string, `a.b` int, fingerprint int"
    docs = spark.createDataFrame([(*r, 7, "own", 8, 9) for r in rows], schema)
    name, stage = corpus_pipeline.STAGES[number]
    kept = stage(spark, docs, sf0001)
    found = kept.collect()
    if name != "packing":
        assert kept.columns == docs.columns
        assert all(tuple(r)[4:] == (7, "own", 8, 9) for r in found)
    else:
        assert {r["doc_id"] for r in found} == {1, 2, 3, 4, None}
    assert stage(spark, docs.limit(0), sf0001).count() == 0
