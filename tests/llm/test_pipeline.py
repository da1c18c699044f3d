"""The stages of the corpus pipeline keep all columns and take odd tables."""

import pytest

import corpus_pipeline

CLASHING = ["size", "share", "shard", "copies", "doc", "terms", "toxic", "component_id", "slot", "p1", "_id"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (2, 1, 1), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six seven"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage(spark, tables, name, stage):
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    texts = [None, "", "plain words", "plain words", "x " * 50_000, "One two three four five six seven!"]
    rows = [(i, text, None, "s" if i % 2 else None, None, *CLASHING) for i, text in enumerate(texts)] + [(None, *[None] * (4 + len(CLASHING)))]
    docs = spark.createDataFrame(rows + rows[2:3], schema)
    for df in (docs, docs.limit(0)):
        found = stage(spark, df, tables)
        assert sorted(found.columns) == sorted(docs.columns)
        assert found.count() <= 3 * df.count()
    assert {r[0] for r in stage(spark, docs, tables).select("doc_id").collect()} <= {r[0] for r in rows}
