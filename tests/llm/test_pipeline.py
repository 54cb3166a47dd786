import corpus_pipeline
from rillet.llm.tables import saved


def test_stages_keep_the_columns_and_drop_rows_for_their_reason(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before, texts = docs, None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, before, odd), "stage")
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= before.count(), name
        before = after
        if name == "exact duplicates":
            texts = [r.text or "" for r in after.collect()]
            assert len(texts) == len(set(texts))
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == [*docs.columns, "ids", "round_trip"]
    assert out.count() == before.count() and out.filter("not round_trip").count() == 0


def test_no_documents(spark, odd):
    none = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert saved(stage(spark, none, odd), "stage").count() == 0
