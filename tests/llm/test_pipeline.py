import corpus_pipeline
from hazewatch.llm.tables import stored


def test_stages_on_odd_documents(spark, docs, tmp_path):
    tables = str(tmp_path)
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    current, before = docs, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stored(stage(spark, current, tables), "stage")
        assert current.dtypes == docs.dtypes, name
        if name != "source mix":
            assert current.count() <= before
            before = current.count()
    packed = corpus_pipeline.run(spark, tables).collect()
    assert packed and {r.doc_id for r in packed} == {r.doc_id for r in current.collect()}
