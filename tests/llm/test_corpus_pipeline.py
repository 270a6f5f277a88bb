import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = first = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.dtypes == first.dtypes, name
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() > counts[-1]


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
