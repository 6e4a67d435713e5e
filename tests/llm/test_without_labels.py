"""The quality stage without anything to learn from."""

import corpus_pipeline


def test_all_documents_stay_without_labels(spark, odd_docs, tmp_path):
    labels = spark.createDataFrame([(2, None), (4, None), (777, 0)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good_text(spark, odd_docs, str(tmp_path)).count() == odd_docs.count()
