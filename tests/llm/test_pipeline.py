"""The corpus pipeline, stage by stage, over the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        kept = spark.read.parquet(str(tmp_path / str(i)))
        ids = {r.doc_id for r in kept.select("doc_id").distinct().collect()}
        assert ids and ids <= {r.doc_id for r in docs.select("doc_id").collect()}
        seen.append(len(ids))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert kept.columns == columns and kept.count() == len(ids)
            docs = kept
    rules, classifier, lines, copies, packed = seen
    assert rules >= classifier == lines > copies == packed
    assert kept.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
