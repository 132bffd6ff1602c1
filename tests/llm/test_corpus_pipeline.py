from pyspark.sql import functions as F

import corpus_pipeline as C


def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = "A plain sentence of ten different words stands here alone today."
    # Made-up rows: null and empty texts, a null id, a repeated row, and one with a made-up address.
    odd = spark.createDataFrame([(None, text, None, None, None), (90001, None, "en", "s", 0), (90002, "", "en", "s", 0), (90003, "Write to ann@mail.example.com about it. " + text, "en", "s", 9),
                                 (90003, "Write to ann@mail.example.com about it. " + text, "en", "s", 9)], docs.schema)
    rows = docs.unionByName(odd).withColumn("class_id", F.lit("x")).withColumn("removed_lines", F.lit("y"))
    for name, stage in C.STAGES[:-1]:
        out = stage(spark, rows, folder)
        assert out.columns == rows.columns, name
        assert {tuple(r) for r in out.select("class_id", "removed_lines").distinct().collect()} == {("x", "y")}, name
        assert 0 < out.count() <= rows.count(), name
        assert stage(spark, rows.limit(0), folder).count() == 0, name
    assert not C.personal_data(spark, odd, folder).where("text like '%@%'").count()
    assert C.STAGES[-1][1](spark, rows, folder).select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()


def test_clean_documents_pass_and_copies_go(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = C.run(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = docs.groupBy("text").agg(F.min("doc_id").alias("doc_id")).join(labels, "doc_id")
    kept = first.join(out.select("doc_id").distinct().withColumn("kept", F.lit(1)), "doc_id", "left").groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0)))).collect()
    share = dict(map(tuple, kept))
    assert share[1] > 0.9 and share[0] < 0.1
