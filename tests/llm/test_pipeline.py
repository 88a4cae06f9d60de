import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect_and_keep_clean_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    item = spark.read.parquet(f"{small_tables}/benchmark.parquet").first().text
    clean = "This made-up text is about rivers, bridges and the people who mend them every spring after the floods."
    secret = "Our made-up notes say token = 0123456789abcdef0123456789abcdef and then go on about gardens and bees."
    rows = [(9001, clean, "en", "x", 0), (9002, clean, "en", "x", 0), (9003, "12 34 !!", None, "x", 0), (9004, None, None, None, None),
            (9005, f"Copied from elsewhere: {item}", "en", "x", 0), (9006, secret, "en", "x", 0),
            (9007, "xq zzkq qqx vvw kkjq " * 3, "en", "x", 0)]
    docs = docs.unionByName(spark.createDataFrame(rows, docs.schema)).withColumns(
        {c: F.lit(1) for c in ("ids", "row", "found", "Score", "fits", "secrets")})
    left = docs
    for name, stage in corpus_pipeline.STAGES:
        before, left = left, stage(spark, left, small_tables).cache()
        if name != "pieces":
            assert left.columns == docs.columns, name
        assert left.count() <= before.count()
    texts = {r.doc_id: r.text for r in left.where("doc_id > 9000").collect()}
    assert set(texts) == {9001, 9006} and texts[9001] == clean and "0123" not in texts[9006]
    assert left.where("not decodes").count() == 0 and left.count() > 100


def test_one_of_each_group_stays_whatever_the_ids(spark):
    def text(topic):
        return " ".join(f"{topic}{k}" for k in range(60))

    rows = [(1, text("twice")), (1, text("twice")), (None, text("unnamed")), (None, text("unnamed")), (None, text("named")),
            (7, text("named")), (2, text("first")), (3, text("first")), (3, text("other")), (None, text("single"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.text.split("0")[0], r.doc_id) for r in left.collect()) == [
        ("first", 2), ("named", 7), ("other", 3), ("single", None), ("twice", 1), ("unnamed", None)]


def test_run_writes_every_stage(spark, small_tables):
    assert corpus_pipeline.run(spark, small_tables).where("n_ids > 0").count() > 100
