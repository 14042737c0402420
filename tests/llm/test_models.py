"""Toxicity and quality models: held-out accuracy on the labelled documents, and odd rows."""

from pyspark.sql import functions as F

from runnel.llm.common import read
from runnel.llm.quality_model import learn_quality, quality_score, score_documents
from runnel.llm.toxicity import THRESHOLD, learn_toxicity, toxicity


def test_toxicity_of_texts_that_training_has_not_seen(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = read(spark, root, "documents", ["doc_id", "text"]), read(spark, root, "labels", ["doc_id", "toxic"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    chain = learn_toxicity(docs, labels.where(~held_out))
    rated = docs.join(labels.where(held_out), "doc_id").select("toxic", toxicity(F.col("text"), chain)["toxic"].alias("p"))
    hits, misses, wrong = rated.agg(*[F.expr(f"count_if(toxic = {toxic} AND p {side} {THRESHOLD})")
                                      for toxic, side in ((1, ">="), (1, "<"), (0, ">="))]).first()
    assert hits > 5 * misses and wrong < 0.05 * hits, (hits, misses, wrong)


def test_quality_of_held_out_texts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = read(spark, root, "labels", ["doc_id", "quality"]).dropna()
    rows = score_documents(spark, root).where("held_out").join(labels, "doc_id")
    right, n = rows.agg(F.expr("count_if(predicted = quality)"), F.count("*")).first()
    assert right > 0.97 * n


def test_odd_rows_and_no_labels(docs, no_docs):
    none = docs.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    for labels in (none.limit(0), none):
        chain, model = learn_toxicity(docs, labels), learn_quality(docs, labels)
        found = docs.select(toxicity(F.col("text"), chain)["toxic"].alias("t"), quality_score(F.col("text"), model).alias("q"))
        assert found.where("t BETWEEN 0 AND 1 AND q BETWEEN 0 AND 1").count() == docs.count()
    assert no_docs.select(toxicity(F.col("text"), chain)).count() == 0
