import os
import zlib

from trendscan.llm.quality import fit, good_documents, quality_scores, score


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = quality_scores(spark, folder).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    test = [(r.score, labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = [s for s, y, _ in test if y], [s for s, y, _ in test if not y]
    area = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    right = sum(p == y for _, y, p in test) / len(test)
    print("area", area, "accuracy", right, "good kept", sum(p for _, y, p in test if y) / len(good))
    assert area > 0.97 and right > 0.96


def test_odd_rows(spark):
    fine = "Some words make a plain sentence, and another one follows it. "
    rows = [(i, fine * (i % 5 + 1), "x") for i in range(40)] + [(100 + i, "BUY!!! NOW!!! $$$ " * (i % 5 + 1), "x") for i in range(40)]
    rows += [(200, None, "x"), (201, "", "x"), (202, fine * 20_000, "x"), (None, fine, "x"), (0, fine, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([*((i, 1) for i in range(40)), *((100 + i, 0) for i in range(40)), (3, None), (None, 1), (5, 1)], "doc_id long, quality int")
    kept = good_documents(docs, labels)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and set(range(40)) <= set(ids) and not set(range(100, 140)) & set(ids)
    assert good_documents(docs.limit(0), labels).count() == 0
    assert fit(docs, labels.limit(0)) is None and good_documents(docs, labels.limit(0)).count() == len(rows)
    one_kind = docs.select(score("text", fit(docs, labels.where("quality = 1"))).alias("s")).where("doc_id < 40").collect()
    assert all(r.s > 0.5 for r in one_kind)
