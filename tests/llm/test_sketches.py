from pyspark.sql import functions as F

from trendscan.llm.sketches import add_sketch, as_text, containment, merged


def words(start, n):
    return " ".join(f"word{i}" for i in range(start, start + n))


def test_containment_of_unequal_documents(spark):
    pairs = [(words(0, 20_000), words(500, 400), 1.0), (words(0, 4000), words(2000, 4000), 0.5), (words(0, 3000), words(5000, 3000), 0.0), (words(0, 30), words(0, 30).upper() + "\n", 1.0)]
    pairs += [(None, "", 1.0), ("", "one", 0.0), ("one two", "one two", 1.0), ("one two", "two one", 0.0), ("same " * 500, "same " * 9, 1.0)]
    rows = spark.createDataFrame([(*p, "k") for p in pairs], "a string, b string, truth double, _words string")
    found = add_sketch(add_sketch(rows, "a", "x"), "b", "y").select("truth", containment("x", "y").alias("likeness"), "x", "y")
    for r in found.collect():
        assert abs(r.likeness - r.truth) < 0.1 and r.x == sorted(set(r.x))


def test_short_texts_within_long_ones(spark):
    # of texts with so many words, at most this share may look unlike the text around them
    for n, most in ((6, 0.12), (8, 0.02), (15, 0.0), (25, 0.0)):
        rows = spark.createDataFrame([(words(start, n), words(start - 200, 400)) for start in range(1000, 31_000, 100)], "a string, b string")
        found = [r.likeness for r in add_sketch(add_sketch(rows, "a", "x"), "b", "y").select(containment("x", "y").alias("likeness")).collect()]
        assert set(found) <= {0.0, 1.0} and found.count(0.0) <= most * len(found)


def test_merged_sketch_covers_both_texts(spark):
    rows = spark.createDataFrame([(words(0, 900), words(2000, 900))], "a string, b string")
    both = rows.withColumn("c", F.concat("a", F.lit(" "), "b"))
    for name in "abc":
        both = add_sketch(both, name, f"s{name}")
    r = both.select(merged("sa", "sb").alias("m"), "sc", as_text("sc").alias("t")).first()
    assert set(r.m) <= set(r.sc) and len(set(r.sc) - set(r.m)) <= 4
    assert r.t == "".join(f"{h:012x}" for h in r.sc)
    assert add_sketch(rows.limit(0), "a", "x").count() == 0
