"""One document of each group stays; documents that share an id by mistake do too."""

from logingest.llm.near_duplicates import drop_near_duplicates


def test_different_texts_under_one_id_stay(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "a b c d e f g"), (1, "unrelated text of some other page here"), (1, "a b c d e f g"),
            (2, long), (3, long + " end"), (4, long), (None, long), (None, "x y z"), (None, "x y"), (None, "x y z"),
            (5, None), (5, None), (6, ""), (6, " "), (7, "X Y z")]
    docs = spark.createDataFrame([(i, t, n, "s") for n, (i, t) in enumerate(rows)], "doc_id long, text string, class int, text_hash string")
    found = drop_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted([
        (1, "a b c d e f g"), (1, "unrelated text of some other page here"), (2, long), (None, "x y"), (5, None), (6, ""), (6, " "), (7, "X Y z")], key=str)
