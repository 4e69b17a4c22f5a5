from logingest.llm.prefilter import likely_among


def test_keeps_listed_rows_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash", "cast(null AS string) AS text")
    listed = rows.where("id % 100 = 0").unionByName(rows.where("id = 100")).select("hash")
    found = {row.id for row in likely_among(rows, "hash", listed, slots=1 << 15).collect()}
    assert set(range(0, 20_000, 100)) <= found
    assert len(found) < 500


def test_nothing_listed(spark):
    rows = spark.range(5).selectExpr("id AS hash")
    assert likely_among(rows, "hash", rows.where("hash < 0")).collect() == []


def test_null_and_extreme_hashes(spark):
    rows = spark.createDataFrame([(None,), (-1,), (-2**63,), (2**63 - 1,), (0,)], "hash long")
    found = {row.hash for row in likely_among(rows, "hash", rows.where("hash IS NULL OR hash <> 0")).collect()}
    assert found - {0} == {-1, -2**63, 2**63 - 1}
