"""Reading drop folders from disk: suffixes, nesting, names, line breaks."""

import os

from logingest.plans.drop_folder import land_drop_files, quarantine_bad_lines

LINE = "\t".join(["860000000000001", "460000000000001", "113.25", "22.5", "aa-bb-cc-dd-ee-ff",
                  "02-00-00-00-00-01", "00000001", "1557331199", "u", "5", "v", "s", "a", "1557331200"])


def write(root, rel, data: bytes):
    p = os.path.join(root, rel)
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "wb") as f:
        f.write(data)


def test_quarantine_round_trip(spark, scratch):
    root = os.path.join(scratch, "drop")
    bad = LINE.replace("113.25", "n/a")
    write(root, "a/qq_1.txt", (LINE + "\n" + bad + "\n" + "\n" + LINE + "\t\t\n").encode())
    write(root, "a/search_1.txt", (LINE + "\n").encode())
    q = quarantine_bad_lines(spark, root, os.path.join(scratch, "failed"))
    got = sorted((r.file_path, r.line, r.reject_reason) for r in q.collect())
    assert got == sorted([("a/qq_1.txt", bad, "bad_value"), ("a/qq_1.txt", "", "field_count"),
                          ("a/search_1.txt", LINE, "unknown_type")])


def test_many_small_files_land_in_few(spark, scratch):
    root, out = os.path.join(scratch, "drop"), os.path.join(scratch, "landing")
    for i in range(1000):
        write(root, f"s{i % 5}/qq_{i}.txt", (LINE + "\n").encode())
    landed = land_drop_files(spark, root, out, rksj=1)
    assert landed.select("file_path").distinct().count() == landed.count() == 1000
    files = [f for f in os.listdir(os.path.join(out, "outcome=accepted")) if f.endswith(".parquet")]
    assert len(files) <= 4 * spark.sparkContext.defaultParallelism
