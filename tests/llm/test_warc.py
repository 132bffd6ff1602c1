import gzip
import hashlib

from fiscalink.llm import warc as W


def test_records_read_back_whatever_the_ranges(spark):
    big, small = "<p>é" * 400, "<p>small"
    rows = [(1, "http://a/1", big), (5, "http://a/5", big), (3, None, big), (4, "http://a/4\nx", small), (6, "u", small), (7, "u", None), (8, "u", "x" * 300000), (None, "u", big), (5, "http://a/5", big)]
    rows += [(i, "u", f"page {i} " * (i % 40)) for i in range(10, 150)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)
    files = W.write_archives(pages)
    assert files.selectExpr("sum(records)").first()[0] == len(rows)
    for size in (700, 10_000, 1 << 25):
        found = W.read_archives(files, size).collect()
        assert len(found) == len(rows)
        assert sorted(bytes(r["payload"]) for r in found if r["payload"] is not None) == sorted(
            (h or "").encode() for i, _, h in rows if not (h == big and i in (1, 3)))
        by_id = {r["record_id"]: r for r in found}
        assert {i: (by_id[i]["record_type"], by_id[i]["refers_to"]) for i in "13546"} == {
            "1": ("revisit", "5"), "3": ("revisit", "5"), "5": ("response", None), "4": ("response", None), "6": ("response", None)}
        assert by_id["1"]["payload_digest"] == hashlib.sha1(big.encode()).hexdigest() and by_id["1"]["payload_bytes"] == len(big.encode())
    path = files.first()["path"].removeprefix("file:")
    assert gzip.open(path).read().startswith(b"WARC/1.1\r\n")
    assert W.read_archives(W.write_archives(pages.limit(0))).count() == 0
