import base64
import hashlib
import os

from plinth.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, range int"


def test_round_trip_and_equal_files(spark, tmp_path):
    # Made-up pages: a payload shared by many, empty ones, repeated rows, a null id and a long page.
    pages = [(i, f"http://example.org/{i} x", f"<p>page {i % 7 if i % 3 else i}</p>\r\n\r\nWARC/1.1") for i in range(200)]
    pages += [(500, None, None), (501, "", ""), (502, "u\r\nv", "é" * 300_000), (7, "http://example.org/7 x", pages[7][2]), (None, "n", "<p>alone</p>")]
    docs = spark.createDataFrame([(*p, "", 0) for p in pages], SCHEMA)
    files = []
    for n, parts in enumerate((1, 5)):
        folder = str(tmp_path / f"archive{n}")
        manifest = warc.write_archives(docs.repartition(parts), folder, range_bytes=20_000, file_bytes=3_000)
        assert manifest.count() > 3
        files.append({f: hashlib.sha1((tmp_path / f"archive{n}" / f).read_bytes()).hexdigest()
                      for f in os.listdir(folder) if f.endswith(".gz")})
    assert files[0] == files[1]
    found = warc.read_archives(spark, folder)
    assert found.rdd.getNumPartitions() == len(files[0])
    rows = found.collect()
    assert len(rows) == len(pages)
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    responses = {}
    for r in rows:
        if r.record_type == "response":
            responses[r.payload_digest] = r.page_id
            data = bytes(r.payload)
            assert (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()) == (r.payload_bytes, r.payload_digest)
            assert r.refers_to is None and (last[data.decode()] == r.page_id or r.page_id is None)
    assert len(responses) == len(last)
    assert all(responses[r.payload_digest] == r.refers_to for r in rows if r.record_type == "revisit")


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "archive"))
    assert warc.read_archives(spark, str(tmp_path / "archive")).count() == 0
