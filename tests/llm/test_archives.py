import base64
import gzip
import hashlib
import io
import os

import pytest

from helpwise.llm.archives import archived_pages, read_archives, read_records, write_archives

DATE = "2024-03-04T00:00:00Z"
HTML = {
    1: "<p>one</p>", 2: None, 3: "", 5: "<p>one</p>", 7: "é😀\r\n\r\nWARC/1.1\r\n", 8: "x" * 300_000, 9: "<p>one</p>", 10: "x" * 300_000,
    **{k: f"<p>{k % 37}</p>" * (k % 11) for k in range(20, 400)},
}
URLS = {1: "http://a.example/é?b=%20", 2: None, 3: "", 5: "http://a b\r\nX: y"}


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(pages, least=0):
    first = {}
    for k in sorted(pages):
        first.setdefault(pages[k] or "", k)
    out = set()
    for k, html in pages.items():
        size, own = len((html or "").encode()), first[html or ""]
        again = own != k and size >= least
        out.add((k, size, digest(html), "revisit" if again else "response", own if again else None))
    return out


def pages_of(spark, parts):
    rows = [(k, URLS.get(k, f"http://a.example/{k}"), html, 1, "x") for k, html in HTML.items()]
    return spark.createDataFrame(rows, "page_id long, url string, html string, size int, record string").repartition(parts)


def files_of(folder):
    return {name: open(os.path.join(folder, name), "rb").read() for name in os.listdir(folder) if name.endswith(".warc.gz")}


@pytest.mark.parametrize("least", [0, 12])
def test_round_trip(spark, tmp_path, least):
    write_archives(pages_of(spark, 5), str(tmp_path / "a"), DATE, least, shard_bytes=50_000, file_bytes=2000)
    rows = read_archives(spark, str(tmp_path / "a"), with_html=True).collect()
    assert len(rows) == len(HTML)
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected(HTML, least)
    assert all(r.html == (HTML[r.page_id] or "") for r in rows if r.record_type == "response")
    urls = {r.page_id: r.url for r in rows}
    assert (urls[1], urls[2], urls[3], urls[5]) == (URLS[1], None, "", "http://a%20b%0D%0AX:%20y")


def test_equal_rows_give_equal_files(spark, tmp_path):
    manifests = []
    for k, parts in enumerate((1, 7)):
        manifest = write_archives(pages_of(spark, parts), str(tmp_path / str(k)), DATE, shard_bytes=3000, file_bytes=500)
        manifests.append(sorted(map(tuple, manifest.collect())))
    files = files_of(tmp_path / "0")
    assert files == files_of(tmp_path / "1") and manifests[0] == manifests[1]
    assert sorted(files) == [m[2] for m in manifests[0]] and len({m[0] for m in manifests[0]}) > 5 and max(m[1] for m in manifests[0]) > 0
    ids = []
    for _, _, path, records, size, sha256 in manifests[0]:
        assert len(files[path]) == size and hashlib.sha256(files[path]).hexdigest() == sha256
        own = [headers["WARC-Record-ID"] for headers, *_ in read_records(io.BytesIO(files[path]))]
        assert len(own) == records
        ids += own
    assert ids == [f"<urn:page:{k}>" for k in sorted(HTML)]
    assert not [name for name in os.listdir(tmp_path / "0") if name.startswith("_unfinished")]


def test_damage_is_an_error(spark, tmp_path):
    write_archives(pages_of(spark, 2), str(tmp_path / "a"), DATE)
    (data,) = files_of(tmp_path / "a").values()
    damaged = gzip.compress(gzip.decompress(data).replace(b"<p>one</p>", b"<p>two</p>"))
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(damaged)))


def test_no_pages(spark, tmp_path):
    write_archives(pages_of(spark, 1).limit(0), str(tmp_path / "a"), DATE)
    assert read_archives(spark, str(tmp_path / "a")).count() == 0


def test_table(spark, sf0001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf0001, "pages.parquet")).collect()}
    rows = archived_pages(spark, sf0001).collect()
    assert len(rows) == len(pages) and set(map(tuple, rows)) == expected(pages)
