"""Archives: exact round trips and damaged files. Page texts and addresses are made up."""

import glob
import gzip
import os
import random

import pytest

from transitlake.llm import warc


def test_round_trip(spark, scratch):
    long = "é<p>" * 100_000
    rows = [(1, "http://a.example/x y\r\nX: 1", "same", 0), (5, None, "same", 0), (3, "http://b.example", "same", 0), (2, "u", None, 0),
            (4, "u", "", 0), (6, "u", long, 0), (7, "u", "\r\n\r\nWARC/1.1\r\n", 0), (7, "u", "other", 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    warc.write(df, f"{scratch}/a", file_bytes=64)
    got = sorted((int(r.page_id), r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, r.payload) for r in warc.read(spark, f"{scratch}/a").collect())
    best = {h or "": max(i for i, _, other, _ in rows if (other or "") == (h or "")) for _, _, h, _ in rows}
    want = []
    for i, _, h, _ in rows:
        data, first = (h or "").encode(), best[h or ""]
        again = first != i
        want.append((i, "revisit" if again else "response", len(data), warc.digest(data), str(first) if again else None, None if again else data))
    assert got == sorted(want)
    inflated = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/a/part-*"))
    assert inflated.count(b"WARC-Record-ID") == len(rows)
    warc.write(df, f"{scratch}/b", least_bytes=1)
    assert warc.read(spark, f"{scratch}/b").where("record_type = 'revisit'").count() == 2
    warc.write(df.limit(0), f"{scratch}/c")
    assert warc.read(spark, f"{scratch}/c").count() == 0


def test_damage_and_huge_records_are_noticed():
    # Deliberately corrupted copies of a made-up record.
    good = warc.record("1", "u", b"payload", None, "2000-01-01T00:00:00Z")
    content = gzip.decompress(good)
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(gzip.compress(content.replace(b"payload", b"paypoad"))))
    with pytest.raises(ValueError, match="length"):
        list(warc.read_records(gzip.compress(content[:-6])))
    with pytest.raises(ValueError, match="within"):
        list(warc.read_records(good[:-9]))
    huge = warc.record("2", "u", bytes(17 << 20), None, "2000-01-01T00:00:00Z")
    assert huge.endswith(b"\0") and [len(p) for _, _, p in warc.read_records(good + huge + good)] == [7, 17 << 20, 7]


def test_large_files_are_shared_out_record_by_record(spark, scratch, monkeypatch):
    rng = random.Random(2)
    pages = [(k, f"http://a.example/{k}", rng.randbytes(rng.choice([0, 10, 300_000])).hex()) for k in range(150)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write(df, f"{scratch}/one")
    monkeypatch.setattr(warc, "ROWS_PER_FILE", 2)
    warc.write(df, f"{scratch}/many", file_bytes=1 << 20)
    largest = {folder: max(os.path.getsize(f) for f in glob.glob(f"{scratch}/{folder}/part-*")) for folder in ("one", "many")}
    assert largest["many"] < (1 << 20) + 2 * 400_000 < largest["one"]  # each row may take one record more
    for folder in ("one", "many"):
        read = warc.read(spark, f"{scratch}/{folder}")
        assert read.rdd.getNumPartitions() > 1
        got = {int(r.page_id): r.payload for r in read.where("record_type = 'response'").collect()}
        assert all(got[k] == html.encode() for k, _, html in pages if k in got) and len(got) == len({html for *_, html in pages})


def test_archives_of_other_writers(spark, scratch):
    """Their gzip headers hold a time, so the file is one row."""
    records = [gzip.decompress(warc.record(str(k), "u", b"payload %d" % k, None, "2000-01-01T00:00:00Z")) for k in range(3)]
    with open(f"{scratch}/part-0.warc", "wb") as f:
        f.write(b"".join(gzip.compress(r, mtime=1_000_000) for r in records))
    assert sorted(r.payload for r in warc.read(spark, scratch).collect()) == [b"payload 0", b"payload 1", b"payload 2"]
