"""Writing WARC archives and reading them back. All damage in these archives is made up for the tests."""

import glob
import gzip
import hashlib
import random

import pytest

from sluice.llm import warc


def pages(rng):
    texts = ["x" * 1000, "x" * 999, "É" * 500, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 40, "\0\x1f\r\n\r\n", "", None]
    rows = [(k, rng.choice([f"http://h/{k}", "http://é/\r\nWARC-Type: no", None]), rng.choice(texts)) for k in range(300)]
    return rows + [(900, "u", "y" * 17_000_000), (901, "u", "z" * 2000), (901, "u", "z" * 2000), (7, "u", "z" * 2000), (None, "u", "once")]


def expected(rows):
    """Page, size, digest, type and page referred to, worked out from the rows."""
    data = [(p, (h or "").encode()) for p, _, h in rows]
    last = {}
    for page, payload in data:
        last[payload] = max(page or 0, last.get(payload, 0))
    out = []
    for page, payload in data:
        again = len(payload) >= 1000 and page != last[payload]
        out.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", last[payload] if again else None))
    return sorted(out, key=str)


def test_pages_come_back_from_archives(spark, scratch):
    rows = pages(random.Random(2))
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    df.write.parquet(f"{scratch}/pages.parquet")
    got = warc.archived_pages(spark, scratch, f"{scratch}/warc")
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)
    full = warc.read_archives(spark, f"{scratch}/warc").filter("record_type = 'response'").collect()
    assert {(r.record_id[9:], bytes(r.payload)) for r in full} >= {(str(p), (h or "").encode()) for p, _, h in rows if p is not None and len(h or "") < 500}
    assert not any(r.problem for r in full)
    df.limit(0).write.parquet(f"{scratch}/none/pages.parquet")
    assert warc.archived_pages(spark, f"{scratch}/none").count() == 0
    for file in glob.glob(f"{scratch}/warc/part*"):  # any gzip reader can unpack the archives
        assert gzip.open(file).read(9) == b"WARC/1.1\r"


def made(k):
    rng = random.Random(k)
    return warc.record(k, f"http://h/{k}", bytes(rng.choices(b"<p>abcdefgh \r\n", k=rng.choice([0, 30, 3000, 90_000]))), None, False, "2024-01-01T00:00:00Z")


def ids(found):
    return [f.fields["warc-record-id"] for f in found if f.fields]


@pytest.mark.parametrize("pack", [bytes, warc.member])
@pytest.mark.parametrize("seed", range(12))
def test_damage_costs_only_the_records_it_hits(pack, seed):
    rng = random.Random(seed)
    parts = [pack(made(k)) for k in range(20)]
    ends = [0]
    for p in parts:
        ends.append(ends[-1] + len(p))
    data = bytearray(b"".join(parts))
    assert ids(warc.scan(bytes(data))) == [f"<urn:page:{k}>" for k in range(20)]
    a = rng.randrange(len(data))
    b = min(len(data), a + rng.choice([1, 50, 5000]))
    data[a:b] = bytes((x + 1) % 256 for x in data[a:b]) if seed % 3 else b""
    hit = {k for k in range(20) if ends[k] < b and a < ends[k + 1]}
    found = list(warc.scan(bytes(data)))
    assert {f"<urn:page:{k}>" for k in set(range(20)) - hit} <= set(ids(found))
    assert len(ids(found)) == len(set(ids(found))) <= 20
    gaps = [f for f in found if f.problem]
    assert gaps or len(ids(found)) == 20
    covered = sorted((f.start, f.end) for f in found if f.end > f.start)
    assert covered[0][0] == 0 and covered[-1][1] == len(data) and all(x[1] == y[0] for x, y in zip(covered, covered[1:]))


def test_whole_file_compression_cut_short_and_other_data():
    records = sorted((made(k) for k in range(8)), key=len)
    whole = gzip.compress(b"".join(records))
    assert len(ids(warc.scan(whole))) == 8
    cut = list(warc.scan(whole[: len(whole) * 9 // 10]))
    assert 0 < len(ids(cut)) < 8 and cut[-1].problem == "member without end"
    mixed = b"junk" + records[0] + b"\n\n" + warc.member(records[1] + b"rest") + b"\x1f\x8b\x08" + records[2] + b"WARC/1.0\r\n"
    found = list(warc.scan(mixed))
    assert len(ids(found)) == 3 and sum(f.problem is not None for f in found) == 5
    assert list(warc.scan(b"")) == []
