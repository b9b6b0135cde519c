"""The archives are made up for these tests; some are cut off or damaged on purpose."""

import gzip
import zlib

from wellcast.llm.archives import convert_arc, parse_arc, read_arc, read_warc, sha1_base32

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version, pages):
    head = f"{version} 0 Tester\n{V1 if version == 1 else V2}\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 19970101000000 text/plain %d\n" % len(head) + head
    more = b"" if version == 1 else b" 200 - - 0 x.arc"
    for url, date, html in pages:
        body = b"HTTP/1.0 200 OK\r\nServer: t\r\n\r\n" + html
        out += b"\n%s 192.0.2.7 %s text/html%s %d\n" % (url.encode(), date.encode(), more, len(body)) + body
    return out


def test_round_trip_of_both_versions(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    same = b"<p>same\r\n\r\nWARC/1.0\n</p>"
    (tmp_path / "arc/a.arc").write_bytes(arc(1, [("http://a/", "19970102030405", same), ("http://b/", "19970101", b"")]))
    (tmp_path / "arc/b.arc.gz").write_bytes(gzip.compress(arc(2, [("http://c/", "19970101000001", same), ("http://d/ é", "1998", "é".encode())])))
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    found = {r.url: r for r in read_warc(spark, f"{tmp_path}/warc").collect() if r.record_type != "warcinfo"}
    assert {u: r.record_type for u, r in found.items()} == {"http://a/": "revisit", "http://b/": "response", "http://c/": "response", "http://d/ é": "response"}
    assert found["http://a/"].refers_to_id == found["http://c/"].record_id
    assert found["http://a/"].payload_digest == found["http://c/"].payload_digest == sha1_base32(same)
    assert found["http://a/"].payload_bytes == len(same) and found["http://a/"].payload == b""
    assert found["http://c/"].payload == same and found["http://c/"].http_head.startswith("HTTP/1.0 200")
    assert found["http://a/"].date == "1997-01-02T03:04:05Z" and found["http://b/"].date == "1997-01-01T00:00:00Z"
    assert found["http://d/ é"].payload == "é".encode()
    assert len({r.record_id for r in read_arc(spark, f"{tmp_path}/arc").collect()}) == 6


def test_every_record_is_a_gzip_member(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    pages = [("http://a/", "1997", bytes(range(256)) * 70_000), ("http://b/", "1997", b"short"), ("http://b/", "1997", b"short")]
    (tmp_path / "arc/a.arc").write_bytes(arc(1, pages))
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    records = []
    for file in (tmp_path / "warc").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(wbits=31)
            records.append(member.decompress(rest) + member.flush())
            assert member.eof
            rest = member.unused_data
    records = [r for r in records if r]
    assert len(records) == 4 and all(r.startswith(b"WARC/1.0\r\n") and r.endswith(b"\r\n\r\n") for r in records)
    found = {(r.url, r.record_type): r.payload for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert found["http://a/", "response"] == pages[0][2]
    assert found["http://b/", "response"] == b"short" and found["http://b/", "revisit"] == b""


def test_empty_files_give_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/a.arc").write_bytes(b"")
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    assert read_warc(spark, f"{tmp_path}/warc").count() == 0


def test_damaged_files_lose_nothing():
    whole = arc(1, [("http://a/", "19970101000000", b"0123456789")])
    cut = list(parse_arc("x", whole[:-4]))
    assert cut[-1]["payload"] == b"012345" and cut[-1]["truncated"]
    broken = list(parse_arc("x", whole + b"\nno header here\nrest"))
    assert [r["kind"] for r in broken] == ["warcinfo", "response", "metadata"]
    assert broken[-1]["payload"] == b"no header here\nrest"
    assert list(parse_arc("x", b"")) == []
