"""ARC parsing and conversion on small made-up archives."""

from __future__ import annotations

import io

from tidewater.llm.archives import arc_records, arc_to_warc, digest, read_warc

V1 = b"filedesc://a 0.0.0.0 20200102030405 text/plain 72\n1 0 X\nURL IP-address Archive-date Content-type Archive-length\n\n          \n"
V2 = b"filedesc://b 0.0.0.0 20200102030405 text/plain 200 - - 0 b.arc 112\n2 0 X\n" \
     b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n    \n"


def test_headers_are_read_by_version():
    (one,) = arc_records(io.BytesIO(V1 + b"http://a/ 1.2.3.4 20210101000000 text/html; charset=x 5\nhello\n"))
    assert one == ({"url": "http://a/", "ip-address": "1.2.3.4", "archive-date": "20210101000000", "content-type": "text/html; charset=x", "archive-length": "5"}, b"hello", False)
    (two,) = arc_records(io.BytesIO(V2 + b"http://b/ 1.2.3.4 20210101000000 text/html 404 - - 9 b.arc 9\nhi"))
    assert two[0]["result-code"] == "404" and two[1:] == (b"hi", True)


def test_conversion(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    body = b"same payload\r\n\r\nWARC/1.1\r\n"
    records = [(b"http://a/", b"20210101000000", http + body), (b"http://b/", b"20200101000000", http + body), (b"dns:c", b"2020", b"plain")]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "x.arc").write_bytes(V1 + b"\n".join(b"%s 1.1.1.1 %s text/html %d\n%s" % (u, d, len(b), b) for u, d, b in records) + b"\n")
    arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r.uri: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: r.record_type for u, r in got.items()} == {"http://a/": "revisit", "http://b/": "response", "dns:c": "resource"}
    assert got["http://a/"].refers_to == got["http://b/"].record_id
    assert got["http://b/"].date == "2020-01-01T00:00:00Z" and bytes(got["http://b/"].payload) == body
    assert {r.payload_digest for r in got.values()} == {digest(body), digest(b"plain")} and all(r.intact for r in got.values())


def test_a_damaged_header_costs_one_record():
    bodies = [b"page %d\nsize 12\nhttp://x/ 7\n" % i * 9 for i in range(60)]
    heads = [b"http://a/%d 1.1.1.1 20210101000000 text/html %d" % (i, len(b)) for i, b in enumerate(bodies)]

    def read(heads, version=V1):
        return {f["url"]: (b, cut) for f, b, cut in arc_records(io.BytesIO(version + b"\n".join(h + b"\n" + b for h, b in zip(heads, bodies)) + b"\n"))}

    want = {f"http://a/{i}": (b, False) for i, b in enumerate(bodies)}
    assert read(heads) == want
    for damaged in (b"", b"http://a/20 1.1.1.1 2021", b"http://a/20 1.1.1.1 text/html 99", b"\xff\x00 9"):
        got = read([*heads[:20], damaged, *heads[21:]])
        assert got == {u: r for u, r in want.items() if u != "http://a/20"}
    # A length that is too large ends before the next record; one that is too small is marked.
    for length, body in ((b"5000", bodies[20]), (b"99999999", bodies[20]), (b"4", b"page")):
        got = read([*heads[:20], b"http://a/20 1.1.1.1 20210101000000 text/html " + length, *heads[21:]])
        assert got == want | {"http://a/20": (body, True)}
    # Without its version block, an archive still names its fields.
    assert read(heads, V1.partition(b"\n")[2]) == want


def test_addresses_with_spaces():
    (one,) = arc_records(io.BytesIO(V1 + b"http://a/b c 1.2.3.4 20210101000000 text/html; charset=x 5\nhello\n"))
    assert one[0]["url"] == "http://a/b c" and one[0]["content-type"] == "text/html; charset=x"


def test_empty_archives(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "x.arc").write_bytes(V1)
    arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0
