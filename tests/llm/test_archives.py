import gzip
import os
import time

from feedloom.llm.archives import VERSION_LINES, convert_archives, read_warc, sha1_base32, unpacked


def arc(version, records):
    block = f"{version} 0 crawl\n{VERSION_LINES[version]}\n".encode()
    parts = [f"filedesc://x 0.0.0.0 20040101000000 text/plain {len(block)}\n".encode() + block + b"\n"]
    more = " 200 - - 0 -" if version == "2" else ""
    for url, body in records:
        parts.append(f"{url} 192.0.2.1 20040102030405 text/html{more} {len(body)}\n".encode() + body + b"\n")
    return parts


def http(number, payload):
    return f"HTTP/1.1 200 OK\r\nX-Capture-Number: {number}\r\n\r\n".encode() + payload


def test_both_versions_become_equal_warc_records(spark, scratch_dir):
    source = f"{scratch_dir}/arc"
    os.mkdir(source)
    one = arc("1", [("http://a/", http(1, b"same")), ("http://b/", http(2, b"")), ("http://c/", b"line\n\nline")])
    two = arc("2", [("http://d/", http(7, b"same")), ("http://e/", http(3, "é\r\n\r\nWARC/1.1".encode()))])
    with open(f"{source}/one.arc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, one)))  # a gzip member for each record
    with open(f"{source}/two.arc", "wb") as file:
        file.write(b"".join(two))
    convert_archives(spark, source, f"{scratch_dir}/warc")
    found = {r.url: r for r in read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert len(found) == 5
    assert (found["http://a/"].type, found["http://a/"].refers_to) == ("revisit", found["http://d/"].record_id)
    assert found["http://a/"].payload_digest == sha1_base32(b"same") and found["http://a/"].payload is None
    assert found["http://c/"].type == "resource" and found["http://c/"].payload == b"line\n\nline"
    assert found["http://e/"].payload == "é\r\n\r\nWARC/1.1".encode()
    assert found["http://b/"].payload == b"" and found["http://b/"].date == "2004-01-02T03:04:05Z"


def test_unreadable_records_are_named_and_the_others_converted(spark, scratch_dir):
    # Archives made up for the test: a header line with a space too many, and a record that is cut off.
    os.mkdir(f"{scratch_dir}/arc")
    good, second, cut = http(1, b"one"), http(2, b"two"), http(3, b"three")
    content = b"".join(arc("1", [("http://a/", good), ("http://b/ b", b"odd line"), ("http://c/", second), ("http://d/", cut)]))[:-4]
    with open(f"{scratch_dir}/arc/one.arc", "wb") as file:
        file.write(content)
    unread = convert_archives(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc").collect()
    assert sorted(r.url for r in read_warc(spark, f"{scratch_dir}/warc").collect()) == ["http://a/", "http://c/"]
    assert sorted(r.error.split()[0] for r in unread) == ["declares", "the"]
    assert all(r.place.startswith("one.arc#") for r in unread)


def test_unpacking_many_members_takes_linear_time():
    # 40,000 members took over two minutes when each one copied the rest of the file.
    member = gzip.compress(b"x" * 3000 + os.urandom(2000))
    start = time.process_time()
    assert len(unpacked(member * 40_000)) == 5000 * 40_000
    assert time.process_time() - start < 30
