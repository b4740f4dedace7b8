"""Archives by other writers, and the exact length from which passages go."""

import gzip
import random
import tempfile

from transitlake.llm import passages, warc

from .rows import words


def test_reads_files_compressed_record_by_record(spark):
    # Records as another writer might lay them out, made up for the test.
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    folder = tempfile.mkdtemp(prefix="members-")
    with open(f"{folder}/a.warc.gz", "wb") as f:
        for i in range(3):
            block = http + b"page %d" % i
            head = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{i}>\r\n"
                    f"Content-Length: {len(block)}\r\n\r\n").encode()
            f.write(gzip.compress(head + block + b"\r\n\r\n"))
    assert sorted(r["payload"] for r in warc.read_archive(spark, folder).collect()) == [
        b"page 0", b"page 1", b"page 2"]


def test_passages_go_from_400_bytes_on(spark):
    rng = random.Random(8)
    rows = []
    for i, size in enumerate((300, 399, 400, 500)):
        shared = words(rng, 200)[:size]
        rows += [(2 * i + j, f"{words(rng, 60)}{j}{shared}{j}{words(rng, 60)}") for j in (0, 1)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {r["doc_id"]: sum(s["end"] - s["start"] for s in r["spans"]) for r in found}
    assert removed == {0: 0, 1: 0, 2: 0, 3: 0, 4: 400, 5: 400, 6: 500, 7: 500}
