import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from feedlens.llm import lines

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_result(docs, least_points=10):
    holder, docs_with = {}, defaultdict(set)
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    for i, text in docs:
        for line in (text or "").split("\n"):
            docs_with[key(line)].add(i)
            holder[key(line)] = min(i, holder.get(key(line), i))
    found = {}
    for i, text in docs:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < least_points or len(docs_with[key(x)]) < 2 or holder[key(x)] == i]
        found[i] = (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
    return found


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_keeps_lines_of_the_first_document(spark, partitions):
    draw = random.Random(partitions)
    pool = [f"A shared line {i} ÄÖ" for i in range(30)] + ["short", "", "漢字漢字漢字漢字漢字", "漢字漢字漢字漢字漢", " \t", "ä" * 9 + "É"]
    docs = []
    for i in range(400):
        own = [draw.choice([str.upper, str, lambda x: f"\t{x} \r"])(draw.choice(pool)) for _ in range(draw.randrange(12))]
        # One very common line, as in a footer.
        docs.append((i * 7 - 90, "\n".join([*own, f"only in document {i}", *["Read more on our pages"] * (i % 3)])))
    docs += [(9001, None), (9002, ""), (9003, "\n" * 50_000 + "Read more on our pages"), (9004, "Read more on our pages")]
    draw.shuffle(docs)
    frame = spark.createDataFrame([(i, t, "x", 5) for i, t in docs], "doc_id long, text string, high string, place int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = lines.without_repeated_lines(frame).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows} == plain_result(docs)
    assert len(rows) == len(docs)


def test_stream_is_the_same_in_batches_of_any_size():
    draw = random.Random(4)
    rows = sorted((draw.randrange(6), 1, draw.randrange(5), 0, p, 3) for p in range(200))
    names = ["high", "low", "doc_id", "version", "place", "part"]
    table = pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*rows))})
    results = []
    for size in (1, 7, 200):
        found = pa.Table.from_batches(lines.later_lines(iter(table.to_batches(max_chunksize=size)))).to_pylist()
        results.append(found)
        assert found[-1]["place"] is None and found[-1]["high"] == rows[-1][0]
    assert results[0] == results[1] == results[2]
    first = {h: min(d for g, _, d, *_ in rows if g == h) for h, *_ in rows}
    dropped = {(h, d, p) for h, _, d, _, p, _ in rows if d != first[h]}
    assert {r["place"] for r in results[0][:-1] if r["high"] is None} == {p for *_, p in dropped}
    # Lines of the first hash's first document wait for the partitions before.
    lead = min(first)
    assert {r["place"] for r in results[0][:-1] if r["high"] is not None} == {
        p for h, _, d, _, p, _ in rows if h == lead and d == first[lead]
    }


def test_odd_rows_have_stated_results(spark, documents):
    rows = lines.without_repeated_lines(documents).collect()
    assert len(rows) == documents.count()
    texts = {(r.doc_id, r.n_dropped): r.text for r in rows}
    # The row without an id comes last, so it loses the line that document 1 holds.
    assert texts[(None, 1)] == "" and texts[(1, 0)] == "Some short text here"
    # Repeated rows are one document and keep their lines.
    assert [r.n_dropped for r in rows if r.doc_id == 10] == [0, 0]
    assert lines.without_repeated_lines(documents.where("false")).count() == 0


def test_hashes_ignore_case_and_outer_blanks_only():
    of = lambda t: [h for _, h in lines.line_hashes(t, 3)]
    assert of(" \tABC d\r") == of("abc d") != of("abc  d")
    assert of("ÄÖÜ") != of("äöü") and of("ab") == [] and len(of("äöü")) == 1
    assert hashlib.sha256(lines.kept_lines("a\nb\nc", lines.zlib.compress(b"\xbf")).encode()).hexdigest() == hashlib.sha256(b"a\nc").hexdigest()
    assert re.fullmatch("a\nc", lines.kept_lines("a\nb\nc", lines.zlib.compress(b"\xbf")))
