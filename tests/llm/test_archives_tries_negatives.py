"""WARC bundles, prefix tries and hard negatives against plain Python versions, on small made-up rows."""

import hashlib
import io
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from cartwise.llm import hard_negatives, jobs, prefix_trie, warc_bundles

PAGE = "page_id long, url string, html string, payload string"


def test_bundles_read_back_with_shared_payloads(spark, tmp_path):
    long_text = "Zeile mit ü\r\n" * 30_000
    # Made-up pages: header-like text, line breaks in an address, nulls, a repeated row and a row without an id.
    rows = [(1, "http://a.example/x", "same", "clash"), (7, "http://a.example/y", "same", None), (3, "http://a.example/\r\nWARC-Type: evil", "same", None),
            (4, None, None, None), (5, "http://b.example/ü?q=1#f", "", None), (6, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\n\r\n\r\n", None),
            (8, "long", long_text, None), (9, "twice", "repeated", None), (9, "twice", "repeated", None), (None, "no id", "same", None)]
    index = warc_bundles.write_bundles(spark.createDataFrame(rows, PAGE), str(tmp_path / "out"), frame_bytes=100, bundle_bytes=400)
    read = warc_bundles.read_bundles(index).collect()
    digest = lambda text: warc_bundles.payload_digest((text or "").encode())
    largest = {}
    for i, _, html, _ in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    expected = [(i, len((html or "").encode()), digest(html), *(("response", None) if i == largest[html or ""] else ("revisit", largest[html or ""])))
                for i, _, html, _ in rows]
    order = lambda r: (r[0] is not None, r[0])
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read], key=order) == sorted(expected, key=order)
    assert {r.page_id: bytes(r.payload).decode() for r in read if r.payload is not None} == {
        7: "same", 5: "", 6: rows[5][2], 8: long_text, 9: "repeated"}
    assert {r.page_id: r.url for r in read}[5] == "http://b.example/%C3%BC?q=1#f" and {r.page_id: r.url for r in read}[4] is None

    one = warc_bundles.fetch_records(index.where("page_id = 8")).collect()
    assert [bytes(r.payload).decode() for r in one] == [long_text]
    for path in {r.bundle for r in index.collect()}:  # an ordinary unpacker sees one plain WARC file
        with open(path, "rb") as file:
            plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
        at = 0
        while at < len(plain):
            at = warc_bundles.parse_record(plain, at)[1]


def test_bundles_can_store_short_payloads_each_time(spark, tmp_path):
    rows = [(i, "u", html, None) for i, html in enumerate(["ab", "ab", "abcdef", "abcdef"])]
    read = warc_bundles.read_bundles(warc_bundles.write_bundles(spark.createDataFrame(rows, PAGE), str(tmp_path), least_shared_bytes=3)).collect()
    assert {r.page_id: r.record_type for r in read} == {0: "response", 1: "response", 2: "revisit", 3: "response"}


def test_damaged_payloads_are_noticed():
    record = warc_bundles.warc_record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc_bundles.parse_record(record.replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"), 0)


def plain_trie(turns, forks):
    own = {}
    for conv, turn, role, text in turns:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    rebuilt = {c: tuple(own.get(base, [])[:head] + own.get(c, [])[head:]) for c, base, head in forks}
    members = {}
    for c, said in rebuilt.items():
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(c)
    below = lambda top: [p for p in members if p[:len(top)] == top]
    children = lambda top: [p for p in members if len(p) == len(top) + 1 and p[:-1] == top]
    words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
    return [(min(held), len(p), min(members[p[:-1]]) if p else None, len(held), len(children(p)), sum(not children(q) for q in below(p)),
             sum((len(members[q]) - 1) * words(q) for q in below(p)),
             hashlib.sha256(",".join(str(c) for c in sorted(held) if rebuilt[c] == p).encode()).hexdigest()) for p, held in members.items()]


def test_trie_equals_rebuilt_conversations(spark):
    # Made-up turns: copies, a long conversation that several tasks share, equal turn numbers, nulls and empty texts.
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} of {c % 3}") for c in range(12) for t in range(c % 5 + 1)]
    turns += [(c, t, "user", f"word {t // 3}") for c in (50, 51) for t in range(150)]
    turns += [(20, None, None, "first"), (20, 1, "user", None), (20, 1, "user", "b"), (20, 1, "user", "a"), (20, 1, "user", "a"), (None, 1, "user", "lost"),
              (21, 0, "", ""), (22, 0, "a", "b c"), (23, 0, "a b", " c")]
    forks = [(c, c - c % 4, c % 3) for c in range(12)] + [(50, 50, 2), (51, 50, 70), (20, 20, 1), (21, 99, 3), (22, 99, 0), (23, 21, 5), (30, 50, 149), (31, 98, 1)]
    table = spark.createDataFrame([(*t, 7) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    got = prefix_trie.prefix_trie(table, spark.createDataFrame(forks, "conv_id long, base_id long, head int")).collect()
    order = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(map(tuple, got), key=order) == sorted(plain_trie(turns, forks), key=order)


def test_trie_notices_equal_fingerprints_of_different_turns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (2, 1, "user", "a"), (3, 1, "user", "b")], "conv_id long, position long, role string, text string")
    for other, equal in ((2, True), (3, False)):
        members = spark.createDataFrame([(1, 5, 5, 1, 1, 1), (1, 5, 5, other, 1, other)],
                                        "depth long, print_a long, print_b long, source_id long, source_position long, conv_id long")
        nodes = spark.createDataFrame([(1, 5, 5, 2, True, False)], "depth long, print_a long, print_b long, n_convs long, one_parent boolean, one_source boolean")
        assert prefix_trie._all_equal(members, nodes, turns) is equal


def plain_negatives(rows, anchors, k=5, n=5):
    held = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and None not in vector:
            held[i] = min(held.get(i, (label, vector)), (label, vector))
    score = lambda a, b: sum(x * y for x, y in zip(held[a][1], held[b][1]))
    found = []
    for a in sorted(held):
        if a in anchors:
            others = sorted((i for i in held if i != a), key=lambda i: (-score(a, i), i))
            for p in [i for i in others if held[i][0] == held[a][0]][:k]:
                fit = [i for i in others if held[i][0] != held[a][0] and 80 * score(a, p) <= 100 * score(a, i) <= 100 * score(a, p)]
                found += [(a, p, r + 1, i, score(a, p), score(a, i)) for r, i in enumerate(fit[:n])]
    return found


@pytest.mark.parametrize("largest", [3, 40_000])
def test_negatives_equal_brute_force(spark, largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (150, 10))
    vectors[40:90] = vectors[40] + 0  # many equal rows tie
    rows = [(i, int(rng.integers(3)), [int(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(200, None, [1] * 10), (201, 1, None), (202, 1, [1, None]), (None, 1, [1] * 10), (203, 1, [largest] * 3), (204, 2, []), rows[5], (6, 9, [1] * 10)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<long>, score string")
    got = hard_negatives.mine_hard_negatives(table, table["vec_id"] % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(rows, range(0, 210, 10)))
    assert hard_negatives.mine_hard_negatives(table.where("vec_id < 0"), table["vec_id"] % 10 == 0).count() == 0


def test_negatives_across_tiles(monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 7)
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 3)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-4, 5, (60, 8))
    planes = hard_negatives.bit_planes(vectors, 4)
    exact = vectors @ vectors[:10].T
    assert (hard_negatives.lookup_scores(hard_negatives.subset_sums(vectors[:10], np.int32), planes) == exact).all()
    bands = [{"least": -(2**63), "most": 2**63 - 1}, {"least": 0, "most": 20}]
    anchors = pa.table({"vec_id": np.arange(10), "label": np.zeros(10, np.int64), "vector": vectors[:10].tolist(), "bands": [bands] * 10})
    candidates = pa.table({"vec_id": np.arange(60), "label": np.zeros(60, np.int64), "planes": [p.tobytes() for p in planes]})
    got = hard_negatives._match(8, 4, np.int32, True, 4)(anchors, candidates).to_pylist()
    expected = [(a, slot, i, int(exact[i, a])) for a in range(10) for slot, (low, high) in enumerate([(-999, 999), (0, 20)])
                for i in sorted((i for i in range(60) if i != a and low <= exact[i, a] <= high), key=lambda i: (-exact[i, a], i))[:4]]
    assert [tuple(r.values()) for r in got] == expected


def test_jobs_keep_their_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert jobs.hard_negatives(spark, folder).columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    pages = jobs.archived_pages(spark, folder)
    assert pages.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert pages.count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    root = jobs.conversation_prefixes(spark, folder).where("depth = 0").collect()
    assert [r.n_convs for r in root] == [spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id").distinct().count()]
