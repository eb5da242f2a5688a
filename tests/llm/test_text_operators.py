"""Text operators on small built rows, against brute force, public libraries and exact round trips."""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import os
import random
import re
import textwrap
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import byte_pieces, components, language, packing, quality, separator_scan, simhash, substrings, token_tables, tokens, vector_search, warc
from tallyline.llm.tokens import BYTE_BPE_JSON, byte_bpe_encoder

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, letters: str = "abcdef") -> str:
    """Made-up sentences."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)) + "."


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    long = prose(rng, 4000)
    return [None, "", "  \n ", "a", "a b", "Ünï <|endoftext|> ça va\x1c?", " x  y\n\n z ", long, long, prose(rng, 80) + " " + long[200:900], prose(rng, 300)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with an extra column whose name clashes with those that operators add."""
    rows = [(i, t, "en" if i % 2 else None, "s", 0) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).withColumn("quality", F.lit("x")).withColumn("offset", F.lit(1)).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE_JSON))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def random_strings() -> list[str]:
    rng = random.Random(1)
    parts = ["a", "B", "é", "1", " ", "\n", "\t", ".", "'s", "  ", "\n\n", " ", "\x1c", "the", "<|endoftext|>", "中", "\r", "'"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]


def test_encoder_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE_JSON))
    tokenizer.encode_special_tokens = True
    texts = random_strings()
    got = byte_bpe_encoder(tokenizer_file(BYTE_BPE_JSON)).encode(texts)
    for text, raw, whole in zip(texts, got, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(raw, dtype="<u4").tolist() == whole.ids, repr(text)


def test_byte_pieces_equal_rank_merging(docs, none):
    import tiktoken

    path = tokenizer_file(byte_pieces.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = random_strings()
    for text, raw in zip(texts, byte_pieces.piece_encoder(byte_pieces.read_ranks(path)).encode(texts)):
        assert np.frombuffer(raw, dtype="<u4").tolist() == plain.encode_ordinary(text), repr(text)
    for row in byte_pieces.encode_and_decode(docs, path).collect():
        text = odd_texts()[row.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pieces.encode_and_decode(none, path).count() == 0


def test_token_table_keeps_order_and_ids(spark, docs, none, tmp_path):
    path = str(tmp_path / "tokens")
    token_tables.write_token_table(docs, path, tokenizer_file(BYTE_BPE_JSON), end_id=0)
    got, start = {r.doc_id: r for r in token_tables.document_positions(spark, path).collect()}, 0
    for doc, text in enumerate(odd_texts()):
        ids = plain_ids(text) + [0]
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)
    token_tables.write_token_table(none, str(tmp_path / "none"), tokenizer_file(BYTE_BPE_JSON), end_id=0)
    assert token_tables.document_positions(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_piece_without_gaps(docs, none):
    pieces = packing.cut_documents(docs, tokenizer_file(BYTE_BPE_JSON), end_id=2)
    rows = packing.pack(pieces.withColumn("offset", F.lit("clash"))).orderBy("sequence_id", "offset").collect()
    for doc, text in enumerate(odd_texts()):
        ids, own = plain_ids(text) + [2], sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == checksum(ids[r.start : r.start + r.length]) for r in own)
        assert all(r.length == 1024 for r in own[1:])
    ends: Counter = Counter()
    for r in rows:
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024
    assert packing.pack(packing.cut_documents(none, tokenizer_file(BYTE_BPE_JSON), end_id=2)).count() == 0


def one_by_one(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that best fit in decreasing length needs, one piece after another."""
    rooms: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        bisect.insort(rooms, room - length)
    return len(rooms)


@pytest.mark.parametrize("n", [1, 100, 1000, 10_000])
@pytest.mark.parametrize("low, high", [(1, 1024), (300, 900), (200, 600), (1, 200)])
def test_packing_needs_no_more_sequences_than_best_fit(low, high, n):
    lengths = np.random.default_rng(n).integers(low, high + 1, n)
    counts = np.bincount(lengths, minlength=1025)
    plan = packing.plan_patterns(counts, 1024)
    placed = np.zeros(1025, dtype=int)
    for pattern, times in plan.items():
        assert sum(pattern) <= 1024
        for length in pattern:
            placed[length] += times
    assert (placed == counts).all()
    assert packing.best_fit(counts, 1024).total() == one_by_one(lengths, 1024)
    assert plan.total() <= one_by_one(lengths, 1024)


def test_packing_program_covers_most_pieces():
    counts = np.bincount(np.random.default_rng(3).integers(1, 1024, 8_000), minlength=1025)
    solved, left = packing.cover(counts, 1024)
    assert all(sum(pattern) == 1024 for pattern in solved)
    assert left.sum() < 4_000


def test_packing_refuses_impossible_lengths(spark):
    with pytest.raises(Exception, match="not within 1 to 1024"):
        packing.pack(spark.createDataFrame([(0,)], "length int"))


@pytest.mark.parametrize("block", [4, 10, 1 << 20])
def test_separator_scan_stitches_blocks(spark, tmp_path, block):
    files = {"a": [5, 6, 9, 9, 7, 9], "b": [1, 2, 3, 4, 5, 6, 7, 8, 1, 2, 9, 3, 3], "c": [9], "d": [4], "e": []}
    rows, expected = [], set()
    for name, ids in files.items():
        path = tmp_path / name
        path.write_bytes(np.array(ids, dtype="<u2").tobytes())
        rows.append((str(path), 2 * len(ids)))
        start = ordinal = 0
        for at, token in enumerate([*ids, 9] if ids and ids[-1] != 9 else ids):
            if token == 9:
                expected.add((name, ordinal, start, at - start))
                start, ordinal = at + 1, ordinal + 1
    found = separator_scan.document_lengths(spark.createDataFrame(rows, "path string, bytes long"), 9, block_bytes=block)
    got = [(os.path.basename(r.path), r.ordinal, r.start, r.n_tokens) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_warc_derivatives_refer_to_their_response(spark):
    # A made-up archived page.
    page = "<head><title>x</title></head><p>One &amp; two<br>three</p><script>no()</script>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{page}".encode()
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Payload-Digest: sha1:Q\r\nContent-Length: {len(http)}\r\n\r\n"
    good = head.encode() + http + b"\r\n\r\n"
    rows = [(1, good), (2, None), (3, b"junk"), (4, good.replace(b"response", b"request", 1)), (5, good)]
    got = warc.derived_records(spark.createDataFrame(rows, "id int, record binary")).orderBy("id", "warc_type").collect()
    assert [(r.id, r.warc_type) for r in got] == [(1, "conversion"), (1, "metadata"), (5, "conversion"), (5, "metadata")]
    assert got[0].content == "One & two\nthree" and "http-header-content-type: text/html" in got[1].content
    for r in got:
        _, headers, body = warc.split_headers(bytes(r.warc_record))
        named = dict(headers)
        assert named["WARC-Refers-To"] == r.refers_to == "<urn:a>" and named["WARC-Source-Payload-Digest"] == "sha1:Q"
        assert warc.digest(body[: int(named["Content-Length"])]) == named["WARC-Block-Digest"]
        assert "WARC-Date" not in named


@pytest.mark.parametrize("broken", ["<!--", "<script>", "<a", "</script ", " \n", "<", "&#9", "<p", "<style></script>"])
def test_broken_pages_take_time_in_proportion_to_their_length(broken):
    page = "<p>start " + broken * ((1 << 20) // len(broken))
    began = time.process_time()
    assert warc.page_text(page).startswith("start")
    assert time.process_time() - began < 3


def test_page_text_shows_what_unclosed_elements_hold():
    assert warc.page_text("a<!-- b --> c<script>d</SCRIPT >e<div>f &lt; 1 < 2</div><!-- g <b>h</b>") == "a c e\nf < 1 < 2\nh"
    assert warc.page_text("<header>top</header><head>no</head>x &#" + "9" * 5000 + ";") == "top\nx \ufffd"


def test_bodies_are_unpacked_and_decoded():
    text = "<p>Café à 5 €</p>"
    plain, western = text.encode(), text.encode("cp1252")
    cut = [plain[:7], plain[7:]]
    chunked = b"".join(b"%x;x=1\r\n%s\r\n" % (len(c), c) for c in cut) + b"0\r\n\r\n"
    html = "Content-Type", "text/html; charset=ISO-8859-1"
    bare = zlib.compressobj(wbits=-15)
    cases = [
        ([], plain),
        ([html], western),
        ([], b"<meta charset='latin1'>" + western),
        ([("Content-Type", "text/html; charset=no-such")], plain),
        ([("Content-Encoding", "gzip")], gzip.compress(plain[:5]) + gzip.compress(plain[5:])),
        ([("content-encoding", "deflate")], zlib.compress(plain)),
        ([("content-encoding", "deflate")], bare.compress(plain) + bare.flush()),
        ([("Content-Encoding", "gzip")], plain),
        ([("Transfer-Encoding", "chunked")], chunked),
        ([("Transfer-Encoding", "chunked")], chunked[:-5]),
        ([("Transfer-Encoding", "chunked")], plain),
    ]
    for headers, body in cases:
        assert warc.page_text(warc.body_text(headers, body)) == "Café à 5 €", headers
    assert warc.body_text([("Content-Encoding", "br")], b"x") is None


def test_columns_named_like_added_ones_are_replaced(spark, tmp_path):
    # A made-up archived page.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\n\r\nHTTP/1.1 200 OK\r\n\r\n<p>x"
    frame = spark.createDataFrame([(record, "old", 7)], "record binary, Content string, page long")
    warc.derived_records(frame).write.parquet(str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out")).filter("warc_type = 'conversion'").collect()
    assert [(r.page, r.content) for r in rows] == [(7, "x")]


@pytest.fixture
def splitting(spark, monkeypatch):
    """Small limits, so that joins on few rows are shuffled and split like those on very many."""
    monkeypatch.setattr("tallyline.llm.work.BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def executed_plan(frame) -> str:
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


def test_hot_passages_and_hubs_are_split_over_tasks(spark, splitting):
    numbers = spark.range(0, 60000, 1, 8)
    places = numbers.selectExpr("if(id % 3 > 0, 1, id) AS hash", "id AS __id", "cast(0 AS short) AS __tag", "0 AS at")
    found = substrings.found_twice(places, "hot-passage")
    assert "skew=true" in executed_plan(found) and found.count() == 40000
    links = numbers.selectExpr("if(id % 3 > 0, 1000000, id + 100000) AS a", "id AS b").repartition(8)
    assert "skew=true" in executed_plan(components.to_least(links, larger=False))


def test_repeated_passages_equal_brute_force(spark, none):
    rng = random.Random(2)
    shared = [prose(rng, n) for n in (34, 35, 36, 90)]
    texts = odd_texts() + [prose(rng, rng.randint(0, 60)) + " " + rng.choice(shared) + "\n" + prose(rng, rng.randint(0, 60)) for _ in range(60)]
    texts.append(" ".join([shared[3], "x", shared[3]]))
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("repeats", F.lit(0)).repartition(3)
    for row in substrings.without_repeats(frame).collect():
        own, cut = words[row.doc_id], set()
        for i in range(len(own) - 34):
            if seen[tuple(own[i : i + 35])] > 1:
                cut.update(range(i, i + 35))
        kept = [w for i, w in enumerate(own) if i not in cut]
        assert (row.repeats.n_words, row.repeats.n_removed) == (len(own), len(cut))
        assert row.repeats.kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert WORD.findall(row.repeats.kept_text or "") == kept
    assert substrings.without_repeats(none).count() == 0


def test_simhash_groups_equal_brute_force(spark, docs, none):
    rng = random.Random(4)
    base = prose(rng, 400).split()
    texts = odd_texts() + [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 60, 3)]
    rows = simhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = np.array([simhash.fingerprint(t) for t in texts], dtype=np.uint64)
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 3)) for p in prints]
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert simhash.near_duplicate_groups(none).count() == 0


@pytest.mark.parametrize("max_bits", [1, 3])
def test_divided_nodes_lose_no_link(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    codes = rng.integers(0, 1 << 63, 12).astype(np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (40, 12, 3)).astype(np.uint64), axis=2)
    codes = np.unique(np.concatenate([codes, (codes ^ flips).ravel(), np.arange(16, dtype=np.uint64)]))
    prints = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "print long")
    near = {int(a): int(a) for a in codes.view(np.int64)}

    def root(x: int) -> int:
        while near[x] != x:
            x = near[x]
        return x

    expected, found = dict(near), simhash.near_links(prints, max_bits, node_entries=30).collect()
    for a, b in ((r.a, r.b) for r in found):
        near[root(a)] = root(b)
    groups = {x: root(x) for x in near}
    near = expected
    for code in codes:
        for other in codes[np.bitwise_count(codes ^ code) <= max_bits].view(np.int64).tolist():
            near[root(other)] = root(int(code.view(np.int64)))
    pairs = {(groups[x], root(x)) for x in near}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_gray_index_finds_all_neighbours():
    rng = np.random.default_rng(0)
    codes = np.unique(rng.integers(0, 1 << 12, 3000).astype(np.uint64) << np.uint64(20))
    index = simhash.GrayIndex(codes)
    for code in codes[::97]:
        assert set(index.prints[index.near(code, 2)]) == set(codes[np.bitwise_count(codes ^ code) <= 2])


def test_quality_measures_and_verdicts(docs, none):
    good = "\n".join(prose(random.Random(i), 20) for i in range(5))
    menu = "\n".join("Home | News | About | Contact | Help" for _ in range(12))
    assert quality.judge(good)[5:7] == (False, True)
    assert quality.judge(good + "\n" + menu)[6] is False
    assert quality.judge("a b c a b c d")[:5] == (7, 7, 0, 0, 6)
    assert quality.judge("x# y\n\nx# y\n")[:4] == (4, 6, 2, 1)
    rows = quality.with_quality(docs).collect()
    assert len(rows) == len(odd_texts()) and all(not r.quality.kept for r in rows if not r.text)
    assert quality.with_quality(none).count() == 0


def test_quality_keeps_prose_without_stops():
    # Made-up Thai lines of several spaced phrases, none of which ends with a stop.
    rng = random.Random(8)
    text = "\n".join(prose(rng, 9, "กขคงจชซดตถ")[:-1] for _ in range(10))
    *_, kept, lost, clean = quality.judge(text)
    assert kept and not lost and clean == text


def test_quality_removes_links_and_menus_between_prose():
    good = [prose(random.Random(i), 20) for i in range(6)]
    debris = ["Read more", "Log in", "Sign up", "Subscribe", "We use cookies.", "Click here.", "Home News (new) About Contact", "Home -- News -- Help."]
    text = "\n".join(x for pair in zip(good, debris) for x in pair) + "\n" + "\n".join(debris[6:])
    assert quality.judge(text)[8].split("\n") == good
    link_words = "He had to log in to the design in the catalog in spring, and read more of it than anyone else did."
    assert quality.judge("\n".join([*good, link_words]))[8].endswith(link_words)


def test_quality_keeps_wrapped_prose_and_long_lines():
    rng = random.Random(8)
    for stop in ".।۔":
        text = "\n\n".join(textwrap.fill(" ".join(prose(rng, 25)[:-1] + stop for _ in range(4)), 80) for _ in range(4))
        assert quality.judge(text)[6:] == (True, 0, text)
    long = " ".join(prose(rng, 20) for _ in range(100)) + " They changed the privacy policy and the terms of use. " + prose(rng, 20)
    assert quality.judge(long)[6:] == (True, 0, long)
    menu = "\n".join("Overview of the services number %d for our customers" % i for i in range(9))
    assert quality.judge(long + "\n\n" + menu)[8].strip() == long


def test_language_of_held_out_texts(spark, none):
    rng, rows = random.Random(6), []
    for i in range(120):
        name, letters = (("aa", "abcdeé"), ("bb", "xyzwaü"))[i % 2]
        rows.append((i, prose(rng, 60, letters), name))
    rows += [(200, None, "aa"), (201, "123 !", "aa"), (202, "abc", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.filter("doc_id < 80"))
    got = {r.doc_id: r.language for r in language.with_language(frame, model).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(80, 120))
    assert (got[200].lang_pred, got[201].lang_pred, got[201].score) == ("und", "und", 0.0)
    assert language.with_language(frame, language.train(none)).filter("language.lang_pred != 'und'").count() == 0


def test_language_learns_from_every_labelled_document(spark):
    """Made-up texts, each with a word of its own."""
    letters = str.maketrans("0123456789", "abcdefghij")
    own = [f"w{i}".translate(letters) for i in range(2000)]
    rng = random.Random(12)
    frame = spark.createDataFrame([(i, f"{word} {prose(rng, rng.randrange(1, 9))}", "aa") for i, word in enumerate(own)], "doc_id long, text string, lang string")
    model = language.train(frame)
    assert set(own) <= set(model.entries[0])
    found = language.with_language(frame, model)
    low, middle = np.percentile([r.fit for r in found.select("language.fit").collect()], [5, 50])
    expected = middle - max(language.LEAST_MARGIN, language.FIT_SPREADS * (middle - low))
    assert abs(language.lowest_fits(found)["aa"] - expected) < 0.005


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).round(2).tolist() for i in range(1500)}
    vectors |= {i: vectors[3] for i in range(100, 140)}
    vectors |= {200: None, 201: [1.0, None], 202: [float("nan")], 203: [float("inf")], 204: [9.0], 205: []}
    frame = spark.createDataFrame([(i, v) for i, v in vectors.items()], "vec_id long, v array<float>").repartition(3)
    whole = frame.select("vec_id", vector_search.whole_vector(F.col("v"), 1024).alias("vector")).filter("vector is not null")
    valid = {r.vec_id: np.pad(np.array(r.vector, dtype=np.int64), (0, 8 - len(r.vector))) for r in whole.collect()}
    assert valid[3].tolist() == np.floor(np.float32(vectors[3]).astype(float) * 1024).tolist() and not {200, 201, 202, 203} & set(valid)
    queries = whole.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    expected = {
        (q, rank + 1, i, int(valid[i] @ valid[q]))
        for q in valid
        if q % 50 == 0
        for rank, i in enumerate(sorted((i for i in valid if i != q), key=lambda i: (-int(valid[i] @ valid[q]), i))[:7])
    }
    assert {tuple(r) for r in vector_search.PivotIndex(whole).search(queries, 7).collect()} == expected
    empty = whole.limit(0)
    assert vector_search.PivotIndex(empty).search(empty.withColumnRenamed("vec_id", "query_id"), 7).count() == 0


def test_full_store_of_words_changes_no_ids():
    """Made-up words, more of them than the encoder may keep."""
    vocabulary = byte_pieces.read_ranks(tokenizer_file(byte_pieces.RANK_FILE))
    encoder = byte_pieces.piece_encoder(vocabulary, kept=50)
    texts = [" ".join(f"w{i % 90}x's{'é' * (i % 3)}" for i in range(at, at + 40)) for at in range(0, 900, 30)]
    rare = [encoder.encode([text])[0] for text in texts]
    assert rare == byte_bpe_encoder(tokenizer_file(BYTE_BPE_JSON)).encode(texts)


def test_passages_without_spaces_are_not_kept():
    """Made-up passages in a script without spaces."""
    encoder = byte_pieces.piece_encoder(byte_pieces.read_ranks(tokenizer_file(byte_pieces.RANK_FILE)))
    rng = random.Random(3)
    texts = ["".join(map(chr, rng.choices(range(0x4E00, 0x5000), k=400))) + " ab" for _ in range(50)]
    assert encoder.encode(texts) == byte_bpe_encoder(tokenizer_file(BYTE_BPE_JSON)).encode(texts)
    assert max(len(s) for store in (encoder._first, encoder._later, encoder._matches) for s in store) <= tokens.LONGEST_KEPT


def test_long_runs_of_white_space_are_encoded_like_any_text():
    text = "a" + " " * (tokens.LONG_SPACE + 5) + "b"
    assert byte_bpe_encoder(tokenizer_file(BYTE_BPE_JSON)).ids(text) == plain_ids(text)
