"""The corpus operators against brute-force versions, on small rows with odd ones among them."""

import base64
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from termsift.llm import (additive, chunk_dedup, decontaminate, line_dedup, packing, quality_model, quality_rules,
                          simhash, suffix_dedup, token_files, warc)
from termsift.llm.suffix_array import common_prefixes, suffix_array
from termsift.llm.tokens import tokenizer_spec

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, h long, key string"


def _prose(rng, words):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "té", "ru", "sen"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, null and empty texts, a null id, a repeated row and long texts."""
    rng = random.Random(5)
    texts = [_prose(rng, rng.randint(1, 120)) + "\n" + _prose(rng, 12) for _ in range(60)]
    texts += [texts[3], texts[4], texts[5].replace("ka", "lo", 1), texts[6] + " end", None, "", " \n\t ", "a" * 5000, _prose(rng, 6000)]
    texts += [texts[7] + "\n" + texts[8], "é" * 150 + "x", "é" * 150 + "y"]
    found = [(k, text) for k, text in enumerate(texts, 10)]
    return [*found, (None, texts[9]), found[0], (10, "same id, other text")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 0, 1, "k") for i, t in rows], SCHEMA).repartition(3)


def _fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, distance):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return group


def test_simhash_groups_match_all_pairs(docs, rows):
    prints = [_fingerprint(text) for _, text in rows]
    group = _components(prints, 4)
    least = {}
    for g, (i, _) in zip(group, rows):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    expected = Counter((i, f"{p:016x}", least.get(g)) for (i, _), p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.document_groups(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_crowded_buckets_are_linked_in_another_way(spark):
    rng = random.Random(1)
    prints = list({rng.getrandbits(64) & 0b1111111 | 7 << 40 for _ in range(60)} | {rng.getrandbits(64) for _ in range(20)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long").coalesce(1)
    for bucket_rows in (5, 20_000):
        links = simhash.fingerprint_links(frame, bucket_rows=bucket_rows).collect()
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
        group = {p: p for p in signed}
        for a, b in links:
            old, new = group[a], group[b]
            group = {p: new if g == old else g for p, g in group.items()}
        assert len(set(group.values())) == len(set(_components(prints, 4)))


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(0)
    for turn in range(150):
        text = [rng.randint(1, rng.choice([1, 2, 40])) for _ in range(rng.randint(1, 60))] * (1 + turn % 3) + [0]
        order = sorted(range(len(text)), key=lambda k: text[k:])
        found = suffix_array(np.array(text, np.uint16))
        assert found.tolist() == order
        shared = common_prefixes(np.array(text, np.uint16), found, 10)
        for a, b in zip(order[1:], order):
            length = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            assert min(shared[a], 10) == min(length, 10)


@pytest.mark.parametrize("segments", [12_000, 3])
def test_repeated_substrings_match_every_window(docs, rows, monkeypatch, segments):
    monkeypatch.setattr(suffix_dedup, "SHARD_SEGMENTS", segments)
    seen, expected = {}, []
    unique = {(i, t): None for i, t in rows if i is not None and i != 10}
    for i, text in sorted(unique, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if seen.setdefault(data[k:k + 100], (i, k)) != (i, k):
                gone[k:k + 100] = True
        spans = int(np.count_nonzero(np.diff(np.r_[0, gone.astype(int)]) == 1))
        kept = bytes(b for b, out in zip(data, gone) if not out)
        expected.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = suffix_dedup.substring_report(docs.where("doc_id <> 10")).collect()
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("repeated", [False, True])
def test_repeated_substrings_shuffle_the_texts_once(spark, rows, capsys, repeated):
    table = spark.createDataFrame([row for row in rows if repeated or row[0] not in (None, 10)], "doc_id long, text string")
    report = suffix_dedup.substring_report(table)
    report.collect()
    report.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_null_ids_stay_apart_from_the_smallest_id(spark):
    text = "".join(random.Random(5).choices("abcdefgh", k=150))
    table = spark.createDataFrame([(-1 << 63, text + "x"), (None, text), (7, text)], "doc_id long, text string")
    found = {row.doc_id: row.n_removed for row in suffix_dedup.substring_report(table).collect()}
    assert found.keys() == {None, -1 << 63, 7} and sorted(found.values()) == [0, 150, 150] and found[7] == 150


def test_every_part_of_a_divided_group_is_compared():
    rng = random.Random(2)
    contents = [rng.randbytes(101) for _ in range(9)]
    rows = [{"key": 1 if k < 9 else k, "doc_id": k, "text_hash": 0, "start": 0, "content": content}
            for k, content in enumerate([*contents, *(rng.randbytes(100) for _ in range(3))])]
    batches = [pa.RecordBatch.from_pylist(rows[k:k + 3]) for k in range(0, len(rows), 3)]
    found = [row for batch in suffix_dedup._compare(iter(batches), 3) for row in batch.to_pylist()]
    assert [(row["doc_id"], row["start"]) for row in found if row["digest"] is not None] == [(k, start) for k in range(9) for start in (0, 1)]


def test_line_dedup_matches_all_pairs(docs, rows, spark):
    lines = ["one two three four five six", "one two three four five six", "one two zzz four five six", "one two three four five six seven",
             "two three four five six", "six five four three two one", "short line", "short line", "", "one  two three four five"]
    frame = spark.createDataFrame([(k, line + "\ncommon", "x") for k, line in enumerate(lines)] + [(None, None, "x")], "doc_id long, text string, line string")
    found = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(frame).collect()}
    gone = {1, 2, 3, 4, 7, 9}
    assert found == {None: None, 0: lines[0] + "\ncommon"} | {k: "" if k in gone else line for k, line in enumerate(lines) if k}
    cleaned = line_dedup.deduplicated_lines(docs)
    assert cleaned.count() == len(rows)


def test_exact_copies_of_lines_go_whatever_their_words(spark):
    texts = ["Les.\n\n这一行没有空格\na\tb\tc\td\te\tf\none two three", "new\n\n这一行没有空格\n \t\na\tb\tc\td\te\tf\nLes.\none two four\n \t"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.n_removed, row.text) for row in line_dedup.deduplicated_lines(frame).collect()}
    assert found == {0: (0, texts[0]), 1: (3, "new\n\n \t\none two four\n \t")}


def test_chunks_find_shifted_passages(spark):
    rng = random.Random(3)
    passage = _prose(rng, 90)
    texts = [_prose(rng, 50) + passage + _prose(rng, 40), _prose(rng, 80), "x" + passage + _prose(rng, 60), None, "", _prose(rng, 70)]
    found = {row.doc_id: row for row in chunk_dedup.passage_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [k for k in found if found[k].n_removed] == [2]
    assert len(passage.encode()) * 0.6 < found[2].n_removed <= len(passage.encode()) + 1
    text = texts[0].encode()
    ends = set(chunk_dedup.chunk_ends(np.frombuffer(text, np.uint8)))
    moved = {end - 3 for end in chunk_dedup.chunk_ends(np.frombuffer(b"abc" + text, np.uint8))}
    assert {end for end in ends if end > 20} == {end for end in moved if end > 20}


def test_quality_rule_counts(spark, rows, docs):
    def expected(text):
        words = (text or "").split()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        covered = {k + d for k, window in enumerate(windows) if times[window] > 1 for d in range(5)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)

    odd = [(100, "a b c d e f " * 9), (101, "#*|< & x\nx y\nx y\n\n"), (102, "one two three four five six seven eight nine ten eleven")]
    frame = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    report = quality_rules.quality_report(frame).collect()
    assert Counter((row[0], *row[1:6]) for row in report) == Counter((i, *expected(t)) for i, t in [*rows, *odd])
    failed = {row.doc_id: row.base_failed for row in report}
    assert failed[100] and failed[101] and not failed[102]
    assert quality_rules.drop_low_quality(frame).columns == frame.columns


def test_texts_of_small_languages_are_held_against_their_own(spark):
    rng = random.Random(4)

    def text(words):
        return " ".join(rng.choice(words) + rng.choice(["", "", "", "."]) for _ in range(150))

    large, small = ["the", "of", "and", *(f"w{chr(k)}rd" for k in range(97, 120))], ["λόγος", "και", "το", "νερό", "ήλιος", "θάλασσα", "γη"]
    rows = [(k, text(large), "en") for k in range(400)] + [(k, text(small), "el") for k in range(400, 403)] + [(403, text(small), "en"), (404, text(small), None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = set(range(403))
    assert {row.doc_id for row in quality_rules.quality_report(frame).collect() if row.kept} == kept
    assert {row.doc_id for row in quality_rules.drop_low_quality(frame).collect()} == kept


def test_junk_does_not_vouch_for_itself(spark):
    """Random signs, made up for the test, go though no other text has their language."""
    rng = random.Random(8)
    words = ["the", "of", "and", *(f"w{chr(k)}rd" for k in range(97, 120))]
    junk = " ".join("".join(rng.choice("0123456789#*$%&|<>") for _ in range(6)) for _ in range(300))
    rows = [(k, " ".join(rng.choice(words) for _ in range(150)), "en", "mine", k) for k in range(300)]
    rows += [(300, junk, "xx", "mine", 0), (301, junk[::-1], "en", "mine", 0), (302, None, "xx", "mine", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, _text string, _counts int")
    assert {row.doc_id for row in quality_rules.quality_report(frame).collect() if row.kept} == set(range(300))
    left = quality_rules.drop_low_quality(frame)
    assert left.columns == frame.columns
    assert {(row.doc_id, row._text, row._counts) for row in left.collect()} == {(k, "mine", k) for k in range(300)}


def test_distance_from_a_language(spark):
    """Against the formula of the Jensen-Shannon distance, written out on plain lists."""
    def expected(counts, reference):
        shares = [n / max(sum(counts), 1) for n in counts]
        parts = [x * np.log2(2 * x / (p + q)) for p, q in zip(shares, reference) for x in (p, q) if x > 0]
        return np.sqrt(max(sum(parts) / 2, 0))

    rng = random.Random(1)
    rows = [([rng.choice([0, 1, 5, 90]) for _ in range(6)], [0.5, 0.25, 0.125, 0.125, 0.0, 0.0]) for _ in range(50)] + [([0] * 6, [1.0] + [0.0] * 5)]
    frame = spark.createDataFrame(rows, "counts array<long>, reference array<double>")
    found = frame.select("counts", "reference", quality_rules.divergence(frame.counts, frame.reference).alias("d")).collect()
    assert all(abs(row.d - expected(row.counts, row.reference)) < 1e-9 for row in found)


def test_decontamination_finds_edited_items_alone(spark):
    rng = random.Random(2)
    items = [(k, _prose(rng, 30)) for k in range(20)] + [(20, "too short"), (21, None), (None, "x")]
    words = items[4][1].split()
    edited = " ".join([*words[:7], "other", *words[8:20], *words[21:]])
    texts = [_prose(rng, 40) + " " + items[2][1].upper() + "\n" + _prose(rng, 9), _prose(rng, 300), "pre " + edited, None, "", "too short"]
    docs = spark.createDataFrame([(k, "e", t) for k, t in enumerate(texts)], "doc_id long, items string, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_leaks(docs, benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.edits) for row in found) == [(0, 2, 0), (2, 4, 2)]
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [1, 3, 4, 5]


def test_decontamination_finds_short_items(spark):
    """Made-up items of three to seven words, whole and with a word too many of them changed."""
    rng = random.Random(7)
    items = [(size, _prose(rng, size)) for size in range(3, 8)]
    texts = [(size, f"{_prose(rng, 20)} {text.title()}\n{_prose(rng, 20)}") for size, text in items]
    texts += [(10 + size, _prose(rng, 20) + " " + " ".join(["other", *text.split()[1:-1], "word"])) for size, text in items]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((row.doc_id, row.item_id, row.edits) for row in found.collect()) == [(size, size, 0) for size in range(3, 8)]


@pytest.fixture(scope="module")
def token_ids(rows):
    tokenizer = Tokenizer.from_str(tokenizer_spec())
    return [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for _, text in rows]


def test_packing_cuts_powers_of_two(docs, rows, token_ids):
    pieces = packing.pack(docs).collect()
    assert all(p.length <= 2048 and p.length & (p.length - 1) == 0 and p.offset == 0 and len(p.ids) == 4 * p.length for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    expected = Counter((i, int(a), ids[a:a + n].tobytes(), len(ids)) for (i, _), ids in zip(rows, token_ids)
                       for lengths in [packing.piece_lengths(len(ids))] for a, n in zip(np.cumsum([0, *lengths]), lengths))
    assert Counter((p.doc_id, p.start, bytes(p.ids), p.doc_tokens) for p in pieces) == expected


def test_packing_loses_no_id(spark, rows, token_ids):
    frame = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {k: b"" for k in range(len(rows))}
    for piece in sorted(packing.pack(frame).collect(), key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(found[piece.doc_id]) // 4
        found[piece.doc_id] += bytes(piece.ids)
    assert found == {k: ids.tobytes() for k, ids in enumerate(token_ids)}


def test_token_files_return_every_id(docs, rows, token_ids):
    found = sorted(token_files.token_file_round_trip(docs).collect(), key=lambda row: row.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (i, len(ids), zlib.crc32(ids.tobytes())) for (i, _), ids in zip(rows, token_ids))
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known)


def test_single_documents_are_read_from_token_files(docs, spark, tmp_path):
    files = token_files.write_token_files(docs, f"{tmp_path.as_uri()}/tokens")
    token_files.document_places(files).write.parquet(f"{tmp_path}/places")
    places = spark.read.parquet(f"{tmp_path}/places")
    every = Counter((r.doc_id, r.start, bytes(r.ids)) for r in token_files.read_token_files(files).collect())
    assert Counter((r.doc_id, r.start, bytes(r.ids)) for r in token_files.read_documents(places).collect()) == every
    assert Counter((r.doc_id, r.start, 4 * r.n_tokens) for r in places.collect()) == Counter(
        {(i, start, len(ids)): n for (i, start, ids), n in every.items()})
    some = token_files.read_documents(places.where("doc_id in (10, 17) or doc_id is null")).collect()
    assert Counter((r.doc_id, r.start, bytes(r.ids)) for r in some) == Counter({k: n for k, n in every.items() if k[0] in (10, 17, None)})
    assert token_files.read_documents(places.where("doc_id = -5")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é</p>"), (5, None, "<p>é</p>"), (5, "u", "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "u", "<p>é</p>"), (7, "u", "x" * 9000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(frame, tmp_path.as_uri(), frame_bytes=1000)
    found = warc.read_records(index).collect()
    expected = Counter([(1, "revisit", 5), (5, "response", None), (5, "response", None), (3, "revisit", 4), (4, "response", None), (None, "revisit", 5), (7, "response", None)])
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in found) == expected
    assert {bytes(r.payload) for r in found if r.page_id == 7} == {b"x" * 9000}
    assert warc.read_records(index.where("page_id = 7")).count() == 1


def test_archives_tell_size_and_digest_of_payloads(spark):
    pages = [(1, "<p>é</p>"), (2, "<p>é</p>"), (3, None), (4, "x" * 3000), (5, "")]
    frame = spark.createDataFrame([(k, "http://a.example/", html) for k, html in pages], "page_id long, url string, html string")
    found = {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc.archive_round_trip(frame).collect()}
    payloads = {k: (html or "").encode() for k, html in pages}
    assert found == {k: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for k, p in payloads.items()}


def test_additive_model_learns_an_interaction():
    values = np.random.default_rng(0).random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = additive.fit(values[:3000], labels[:3000])
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    assert additive.fit(np.empty((0, 3)), np.empty(0)).score(values[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_cover_odd_rows(docs, rows, spark):
    labels = spark.createDataFrame([(i, int(i % 2), 0) for i in range(10, 60)] + [(None, 1, 0), (11, None, 0)], "doc_id long, quality int, toxic int")
    found = quality_model.quality_scores(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= row.score <= 1 for row in found)


def test_quality_of_held_out_texts_is_learned_from_the_others(spark):
    """Made-up texts: labelled good when they are prose, bad when signs and repeated words fill them."""
    rng = random.Random(6)
    good = {k: rng.random() < 0.5 for k in range(600)}
    texts = [(k, _prose(rng, 80) + "." if fine else " ".join(rng.choice(["$$$", "BUY", "now", "#1"]) for _ in range(80)), "en", "s")
             for k, fine in good.items()]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    held = {k for k in good if zlib.crc32(str(k).encode()) % 4 == 2}

    def scores(labels):
        labelled = spark.createDataFrame([(k, int(fine), 0) for k, fine in labels.items()], "doc_id long, quality int, toxic int")
        return {r.doc_id: r for r in quality_model.quality_scores(frame, labelled).collect()}

    found = scores(good)
    assert {k for k, r in found.items() if r.held_out} == held
    assert all(r.predicted == int(r.score >= 0.7) for r in found.values())
    assert sum(found[k].predicted == good[k] for k in held) > 0.95 * len(held)
    turned = scores({k: fine != (k in held) for k, fine in good.items()})
    assert all(abs(turned[k].score - r.score) < 1e-9 for k, r in found.items())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (simhash.document_groups, suffix_dedup.substring_report, line_dedup.deduplicated_lines, chunk_dedup.passage_report,
                     quality_rules.quality_report, quality_rules.drop_low_quality, packing.packed_pieces, token_files.token_file_round_trip):
        assert operator(none).count() == 0
