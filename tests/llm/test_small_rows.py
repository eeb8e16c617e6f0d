"""Corpus operators on small made-up rows, odd ones included, against plain Python."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinelink.llm import archives, decontamination, exact_dedup, near_dedup, packing, personal_data, quality, sharding, token_counts, toxicity
from cinelink.llm.words import split_words

LONG = " ".join(f"word{i * 7919 % 1009}" for i in range(1500))
EDITED = LONG.replace("word15 ", "other ", 1)
# Made up for the tests: an address, a phone number and a card number that belong to nobody.
PRIVATE = "write to ann.b@mail.example.com or +1 (555) 010-0199, card 4111 1111 1111 1111, host 10.0.0.7"
TEXTS = [LONG, LONG, LONG.upper(), EDITED, "", None, "!?", PRIVATE, "\u00e9t\u00e9 \u65e5\u672c", "short", "short"]


@pytest.fixture(scope="module")
def docs(spark):
    """Null and repeated ids, and columns named like the operators' own."""
    ids = [1, 2, 3, 4, 5, 6, 7, 8, None, 10, 10]
    rows = [(i, t, "x", k) for k, (i, t) in enumerate(zip(ids, TEXTS))]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, row int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs, nothing):
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_duplicates(docs).collect() if r.kept or r.group_size > 1}
    fold = lambda t: re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
    groups = Counter(map(fold, TEXTS))
    assert sorted(r.group_size for r in exact_dedup.exact_duplicates(docs).collect()) == sorted(groups[fold(t)] for t in TEXTS)
    assert {r.keep_id for r in got.values() if r.group_size == 3} == {3}
    left = exact_dedup.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(fold(r.text) for r in left.collect()) == Counter(set(map(fold, TEXTS)))
    assert exact_dedup.without_exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    got = {r.id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 1, 5, 5, 7, 8]
    left = near_dedup.without_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 5, 7, 8, 10]
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    texts = [(1, LONG), (1, PRIVATE), (2, EDITED), (1, "short"), (1, "short")]
    left = near_dedup.without_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter(r.text for r in left if r.text not in (LONG, EDITED)) == Counter([PRIVATE, "short"]) and len(left) == 3


def test_near_duplicate_links_equal_all_pairs(spark):
    """Texts that drift apart word by word: neighbours are similar, the first and last aren't."""
    words, texts = LONG.split()[:400], []
    for step in range(14):
        words[step * 25 : step * 25 + 8] = [f"new{step}x{i}" for i in range(8)]
        texts.append(" ".join(words))
    items = [near_dedup.labelled_shingles(split_words(pa.array([t])).hashes) for t in texts]
    alike = [sum(near_dedup.aligned(a, b) >= near_dedup.SIMILARITY for b in items) - 1 for a in items]
    assert near_dedup.aligned(items[0], items[-1]) < near_dedup.SIMILARITY
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("id").collect()
    assert {r.class_id for r in got} == {0} and [r.links for r in got] == alike


def test_similar_pages_are_linked_inside_a_large_template_group(spark):
    """Pages of one template are 0.7 alike, and each has one partner that is 0.8 alike."""
    template = [f"menu{i}" for i in range(500)]
    texts = []
    for pair in range(150):
        both = [f"topic{pair}x{i}" for i in range(30)]
        texts += [" ".join([*template, *both, *(f"page{pair}x{side}x{i}" for i in range(62))]) for side in "ab"]
    items = [near_dedup.labelled_shingles(split_words(pa.array([t])).hashes) for t in texts[:4]]
    assert near_dedup.aligned(items[0], items[1]) >= near_dedup.SIMILARITY > near_dedup.aligned(items[0], items[2])
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: r.class_id for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_alignment_needs_the_same_order():
    words = split_words(pa.array([LONG])).hashes
    items = near_dedup.labelled_shingles(words)
    assert near_dedup.aligned(items, items) == 1
    assert near_dedup.aligned(items, near_dedup.labelled_shingles(np.roll(words, 700))) < near_dedup.SIMILARITY


def test_token_counts_equal_the_tokenizer(docs, nothing):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    size = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    got = token_counts.token_counts(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert sorted(r.n_tokens for r in got) == sorted(size(t or "") for t in TEXTS)
    counter = token_counts.counter(vocabulary("byte_bpe_50k.json"))
    for text in (LONG, "a" * 900 + " b" * 300, "  \n x<|endoftext|>y, " * 90, "\u65e5\u672c\u8a9e" * 200, PRIVATE * 9):
        assert counter.count(text, chunk=100, overlap=30) == size(text)
    assert token_counts.token_counts(nothing, vocabulary("byte_bpe_50k.json")).count() == 0


def test_packing_holds_every_token_once(docs, nothing):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), length=64).collect()
    want = [i for t in TEXTS for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]]
    assert Counter(i for p in pieces for i in np.frombuffer(p.ids, "<u4").tolist()) == Counter(want)
    sizes = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert all(n & (n - 1) == 0 and n <= 64 for n in sizes.values())
    assert packing.pack_documents(nothing, vocabulary("word_bpe_49k.json")).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    along = cells[np.argsort(packing.hilbert_index(cells, 3))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_every_row_once(spark, docs, nothing, scratch):
    sharding.write_shuffled_shards(docs, f"{scratch}/a", shards=4, bucket_bytes=5000)
    got = spark.read.parquet(f"{scratch}/a").collect()
    assert Counter(r.doc.text for r in got) == Counter(TEXTS)
    assert sorted(Counter(r.shard for r in got).values()) == [2, 3, 3, 3]
    assert len({(r.shard, r.slot) for r in got}) == len(TEXTS) and max(r.slot for r in got) == 2
    sharding.write_shuffled_shards(nothing, f"{scratch}/b")


def test_benchmark_items_are_found_with_few_edits(spark, docs, nothing):
    words = LONG.split()
    items = [" ".join(words[100:140]), " ".join([*words[200:215], "odd", *words[216:240]]), " ".join(words[300:340:2]), "", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(d, i) for d in (1, 2, 3, 4) for i in (0, 1)}
    assert decontamination.without_contaminated(docs, benchmark).count() == len(TEXTS) - 4
    assert decontamination.contaminated(nothing, benchmark).count() == 0
    assert decontamination.without_contaminated(docs, benchmark.where("false")).count() == len(TEXTS)


def test_long_items_are_found_with_a_fifth_of_the_words_replaced():
    draw, items, texts = np.random.default_rng(5), [], []
    for k in range(40):
        words = [f"term{k}x{i}" for i in range(400)]
        items.append(" ".join(words))
        for i in draw.choice(400, 80 + k % 2, replace=False):
            words[i] = f"other{i}"
        texts.append(" ".join(["before", *words, "after"]))
    known = decontamination.prepare_items(np.arange(40), pa.array(items))
    doc, item, similarity = decontamination.find_items(pa.array(texts), known)
    assert doc.tolist() == item.tolist() == list(range(0, 40, 2)) and np.allclose(similarity, 0.8)


def test_case_and_word_limits_hold_in_every_script(spark):
    spanish = " ".join(f"ni\u00f1o{i} canci\u00f3n{i} stra\u00dfe{i}" for i in range(40))
    chinese = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(300))
    edited = chinese[:150] + "\u3002" + chinese[151:]
    texts = [spanish, spanish.upper().replace(" ", "\u00a0\u2014"), chinese, edited]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 2}
    benchmark = spark.createDataFrame([(0, spanish[60:400]), (1, chinese[100:140])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 0), (2, 1), (3, 1)}


def test_personal_data_rules(docs, nothing):
    weights = personal_data.train_spans([PRIVATE] * 3)
    row = next(r for r in personal_data.personal_data(docs, weights).collect() if r.doc_id == 8)
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert set(row.base_spans.split(",")) <= set(row.spans.split(","))
    assert personal_data.personal_data(nothing, weights).count() == 0


def test_models_learn_and_take_odd_rows(spark, docs, nothing):
    # Made up: "grumbold" stands for an insult.
    texts = [f"{LONG[k * 20 : k * 20 + 300]} {'grumbold' if k % 4 == 0 else 'plain'} end" if k % 2 == 0 else "BUY!! NOW!! " * 20 + str(k) for k in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2 == 0 and 1 or 0, int(k % 4 == 0)) for k in range(0, 200)], "doc_id long, quality int, toxic int")
    severe = toxicity.train_severity(rows, labels)
    assert {r.doc_id for r in toxicity.severity(rows, severe).where("toxic").collect()} == set(range(0, 200, 4))
    assert toxicity.without_toxic(docs, severe).count() == len(TEXTS) and toxicity.severity(nothing, severe).count() == 0
    good = quality.train_quality(rows, labels)
    assert {r.doc_id for r in quality.quality_scores(rows, good).where("predicted = 1").collect()} == set(range(0, 200, 2))
    assert quality.quality_scores(docs, good).where("score between 0 and 1").count() == len(TEXTS)
    assert toxicity.severity(docs, toxicity.train_severity(rows, labels.where("false"))).where("toxic").count() == 0
    assert quality.quality_scores(docs, quality.train_quality(rows, labels.where("false"))).count() == len(TEXTS)


def test_archives_convert_both_versions(spark, scratch):
    one = "URL IP-address Archive-date Content-type Archive-length"
    two = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    os.mkdir(f"{scratch}/arc")
    for version, names, more, day in ((1, one, "", "02"), (2, two, "200 - - 0 f.arc ", "01")):
        block = f"{version} 0 Example\n{names}\n".encode()
        data = b"filedesc://f.arc 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(block), block)
        for name, body in (("a b", b"same\r\n\r\n\xff"), ("c", str(version).encode())):
            content = b"HTTP/1.0 200 OK\r\n\r\n" + body
            data += f"http://{name} 192.0.2.1 200102{day}000000 text/html {more}{len(content)}\n".encode() + content + b"\n"
        with open(f"{scratch}/arc/{version}.arc", "wb") as file:
            file.write(data)
    archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    got = archives.read_warc(spark, f"{scratch}/warc").collect()
    assert len(got) == 4 and zlib.crc32(b"same\r\n\r\n\xff") in {zlib.crc32(r.payload) for r in got}
    again = next(r for r in got if r.record_type == "revisit")
    origin = next(r for r in got if r.record_id == again.refers_to)
    assert (again.url, again.date, origin.date, again.payload_bytes) == ("http://a b", "2001-02-02T00:00:00Z", "2001-02-01T00:00:00Z", 9)


def test_standard_archives_can_be_read(spark, scratch):
    """A ``warcinfo`` record has no payload digest, and no record needs to state its length."""
    record = lambda kind, body, more="": f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{kind}>\r\nWARC-Date: 2001-02-03T04:05:06Z\r\n{more}Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    os.mkdir(f"{scratch}/warc")
    with open(f"{scratch}/warc/a.warc", "w", newline="") as file:
        file.write(record("warcinfo", "software: none\r\n") + record("response", "HTTP/1.1 200 OK\r\n\r\nhi", "WARC-Target-URI: http://a\r\n"))
    got = {r.record_type: (r.payload_bytes, bytes(r.payload), r.url) for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert got == {"warcinfo": (16, b"software: none\r\n", None), "response": (2, b"hi", "http://a")}


def _plain_rules(text):
    """The fixed rules, pattern by pattern."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern in ((2, r"[0-9]([ -]?[0-9])+"), (3, r"\+[0-9][ ().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (13 <= len(digits) <= 19 and personal_data.luhn(digits)) if kind == 2 else 9 <= len(digits) <= 15:
                found.append((kind, *m.span()))
    return found


def test_personal_data_rules_on_random_texts():
    draw = np.random.default_rng(2)
    pieces = ["@", ".", "..", "-", " ", "+", "(", "0", "00", "1.2.3.4", "255", "256", "a", "b.c", "4111 1111 1111 1111", "555-0199", "\u00e9", "%"]
    for _ in range(4000):
        text = "".join(pieces[i] for i in draw.integers(len(pieces), size=12))
        assert sorted(personal_data.base_spans(text)) == sorted(_plain_rules(text)), text


def test_personal_data_at_the_start_and_in_long_texts():
    assert personal_data.base_spans("0" * 5000 + ".1.1.1") == [(1, 0, 5006)]
    assert list(personal_data.passages("host 10.0.0.7 now")) == [(0, 17)] and list(personal_data.passages("no hint")) == []
    weights = personal_data.train_spans([PRIVATE] * 3)
    assert personal_data.best_spans("host 10.0.0.7 now", weights) == [(1, 5, 13)]
    # Made up: a log with many addresses, which are found one by one, across the blocks too.
    log = " ".join(f"10.{i % 250}.{i // 250}.7" for i in range(3000))
    known = personal_data.base_spans(log)
    assert len(known) == 3000 and personal_data.best_spans(log, weights) == known
    many = [(0, 10 * i, 10 * i + 5) for i in range(100_000)]
    assert personal_data.apart([(1, 5, 10), (1, 4, 6), (2, 9, 11), (1, 999_995, 1_000_500)], many) == [(1, 5, 10), (1, 999_995, 1_000_500)]


def test_parities_differ_in_no_more_bits_than_texts_in_shingles():
    draw = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        common = draw.integers(0, 1 << 63, size, np.uint64)
        for extra in (0, 3, 200):
            other = np.concatenate((common[extra // 2 :], draw.integers(0, 1 << 63, extra, np.uint64)))
            bits = near_dedup.parities(common) ^ near_dedup.parities(other)
            assert sum(int(b).bit_count() for b in bits.view(np.uint64)) <= len(np.setxor1d(common, other))
