"""Every operator on small tables with odd rows, against brute force, round trips or held-out rows."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest

from tidemark.llm import decontaminate, language, lines, packing, paragraphs, quality, secrets, simhash, warc
from tidemark.llm.common import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Score string, fingerprint string, hits string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PASSAGE = " ".join(f"word{i}" for i in range(30)) + "\n" + " ".join(f"more{i}" for i in range(30))


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["lorem", "ipsum", "dolor", "sit", "amet", "Erat", "sed", "quam."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: null, empty, blank, one very long, copies, a repeated row, and columns named like results."""
    texts = [None, "", " \n ", "Hi", prose(1, 60_000), prose(2, 80), prose(2, 80), "é ß 日本", f"first\n{PASSAGE}\nend", f"other\n{PASSAGE}"]
    rows = [(i, t, "en" if i % 3 else None, None if i == 4 else "site", None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def rows_of(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_archives_round_trip_and_share_payloads(spark):
    long = "é" * 600
    pages = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "u", None), (4, "u", "x"), (5, "u", "x"), (6, "u", long + "!"), (2, None, long)]
    got = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest) for r in got) == sorted(
        (p, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for p, _, h in pages
    )
    assert sorted((r.page_id, r.refers_to) for r in got if r.record_type == "revisit") == [(1, 2), (2, 2)]
    assert {r.page_id: bytes(r.payload).decode() for r in got if r.payload is not None}[6] == long + "!"
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 200])
def test_benchmark_passages_match_brute_force(spark, docs, block_bytes):
    items = [("a", PASSAGE), ("b", "HI"), ("c", None), (None, "lorem ipsum"), ("a", "quam sed")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = rows_of(decontaminate.find_benchmark(docs, benchmark, block_bytes=block_bytes), "n_words", "n_hit", "items")
    for doc, text in rows_of(docs, "text").items():
        text, hit, ids = words(text), set(), set()
        for item, passage in items:
            passage = words(passage)
            n = min(13, len(passage))
            for window in {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} if n else ():
                if len(text) > 1000 and n > 2:
                    continue
                for i in range(len(text) - n + 1):
                    if tuple(text[i : i + n]) == window:
                        hit |= set(range(i, i + n))
                        ids.add(item or "")
        assert found[doc] == (len(text), len(hit), sorted(ids)), doc


def test_search_finds_every_window():
    # Few different words, so that windows repeat within and between items and most positions need a comparison.
    pick = random.Random(5)
    items = [(f"i{i}", " ".join(pick.choice("ab") for _ in range(pick.choice([1, 2, 3, 5, 40])))) for i in range(30)]
    for size in (0, 1, 7, 300):
        text = [pick.choice([b"a", b"b"]) for _ in range(size)]
        for search in decontaminate.searches(items, 7):
            n, expected = search.length, {}
            for name, item in items:
                item = words(item)
                if min(7, len(item)) == n:
                    for at in range(size - n + 1):
                        if any(item[i : i + n] == text[at : at + n] for i in range(len(item) - n + 1)):
                            expected.setdefault(at, set()).add(name)
            assert {at: search.items({window}) for at, window in search.find(text)} == expected


def test_empty_benchmark_and_documents(spark, docs):
    benchmark = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    assert decontaminate.decontaminate(docs, benchmark.limit(0)).count() == docs.count()
    assert decontaminate.decontaminate(docs.limit(0), benchmark).count() == 0


def test_simhash_groups_match_all_pairs(spark, docs):
    pick = random.Random(3)
    near = [(100 + i, " ".join(["same"] * 40 + [pick.choice("abc") for _ in range(i % 4)])) for i in range(60)]
    table = docs.select("doc_id", "text", "fingerprint").unionByName(
        spark.createDataFrame([(*r, None) for r in near], "doc_id long, text string, fingerprint string")
    )
    found = rows_of(simhash.near_duplicates(table), "fingerprint", "component_id")
    least = {d: d for d in found}
    for _ in found:
        for a in found:
            for b in found:
                if ((found[a][0] ^ found[b][0]) & (2**64 - 1)).bit_count() <= 3:
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[d] == found[d][1] for d in found):
            break
    assert {d: c for d, (_, c) in found.items()} == least
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    kept = [r.doc_id for r in simhash.keep_one(table).collect()]
    assert sorted(kept) == sorted(set(least.values()))
    shared = [(1, prose(7, 50)), (2, prose(7, 50)), (2, "a clean text of its own"), (2, "a clean text of its own"), (None, "x"), (None, "x")]
    kept = simhash.keep_one(spark.createDataFrame(shared, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([shared[0], shared[2], *shared[4:]], key=str)


def test_trie_finds_every_close_pair_once():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 700).astype(np.uint64) << np.uint64(30))
    pairs = [(i, j) for a, b in simhash.trie_pairs(values, np.zeros(len(values)), 2) for i, j in zip(a.tolist(), b.tolist())]
    near = {(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 2}
    assert len(pairs) == len(near) and {(max(p), min(p)) for p in pairs} == near


def test_later_passages_go(docs):
    kept = rows_of(lines.delete_repeated_lines(docs), "text", "lines_deleted")
    before = rows_of(docs, "text")
    assert kept[9] == ("other", 2) and kept[6] == ("", 1)
    assert all(kept[d] == (before[d], 0) for d in before if d not in (6, 9))


def test_words_are_counted_in_every_script(spark):
    form = "Name" + " " * 60 + "Value"  # two words
    chinese = "\n".join(chr(0x4E00 + i) * 3 + "一二三，四" for i in range(20))
    short = "一二三四五" * 9
    texts = [form, "x\n" + form, chinese, "first\n" + chinese, short, "y\n" + short]
    got = rows_of(lines.delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "text")
    assert got == {**dict(enumerate(texts)), 3: "first"}


def test_passages_go_whatever_excerpts_came_before(spark):
    """Invented lines; against all runs of all earlier lines."""
    pick = random.Random(6)
    passage = [f"p{i} a b c d e" for i in range(10)]
    texts = [["intro", *passage[i : i + 8], f"end {i}"] for i in range(3)] + [["x", *passage, "y"], ["z", *passage]]
    sizes = {c: " ".join([c] * n) for c, n in zip("abcdef", (1, 7, 20, 30, 49, 60))}
    texts += [[pick.choice([*sizes.values(), ""]) for _ in range(pick.randrange(12))] for _ in range(60)]
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = rows_of(lines.delete_repeated_lines(table), "text", "lines_deleted")
    assert got[3] == ("x\n" + "\n".join(passage) + "\ny", 0) and got[4] == ("z", 10)
    full = [[(i, t) for i, t in enumerate(text) if t] for text in texts]
    for doc, text in enumerate(texts):
        gone = set()
        for other in range(doc + 1):
            for a in range(len(full[doc])):
                for b in range(a if other == doc else len(full[other])):
                    n = words = 0
                    while max(a + n - len(full[doc]), b + n - len(full[other])) < 0 and full[doc][a + n][1] == full[other][b + n][1]:
                        words += len(full[doc][a + n][1].split())
                        n += 1
                    if words >= 50:
                        gone |= set(range(full[doc][a][0], full[doc][a + n - 1][0] + 1))
        assert got[doc] == ("\n".join(t for i, t in enumerate(text) if i not in gone), len(gone)), doc


def test_paragraph_sketches_recover_the_difference(spark):
    pick = random.Random(5)
    texts = [None, "", "one", "one\none", *("\n".join(f"p{pick.randrange(n)}" for _ in range(n)) for n in (3, 12, 60, 400))]
    pairs = [(i, a, b, "old") for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    got = paragraphs.compare_versions(spark.createDataFrame(pairs, "id int, a string, b string, likeness string"), "a", "b").collect()
    for r in got:
        a, b = (set((t or "").split("\n")) - {""} for t in (r.a, r.b))
        assert r.likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1), r.id
        assert (r.fingerprint == r.new_fingerprint) >= (a == b)


def test_long_texts_have_many_paragraphs(spark):
    pick = random.Random(8)
    chinese = "".join(chr(pick.randrange(0x4E00, 0x5000)) + "，" * (pick.random() < 0.1) for _ in range(9000))
    code = "".join(f"x{pick.randrange(999)}=f(y);" for _ in range(2000))
    log = " ".join(f"{pick.randrange(9999)}" for _ in range(4000))
    lines_ = "\n".join(f"line {i}" for i in range(30_000))
    texts = [(t, t[: len(t) * 2 // 3] + pick.choice("ab") * 7 + t[: len(t) // 3][::-1]) for t in (chinese, code, log, "z" * 9000, lines_)]
    got = paragraphs.compare_versions(spark.createDataFrame(texts, "a string, b string"), "a", "b").collect()
    assert all(0.3 < r.likeness < 0.7 for r in got[:3]) and got[4].likeness == pytest.approx(0.5, abs=0.1)


def test_secrets_have_places_and_owners(spark):
    # made-up credentials
    shared, own = "AKIA" + "Q" * 16, "tok_4f9a8b7c6d5e4f3a2b1c"
    texts = [(1, f"é {shared} PassWord: 'hunter2hunter2'", "a"), (2, shared, "b"), (3, f"key {own} token=short", "b"), (4, None, None), (5, "", "a")]
    got = rows_of(secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string")), "findings")
    assert [(f.kind, f.start, f.end, f.live) for f in got[1]] == [("access", 2, 22, False), ("assign", 23, 48, True)]
    assert [(f.kind, f.start, f.end, f.live) for f in got[3]] == [("owned", 4, 28, True)]
    assert got[4] == got[5] == []


def test_secrets_in_many_repositories_of_one_owner_are_examples(spark):
    # made-up credentials
    example, own = "AKIA" + "E" * 16, "AKIA" + "L" * 16
    texts = [(i, example, "hot") for i in range(secrets.MOST_REPOSITORIES + 1)] + [(100 + i, own, "hot") for i in range(secrets.MOST_REPOSITORIES)]
    got = rows_of(secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string")), "findings")
    assert all([f.live for f in found] == [doc >= 100] for doc, found in got.items())


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    marks = [(i, f"see {m} here{m}{m} <|end", *[None] * 6) for i, m in enumerate(t.content for t in tokenizer.get_added_tokens_decoder().values())]
    docs = docs.union(spark.createDataFrame([(1000 + i, *m) for i, *m in marks], SCHEMA))
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), TOKENIZER).collect()
    for doc, text in rows_of(docs, "text").items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sequences.values())


def test_packing_keeps_all_three_limits():
    pick = random.Random(9)
    sizes = [(n := pick.randrange(1, 90), pick.randrange(n + 1)) for _ in range(3000)]
    packer, placed = packing.Packer((64, 5, 40), cut=False), []
    for i, (n, loss) in enumerate(sizes):
        placed += packer.add(i, n, loss)
    placed += packer.fill()
    assert sum(p[2] for p in placed) == sum(n for n, _ in sizes)
    used = {}
    for document, start, length, sequence, _ in placed:
        n, loss = sizes[document]
        total = used.setdefault(sequence, [0, 0, 0])
        total[0] += length
        total[1] += 1
        total[2] += max(0, start + length - max(start, n - loss))
    assert all(t[0] <= 64 and t[1] <= 5 and t[2] <= 40 for t in used.values())


def test_languages_of_held_out_texts(spark):
    samples = {"en": "the weather was with them and that which there", "de": "und der nicht sich auch ein werden schön", "fr": "les dans une être avec pour cette où"}
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choice(samples[g].split()) for _ in range(12)), g) for i, g in enumerate(list(samples) * 40)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "de"), (902, "the", None)], "doc_id long, text string, lang string")
    got = rows_of(language.predicted_languages(table), "lang_pred", "score")
    assert all(got[i][0] == g for i, _, g in rows) and got[900] == got[901] == ("und", 0.0)


def test_rare_languages_are_learnt_from_all_their_documents(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 20)
    rows = [(f"the weather was there {prose(i, 5)}", "en") for i in range(2000)] + [(f"les dans une être {i}", f"rare{i % 5}") for i in range(10)]
    rows += [(f"les dans une être {i % 2}", f"copied{i % 3}") for i in range(900)]  # many documents, but few texts
    got = language.learn(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string"))
    assert sorted(got) == [*(f"copied{i}" for i in range(3)), "en", *(f"rare{i}" for i in range(5))]


def test_quality_rejects_bad_documents_only(spark):
    pick = random.Random(4)
    rows = [(i, f"{prose(i, 60)} {'scum' if i % 5 == 0 else ''} {'### ' * 9 if i % 7 == 0 else ''}", "en", f"s{pick.randrange(4)}", i % 7 > 0, i % 5 == 0) for i in range(600)]
    table = spark.createDataFrame([r[:4] for r in rows] + [(9999, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, *_, q, t in rows if i % 2] + [(1, None, None)], "doc_id long, quality int, toxic int")
    got = rows_of(quality.classify(table, labels), "rejected")
    assert all(got[i] == (t or not q) for i, *_, q, t in rows) and not got[9999]
    assert not any(rows_of(quality.classify(table, labels.limit(0)), "rejected").values())
