"""Language-model data operators on small made-up tables, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import string
import tempfile
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeframe.llm import (decontamination, exact_copies, html_text, language, packing, quality_score, similar_texts,
                            token_files, tokens, url_rules, web_archive)

WORDS = "river stone light garden north winter table quiet market window silver letter forest bridge paper".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


# Made up: copies in other case, near copies, repeated rows, nulls, ties, white space of all kinds and a long text.
BASE = prose(1, 200)
TEXTS = [BASE, BASE.upper(), BASE + " end", BASE.replace("river", "pond", 1), "", None, " \t\n", "one", "One", "two words", "two  words",
         "a\n\nb", "tab\there", "<|endoftext|> x", "é ½. it's 'so'", prose(2, 40_000), prose(3, 90), prose(3, 90) + " more"]
ROWS = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 3)]
SCHEMA = "doc_id long, text string, start string, length int"  # the last two clash with names in results


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def low(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ids_of(text: str | None) -> list[int]:
    return Tokenizer.from_file(tokens.tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_packing_gives_back_every_id(docs, empty):
    rows = packing.pack_documents(docs, tokens.tokenizer_path(), 1024).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.offset == 0 for r in rows)
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for doc, text, *_ in ROWS:
        assert sum((ids for _, ids in sorted(pieces[doc].items())), []) == [*ids_of(text), 1]
    assert packing.pack_documents(empty, tokens.tokenizer_path()).count() == 0


@pytest.mark.parametrize("ids_a_file", [1 << 26, 500, 1])
def test_token_files_round_trip(spark, monkeypatch, docs, empty, ids_a_file):
    monkeypatch.setattr(token_files, "_IDS_A_FILE", ids_a_file)
    root = tempfile.mkdtemp(prefix="run-")
    token_files.write_token_files(docs, f"{root}/a", tokens.tokenizer_path())
    rows = sorted(token_files.read_token_files(spark, f"{root}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r[0] for r in ROWS)
    at = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at and ids == [*ids_of(TEXTS[r.doc_id]), 0]
        at += len(ids)
    token_files.write_token_files(empty, f"{root}/b", tokens.tokenizer_path())
    assert token_files.read_token_files(spark, f"{root}/b").count() == 0


@pytest.mark.parametrize("bits", [1, 8, 13, 16, 17, 31, 32])
def test_bit_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint32)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1003 * bits // 8)
    assert (token_files.unpack_bits(packed, 1003, bits) == ids).all()


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for doc, text, *_ in ROWS:
        groups[low(text)].append(doc)
    for bucket_bytes in (64 << 20, 2000):  # the small buckets are dealt again and again
        rows = exact_copies.exact_copies(docs, bucket_bytes=bucket_bytes).collect()
        assert len(rows) == len(ROWS) and sum(r.kept for r in rows) == len(groups)
        for r in rows:
            own = groups[low(TEXTS[r.doc_id])]
            assert (r.keep_id, r.group_size) == (max(own), len(own)) and (not r.kept or r.doc_id == max(own))
            assert r.text_sha256 == hashlib.sha256(low(TEXTS[r.doc_id]).encode()).hexdigest()
    assert exact_copies.exact_copies(empty).count() == 0


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_groups(docs, empty, size, percent):
    sets = {}
    for doc, text, *_ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", low(text))
        sets[doc] = {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    rows = similar_texts.similar_groups(docs, size, percent).collect()
    assert sorted(map(tuple, rows)) == sorted((doc, len(sets[doc]), group[doc]) for doc, *_ in ROWS)
    assert similar_texts.similar_groups(empty, size, percent).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)]
    found = similar_texts.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in range(1, 41)] + [(i, 100) for i in range(100, 140)]


def test_leaks(spark, docs, empty):
    item, other = prose(50, 40), prose(51, 30)
    rows = [(1, prose(52, 300) + " " + item.upper().replace(" ", ", ") + " " + prose(53, 50)), (2, prose(54, 500)), (3, other + " tail"),
            (4, " ".join(item.split()[:20])), (5, None), (6, "")]
    items = spark.createDataFrame([(7, item), (8, other), (9, "too short"), (10, None), (None, item)], "item_id long, text string")
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items, items_at_once=1)
    assert sorted((r.doc_id, r.item_id, r.start_word, r.words) for r in leaks.collect()) == [(1, 7, 300, 40), (3, 8, 0, 30)]
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_against_plain_comparison(spark):
    """Every window of an item's length, compared by its counted shingles in plain Python."""
    def words(text):
        signs = "、。「」，？" + string.punctuation
        return re.findall(r"[\u3040-\u9fff]|[^\s\u3040-\u9fff]+", "".join(" " if c in signs else c.lower() for c in text))

    def grams(own, n):
        return Counter(tuple(own[i: i + n]) for i in range(len(own) - n + 1))

    def best(text, item):
        own, asked = words(text), words(item)
        size = min(5, len(asked))
        length = min(len(own), len(asked))
        pairs = [(grams(own[i: i + length], size), grams(asked, size)) for i in range(len(own) - length + 1)] if length >= size > 0 else []
        return max((sum((a & b).values()) / sum((a | b).values()) for a, b in pairs), default=0)

    pick = random.Random(5)
    chinese = "".join(pick.sample([chr(c) for c in range(0x4E00, 0x4E80)], 60))
    question = chinese[:12] + "，" + chinese[12:24] + "？"
    items = [prose(70, 40), prose(71, 60), question, "Why Not", "one", "你好。", prose(70, 40), "?!"]
    texts = [chinese, "x" + chinese[:24] + "y", chinese[:10], "你 好", "say 你好abc", "you", "So: why, not?", "whynot", "ONE", "", None, "?!", " ".join(items[:2])]
    for item in items[:2]:  # made up: items with words replaced, some few enough to be found
        for changes in range(5):
            edited = item.split()
            for at in pick.sample(range(len(edited)), changes):
                edited[at] = "changed"
            texts.append(f"{prose(72, 30)} {' '.join(edited)} {prose(73, 30)}")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    expected = {(d, i): best(text or "", item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in found} == {pair: s for pair, s in expected.items() if s >= 0.8}
    assert any(r.similarity < 1 for r in found)


def test_leaks_at_both_ends_of_a_long_text():
    item = prose(80, 30)
    index = decontamination.ItemIndex([(1, item), (2, prose(81, 30))])
    data = np.frombuffer(f"{prose(81, 30)} {prose(82, 300_000)} {item}".encode(), dtype=np.uint8)
    words, _ = decontamination.words_of(data, np.array([0, len(data)]))
    tracemalloc.start()
    assert index.find(words, 0.8) == {2: (1.0, 0, 30), 1: (1.0, 300_030, 30)}
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_hamming_index_misses_nothing():
    pick = np.random.default_rng(0)
    prints = pick.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in pick.choice(64, k % 30, replace=False)) for k in range(300)]
    own = prints ^ np.array(flips, dtype=np.uint64)
    near = set(zip(*map(np.ndarray.tolist, decontamination.HammingIndex(prints).near(own))))
    assert near == {(a, b) for a in range(300) for b in range(300) if int(own[a] ^ prints[b]).bit_count() <= decontamination.RADIUS}


def test_main_text():
    page = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now, '
            'a long advert text that goes on and on for quite a while</div><article><h1>Title &amp; more</h1><p><b>First</b>\n  part.<br>'
            'Second<p>Short.<div class="comments">I disagree</div></article><footer>&copy; us</footer>')
    assert html_text.main_text(page) == "Title & more First part. Second Short."
    plain = "<body><div><ul><li><a>x</a><li><a>y</a></ul></div><div><p>" + BASE + "</p><p>End.</p></div></body>"
    assert html_text.main_text(plain) == BASE + " End."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<nav>a</nav>", "just text &am")] == ["", "", "", "", "just text &am"]


@pytest.mark.parametrize("page", [
    '<body><a href="#a">Skip</a><div class="page has-sidebar"><nav>Home</nav><article><p>{}</p></article><div>Side</div></div>',
    '<body><form action="/"><nav>Home</nav><div><article><p>{}</p></article></div><input></form>',
    '<body><form action="/"><nav>Home</nav><div><p>{}</p></div><select><option>One</select></form>',
    '<html><head><title>T</title><meta charset="utf-8"><body><p>{}</p>',
    '<head><noscript><img src="x"></noscript><title>T</title><p>{}</p>',
    '<body><p class="ad">x<p>{}</p>',
    '<body><ul><li class="ad"><ul><li>x</li><li>y</li></ul><li>{}</ul>',
    '<body><table><tr class="ad"><td>x<tr><td>{}</table>',
    '<body><article><p>{}</p><form>Your mail</form></article><div class="comments"><article>I disagree</article></div>',
    '<body><div><p>{}</p></div><form><label>Search</label></form><aside><article>Another story</article></aside>',
])
def test_main_text_beside_skipped_elements(page):
    assert html_text.main_text(page.format(BASE)) == BASE


@pytest.mark.parametrize("element, stays", [
    ('<div class="share-price"><p>{}</p></div>', True), ('<section id="related-work"><h2>Related work</h2><p>{}</p></section>', True),
    ('<div class="share-buttons"><a href="/t">Tweet</a> <a href="/p">Pin</a></div>', False), ('<div class="share"><p>{}</p></div>', False),
    ('<div class="related-posts"><ul><li><a href="/1">One story</a><li><a href="/2">Another story</a></ul></div>', False),
    ('<div class="ad-slot"><p>{}</p></div>', False), ('<section class="comment-list"><p>{}</p></section>', False),
])
def test_text_decides_about_doubtful_names_inside_an_article(element, stays):
    inner = element.format(BASE)
    found = html_text.main_text(f"<body><article><p>{BASE}</p>{inner}<p>{BASE}</p></article>")
    assert found == " ".join([BASE, *([re.sub("<[^>]*>", " ", inner).strip().replace("  ", " ")] if stays else []), BASE]).replace("  ", " ")


def test_deeply_nested_page_takes_linear_time():
    assert html_text.main_text("<div>" * 100_000 + BASE) == BASE
    assert html_text.main_text("<div>" * 50_000 + "</b></i>" * 50_000 + BASE) == BASE


@pytest.mark.parametrize("tag", ["div", "section", "article"])
def test_main_text_keeps_short_regions(tag):
    texts = [BASE[:400].strip(), "A short block.", BASE[400:800].strip(), "One.", "Two.", "Three.", "Four.", BASE[800:1200].strip(), "The end."]
    links = f'<{tag}><a href="/1">Other story</a> <a href="/2">Next story</a></{tag}>'
    blocks = [f"<{tag}><p>{text}</p></{tag}>" for text in texts]
    page = "<html><body>" + links + "".join(blocks[:3]) + links + "".join(blocks[3:]) + links
    assert html_text.main_text(page) == " ".join(texts)


def test_archive_round_trip(spark):
    rows = [(3, "http://a.example/1", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "x\r\ny", None), (5, "u", ""), (4, "v", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = tempfile.mkdtemp(prefix="run-") + "/archive"
    web_archive.write_archive(pages, path)
    got = {r.page_id: r for r in web_archive.read_archive(spark, path).collect()}
    refers = {1: None, 3: 1, 2: None, 5: 2, 4: None}
    for page, _, html in rows:
        r, payload = got[page], (html or "").encode()
        assert (r.payload, r.refers_to, r.record_type) == (payload, refers[page], "revisit" if refers[page] else "response")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.record == r.header + (b"" if refers[page] else payload) + b"\r\n\r\n"
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("b.a.org", "/x", "allow")], "host string, path string, verdict string")
    cases = {"http://A.org/xy?q": ("a.org", "/xy", "a.org/x", "block"), "http://c.b.a.org/x": ("c.b.a.org", "/x", "b.a.org/x", "allow"),
             "http://ba.org/x": ("ba.org", "/x", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"), "/x": ("", "", None, "allow"),
             None: ("", "", None, "allow"), "http://a.com/x#://a.org/x": ("a.com", "/x", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*cases, None])], "page_id long, url string")
    for blocks in (1, 1 << 14):  # with one block nearly every key is a false positive
        got = sorted(map(tuple, url_rules.judge_urls(pages, rules, filter_blocks=blocks).collect()))
        assert got == [(i, *v) for i, v in enumerate([*cases.values(), cases[None]])]


def documents_of(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def test_quality_on_held_out_labels(spark, medium_dir, empty):
    docs = documents_of(spark, medium_dir)
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet")).withColumnRenamed("quality", "label")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_score.fit(docs, labels.filter(~held_out))
    rows = model.score(docs).join(labels.filter(held_out), "doc_id").collect()
    assert np.mean([r.accepted == (r.label == 1) for r in rows]) >= 0.9
    assert model.accepted(docs).columns == docs.columns
    assert model.score(empty).count() == 0
    untrained = quality_score.fit(empty, labels)
    assert untrained.accepted(docs).count() == docs.count()


def test_quality_learns_from_every_label(spark):
    # Made up: many good texts and a few bad ones, whose ids are the last by their hash.
    ids = [row.id for row in spark.range(20_600).orderBy(F.xxhash64("id").desc()).collect()]
    rows = [(i, f"$$ {n} !! {n} $$" if n < 300 else prose(i, 8), int(n >= 300)) for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(4)
    scored = quality_score.fit(docs.select("doc_id", "text"), docs.select("doc_id", "label")).score(docs)
    assert {r.doc_id for r in scored.filter("NOT accepted").collect()} == set(ids[:300])


def test_language_on_held_out_texts(spark, medium_dir, empty):
    docs = documents_of(spark, medium_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.filter(~held_out), texts_per_language=60)
    rows = model.predict(docs.filter(held_out)).join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 — !"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in model.predict(odd).collect()} == {("und", 0.0)}
    assert language.fit(empty.withColumn("lang", F.lit("x"))).predict(odd).count() == 3
    # Made-up code-switched line: each half keeps its own language.
    texts = {r.lang: r.text for r in docs.filter(F.length("text") > 400).orderBy("doc_id").collect()}
    mixed = (" ".join(texts["en"].split()[:25]) + " " + " ".join(texts["fr"].split()[:25])).encode()
    data = np.frombuffer(mixed, dtype=np.uint8)
    labels = model.label_words(language.Words.of(data, np.array([0, len(data)]))).argmax(axis=1)
    names = [model.languages[k] for k in labels]
    assert names[:25].count("en") >= 22 and names[25:].count("fr") >= 22


def test_language_learns_from_different_texts(spark, monkeypatch):
    texts = [prose(seed, 5) for seed in range(30)]
    rows = [(text, "x") for text in texts for _ in range(20)]
    learned = []
    monkeypatch.setattr(language, "_fit", lambda languages, texts, labels: learned.extend(texts))
    language.fit(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=10)
    assert len(learned) == len(set(learned)) == 10
