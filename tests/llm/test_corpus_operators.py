"""Corpus operators against brute force on small texts, odd rows included. All texts are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beatwise.llm import (
    archives, bpe, decontaminate, language_model, licenses, near_duplicates, quality, repeated_passages, secrets, urls,
)
from beatwise.llm.fm_index import Index
from beatwise.llm.words import PIECE_BYTES

LOW = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
# Invented values in the usual formats; none of them opens anything.
SECRETS = ["password: hunter2hunter2", "api_key='abc.def-123'", "token=ab", "AKIA" + "A1" * 10, "deadbeef" * 4,
           "ghp_" + "a1B2" * 10, "Secret = token=abcdef", "-----BEGIN RSA PRIVATE KEY-----"]
NOTICES = ["Licensed under CC BY-NC 4.0.", "All rights reserved.", "under the GNU General Public License, version 3",
           "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"]


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOW))


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source): prose from a small vocabulary with copies, edits, shared passages and odd texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("aeinorsté") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))
    passage = prose(60)
    texts = [None, "", " \t\n ", "one", "Two words", "É É é\x85x", "a  b \n\n c", prose(30_000), "x" * 5000, " " * 3000]
    for i in range(60):
        text = prose(rng.randint(10, 300))
        if i % 5 == 0:
            text += f"\n{passage} {rng.choice(SECRETS)}\n"
        if i % 7 == 0:
            text = f"{rng.choice(NOTICES)}\n{text}"
        texts += [text] * (1 + 3 * (i % 20 == 0))
        if i % 6 == 0:
            words = text.split(" ")
            words[len(words) // 2] = "changed"
            texts.append(" ".join(words))
    texts += ["spam spam spam ham\n" * 40, "word### " * 80]
    return [(i, t, ("en", "fr", None)[i % 3], f"s{i % 2}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns that carry the names operators use inside."""
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    return df.withColumns({c: F.lit("other") for c in ("id", "key", "spans", "words", "measured", "kept", "ids", "block")}).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_secrets_equal_a_full_search_and_are_redacted(docs, rows, empty):
    found = by_id(secrets.find_secrets(docs))
    redacted = by_id(secrets.redact_secrets(docs))
    for i, text, *_ in rows:
        expected = sorted((m.start(), k, m.end()) for k, r in enumerate(secrets.RULES)
                          for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.least)
        assert [(s["start"], s["kind"], s["end"]) for s in found[i]["spans"]] == [
            (a, secrets.RULES[k].kind, b) for a, k, b in expected]
        assert (redacted[i]["text"] == text) == (not expected)
    assert any(r["spans"] for r in found.values())
    assert secrets.find_secrets(empty).count() == 0


def test_trigram_queries_ask_only_for_what_must_be_there():
    assert secrets.trigram_query("[0-9a-f]+") is None
    assert secrets.trigram_query("(abc|x)y*") is None
    assert secrets.trigram_query("ABCD") == ("or", [("and", [0x616263, 0x626364])])
    assert str(0x616263) in str(secrets.trigram_query("[0-9]+ABCx*"))


def test_licence_phrases_stand_where_a_plain_search_finds_them(docs, rows, empty):
    found = by_id(licenses.find_licenses(docs))
    phrases = {name: text.split() for name, text in licenses.PHRASES.items()}
    for i, text, *_ in rows:
        words = plain(text)
        expected = sorted((j, name) for name, p in phrases.items() for j in range(len(words)) if words[j : j + len(p)] == p)
        assert found[i]["n_words"] == len(words)
        assert [(p["start"], p["label"]) for p in found[i]["places"]] == expected
    assert licenses.find_licenses(empty).count() == 0


def test_licence_template_is_chained_over_a_changed_word(spark):
    text = licenses.TEMPLATES["mit"].replace("without restriction", "with no restriction")
    (row,) = licenses.find_licenses(spark.createDataFrame([(1, f"Preface. {text}")], "doc_id int, text string")).collect()
    cover = {s["label"]: s["cover"] for s in row["spans"]}
    assert 0.9 < cover["mit"] < 1


def test_license_names_stand_whole_and_only_the_fitting_notice_is_named(spark):
    notices = {n: t for n, t in licenses.TEMPLATES.items() if len(plain(t)) > licenses.NAME_WORDS}
    texts = {
        "Licensed under the BSD terms": set(), "the film was released under the title": set(), "see the License": set(),
        "(released under the MIT license)": {"mit-name"}, "GNU Lesser General Public License": {"lgpl-name"}}
    docs = [(i, t) for i, t in enumerate([*texts, *notices.values()])]
    found = by_id(licenses.find_licenses(spark.createDataFrame(docs, "doc_id int, text string")))
    labels = [{s["label"] for s in found[i]["spans"] if s["cover"] >= licenses.LEAST_COVER} for i, _ in docs]
    assert labels[: len(texts)] == list(texts.values())
    assert [own & notices.keys() for own in labels[len(texts) :]] == [{n} for n in notices]
    for i, text in docs:
        # A whole name or notice stands where a plain search finds it first.
        words = plain(text)
        for s in found[i]["spans"]:
            template = plain(licenses.TEMPLATES[s["label"]])
            if s["cover"] == 1.0:
                assert words[s["start"] : s["end"]] == template


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no folder with the rank file")
def test_bpe_equals_the_public_library_and_decodes_to_the_text(docs, rows, empty):
    import tiktoken

    vocabulary = bpe.Vocabulary(open(RANKS, "rb").read())
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.rank, special_tokens={})
    encoded = by_id(bpe.decode(bpe.encode(docs, RANKS), RANKS))
    for i, text, *_ in rows:
        expected = known.encode_ordinary(text or "")
        assert bytes(encoded[i]["ids"]) == b"".join(x.to_bytes(4, "little") for x in expected)
        assert bytes(encoded[i]["decoded"]).decode() == (text or "")
    assert bpe.encode(empty, RANKS).count() == 0
    table = bpe.PrefixTable(vocabulary, b"transfor")
    table.append(b"mation")
    assert table.ids() == bpe.PrefixTable(vocabulary, b"transformation").ids()
    table.replace(5, 9, b"late")
    assert table.ids() == bpe.PrefixTable(vocabulary, b"translateation").ids()


def test_quality_counts_equal_brute_force(docs, rows, empty):
    measured = by_id(quality.measure(docs))
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    for i, text, *_ in rows:
        words, places = spaced(text), defaultdict(list)
        for j in range(len(words) - 2):
            places[tuple(words[j : j + 3])].append(j)
        repeated = {j + k for own in places.values() if len(own) > 1 for j in own for k in range(3)}
        lines = [x for x in (text or "").split("\n") if spaced(x)]
        m = measured[i]["measured"]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["line"]["again"], m["n_symbols"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))
        if len(words) < 50 or "###" in (text or ""):
            assert i not in kept
    assert len(kept) > 40
    assert quality.keep_good(empty).count() == 0


def test_clean_texts_of_a_small_source_are_kept_whatever_their_style(spark):
    rng = random.Random(5)
    text = lambda mark: " ".join(f"{rng.randrange(10**5)}{mark}" for _ in range(80))
    rows = [(i, text("|" if i < 30 else ""), "en", "tables" if i < 30 else "prose") for i in range(400)]
    rows.append((400, text("||||"), "en", "prose"))
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in kept.collect()} == set(range(400))


def test_benchmark_text_is_found_word_by_word(spark, docs, rows, empty):
    words = plain(next(t for _, t, *_ in rows if t and len(t) > 100_000))
    items = [("a", " ".join(words[50:90])), ("b", "Two words"), ("c", None), ("d", " ".join(words[60:70])), ("a", "one")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = defaultdict(set)
    for item, text in items:
        own = plain(text)
        for j in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[j : j + 13])].add(item)
    found = by_id(decontaminate.judge(docs, benchmark))
    for i, text, *_ in rows:
        own, hit, held = plain(text), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(own) - size + 1):
                if (w := tuple(own[j : j + size])) in windows:
                    hit.update(range(j, j + size))
                    held |= windows[w]
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(own), len(hit), sorted(held))
    clean = {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, r in found.items() if not r["contaminated"]}
    assert decontaminate.judge(docs, benchmark.where("false")).where("n_hit > 0").count() == 0
    assert decontaminate.judge(empty, benchmark).count() == 0


def test_repeated_passages_leave_what_brute_force_leaves(docs, rows, empty):
    found, first = by_id(repeated_passages.remove_repeated(docs, shards=3)), {}
    for i, text, *_ in rows:
        words, gone = spaced(text), set()
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j : j + 13]), i) != i:
                gone.update(range(j, j + 13))
        assert found[i]["kept"] == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
    assert repeated_passages.remove_repeated(empty, shards=3).count() == 0


@pytest.mark.parametrize("size, threshold", [(3, 0.85), (5, 0.8)])
def test_near_duplicate_groups_equal_brute_force(docs, rows, empty, size, threshold):
    sets = {}
    for i, text, *_ in rows:
        words = spaced((text or "").translate(LOW))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):  # each links to the groups of all earlier ones it is like
        like = {root[j] for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])}
        if like:
            root = {k: min(like) if r in like or k == i else r for k, r in root.items()}
    found = by_id(near_duplicates.near_duplicates(docs, threshold=threshold, size=size))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicates.keep_first(docs, threshold=threshold, size=size).count() == len(set(root.values()))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_very_short_near_duplicates_are_linked_and_low_thresholds_refused(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f"), (3, "a b c d e"), (4, "a b c d e f g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(docs, threshold=0.8))
    assert [found[i]["component_id"] for i in (1, 2, 3, 4)] == [1, 1, 3, 1]  # 5, 4, 3 and 5 shingles
    with pytest.raises(ValueError):
        near_duplicates.near_duplicates(docs, threshold=0.7)


def test_comparing_many_short_sets_takes_little_memory():
    # Made-up sets of 60 values, each half shared with its neighbour.
    sets = [np.arange(30 * i, 30 * i + 60, dtype=np.uint64) for i in range(8000)]
    tracemalloc.start()
    try:
        common = near_duplicates._common(sets[:200], sets)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (common[5, 3:8] == [0, 30, 60, 30, 0]).all() and common.sum() == 200 * 60 + 399 * 30
    assert peak < 60_000_000


@pytest.mark.parametrize("place", [near_duplicates.PLACE, 20_000])
def test_large_group_of_borderline_copies_without_their_original(spark, monkeypatch, place):
    monkeypatch.setattr(near_duplicates, "PLACE", place)  # the smaller one deals the family over several places
    rng = random.Random(3)
    original, texts = [f"w{j}" for j in range(300)], []
    for i in range(400):
        words = list(original)
        for k, j in enumerate(rng.sample(range(300), 5)):
            words[j] = f"own{i}x{k}"
        texts.append(" ".join(words))
    sets = [{tuple(w[j : j + 3]) for j in range(298)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for i, own in enumerate(sets):
        like = {root[j] for j in range(i) if len(own & sets[j]) >= 0.85 * len(own | sets[j])} | {i}
        root = [min(like) if r in like else r for r in root]
    assert 1 < len(set(root)) < len(root)
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string")))
    assert [found[i]["component_id"] for i in range(len(sets))] == root


def test_language_model_learns_from_texts_that_are_not_held_out(docs, rows, empty):
    texts = {i: spaced((text or "").translate(LOW)) + ["\n"] for i, text, *_ in rows}
    out = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, words in texts.items() if i not in out for w in words)
    total = sum(counts.values())
    found = by_id(language_model.score_texts(docs))
    for i, words in texts.items():
        r = found[i]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            i in out, len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    assert language_model.score_texts(empty).count() == 0


def test_language_model_hears_the_order_of_words(spark):
    rng = random.Random(9)
    names = [a + b for a in ("ba", "ke", "li", "mo") for b in ("dar", "fen", "gus", "hip", "jol")]
    follows = {w: rng.sample(names, 2) for w in names}
    rows = []
    for i in range(300):
        words = [rng.choice(names)]
        while len(words) < 100:
            words.append(rng.choice(follows[words[-1]]))
        rows.append((2 * i, " ".join(words)))
        if zlib.crc32(str(2 * i).encode()) % 5 == 1:
            shuffled = next(k for k in range(2 * i + 1, 10**6, 600) if zlib.crc32(str(k).encode()) % 5 == 1)
            rows.append((shuffled, " ".join(rng.sample(words, len(words)))))
            rows[-1] += (2 * i,)
    pairs = [(r[2], r[0]) for r in rows if len(r) == 3]
    found = by_id(language_model.score_texts(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")))
    assert pairs and all(found[a]["score"] > found[b]["score"] + 10 for a, b in pairs)


def test_archives_give_back_every_payload(spark, scratch_dir):
    long = "<p>ü</p>" * 300_000
    pages = [(1, "http://a/ b", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "ü", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = archives.write_archives(archives.assign_records(df), f"{scratch_dir}/archives")
    found = by_id(archives.read_archives(index, f"{scratch_dir}/archives"), "key")
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", "1") if i == 2 else ("response", None))
        assert i == 2 or bytes(found[i]["payload"]) == data


def test_url_rules_and_models(spark):
    pages = [(i, f"http://{'good' if i % 2 else 'bad'}{i}.example.{'com' if i % 2 else 'net'}/{'docs' if i % 2 else 'es'}/{i}")
             for i in range(300)]
    odd = [(1000, None), (1001, "no host"), (1002, "https://WWW.Example.com/en/x?y#z"), (1003, "https://example.com/en/"),
           (1004, "http://good7.example.org/docs/7"), (1005, "http://bad8.example.org/es/8"), (1006, "http://notexample.com/en/a")]
    found = by_id(urls.judge_urls(spark.createDataFrame(pages + odd, "page_id long, url string")), "page_id")
    pick = lambda i: (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"])
    assert pick(1002) == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert pick(1003) == ("example.com", "/en/", "example.com/en/", "block")
    assert pick(1006)[2:] == ("com/", "allow")
    assert pick(1000)[:3] == pick(1001)[:3] == ("", "", None)
    assert (pick(1004)[3], pick(1005)[3]) == ("allow", "block")
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_bpe_splits_a_text_once_however_many_words_it_has(monkeypatch):
    single_bytes = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
    split, texts = bpe._SPLIT, []
    monkeypatch.setattr(bpe, "_SPLIT", lambda text: texts.append(text) or split(text))
    text = "\u0436\u044b\u0444 caf\u00e9, 12 \u0449\u044a"
    vocabulary = bpe.Vocabulary(single_bytes)
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()
    assert texts == [text]


def test_passage_index_sorts_no_further_than_a_window():
    text = np.append(np.tile(np.arange(1, 4), 5000), 0)  # one repeat as long as the text
    rounds, sort = [], np.argsort
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(np, "argsort", lambda *a, **k: rounds.append(1) or sort(*a, **k))
        index = Index(text, 13)
    assert len(rounds) <= 4
    window = text[:13]
    low, high = index.find(window[-1:])
    for symbol in window[-2::-1]:
        low, high = index.extend(np.array([symbol]), low, high)
    found = np.sort(index.order[low[0] : high[0]])
    assert found.tolist() == [i for i in range(len(text) - 12) if (text[i : i + 13] == window).all()]


def test_tokens_are_handed_on_in_small_batches():
    texts = ["x" * 300_000, None, "", "öl" * 100_000] * 8
    for kind, values in ((pa.string(), texts), (pa.binary(), [t and t.encode() for t in texts])):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(values, kind)], ["id", "value"])
        found = list(bpe.append_values(iter([batch]), "value", "size", lambda v: str(len(v or "")).encode()))
        assert max(b.column("value").nbytes for b in found) < 1.1 * PIECE_BYTES
        assert [x for b in found for x in b.column("id").to_pylist()] == list(range(len(texts)))
        assert [int(x) for b in found for x in b.column("size").to_pylist()] == [len(v or "") for v in values]
