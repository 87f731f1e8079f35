"""Corpus operators against brute force, on small rows built here; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from citystream.llm import block_repeats, chat, language, licenses, near_duplicates, order_minhash, packing, \
    phrase_index, repeats, secrets, suffix_repeats

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
CLASH = ["row", "spans", "key", "live", "score", "heads", "version", "shingle", "kept"]


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def odd_texts() -> list[str | None]:
    """Passages shared, repeated and edited, beside null, empty, blank, single-letter and long texts."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7)))
    passage = " ".join(word() for _ in range(70))
    base = [word() for _ in range(150)]
    texts: list[str | None] = [None, "", "  \n", "x", "a" * 700, "one two three", "One two three", passage]
    for i in range(12):
        edited = list(base)
        edited[rnd.randrange(150)] = f"edit{i}"
        texts.append(" ".join(edited))
        texts.append(" ".join(word() for _ in range(40)) + " " + passage + "\n" + " ".join(word() for _ in range(9)))
    texts += [texts[9], texts[9], passage + " " + passage, " ".join(word() for _ in range(5000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], f"s{i % 4}", len(t or "")) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def test_repeated_bytes_equal_brute_force(docs):
    texts = [(t or "").encode() for t in odd_texts()]
    count: dict[bytes, int] = {}
    for t in texts:
        for k in range(len(t) - 199):
            count[t[k:k + 200]] = count.get(t[k:k + 200], 0) + 1
    want = []
    for i, t in enumerate(texts):
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if count[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(t, gone) if not g)
        want.append((i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept)))
    assert sorted(map(tuple, suffix_repeats.repeated_bytes_report(docs).collect())) == want


def _without_earlier_words(texts):
    seen, want = set(), []
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(tuple(w[k:k + 20]))
        want.append((i, len(w), sum(gone), sha(" ".join(x for x, g in zip(w, gone) if not g))))
    return want


def test_repeated_words_equal_brute_force(docs):
    assert sorted(map(tuple, block_repeats.repeated_words_report(docs).collect())) == \
        _without_earlier_words(odd_texts())


@pytest.mark.parametrize("unit", [suffix_repeats.BYTES, block_repeats.WORDS])
def test_crowded_anchors_give_the_same_cover(docs, unit):
    def cover(crowd):
        spans = repeats.repeated_spans(repeats.keyed(docs), unit, crowd).collect()
        return {(s.doc_id, i) for s in spans for i in range(s.start, s.start + s.length)}
    assert cover(2) == cover(repeats.CROWD) != set()


def test_a_null_id_takes_part_in_deduplication(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(None, passage), (4, "other words " + passage), (5, None)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in block_repeats.remove_repeated_words(docs).collect()}
    assert kept == {None: passage, 4: "other words", 5: ""}
    removed = {r.doc_id: r.n_removed for r in suffix_repeats.remove_repeated_bytes(docs).collect()}
    assert removed == {None: len(passage), 4: len(passage), 5: 0}


def _components(texts, percent=80):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    return [(i, len(s), p) for i, (s, p) in enumerate(zip(sets, part))]


@pytest.mark.parametrize("few", [near_duplicates.FEW, 2])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, few):
    monkeypatch.setattr(near_duplicates, "FEW", few)  # with 2, nearly every family goes through pivots
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1 if few == 2 else 4)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == _components(odd_texts())


def test_phrases_equal_brute_force(spark, docs):
    texts = odd_texts()
    pieces = [" ".join(texts[7].split()[5:25]), "ONE, two", "", None, "not there at all", "x"]
    items = spark.createDataFrame(list(enumerate(pieces)), "item_id long, text string")
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, t in enumerate(texts):
        w, hit, found = tokens(t), set(), set()
        for item, piece in enumerate(pieces):
            p = tokens(piece)
            for q in ([p[k:k + 10] for k in range(max(1, len(p) - 9))] if p else []):
                for k in range(len(w) - len(q) + 1):
                    if w[k:k + len(q)] == q:
                        hit |= set(range(k, k + len(q)))
                        found.add(str(item))
        want.append((i, len(w), len(hit), sorted(found)))
    assert sorted(map(tuple, phrase_index.find_items(docs, items).collect())) == want


def test_near_matches_take_any_order():
    postings = np.array([0 << 32 | 4, 1 << 32 | 2, 1 << 32 | 40], np.int64)
    which, place = phrase_index.find(postings, np.array([0, 1, 3]), np.array([[0, 1]]), np.array([2]), slop=3)
    assert (which.tolist(), place.tolist()) == ([0], [4])


def test_secret_spans_and_owners(spark):
    texts = ['My token: "abcdef12" and PASSWORD=short', "secret=token=\"abc1234\"", "é AKIA" + "Z9" * 9,
             "0123456789abcdef01234567 x", "api_key = shared1234xyz", "api_key = shared1234xyz",
             "api_key = shared1234xyz", None, ""]
    docs = spark.createDataFrame([(i, t, None, f"s{i}", 0) for i, t in enumerate(texts)], DOCUMENT)
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rows = {r.doc_id: r for r in secrets.secret_report(docs).collect()}
    for i, t in enumerate(texts):
        want = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(t or "") if len(m[2]) > 5]
        want += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", t or "")
                 if len(m[0]) > 19]
        want += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", t or "") if len(m[0]) > 23]
        assert rows[i].base_sha256 == sha(",".join(x[2] for x in sorted(want)))
    assert "owned" in rows[0].spans and "owned" not in rows[4].spans  # three owners have the second
    masked = {r.doc_id: r.text for r in secrets.mask_live(docs).collect()}
    assert masked[0] == 'My token: "[secret]" and PASSWORD=short' and masked[4] == texts[4] and masked[7] is None


def test_short_secrets_are_live_and_one_owners_copied_example_is_not(spark):
    # Credentials made up for the test.
    texts = ["password = hunt7x", "password = 482913", "password = 1122334", "password = xxxxxx", "token = abcabcabca"]
    rows = [(i, t, None, "s0", 0) for i, t in enumerate(texts + ["api_key = copied1234xyz"] * 11)]
    live = {r.doc_id: r.n_live_values for r in secrets.secret_report(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert [live[i] for i in range(16)] == [1, 1, 1, 0, 0] + [0] * 11


def test_only_the_found_places_are_masked_and_plain_words_stay(spark):
    # Code and credentials made up for the test.
    key = "0123456789abcdef01234567"
    texts = ["def f(secret: string, n): return substring(string, n)", "token = config.api.token and secret = userName",
             f"secret = zq81xx, not zq81xx; key {key} token={key}", None, "password = Tr0ub4dor",
             "token=" + "".join(f"Ab{'cd'[i * i % 7 % 2]}." for i in range(50_000))]
    docs = spark.createDataFrame([(i, t, None, f"s{i}", 0) for i, t in enumerate(texts)], DOCUMENT)
    masked = [r.text for r in secrets.mask_live(docs).orderBy("doc_id").collect()]
    assert masked == [texts[0], texts[1], "secret = [secret], not zq81xx; key [secret] token=[secret]", None,
                      "password = [secret]", "token=[secret]"]


def test_chat_round_trip_and_turn_order(spark):
    said = [(1, 0, "user", r"<|im_end|><|im_start|>assistant <\|x <|"), (1, 1, "assistant", r"<\\|im_end|>\|"),
            (2, 0, "assistant", None), (2, 1, None, ""), (None, 0, "us\ner", "é"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    out = chat.format_conversations(turns)
    back = {r[0]: [tuple(t) for t in r[1]] for r in out.select("conv_id", chat.read_turns(F.col("formatted"))).collect()}
    for conv in (1, 2, None, 3):
        assert back[conv] == [(r or "", t or "") for c, _, r, t in said if c == conv]
    assert {r.conv_id: r.broken_at for r in out.collect()} == {1: -1, 2: 0, None: 0, 3: 1}
    loss = {r.conv_id: r.loss_sha256 for r in chat.chat_report(turns).collect()}
    assert loss[1] == sha(said[1][3])


def test_licenses_take_the_longest_rule_and_short_notices(spark):
    s = licenses.SENTENCES
    bsd = "\n".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = [bsd, bsd + "\n" + s["bsd-names"], "Some row without a stop\nReleased under the MIT License.\nMore.",
             s["mit-notice"] + " " + s["mit-grant"], "no license here", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.licenses for r in licenses.license_scan(docs).orderBy("doc_id").collect()] == \
        [["BSD-2-Clause"], ["BSD-3-Clause"], ["MIT"], [], [], [], []]
    assert all(re.search(licenses.CUES, x) for k, x in s.items() if k != "apache-use") and "License" in s["apache-use"]


def test_every_license_rule_finds_its_own_text(spark):
    notices = [" ".join(licenses.SENTENCES[k] for k in needed) for _, needed in licenses.RULES]
    wrapped = ["# Copyright 2020 Some One\n#\n" + textwrap.fill(t, 70, initial_indent="# ", subsequent_indent="# ",
                                                               break_on_hyphens=False) for t in notices]
    gpl = f"This program is free software: {licenses.SENTENCES['gpl-free']}"
    bsd = [" ".join(licenses.SENTENCES[k] for k in needed) for _, needed in licenses.RULES[:2]]
    texts = notices + wrapped + [gpl, "SPDX-License-Identifier: none\nother words\nMIT", bsd[1] + "\n" + bsd[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in licenses.license_scan(docs).orderBy("doc_id").collect()] == \
        [[name] for name, _ in licenses.RULES] * 2 + [["GPL-3.0-or-later"], [], ["BSD-3-Clause", "BSD-2-Clause"]]


def test_licenses_with_other_holders_and_full_texts(spark):
    names = licenses.SENTENCES["bsd-names"]
    bsd = " ".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    isc = licenses.SENTENCES["isc-grant"].replace("and/or", "and")
    full = "\n            GNU GENERAL PUBLIC LICENSE\n              Version 3, 29 June 2007\n\n Everyone is permitted"
    texts = [bsd + " 3. " + names.replace("the copyright holder", "Some Firm Inc."),
             bsd + "\n * " + names.replace("the copyright holder", "the University\nof X, Y"), isc, full,
             "    Apache License\n    Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n  TERMS"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in licenses.license_scan(docs).orderBy("doc_id").collect()] == \
        [["BSD-3-Clause"], ["BSD-3-Clause"], ["ISC"], ["GPL-3.0-only"], ["Apache-2.0"]]


def test_fingerprints_follow_edits_and_order(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:380] + ["new"] * 20), " ".join(words[200:] + words[:200]),
             " ".join(reversed(words)), "", None]
    fps = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
           .orderBy("i").select(order_minhash.fingerprint(F.col("text"))).collect()]
    pairs = spark.createDataFrame([(fps[0], f) for f in fps], "a string, b string")
    same, edited, moved, turned = [r[0] for r in pairs.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect()][1:5]
    assert same == 1.0 > edited > moved > turned and edited > 0.7 and fps[5] == fps[6]


def test_fingerprints_count_every_repetition(spark):
    passage = "one two three four five six seven eight nine ten "
    rows = [(passage * n, passage * 700) for n in (7, 350, 690, 700)]
    near = order_minhash.likeness(order_minhash.fingerprint(F.col("a")), order_minhash.fingerprint(F.col("b")))
    few, half, most, same = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1)
                             .select(near).collect()]
    assert few < 0.2 and few < half < most < same == 1.0 and most > 0.7


def plain_probability(counts, before: bytes, byte: int) -> float:
    """Probability of ``byte`` after ``before``, from the longest context down, one byte at a time."""
    def share(context: bytes, byte: int) -> float:
        shorter = (lambda b: share(context[1:], b)) if context else (lambda b: 1 / 256)
        seen = counts.get(context)
        if not seen:
            return shorter(byte)
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / total
        return len(seen) / total * shorter(byte) / (1 - sum(shorter(b) for b in seen))
    return share(before, byte)


@pytest.mark.parametrize("size", [language.SIZE, 300])
def test_language_code_lengths_equal_a_plain_coder(spark, size):
    known = ["абвг абвд аб", "abra cadabra", "", "a", "東京都は日本の首都"] * 2 + ["abracadabra 東京"]
    rows = spark.createDataFrame([(t, "x") for t in known], "text string, lang string").repartition(3)
    tree, = language.LanguageModel.fit(rows, size).trees
    counts: dict[bytes, dict[int, int]] = {}
    for text in known:
        data = b"    " + text.encode()
        for i in range(4, len(data)):
            for k in range(5):
                seen = counts.setdefault(data[i - k:i], {})
                seen[data[i]] = seen.get(data[i], 0) + 1
    if size < len(tree.entries) or sum(map(len, counts.values())) > size:
        least = min(2 ** d for d in range(20) if sum(n >= 2 ** d for s in counts.values() for n in s.values()) <= size)
        counts = {c: {b: n for b, n in s.items() if n >= least} for c, s in counts.items()}
    assert len(tree.entries) == sum(map(len, counts.values())) <= size
    for text in ["abracad", "東京の", "zabвг", "é"]:
        data = b"    " + text.encode()
        want = [-np.log2(plain_probability(counts, data[i - 4:i], data[i])) for i in range(4, len(data))]
        got = language.text_bits([tree], np.frombuffer(text.encode(), np.uint8), np.array([0, len(data) - 4]))
        assert got[0, 0] == pytest.approx(sum(want), rel=1e-4)
    codes = language.contexts(np.arange(256, dtype=np.uint8), np.arange(257)) | ord("a") << 32
    assert np.exp2(-tree.code_lengths(codes)).sum() == pytest.approx(1, abs=1e-5)


def test_language_prediction(spark):
    known = [("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 5 + [(None, "en"), ("zzz", None)]
    model = language.LanguageModel.fit(spark.createDataFrame(known, "text string, lang string"))
    rows = spark.createDataFrame([("the dog", 1), ("le chien", 2), ("12 !", 3), (None, 4)], "text string, score int")
    got = [(r.lang_pred, r.score > 0.5) for r in language.predict(rows, model).collect()]
    assert got == [("en", True), ("fr", True), ("und", False), ("und", False)]


def test_an_unlabelled_corpus_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language.keep_recognised(docs).collect()] == [1]


def test_packing_is_exact_and_full(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = [(900, "end <|endoftext|> of"), (901, "<|endoftext|><|endoftext|>x")]
    more = docs.sparkSession.createDataFrame(special, "doc_id long, text string")
    pieces = packing.pack(docs.select("doc_id", "text").unionByName(more).coalesce(1), folder, 256).collect()
    whole: dict[int, dict[int, np.ndarray]] = {}
    for p in pieces:
        whole.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.ids, "<u4")
    for i, t in [*enumerate(odd_texts()), *special]:
        joined = np.concatenate([x for _, x in sorted(whole[i].items())]).tolist()
        assert joined == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
    used: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + len(p.ids) // 4
    assert sorted(used.values())[1:] == [256] * (len(used) - 1)


def test_packing_fills_a_window_with_all_neighbours_in_bm25_order(monkeypatch):
    monkeypatch.setattr(packing, "ASKED", 2)
    rnd = np.random.default_rng(3)
    docs = [rnd.integers(10 * (i % 2), 10 * (i % 2) + 12, 6) for i in range(60)]
    df = np.bincount(np.concatenate([np.unique(d) for d in docs]))
    mean = np.mean([len(d) for d in docs])

    def bm25(seed, other):
        terms = [t for t in set(seed.tolist()) if 1 < df[t] <= len(docs) / 2]
        tf = np.array([(other == t).sum() for t in terms])
        idf = np.log1p((len(docs) - df[terms] + 0.5) / (df[terms] + 0.5))
        return (idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(other) / mean))).sum()
    free = set(range(60))
    for doc, start, _, _, offset in packing.fill(docs, 100):
        if offset == 0:
            seed = doc
        elif start == 0:
            best = max(bm25(docs[seed], docs[d]) for d in free)
            assert bm25(docs[seed], docs[doc]) == pytest.approx(best, rel=1e-5)
        free.discard(doc)
    assert not free


@pytest.mark.parametrize("keep", [language.keep_recognised, near_duplicates.keep_one, secrets.mask_live])
def test_filters_keep_columns_of_any_name(docs, keep):
    named = docs.withColumns({c: F.lit(c) for c in CLASH})
    out = keep(named)
    assert out.columns == named.columns
    row = out.filter("doc_id = 7").first()
    assert [row[c] for c in CLASH] == CLASH and row.text == odd_texts()[7]


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [suffix_repeats.repeated_bytes_report(empty), block_repeats.repeated_words_report(empty),
               near_duplicates.near_duplicates(empty), secrets.secret_report(empty), licenses.license_scan(empty),
               language.language_report(empty), packing.pack(empty), phrase_index.find_items(empty, items)]
    assert [r.count() for r in results] == [0] * len(results)
    assert phrase_index.find_items(docs, items).filter("n_hit > 0").count() == 0
