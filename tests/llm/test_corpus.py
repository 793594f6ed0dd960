"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapshot_lake.llm import (
    context_tree, extraction, fingerprints, line_dedup, mixing, near_duplicates, neighbours, packing, personal_data, quality, queries, scoring, succession,
)
from snapshot_lake.llm.text import hashed_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in "ka lo mi ru se ti vo".split() for b in "ben dor fin gal hum jet".split()]


def words(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def table(spark, texts, ids=None):
    """Texts with ids from 0; ``size`` and ``score`` clash with names that operators add."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", f"s{k % 2}" if k % 5 else None, len(t or "")) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).withColumns({"size": F.lit("x"), "score": F.lit("y"), "statistics": F.lit(1)})


def odd_texts():
    base = words(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    return [base, near, base, None, "", " \n ", "One", "one", words(2, 90), words(3, 20_000), words(4, 60) + "\n" + words(5, 80), words(5, 80), "É é ß 漢字"]


def test_near_duplicates_equal_brute_force(spark):
    texts = odd_texts() + [" ".join(random.Random(k).choice([w, w, w + "x"]) if j % 40 == k % 40 else w for j, w in enumerate(words(9, 200).split())) for k in range(40)]
    ids = [*range(len(texts) - 1), None]
    got = near_duplicates.near_duplicates(table(spark, texts, ids), 3, 85).collect()

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if w else set()

    sets = [shingles(t) for t in texts[:-1]]
    first = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    first[a] = first[b] = min(first[a], first[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {k: (len(s), first[k]) for k, s in enumerate(sets)}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_blocks_of_a_large_group_find_the_same_links(spark, monkeypatch):
    # near copies, a chain whose ends are not alike, and a second group just too far from the first
    base, other = words(9, 200).split(), words(9, 170) + " " + words(10, 30)
    chain = [" ".join(base[:180] + [f"w{j}" for j in range(4 * k, 4 * k + 20)]) for k in range(12)]
    texts = [" ".join(base) + f" {k} {k + 1}" for k in range(60)] + chain + [other + f" {k}" for k in range(40)]
    whole = near_duplicates.near_duplicates(table(spark, texts)).select("doc_id", "component_id").collect()
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    assert sorted(near_duplicates.near_duplicates(table(spark, texts)).select("doc_id", "component_id").collect()) == sorted(whole)
    assert len({r.component_id for r in whole}) > 1


def test_compared_texts_follow_the_size_of_a_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 230_000)  # a hundred documents
    for n in (5_000, 50_000):
        members = spark.range(n).selectExpr("id", "0L as label", "300L as n_shingles", "if(id < 50, id, 50) as component")
        assert n <= near_duplicates.block_tiles(members).count() <= 1.1 * n
        assert near_duplicates.open_tiles(members).count() <= 1.6 * n  # the fifty others meet every block


@pytest.mark.parametrize("percent", [70, 80, 85, 90])
def test_similar_sets_share_a_band(percent):
    sets = np.random.default_rng(7).integers(0, 1 << 63, (4000, 200), np.uint64)
    own = 100 - percent  # values of each set that the other lacks, of 200 in both together
    a, b = sets[:, : 200 - own], sets[:, own:]
    starts = np.arange(len(sets)) * a.shape[1]
    keys = [near_duplicates.band_keys(np.ascontiguousarray(x).ravel(), starts, near_duplicates.band_rows(percent)) for x in (a, b)]
    assert (keys[0] == keys[1]).any(axis=1).all()


def test_shared_passages_go_from_later_documents(spark):
    passage = words(20, 55)
    texts = [f"{words(21, 40)} {passage} {words(22, 40)}", f"{words(23, 30)}\n{passage}", passage, None, "", words(24, 70), "Released under a licence.", "Released under a licence."]
    got = {r.doc_id: r for r in line_dedup.remove_shared_passages(table(spark, texts)).collect()}
    for k in (0, 3, 4, 5, 6, 7):
        assert got[k].text == texts[k] and got[k].removed_words == 0
    assert len(got[2].text.split()) <= 8  # what folds with the words around the passage stays
    assert got[1].text.startswith(words(23, 30)[:100]) and got[1].removed_words >= 35


def test_moved_passages_go(spark):
    a, b = words(25, 60), words(26, 60)
    texts = [f"{a} {b}", f"{b} {words(27, 9)} {a}", f"{a} {b}", "na " * 90, "na " * 90]
    got = {r.doc_id: r for r in line_dedup.remove_shared_passages(table(spark, texts)).collect()}
    assert got[1].removed_words >= 90 and words(27, 9) in got[1].text
    assert [(got[k].text, got[k].removed_words) for k in (2, 4)] == [("", 120), ("", 90)]


def test_known_phrases_in_another_order_stay(spark):
    text = words(28, 400).split()
    begins = line_dedup.line_begins(hashed_words(np.frombuffer(" ".join(text).encode(), np.uint8), np.array([len(" ".join(text))])))
    phrases = [" ".join(text[a:b]) for a, b in zip(begins, [*begins[1:], len(text)])]
    texts = [" ".join(phrases[::-1]), " ".join(text)]
    got = line_dedup.remove_shared_passages(table(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.removed_words) for r in got} == {k: (t, 0) for k, t in enumerate(texts)}


def test_fingerprints_estimate_similarity(spark):
    w = words(30, 600).split()
    pairs = [(" ".join(w), " ".join(w)), (" ".join(w[:400]), " ".join(w[200:])), (" ".join(w[:300]), " ".join(w[300:])), (None, ""), ("a b", "A b"), ("", "a")]
    frame = spark.createDataFrame(pairs, "a string, b string")
    prints = frame.select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    got = [r[0] for r in prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert got == [1.0, pytest.approx(1 / 3, abs=0.12), pytest.approx(0, abs=0.1), 1.0, 1.0, 0.0]


def test_next_row_by_descending_id(spark, monkeypatch):
    monkeypatch.setattr(succession, "GROUP", 7)
    ids = [k * k for k in range(100)]
    rows = spark.createDataFrame([(k, 0, k) for k in ids], "id long, tie long, v long")
    got = {r.id: r.next_v for r in succession.with_next(rows, "id", "tie", ["v"]).collect()}
    assert got == {k: ids[j - 1] for j, k in enumerate(ids)}


def test_context_tree_is_a_distribution_and_learns():
    text = np.frombuffer(b"abracadabra " * 50, np.uint8)
    codes, _ = context_tree.byte_codes(text, np.array([len(text)]), 2)
    levels, _ = context_tree.fit_levels(*np.unique(codes, return_counts=True), range(3))
    after_br = np.uint64(ord("b") << 16 | ord("r") << 8) + np.arange(256, dtype=np.uint64)
    value = context_tree.predict(levels, after_br)
    chances = 10 ** value.astype(float)
    assert chances.sum() == pytest.approx(1, abs=1e-4) and chances[ord("a")] > 0.9
    kept = context_tree.Predictions(after_br[:200], np.arange(200), value[:200], slots_log=4)
    found, missing = kept.find(after_br)
    assert found[:200].tolist() == value[:200].tolist() and missing.tolist() == [*range(200, 256)]


@pytest.mark.parametrize("common", [0, 500, 1 << 21])
def test_text_scores_use_every_context(spark, monkeypatch, common):
    monkeypatch.setattr(scoring, "COMMON_CODES", common)
    texts = [t for t in odd_texts() if len(t or "") < 5_000]
    got = scoring.score_texts(table(spark, texts), F.col("doc_id") % 3 != 0).collect()
    data = [np.frombuffer(re.sub(r"[\x09-\x0D]", " ", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")).encode(), np.uint8) for t in texts]
    codes = [context_tree.byte_codes(x, np.array([len(x)]), scoring.DEPTH)[0] for x in data]
    seen, counts = np.unique(np.concatenate([c for k, c in enumerate(codes) if k % 3]), return_counts=True)
    levels, _ = context_tree.fit_levels(seen, counts, range(scoring.DEPTH + 1))
    for r in got:
        score = context_tree.predict(levels, codes[r.doc_id]).sum(dtype=float)
        assert r.score == pytest.approx(score, rel=1e-5) and r.bits_per_byte == pytest.approx(-score / math.log10(2) / len(codes[r.doc_id]), rel=1e-5)


def test_word_scores_equal_brute_force(spark):
    texts = odd_texts()
    got = scoring.score_texts(table(spark, texts), F.col("doc_id") % 3 != 0).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for k, t in enumerate(tokens) if k % 3 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for r in got:
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t))
        assert r.score < 0


def test_personal_data_in_merged_numbers():
    # made-up personal data
    known = "Mail jo.doe@example.org or call +1 (212) 555-0147 now, card 4111 1111 1111 1111 from 10.0.0.7."
    assert [known[s.start : s.end] for s in personal_data.plain_spans(known)] == ["jo.doe@example.org", "10.0.0.7", "4111 1111 1111 1111", "+1 (212) 555-0147"]
    merged = "see 4111111111111111 4012888888881881 there"
    assert personal_data.find_spans(merged, None) == [] == personal_data.find_spans(None, None)
    cards = [c for c in map(str, random.Random(5).sample(range(4 * 10**15, 5 * 10**15), 2000)) if personal_data.luhn(c)]
    found = [(k, *x) for k in range(150) for x in personal_data.examples(f"{words(k, 5)} {cards[k]} or {10**15 + 7 * k} and +1 (212) 555-{1000 + k} {words(k, 3)}")]
    model = personal_data.fit_spans(*map(np.array, ([x for _, x, _ in found], [y for _, _, y in found], [k for k, _, _ in found])))
    assert [merged[a:b] for kind, a, b, _ in personal_data.find_spans(merged, model) if kind == personal_data.CARD] == merged.split()[1:3]
    assert personal_data.redacted("a b@c.d e", [(0, 2, 7, True)]) == "a <email> e"


@pytest.mark.parametrize("text", ["jo (AT) example (DOT) org", "jo At example Dot org", "21 25 55 01 47 88 31 9", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"])
def test_candidates_in_any_spelling(text):
    # made-up personal data
    assert text in {text[c.start : c.end] for c in personal_data.candidates(text)}


def test_quality_rules_on_held_out_texts(spark):
    good = [". ".join(words(k * 9 + j, 12) for j in range(8)) for k in range(200)]
    bad = [" ".join(f"{w.upper()}!!" for w in words(k, 60).split()) for k in range(200)]
    docs = table(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""])
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).alias("quality"))
    model = quality.learn_quality(docs, labels)
    kept = {r.doc_id for r in quality.keep_good(docs, model, 0.5).collect()}
    assert sum((k in kept) == (k % 2 == 0) for k in range(200, 400)) >= 195
    assert quality.keep_good(docs, model, 0.5).columns == docs.columns


def test_main_text_of_a_page():
    page = (
        "<html><head><title>T</title><style>x{}</style></head><body><nav><a href=/>Home</a> <a href=/a>About</a></nav><article><h1>Head</h1>"
        f"<p>{words(1, 60)} &amp; more</p><p>Short.</p><p>{words(2, 60)}</p></article><div class=comments><p>{words(3, 30)}</p></div><footer>Legal</footer></body></html>"
    )
    assert extraction.main_text(page) == f"Head\n{words(1, 60)} & more\nShort.\n{words(2, 60)}"
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<p></p>") == ""


def test_main_text_in_several_unmarked_parts():
    a, b, c = words(1, 130), words(2, 70), words(3, 60)
    menu = "<div><a href=/>Home</a> <a href=/a>About</a> <a href=/b>More</a></div>" * 3
    page = f"<html><body>{menu}<div><h1>Head</h1></div><div><p>{a}</p></div><div><p>Short.</p></div><section><p>{b}</p><p>End.</p></section>{menu}</body></html>"
    assert extraction.main_text(page) == f"Head\n{a}\nShort.\n{b}\nEnd."
    page = f"<body>{menu}<div><div>By X</div><div>{a}</div><div>{b}</div><div>{c}</div></div>{menu}</body>"
    assert extraction.main_text(page) == f"By X\n{a}\n{b}\n{c}"
    page = f"<body>{menu}<div>{words(4, 900)}</div><div>{a}</div><div><p>{b}</p><p>{c}</p></div>{menu}</body>"
    assert extraction.main_text(page) == f"{words(4, 900)}\n{a}\n{b}\n{c}"
    assert extraction.main_text(f"<body><div>{a}</div><div>{b}</div></body>") == f"{a}\n{b}"
    page = f"<body><div><p>{a}</p><p>{b}</p></div><article><p>{c}</p></article></body>"
    assert extraction.main_text(page) == f"{a}\n{b}\n{c}"


@pytest.mark.parametrize("begin", ["<body>", "<body><div>", "<div>", "<p>", ""])
def test_main_text_after_a_head_left_open(begin):
    text = words(1, 60)
    assert extraction.main_text(f"<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript>{begin}{text}") == text


def test_nearest_equal_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 16), (302, [math.nan] * 16), (303, [None] * 16)]
    found = defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    assert found == {q: np.argsort(-products[q], kind="stable")[:5].tolist() for q in range(0, 300, 20)}


def test_mix_comes_near_its_targets(spark):
    docs = table(spark, [words(k, 5 + k % 50) for k in range(600)] + [None, ""])
    mixed = mixing.mix(docs).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    for r in mixed:
        assert r.taken == pytest.approx(r.target, rel=0.05) and r.most <= 2


def test_packed_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*odd_texts(), "a  b \n c", "\n\nx\t\ty \n", "z\x1c\x1cx! \x85", "<|endoftext|> x", "a  <|endoftext|>\n\n<|endoftext|>b"]
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack(table(spark, texts), file, window=256).collect()
    ids, filled = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        filled[p.sequence_id].append((p.offset, p.length))
    for k, text in enumerate(texts):
        assert sum((ids[k][s] for s in sorted(ids[k])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in filled.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, [*parts[1:], (sum(parts[-1]), 0)])) and sum(parts[-1]) <= 256


def test_pipeline_stages_on_odd_and_empty_tables(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    for docs in (documents.limit(0), table(spark, odd_texts()).select(*documents.columns)):
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, docs, sf0001)
            assert name == "packing" or after.columns == documents.columns
            rows = after.collect()
            docs = spark.createDataFrame(rows, after.schema)


@pytest.mark.parametrize("operator", [near_duplicates.near_duplicates, line_dedup.remove_shared_passages, mixing.mix, lambda d: scoring.score_texts(d, F.lit(True))])
def test_empty_tables(spark, operator):
    assert operator(table(spark, ["x"]).limit(0)).count() == 0


CLASHING = ["size", "source_size", "target", "copies", "score", "statistics", "_row", "_class", "_hash", "_strip", "_rank", "_copy", "_whole", "document"]


def test_extra_columns_pass_the_stages_as_they_are(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({name: F.concat(F.lit(name), "doc_id") for name in CLASHING})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        rows = after.select("doc_id", *CLASHING).collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING), name


def test_texts_with_digits_but_no_personal_data(spark):
    docs = table(spark, [*(f"room {k} is open" for k in range(30)), None, ""])
    model = personal_data.learn_spans(docs)
    assert model is None and {len(r[0]) for r in docs.select(personal_data.spans_column(F.col("text"), model)).collect()} == {0}
    assert personal_data.learn_spans(docs.limit(0)) is None


def test_few_examples_are_enough_for_the_judge(spark):
    # made-up personal data
    docs = table(spark, ["card 4111 1111 1111 1111 here", "id 1234 5678 9012 3456 there"])
    assert personal_data.learn_spans(docs) is not None


def test_a_text_full_of_phones_takes_seconds():
    import time

    # made-up personal data
    text = " ".join(f"+1 (212) 555-{k:04}" for k in range(20_000))
    began = time.process_time()
    assert len(personal_data.plain_spans(text)) == 1 or personal_data.find_spans(text, None)
    list(personal_data.examples(text[:200_000]))
    assert time.process_time() - began < 60


def test_plain_spans_equal_the_patterns(spark, sf0001):
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    for text in filter(None, texts):
        want = [(k, *m.span()) for k, (kind, pattern) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if right(kind, m[0])]
        assert [tuple(s) for s in personal_data.plain_spans(text)] == want


def test_personal_data_is_counted_by_kind(spark, scratch):
    # made-up personal data
    texts = ["a@b.org c@d.org 10.0.0.7 and e@f.org", "call +1 (212) 555-0147, card 4111 1111 1111 1111", "10.0.0.7, 10.0.0.8", None]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = queries.personal_data_spans(spark, scratch).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(3, 1, 0, 0), (0, 0, 1, 1), (0, 2, 0, 0), (0, 0, 0, 0)]


@pytest.mark.parametrize("odd", ["<![foo[x]]>", "<![if !IE]>", "<![CDATA[x]]>", "<!foo>", "<![", "<!-- x", "<?x", "</>", "<a b='>"])
def test_main_text_of_malformed_pages(odd):
    text = words(1, 60)
    assert extraction.main_text(f"<body><article><p>{text}</p></article>{odd}").startswith(text)
    assert isinstance(extraction.main_text(f"<body>{odd}<p>{text}</p>"), str)


def test_new_words_are_tokenized_a_few_at_a_time():
    ids = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text, calls, encode = " ".join(f"word{'abcdefghij'[k % 10] * (k // 10 + 1)}" for k in range(5_000)), [], ids._encode
    ids._encode = lambda texts: calls.append(len(texts)) or encode(texts)
    assert ids.encode([text]) == encode([text])
    assert calls == [1, 1, 1]
