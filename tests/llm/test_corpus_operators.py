"""The corpus operators against brute force, exact round trips and held-out accuracy."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakesync.llm import (
    byte_pairs,
    decontamination,
    language,
    language_model,
    near_duplicates,
    personal_data,
    quality,
    repeated_text,
    suffix_array,
    tables,
    toxicity,
)
from lakesync.llm import words as text_words

from .conftest import ODD

# Made-up words: the tests need texts that share passages, not texts that mean anything.
VOCABULARY = [a + b for a in ("ba", "do", "fi", "gu", "ke", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "x", "ny", "lm", "pp")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts_with_copies(seed=1, n=120):
    rng = random.Random(seed)
    passage = rng.choices(VOCABULARY, k=70)
    out = list(ODD)
    for i in range(n):
        own = rng.choices(VOCABULARY, k=rng.randrange(5, 120))
        if i % 4 == 0 and len(out) > len(ODD):
            own = words(rng.choice(out[len(ODD):]))
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = rng.choice(VOCABULARY)
        if i % 5 == 0:
            own = own[:10] + passage + own[10:]
        out.append(" ".join(own))
    return out


def components(sets, percent):
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in sets}


def test_near_duplicates_equal_all_pairs(table):
    rows = texts_with_copies()
    sets = {}
    for i, text in enumerate(rows):
        w = words((text or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(rows), percent=85, shingle=3).collect()}
    want = components(sets, 85)
    assert {k: r.component_id for k, r in got.items()} == want
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (k == want[k]) for k, r in got.items())


def test_near_duplicates_with_missing_and_repeated_ids(table):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")]
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates.near_duplicates(table(rows)).collect())
    assert got == [(0, 0, True), (1, 1, True), (1, 1, True), (3, 1, False)]


def test_large_group_is_compared_in_blocks(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    rng = random.Random(2)
    base = rng.choices(VOCABULARY, k=200)
    rows = []
    for _ in range(60):
        own = base[:]
        for _ in range(4):
            own[rng.randrange(200)] = rng.choice(VOCABULARY)
        rows.append(" ".join(own))
    sets = {i: {tuple(words(t)[k : k + 5]) for k in range(196)} for i, t in enumerate(rows)}
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(rows)).collect()}
    assert got == components(sets, 80)


def test_repeats_equal_window_by_window(table):
    rows = texts_with_copies(3)
    seen, want = set(), {}
    for i, text in enumerate(rows):
        w = words(text)
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            window = tuple(w[s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = repeated_text.remove_repeats(table(rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    by_id = {r.doc_id: words(rows[r.doc_id]) for r in got}
    for r in got:
        for f in r.factors[:50]:
            copied = by_id[f.source_id][f.source_start : f.source_start + f.length]
            assert by_id[r.doc_id][f.start : f.start + f.length] == copied


def test_greedy_factors_cover_the_union_of_matches():
    rng = random.Random(4)
    for _ in range(300):
        found = [{"start": rng.randrange(60), "length": rng.randrange(1, 20), "source_id": rng.randrange(3), "source_start": rng.randrange(60)} for _ in range(8)]
        factors = repeated_text.greedy_factors(found)
        covered = [k for f in factors for k in range(f["start"], f["start"] + f["length"])]
        assert covered == sorted({k for m in found for k in range(m["start"], m["start"] + m["length"])})


def test_suffix_array_finds_shared_passages(table):
    rng = random.Random(5)
    passage = rng.choices(VOCABULARY, k=60)
    plain = [" ".join(rng.choices(VOCABULARY, k=100)) for _ in range(30)]
    shared = [" ".join(rng.choices(VOCABULARY, k=20) + passage + rng.choices(VOCABULARY, k=20)) for _ in range(10)]
    got = defaultdict(set)
    for r in suffix_array.repeated_passages(table([*plain, *shared, None, "", "one"])).collect():
        got[r.doc_id].update(range(r.start, r.start + r.words))
    assert set(got) == set(range(30, 40))
    assert all(places >= set(range(20, 80)) and len(places) < 70 for places in got.values())


def test_benchmark_items_are_found_after_edits(table):
    rng = random.Random(6)
    items = [rng.choices(VOCABULARY, k=rng.randrange(20, 40)) for _ in range(30)]
    rows = []
    for item in items:
        edited = item[:]
        edited[len(item) // 2] = "other"
        rows.append(" ".join(rng.choices(VOCABULARY, k=50) + edited + rng.choices(VOCABULARY, k=50)))
    rows += [" ".join(rng.choices(VOCABULARY, k=200)) for _ in range(30)] + ODD
    named = table([*(" ".join(i) for i in items), None, ""], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_items(table(rows), named).collect()}
    assert got <= {(i, i) for i in range(30)}
    assert len(got) >= 27


def changes(a, b):
    """Insertions, deletions and replacements between two lists."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(above + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_benchmark_matches_equal_window_by_window(table):
    rng = random.Random(11)
    items = [rng.choices(VOCABULARY, k=k) for k in (3, 7, 13, 20, 20, 20, 21, 34)]
    rows = []
    for i, item in enumerate(items):
        for place in (0, 2, len(item) // 2, len(item) - 1):
            edited = item[:]
            edited[place] = "other"
            if place:
                del edited[place // 2]
            # Another item follows directly, so windows between the two hold words of both.
            rows.append(" ".join(rng.choices(VOCABULARY, k=9) + edited + items[i - 1] + rng.choices(VOCABULARY, k=9)))
    want = {}
    for d, row in enumerate(rows):
        text = row.split()
        for i, item in enumerate(items):
            n, most = len(item), int(decontamination.MAX_CHANGED * len(item))
            near = [(changes(item, text[s : s + n]), s, n) for s in range(len(text) - n + 1)]
            if near and min(near)[0] <= most:
                want[d, i] = min(near)
    named = table([" ".join(i) for i in items], "item_id long, text string")
    got = decontamination.find_items(table(rows), named).collect()
    assert {(r.doc_id, r.item_id): (r.distance, r.start, r.words) for r in got} == want


def test_benchmark_items_are_found_with_a_fifth_of_their_words_changed(table):
    rng = random.Random(12)
    items = [rng.choices(VOCABULARY, k=k) for k in (5, 10, 20, 35, 50)]
    rows = [" ".join("other" if k % 5 == 2 else word for k, word in enumerate(item)) for item in items]
    named = table([" ".join(i) for i in items], "item_id long, text string")
    got = decontamination.find_items(table(rows), named).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in got} == {(i, i, len(item) // 5) for i, item in enumerate(items)}


def test_edit_distance():
    assert decontamination.edit_distance(list("kitten"), list("sitting"), 5) == 3
    assert decontamination.edit_distance(list("abc"), list("xyz"), 1) == 2


def test_language_from_text_markup_and_host(spark, table):
    rng = random.Random(7)
    speak = {"en": ["the", "and", "with", "thing", "that"], "de": ["der", "und", "nicht", "schon", "auch"]}
    docs = spark.createDataFrame([(" ".join(rng.choices(speak[x], k=30)), x) for x in ("en", "de") for _ in range(20)], "text string, lang string")
    pages = [(i, f"https://{x}.example.org/{i}", f"<html><p>{' '.join(rng.choices(speak[x], k=20))}</p></html>", x) for i, x in enumerate(["en", "de"] * 10)]
    pages += [(20, "https://de.example.org/none", None, "de"), (21, "https://x.example.org/en/a", "", "en"), (22, None, "<html lang=de></html>", "de")]
    found = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string, want string"), docs)
    want = {p[0]: p[3] for p in pages}
    assert {r.page_id: r.lang for r in found.collect()} == want


def test_rare_languages_are_learned_beside_many_copies(spark):
    rows = [("the same text again", "en")] * 300 + [(f"the text number {'x' * i}", "en") for i in range(100)]
    rows += [("der text und nicht", "de"), ("le texte et la page", "fr"), ("el texto y la casa", "es"), (None, "it"), ("no language", None)]
    langs, likelihood = language.learn_languages(spark.createDataFrame(rows, "text string, lang string").repartition(3), rows=2)
    assert langs == ["de", "en", "es", "fr"]
    assert (likelihood.max(axis=1) > likelihood.min(axis=1)).all()


def test_language_model_counts_and_sums_to_one(table):
    rows = texts_with_copies(8, 40)
    tokens = {i: [*words((t or "").lower()), None] for i, t in enumerate(rows)}
    counts = Counter(w for i, ws in tokens.items() if i % 2 for w in ws)
    total = sum(counts.values())
    docs = table(rows)
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id % 2 = 1")).collect()}
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert got[i].base_score == pytest.approx(base)
    automaton = language_model.Automaton(np.array([50, 30]), {0 * 3 + 1: 20, 1 * 3 + 0: 10}, 100, 0.5)
    for state in range(3):
        assert 10 ** automaton[state * 3] + 10 ** automaton[state * 3 + 1] < 1


def test_rows_of_one_id_are_scored_one_by_one(table):
    rows = [(1, "a b a b c"), (1, "a b a b c"), (1, "c c"), (None, "a b a b c"), (None, None), (None, None), (2, "a b a b c")]
    docs = table(rows)
    scored = language_model.score_texts(docs, docs).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known) for r in scored) == Counter((i, len(words(t)) + 1, len(words(t)) + 1) for i, t in rows)
    assert len({round(r.score, 9) for r in scored if r.n_tokens == 6}) == 1


@pytest.mark.parametrize("share", [1e-5, 0.01, 1.0])
def test_every_repeated_pair_counts_in_the_language_model(table, monkeypatch, share):
    monkeypatch.setattr(language_model, "SHARE", share)
    rows = texts_with_copies(13, 40)
    tokens = {i: [*words((t or "").lower()), None] for i, t in enumerate(rows)}
    learned = [ws for i, ws in tokens.items() if i % 2]
    counts = Counter(w for ws in learned for w in ws)
    pairs = Counter(p for ws in learned for p in zip(ws, ws[1:]))
    total, n = sum(counts.values()), Counter(counts.values())
    discount = min(max(n[1] / max(n[1] + 2 * n[2], 1), 0.1), 0.9)
    free = Counter(dict.fromkeys(counts, 1.0))
    for (a, _), k in pairs.items():
        free[a] -= (k - discount) / counts[a] if k > 1 else 0

    def weight(a, b):
        root = (counts[b] - discount if counts[b] else max(discount * len(counts), 1)) / total
        return np.log10((free[a] if counts[a] else 1) * root + ((pairs[a, b] - discount) / counts[a] if pairs[a, b] > 1 else 0))

    docs = table(rows)
    for r in language_model.score_texts(docs, docs.where("doc_id % 2 = 1")).collect():
        assert r.score == pytest.approx(sum(weight(a, b) for a, b in zip(["no word"] + tokens[r.doc_id], tokens[r.doc_id])))


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=6), np.array([-1.0, 0.5, 1.2])
    step = {(0, 0): 0.0, (0, 1): moves[0], (1, 0): moves[1], (1, 1): moves[2]}
    total, chance = 0.0, np.zeros(6)
    for k in range(64):
        tags = [k >> i & 1 for i in range(6)]
        weight = np.exp(np.dot(scores, tags) + sum(step[p] for p in zip(tags, tags[1:])))
        total += weight
        chance += weight * np.array(tags)
    odds = toxicity.marginals(scores, np.array([0, 0, 6, 6]), moves)[2]
    assert toxicity.sigmoid(odds) == pytest.approx(chance / total, abs=1e-5)


def test_toxic_words_are_learned_and_placed(table):
    rng = random.Random(9)
    rows = []
    for i in range(200):
        own = rng.choices(VOCABULARY, k=40)
        if i % 4 == 0:
            own[rng.randrange(40)] = own[rng.randrange(40)] = "éblorgh"
        rows.append(" ".join(own))
    docs = table(rows)
    tagger = toxicity.fit_tagger(docs, docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label")))
    for r in toxicity.score_toxicity(table([*rows, *ODD]), tagger).collect():
        toxic = "éblorgh" in (r.text or "")
        assert (r.score >= toxicity.THRESHOLD) == toxic
        assert {w for s in r.spans for w in r.text[s.start : s.end].split()} == ({"éblorgh"} if toxic else set())


def test_models_without_labels_keep_every_document(table):
    docs, none = table(texts_with_copies(1, 5)), table([], "doc_id long, label int")
    assert toxicity.score_toxicity(docs, toxicity.fit_tagger(docs, none)).where("score >= 0.3").count() == 0
    assert quality.measure(docs, quality.fit_quality(docs, none)).where("good < 0.5").count() == 0


# Made-up addresses and numbers.
PRIVATE = ["mail jo.doe@mail.example.com now", "call +1 (743) 555-3824.", "at 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111 and 4111 1111 1111 1112",
           "é +49 30 1234567, a@b.c_d@e.f", "1 " * 20_000, "x@a" + ".a" * 20_000, *ODD]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")), "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_strict_personal_data_equals_plain_patterns(table):
    found = personal_data.find_personal_data(table(PRIVATE), personal_data.Detector(None, {}))
    for r in found.select("text", personal_data.spans_text("spans").alias("spans")).collect():
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, r.text or "") if valid(k, m[0])]
        assert r.spans == ",".join(want)


def test_cards_and_addresses_inside_longer_runs(table):
    # Made-up numbers.
    rows = ["7 4111 1111 1111 1111 is it", "4111111111111112 4111111111111111", "at 10[.]0 [dot] 0.1 or 999.10.0.0.1", "1 " * 20_000, "4111 1111 1111 1112 5", *ODD]
    anything = personal_data.Detector(lambda row: F.lit(9.0), {1: 0.5})
    found = personal_data.find_personal_data(table(rows), anything).select("doc_id", personal_data.spans_text("spans").alias("spans"))
    got = {r.doc_id: r.spans for r in found.collect() if r.spans}
    assert got == {0: "card:2:21", 1: "card:17:33", 2: "ip:3:19,ip:27:35"}


def test_redaction_keeps_everything_else(table):
    found = personal_data.find_personal_data(table(PRIVATE[:4]), personal_data.Detector(None, {}))
    got = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert got == {0: "mail [email] now", 1: "call [phone].", 2: "at [ip] or 10.0.0.256", 3: "card [card] and 4111 1111 1111 1112"}


def test_tokens_equal_the_library_and_decode_to_the_text(table):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = byte_pairs.default_vocabulary()
    rows = [*ODD, "It's 42 o'clock,  naïve ½ Ⅷ 漢字 😀\n\n\tend ", "a<|endoftext|>b"]
    for r in byte_pairs.decode(byte_pairs.encode(table(rows), vocabulary), vocabulary).collect():
        text = rows[r.doc_id] or ""
        assert r.ids == reference.encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_quality_counts_equal_plain_python(table):
    rows = [*texts_with_copies(10, 30), "x | y\nx | y\n\n\n#*$", "go on " * 20]
    docs = table(rows)
    model = (np.zeros(quality.FEATURES), 0.0, 0.0, 20.0)
    for r in quality.measure(docs, model).collect():
        text = rows[r.doc_id] or ""
        own, lines = words(text), [x for x in text.split("\n") if words(x)]
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        covered = {k for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for k in range(i, i + 8)}
        assert r[1:6] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_and_toxicity_on_held_out_labels(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    tagged = toxicity.document_toxicity(spark, data).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r[0], r[1]): r[2] for r in tagged}
    assert n[1, 1] >= 0.8 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) <= 0.02 * n[0, 0]
    docs = spark.read.parquet(f"{data}/documents.parquet")
    learn = labels.where("doc_id % 3 != 0").select("doc_id", F.col("quality").alias("label"))
    held = quality.measure(docs, quality.fit_quality(docs, learn)).where("doc_id % 3 = 0").join(labels, "doc_id")
    right = held.select(F.avg(((F.col("good") >= 0.5).cast("int") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95


@pytest.mark.parametrize("apply", [
    near_duplicates.near_duplicates, repeated_text.remove_repeats, suffix_array.repeated_passages,
    lambda d: language_model.score_texts(d, d), lambda d: byte_pairs.encode(d, byte_pairs.default_vocabulary()),
    lambda d: decontamination.find_items(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: personal_data.find_personal_data(d, personal_data.fit_detector(d)),
])
def test_empty_table_and_clashing_columns(spark, apply):
    docs = spark.createDataFrame([], "doc_id long, text string, id string, n int, score string")
    assert apply(docs).collect() == []


def test_digest_columns(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    empty = hashlib.sha256(b"").hexdigest()
    rows = repeated_text.without_repeats(spark, data).collect()
    assert len(rows) == 200 and all(r.kept_sha256 != empty or r.n_removed == r.n_words for r in rows)


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 5000])
def test_powers_and_inverses(n):
    base = int(text_words.BYTE_BASE)
    up, down = text_words.powers(text_words.BYTE_BASE, n)
    assert up.tolist() == [pow(base, i, 1 << 64) for i in range(n + 1)]
    assert down.tolist() == [pow(base, -i, 1 << 64) for i in range(n + 1)]


def test_stored_tables_leave_the_session_as_it_was(spark):
    before = spark.conf.get(tables.REMOVE_SHUFFLES, None)
    counts = tables.stored(spark.range(100).selectExpr("id % 7 as k").groupBy("k").count(), "counts")
    assert counts.count() == 7 and counts.groupBy().sum("count").first()[0] == 100
    assert spark.conf.get(tables.REMOVE_SHUFFLES, None) == before
