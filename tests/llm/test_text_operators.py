"""Text operators on small tables with null, empty, repeated and very long rows; all texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import benchmark_leaks, chains, chat, hidden_markov, languages, mixing, near_copies, passages, quality_rules, urls, weak_labels

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, kept string, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = {"en": "the of and with stone river winter house walked under seven lamps quiet morning".split(), "de": "der die und nicht straße über winter häuser schnell sieben lampen ruhig morgen gegen".split()}


def sentence(rng: random.Random, n: int, lang: str = "en") -> str:
    return " ".join(rng.choice(VOCABULARY[lang]) + rng.choice(["", "", "er", "ing", "s", "lich"]) + str(rng.randrange(40) or "") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(20, 150), "de" if i % 3 == 0 else "en") for i in range(60)]
    copied = sentence(rng, 70)
    odd = [None, "", " \n\t", "one", "same same same same", texts[0], texts[0], texts[1] + " end", copied + " " + texts[2], texts[3] + " " + copied, sentence(rng, 6000)]
    out = [(i, t, "de" if i < 60 and i % 3 == 0 else "en", "s%d" % (i % 4), 1, "x", "y", "z") for i, t in enumerate(texts + odd)]
    return out + [out[0], out[0], (None, texts[4], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def test_state_recursions():
    rng, n, k = np.random.default_rng(1), 700, 3
    e, first, move, start = rng.random((n, k)) + 0.01, rng.random(n) < 0.02, rng.random((k, k)), np.array([0.2, 0.5, 0.3])
    first[0] = True
    before, after, scale = np.zeros((n, k)), np.ones((n, k)), np.zeros(n)
    for t in range(n):
        before[t] = (start if first[t] else before[t - 1] @ move) * e[t]
        scale[t] = before[t].sum()
        before[t] /= scale[t]
    for t in range(n - 2, -1, -1):
        after[t] = 1 if first[t + 1] else move @ (e[t + 1] * after[t + 1])
        after[t] /= after[t].max()
    states, _, found = chains.posterior(e, first, move, start)
    assert np.allclose(found, scale)
    assert np.allclose(states, before * after / (before * after).sum(axis=1, keepdims=True))
    assert np.allclose(chains.forward(e, first, move, start)[0], before)


def test_near_copies(spark, rows, docs, empty):
    def fingerprint(text):
        w = words("".join(c.lower() if c < "\x80" else c for c in text or ""))
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum((2 * sum(x >> b & 1 for x in h) > len(h)) << b for b in range(64))

    prints = {t: fingerprint(t) for t in {r[1] for r in rows}}
    part = {p: {p} for p in prints.values()}
    for a, b in itertools.combinations(part, 2):
        if (a ^ b).bit_count() <= 2 and part[a] is not part[b]:
            part[a] |= part[b]
            for p in part[b]:
                part[p] = part[a]
    least = lambda p: min((r[0] for r in rows if r[0] is not None and prints[r[1]] in part[p]), default=None)
    found = near_copies.near_copy_groups(docs).select("doc_id", "print", "component_id").collect()
    assert Counter((r.doc_id, r.print % 2**64, r.component_id) for r in found) == Counter((r[0], prints[r[1]], least(prints[r[1]])) for r in rows)
    kept = near_copies.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({frozenset(p) for p in part.values()})
    assert near_copies.near_copy_groups(empty).count() == 0


def test_small_blocks_find_the_same_links(spark):
    prints = spark.createDataFrame([(i ^ (i << 20),) for i in range(300)], "print long")
    groups = [{(min(r.a, r.b), max(r.a, r.b)) for r in near_copies.near_links(prints, 2, block).collect()} for block in (7, 8192)]
    from riskloom.operators.graph import components
    parts = [{tuple(r) for r in components(spark.createDataFrame(list(g), "a long, b long")).collect()} for g in groups]
    assert parts[0] == parts[1] and parts[0]


def test_mix(rows, docs, empty):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(words(r[1]))
    order = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, total = {}, 1.5 * sum(sizes.values())
    free = set(order)
    while True:
        share = (total - sum(target.values())) / (sum(weight[s] for s in free) or 1)
        full = {s for s in free if weight[s] * share >= 2 * sizes[s]}
        if not full:
            break
        free -= full
        target |= {s: 2.0 * sizes[s] for s in full}
    target |= {s: weight[s] * share for s in free}
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    for s in order:
        own = [r for r in found if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - target[s]) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns and mixed.where("size != 'x'").count() == 0
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(r.taken for r in found)
    assert mixing.mix(empty).count() == 0


def test_benchmark_leaks(spark, empty):
    item = "Anna buys 12 red apples for 30 cents each and sells 12 of them again to a friend before the long winter begins"
    changed = item.replace("12", "45").replace("Anna", "Boris").replace("30 cents", "70 euros")
    texts = ["Well known: " + item + ". More text.", changed, item.replace("12", "45", 1), item.lower(), "Nothing of this kind is here at all, only other words in a row.", None, "", " ".join(item.split()[:9]), item.replace("12", "45", 1).replace("12", "46")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_changed for r in benchmark_leaks.leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 1), (3, 1)}  # in the last text 12 became both 45 and 46
    assert found[0, 1] == 0 and found[1, 1] > 0
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()) == [4, 5, 6, 7, 8]
    assert benchmark_leaks.leaks(empty, benchmark).count() == 0


def test_items_of_few_ordinary_words(spark):
    items = ["Alice Smith paid 12 dollars and Bob Jones paid 30 dollars in May 2020", "Solve 3 x 4 = 12, 5 x 6 = 30, 7 x 8 = ?", "What is the capital of France?"]
    texts = ["Before it. " + item + " And after it." for item in items] + [items[0].replace("Alice", "Carol").replace("12", "13").replace("May", "June"), "What is the capital of Spain?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_leaks.leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.at, r.n_changed) for r in found) == [(0, 0, 2, 0), (1, 1, 2, 0), (2, 2, 2, 0)]


def test_leaks_in_a_very_long_text(spark):
    rng = random.Random(9)
    item = "Anna buys 12 red apples for 30 cents each and sells 12 of them again to a friend before the long winter begins"
    long = sentence(rng, 100_000) + " " + item.replace("12", "31") + " " + sentence(rng, 50)
    docs = spark.createDataFrame([(1, long), (2, sentence(rng, 2000))], "doc_id long, text string")
    began = time.monotonic()
    found = benchmark_leaks.leaks(docs, spark.createDataFrame([(7, item), (8, "of and")], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)]
    assert time.monotonic() - began < 60  # minutes, if time grew with the square of the length


def test_chat(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "a"), (3, 0, "user", "a"), (3, 1, "assistant", "b"), (3, 2, "user", None), (4, 0, "user", "c <|im_end|>"), (5, 0, "user", "c <|im_end|>"), (5, 0, "user", "c <|im_end|>"), (None, 0, "user", "x"), (6, None, None, None)]
    turns += [(7, i, "user", str(i)) for i in range(600)] + [(8, i, "user", str(i)) for i in range(599)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.part): r for r in chat.render(table).collect()}
    assert {k[0] for k in found} == {3, 4, 6, 7}
    assert found[3, 0].text == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert found[4, 0].text.count("<|im_end|>") == 1
    assert found[7, 0].n_turns == 600
    assert {r.part: r.n_turns for r in chat.render(table, 250).where("conv_id = 7").collect()} == {0: 250, 1: 250, 2: 100}
    assert chat.render(table.limit(0)).count() == 0


def test_languages(rows, docs, empty):
    found = languages.identify(docs, F.expr("doc_id % 5 != 0")).collect()
    assert len(found) == len(rows)
    held = [r for r in found if r.held_out and r.doc_id < 60]
    assert sum(r.lang_pred == ("de" if r.doc_id % 3 == 0 else "en") for r in held) > 0.9 * len(held)
    assert {(r.lang_pred, r.score) for r in found if r.doc_id in (60, 61, 62)} == {("und", 0.0)}
    assert languages.identify(empty, F.lit(True)).count() == 0


def test_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(languages, "fit", lambda texts, names: Counter(names))
    docs = spark.range(40_000).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 2000 = 0, 'de', 'en') as lang")
    assert languages.train(docs) == {"de": 20, "en": 3980}


def test_switching_text_gets_both_languages():
    rng = random.Random(3)
    passages_ = [sentence(rng, 40, lang).encode() for lang in ("de", "en") * 30]
    model = languages.fit(passages_, ["de", "en"] * 30)
    shares = languages.shares([(sentence(rng, 50, "de") + " " + sentence(rng, 50, "en")).encode(), b""], model)
    assert abs(shares[0, 0] - 0.5) < 0.1 and not shares[1].any()


def test_votes_take_little_memory():
    texts = pa.array([sentence(random.Random(i % 50), 300) for i in range(4000)])
    tracemalloc.start()
    codes = weak_labels.vote_codes(texts).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert codes[:50] == weak_labels.vote_codes(texts[:50]).to_pylist() == codes[-50:]
    assert peak < 64 << 20


def test_quality(spark, empty):
    rng = random.Random(4)
    texts = [sentence(rng, 80) if i % 6 else " ".join(w + "###" for w in sentence(rng, 80).split()) for i in range(120)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, kept string")
    found = {r.doc_id: r.kept for r in weak_labels.judge(docs).collect()}
    assert all(found[i] == bool(i % 6) for i in range(120))
    assert not found[120] and not found[121]
    assert weak_labels.good_only(docs).columns == docs.columns
    assert weak_labels.judge(empty).count() == 0


def test_rules(rows, docs, empty):
    found = {r.doc_id: r for r in quality_rules.judge(docs, docs.where("doc_id < 30")).collect()}
    for r in rows[:-2]:
        w = words(r[1])
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        got = found[r[0]]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert got.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert quality_rules.judge(empty, docs).count() == 0


def test_all_trusted_documents_count(spark):
    docs = spark.range(100_500).selectExpr("id as doc_id", "concat('w', id) as text")
    assert quality_rules.judge(docs, docs).where("ratio != 0").count() == 0


def test_defect_counts(spark):
    docs = spark.createDataFrame([(1, "a#b <c>\nline one\n\nline one\n \t\n\nline one\nother|")], "doc_id long, text string")
    got = quality_rules.measured(docs).first()
    assert (got.n_symbols, got.n_dup_lines) == (4, 2)


def test_passages(rows, docs, empty):
    runs = defaultdict(set)
    for r in rows:
        w = words((r[1] or "").lower())
        for i in range(len(w) - 49):
            runs[tuple(w[i : i + 50])].add((r[0], r[1]))
    shared = {d[0] for group in runs.values() if len(group) > 1 for d in group}
    found = passages.shared_passages(docs).collect()
    assert {r.doc_id for r in found} | {r.other_doc_id for r in found} == shared
    rest = passages.without_repeats(docs)
    assert rest.columns == docs.columns
    left = Counter(run for text in {r.text for r in rest.collect()} for run in {tuple(words(text or "")[i : i + 50]) for i in range(len(words(text or "")) - 49)})
    assert max(left.values()) == 1
    assert passages.shared_passages(empty).count() == 0


def test_passages_of_common_lines(spark):
    rng = random.Random(8)
    docs, shared = [], []
    for _ in range(40):
        lines = [sentence(rng, 30) for _ in range(2)]
        docs += [sentence(rng, 20) + " " + line + " " + sentence(rng, 20) for line in lines for _ in range(6)]
        shared.append({len(docs), len(docs) + 1})
        docs += [sentence(rng, 20) + " " + " ".join(lines) + " " + sentence(rng, 20) for _ in range(2)]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    pairs = [{r.doc_id, r.other_doc_id} for r in found if r.n_words >= 60]
    assert [p for p in shared if p not in pairs] == []


def test_seeds_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    found = spark.createDataFrame([(7, 1, 4), (7, 2, 5), (7, 2, -10), (8, 2, 6)], "seed long, text_key long, at int").mapInArrow(count, "seed long, text_key long, at int")
    matches = passages.first_matches(found).collect()
    assert sorted(tuple(r) for r in matches) == [(2, 1, 5, 4), (2, 1, 9, 4)]
    assert made.value == 4


def test_many_texts_are_not_moved_to_their_keys(spark, docs, monkeypatch):
    few = {tuple(r) for r in passages.shared_passages(docs).collect()}
    monkeypatch.setattr(passages, "BROADCAST_ROW_LIMIT", 1)
    assert few and {tuple(r) for r in passages.shared_passages(docs).collect()} == few
    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    plan = passages.word_table(texts, texts.select("text_key").distinct())._jdf.queryExecution().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("length", [1, 2, 7, 15])
def test_repeated_phrase_is_one_chain(length):
    rng = random.Random(length)
    phrase = [f"w{i}" for i in range(length)] * 100
    texts = [(sentence(rng, n) + " " + " ".join(phrase[:100]) + " " + sentence(rng, 20)).encode() for n in (30, 45)]
    number, at, seed = passages.seeds(texts)
    where = {s: p for n, p, s in zip(number, at, seed) if n == 0}
    pairs = np.array([(p, where[s]) for n, p, s in zip(number, at, seed) if n == 1 and s in where])
    found = passages.chains(np.zeros(len(pairs), int), pairs[:, 0], pairs[:, 1])
    assert max(end - begin for _, begin, end, _, _ in found) > 60


def test_changed_passage_is_one_chain():
    rng = random.Random(6)
    a = sentence(rng, 120).split()
    b = a[:30] + ["new"] + a[30:60] + a[62:]
    texts = [" ".join(x).encode() for x in (a, b)]
    number, at, seed = passages.seeds(texts)
    where = {s: p for n, p, s in zip(number, at, seed) if n == 0}
    pairs = np.array([(p, where[s]) for n, p, s in zip(number, at, seed) if n == 1 and s in where])
    assert len(passages.chains(np.zeros(len(pairs), int), pairs[:, 0], pairs[:, 1])) == 1
    i, j = pairs[0]
    assert passages.align(np.array([hash(w) for w in b]), np.array([hash(w) for w in a]), i, j) == [(0, 119, 118 / 120)]


def test_changed_passages_are_found(spark):
    """Of passages of 60 words with 5 to 15 % of them changed, nine tenths of those that are similar enough."""
    rng, docs, alike = random.Random(12), [], []
    word = lambda: f"{rng.choice(VOCABULARY['en'])}{rng.randrange(300)}"
    for i in range(300):
        passage = [word() for _ in range(60)]
        changed = [w if rng.random() > (0.05, 0.1, 0.15)[i % 3] else word() for w in passage]
        if i % 5 == 0:
            del changed[rng.randrange(60)]
        if sum(a == b for a, b in zip(passage, changed)) >= 48 or i % 5 == 0:
            alike.append({len(docs), len(docs) + 1})
        for text in (passage, changed):
            docs.append(" ".join([word() for _ in range(rng.randrange(5, 80))] + text + [word() for _ in range(rng.randrange(5, 80))]))
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    pairs = {frozenset((r.doc_id, r.other_doc_id)) for r in found}
    assert pairs <= {frozenset((i, i + 1)) for i in range(0, 600, 2)}
    assert sum(frozenset(p) in pairs for p in alike) >= 0.9 * len(alike)
    assert all(r.similarity >= 0.8 and r.n_words >= 50 for r in found)


def test_clashing_columns_are_kept(spark):
    rng = random.Random(13)
    text = sentence(rng, 80)
    docs = spark.createDataFrame([(1, text, 7, "a"), (2, text + " end", 8, "b"), (3, None, 9, "c")], "doc_id long, text string, text_key int, spans string")
    for out in (passages.without_repeats(docs), near_copies.keep_one(docs), benchmark_leaks.without_leaks(docs, spark.createDataFrame([(1, "x")], "item_id long, text string"))):
        assert out.columns == docs.columns
        assert {(r.doc_id, r.text_key, r.spans) for r in out.collect()} <= {(1, 7, "a"), (2, 8, "b"), (3, 9, "c")}


def test_likelihood(rows, docs, empty):
    held = F.col("doc_id") % 7 == 0
    found = hidden_markov.score(docs, held, states=2, passes=1).collect()
    tokens = lambda t: [*words("".join(c.lower() if c < "\x80" else c for c in t or "")), None]
    seen = Counter(w for r in rows if r[0] is None or r[0] % 7 for w in tokens(r[1]))
    total = sum(seen.values())
    base = lambda t: sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens(t))
    expected = sorted((r[0] if r[0] is not None else -1, len(tokens(r[1])), sum(seen[w] > 0 for w in tokens(r[1])), round(base(r[1]), 4)) for r in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    assert hidden_markov.score(empty, held, states=2, passes=1).count() == 0


def test_urls(spark):
    pages = ["http://a.Example.NET/en/x?q", "http://x.net", "http://x.net/", "https://example.com/de/1", "http://a.org/fr/#t", "http://casino-bets.example.org/en/1", "http://school-library.example.org/en/1", "no address", None, "http://b.net/p://c.org/"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(pages)], "page_id int, url string")
    found = {r.page_id: r for r in urls.judge(table).collect()}
    assert [found[i].rule for i in range(10)] == ["example.net/en/", None, "net/", "example.com/de/", "org/fr/", None, None, None, None, "net/"]
    assert [found[i].verdict for i in (0, 2, 3, 4, 5, 6)] == ["allow", "block", "block", "allow", "block", "allow"]
    assert (found[0].host, found[0].path, found[7].host, found[8].path) == ("a.example.net", "/en/x", "", "")
    assert urls.judge(table.limit(0)).count() == 0
