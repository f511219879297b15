"""The corpus operators against plain Python on small tables built here.

All texts are made up for the tests. They include nulls, empty and long texts, repeated
rows, ties and extra columns.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import (language_model, line_dedup, mixing, near_text, near_vectors, packing, quality,
                          sharding, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, row string, measures int"
VOCABULARY = [a + b for a in ("ba", "ne", "lo", "ti", "Ru", "é") for b in ("", "m", "sta", "ri", "x,", "k.")]


def _texts() -> list[str | None]:
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choices(VOCABULARY, k=n))
    shared = "A line that many of the documents hold, word for word."
    texts = [None, "", " \t\n", "one two", "One  two", "x" * 3000, some(6000)]
    for _ in range(12):
        text = some(draw.randint(8, 90)) + "\n" + some(12)
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        texts += [text, text, " ".join(words), f"{some(20)}\n  {shared.upper()} \n{some(9)}"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], f"s{i % 2}", "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().lower().split()


def _components(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := _words(t)) else set() for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    expected = _components(range(len(sets)), links)
    got = near_text.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in enumerate(sets)}
    assert near_text.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("limit", [("BLOCK", 3), ("BLOCK_SHINGLES", 150)])
def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch, limit):
    monkeypatch.setattr(near_text, *limit)
    base = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(base[:5 * i % 55] + [f"new{i}"] + base[5 * i % 55 + 1:])) for i in range(40)]
    got = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_shared_lines_stay_in_one_document(docs, texts, empty):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    goes = lambda i, x: len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and i != max(holders[key(x)])
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.select("row.*").columns == docs.columns
    for r in cleaned.select("row.doc_id", "cleaned.*").collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if not goes(r.doc_id, x)]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert cleaned.agg(F.sum("cleaned.n_dropped")).first()[0] == 11
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_line_filter_grows_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SEGMENT_BITS", 2**10)
    line = F.concat(F.lit("a line of at least forty characters, number "), "id")
    text = F.concat_ws("\n", line, F.when(F.col("id") % 100 == 0, F.lit("the same line, held by every hundredth document")))
    docs = lambda n: spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"))
    few, many = (line_dedup.filter_bits(docs(n), "text", 40) for n in (1000, 16000))
    assert 16 * few == many >= 16 * 16000
    suspected = np.unpackbits(line_dedup.repeated_bits(docs(16000), "text", 40)).mean()
    assert 0 < suspected < 0.02
    gone = line_dedup.repeated_lines(docs(16000)).agg(F.count("*"), F.sum(F.size("lines"))).first()
    assert tuple(gone) == (159, 159)
    monkeypatch.setattr(line_dedup, "MAX_FILTER_BITS", 2**10)  # nearly every line is suspected
    assert line_dedup.repeated_lines(docs(16000)).count() == 159


def test_quality_counts_and_verdicts(docs, texts, empty):
    for r in quality.quality_report(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert set(quality.keep_good(docs).columns) == set(docs.columns)
    assert quality.keep_good(empty).count() == quality.quality_report(empty).count() == 0


def test_text_unlike_its_language_is_rejected(spark):
    draw = random.Random(1)
    common = {"en": "the of and to in a is that for it".split(), "xx": "mi wo ta le sa po ki ru".split()}
    rows = [(i, " ".join(draw.choices(common[lang or "en"] * 3 + VOCABULARY, k=150)), lang)
            for i, lang in enumerate(["en", "xx", "en", None] * 30)]
    other = " ".join(draw.choices(common["xx"] * 3 + VOCABULARY, k=150))
    noise = " ".join(f"{k}#%" for k in range(150))
    # In the wrong language; noise with a frequent language, a rare one, an empty one and none; a clean text in a rare one.
    rows += [(200, other, "en"), (201, noise, "en"), (202, noise, None), (203, noise, ""), (204, other, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rare = spark.createDataFrame([(300 + i, t, f"rare{i}") for i, t in enumerate([noise, other])], table.schema)
    many = spark.range(1000, 3200).selectExpr("id as doc_id", "'a short text' as text", "'en' as lang")
    report = quality.quality_report(table.unionByName(rare).unionByName(many)).where("doc_id < 1000")
    assert sorted(r.doc_id for r in report.where("not kept").collect()) == [200, 201, 202, 203, 300]


def test_distances_equal_plain_ones(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choices(VOCABULARY, [1 / (k + 1) for k in range(len(VOCABULARY))], k=120)) for _ in range(12)]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    counts = Counter(w for t in texts for w in t.split())
    listed = sorted(sorted(counts, key=lambda w: (-counts[w], w.encode()))[:20])
    classes = [str.islower, str.isupper, str.isdigit, str.isspace, lambda c: c in ".,;:'()-"]

    def histograms(text):
        words = Counter(text.split())
        used = [words[w] for w in listed]
        kinds = [sum(map(kind, text)) for kind in classes]
        return np.array([*kinds, len(text) - sum(kinds)]), np.array([*used, sum(words.values()) - sum(used)])

    def distance(a, b):
        p, q = a / a.sum(), b / b.sum()
        part = lambda x, y: sum(x[x > 0] * np.log2(2 * x[x > 0] / (x + y)[x > 0]))
        return np.sqrt((part(p, q) + part(q, p)) / 2)

    report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    good = [i for i in range(12) if not next(r for r in report if r.doc_id == i).base_failed]
    whole = [sum(histograms(texts[i])[k] for i in good) for k in (0, 1)]
    for r in report:
        characters, words = histograms(texts[r.doc_id])
        assert r.character_distance == pytest.approx(distance(characters, whole[0]))
        assert r.word_distance == pytest.approx(distance(words, whole[1]))


def test_shards_are_contiguous_and_even(docs, texts, empty):
    rows = sorted(sharding.shard_by_bytes(docs, 4).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for t in texts]
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - sum(sizes.values()) / 4 <= max(r.size for r in rows)
    assert sharding.shard_by_bytes(empty, 4).count() == 0


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library():
    path = _tokenizer("piece_bpe_32k.model")
    draw = random.Random(5)
    parts = ["a", " ", "  ", "\n", "\t", "é", "▁", "</s>", "the", "...", "\r", "😀", "Straße", "42"]
    texts = ["", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000))]
    transducer = token_counts.Transducer(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [transducer.count(t) for t in texts] == [len(x) for x in library.encode(texts)]


def test_token_counts_of_texts_without_blanks(monkeypatch):
    path = _tokenizer("piece_bpe_32k.model")
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)  # states are dropped while a word is read
    draw = random.Random(6)
    texts = ["".join(draw.choices(letters, k=3000)) for letters in ("abcdeinrst", "aA0+/=", "中文é<>-", "a")]
    transducer = token_counts.Transducer(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [transducer.count(t) for t in texts] == [len(x) for x in library.encode(texts)]
    assert len(transducer.states) <= 50


def test_token_count_rows(docs, texts, empty):
    path = _tokenizer("piece_bpe_32k.model")
    got = token_counts.count_tokens(docs, path, 100)
    assert {r.doc_id: r.n_bytes for r in got.collect()} == {i: len((t or "").encode()) for i, t in enumerate(texts)}
    assert got.where("over_limit <> (n_tokens > 100)").count() == token_counts.count_tokens(empty, path, 1).count() == 0


def test_packed_pieces_rebuild_the_documents(docs, texts, empty):
    path, capacity = _tokenizer("word_bpe_49k.json"), 64
    rows = packing.pack(docs, path, capacity).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.start] = r
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert sorted(pieces[i]) == list(range(0, len(ids), capacity))
        for start, r in pieces[i].items():
            own = np.array(ids[start:start + capacity], "<u4")
            assert (r.length, r.ids_crc32, r.piece) == (len(own), zlib.crc32(own.tobytes()), start // capacity)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert packing.pack(empty, path, capacity).count() == 0


def test_reduction_and_best_fit_are_optimal_on_pairs():
    counts = np.zeros(11, np.int64)
    counts[[3, 7, 6, 4, 10]] = [5, 5, 2, 2, 3]
    assert packing.plan_sequences(counts).eval("sequence_id + n").max() == 10


def test_toxicity_is_learned_from_labels(spark, empty):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(VOCABULARY, k=40) + ["grumble"] * (i % 5 == 0)), int(i % 5 == 0))
            for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", 7)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(table, table.where("doc_id < 400 or doc_id >= 600")).collect()
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == rows[r.doc_id][2] for r in got if 400 <= r.doc_id < 600)
    assert toxicity.score_toxicity(empty, table).count() == 0


def test_mixture_reaches_its_targets(spark, docs, texts, empty):
    totals = np.random.default_rng(0).random((4, 3, 2))
    totals /= totals.sum()
    targets = [0.5 * np.full(n, 1 / n) for n in totals.shape]
    cells = spark.createDataFrame(
        [(*map(int, at), float(n), *(float(t[k]) for t, k in zip(targets, at, strict=True)))
         for at, n in np.ndenumerate(totals)],
        "source int, lang int, topic int, n double, source_target double, lang_target double, topic_target double")
    chances = np.zeros(totals.shape)
    for r in mixing.rake(cells).collect():
        chances[r.source, r.lang, r.topic] = r.n * r.probability
    for axis, target in enumerate(targets):
        reached = chances.sum(axis=tuple(k for k in range(3) if k != axis))
        assert np.allclose(reached, target, atol=0.02)
    report = mixing.mixture_report(docs).collect()
    assert sorted(r.doc_id for r in report) == list(range(len(texts)))
    assert all(0 < r.probability <= 1 for r in report)
    kept = {r.doc_id for r in report if r.kept}
    assert {r.doc_id for r in mixing.sample_mixture(docs).collect()} == kept
    assert mixing.mixture_report(empty).count() == 0


def _plain_raking(tokens, targets, rounds=200):
    """Sampling probabilities of a dense table of tokens whose margins have target tokens."""
    factors = [np.ones(n) for n in tokens.shape]
    chances = lambda: np.minimum(1, np.einsum("i,j,k->ijk", *factors))
    for _ in range(rounds):
        for axis, target in enumerate(targets):
            now = (tokens * chances()).sum(axis=tuple(k for k in range(3) if k != axis))
            factors[axis] *= target / now
    return chances()


def test_raking_equals_a_plain_one(spark):
    tokens = np.random.default_rng(4).integers(50, 5000, (5, 3, 2))
    cells = spark.createDataFrame([(f"s{a}", f"l{b}" if b else None, c, int(n)) for (a, b, c), n in np.ndenumerate(tokens)],
                                  "source string, lang string, topic int, n long")
    targets = []
    for axis in range(3):
        powers = tokens.sum(axis=tuple(k for k in range(3) if k != axis)) ** 0.8
        targets.append(0.5 * tokens.sum() * powers / powers.sum())
    plain = _plain_raking(tokens, targets)
    for r in mixing.rake(mixing.with_targets(mixing.with_shares(cells), sampled=0.5)).collect():
        assert r.probability == pytest.approx(plain[int(r.source[1]), int((r.lang or "l0")[1]), r.topic], abs=0.01)


def test_many_small_sources_get_their_share(spark):
    cells = spark.range(20001).selectExpr("id source", "'en' lang", "0 topic", "if(id = 0, 8000000, 100) n")
    shares = mixing.with_shares(cells)
    reached = {}
    for shortfall in (mixing.SHORTFALL, 1):
        raked = mixing.rake(mixing.with_targets(shares, shortfall=shortfall))
        reached[shortfall] = {r.group: r for r in mixing.margins_reached(raked).where("margin = 'source'").collect()}
    large = reached[mixing.SHORTFALL]["0"]
    assert large.expected == pytest.approx(large.wanted, abs=0.01) and 0.28 < large.wanted < 0.31
    assert reached[1]["0"].expected > 0.7 and reached[1]["1"].short and not reached[1]["0"].short


def test_every_small_source_is_kept_more_fully(spark):
    rows = [(i, "a few words", "en", "large" if i < 1500 else f"site{i}") for i in range(3000)]
    report = mixing.mixture_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    chance = {r.source: r.probability for r in report.collect()}
    assert len(chance) == 1501
    assert min(p for source, p in chance.items() if source != "large") > 1.5 * chance["large"]


def test_wanted_shares_are_met(spark):
    rows = [(i, "some words of a text", "en" if i % 3 else "de", f"s{i % 4}") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    wanted = {"source": spark.createDataFrame([("s0", 3.0), ("s1", 1.0), ("other", 9.0)], "group string, share double")}
    kept = Counter(r.source for r in mixing.sample_mixture(table, wanted=wanted).collect())
    assert set(kept) == {"s0", "s1"} and kept["s0"] == pytest.approx(3 * kept["s1"], rel=0.2) and kept["s0"] > 950


def test_rare_topics_and_copies_do_not_hide_each_other(spark):
    draw = random.Random(7)
    text = lambda k: " ".join(draw.choices([f"t{k}w{j}" for j in range(12)], k=60))
    rows = [(i, text(0)) for i in range(20)] + [(i, "the same words again") for i in range(20, 12000)]
    rows += [(i, text(1)) for i in range(12000, 12020)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"source": F.lit("s"), "lang": F.lit("en")})
    found = [{r.doc_id: r.topic for r in mixing.mixture_report(t).collect()}
             for t in (table, table.orderBy(F.desc("doc_id")).repartition(3))]
    assert found[0] == found[1]
    groups = [{found[0][i] for i in ids} for ids in (range(20), range(20, 12000), range(12000, 12020))]
    assert not (groups[0] & groups[1] or groups[0] & groups[2] or groups[1] & groups[2])


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(8)
    first, second, third = (" ".join(draw.choices(VOCABULARY, k=50)) for _ in range(3))
    rows = [(1, first), (1, first), (2, first), (None, first), (None, second), (None, second), (None, third), (3, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([first, second, third])


def test_near_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(4)
    base = random_.normal(size=(120, 16))
    vectors = [*base, *(base[:60] + random_.normal(size=(60, 16)) * 0.15), base[0], 3 * base[1]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    expected = _components(range(len(units)), np.argwhere(linked).tolist())
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(table).collect()}
    assert got == {i: (int(linked[i].sum()) - 1, expected[i]) for i in range(len(units))} | {
        1000 + i: (0, 1000 + i) for i in range(len(odd))}
    assert near_vectors.near_duplicates(table.where("vec_id < 0")).count() == 0


def test_links_count_for_both_vectors_when_few_lists_are_visited(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "PROBES", 4)
    random_ = np.random.default_rng(6)
    base = random_.normal(size=(1500, 24))
    noise = lambda size: random_.normal(size=(1500, 24)) * size
    vectors = np.concatenate([base, base + noise(0.3), base + noise(0.45)])  # about 130 lists
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in near_vectors.near_duplicates(table).collect()}
    found, there = np.array([links[i] for i in range(len(vectors))]), linked.sum(axis=1)
    assert (found <= there).all() and found.sum() >= 0.9 * there.sum() > 1000
    # Vectors with one possible link are found by both ends or by none.
    ends = [(i, linked[i].argmax()) for i in np.flatnonzero(there == 1)]
    pairs = [(i, j) for i, j in ends if there[j] == 1]
    assert len(pairs) > 100 and all(found[i] == found[j] for i, j in pairs)


def test_language_model_counts_and_probabilities(docs, texts, empty):
    split = docs.withColumn("held_out", F.col("doc_id") % 4 == 1)
    counts = Counter()
    for i, text in enumerate(texts):
        if i % 4 != 1:
            counts.update([*_words(text), None])
    total, types = sum(counts.values()), len(counts)
    rows = language_model.score(split).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*_words(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in tokens)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score(empty.withColumn("held_out", F.lit(False))).count() == 0


def _plain_language_model(learned, scored, sweeps=300, burn_in=50):
    """Log10 probabilities of texts; every customer is taken out and seated again, one by one."""
    draw = random.Random(5)
    pairs = [p for t in learned for p in zip([0, *t], [*t, None], strict=True)]
    share = lambda counts: np.clip((n := Counter(counts.values()))[1] / max(n[1] + 2 * n[2], 1), 0.1, 0.95)
    discount, parent_discount = share(Counter(pairs)), share(Counter(w for _, w in pairs))
    types = len({w for _, w in pairs})
    sizes, served, opened, customers = defaultdict(list), Counter(), Counter(), Counter(u for u, _ in pairs)

    def parent(word):
        known = served[word]
        return (known - parent_discount if known else 1 + parent_discount * types) / (1 + served.total())

    def seat(u, w):
        weights = [n - discount for n in sizes[u, w]] + [(1 + discount * opened[u]) * parent(w)]
        at = draw.choices(range(len(weights)), weights)[0]
        if at < len(sizes[u, w]):
            sizes[u, w][at] += 1
        else:
            sizes[u, w].append(1)
            served[w] += 1
            opened[u] += 1

    def leave(u, w):
        at = draw.choices(range(len(sizes[u, w])), sizes[u, w])[0]
        sizes[u, w][at] -= 1
        if not sizes[u, w][at]:
            del sizes[u, w][at]
            served[w] -= 1
            opened[u] -= 1

    for pair in pairs:
        seat(*pair)
    asked = [list(zip([0, *t], [*t, None], strict=True)) for t in scored]
    chances = Counter()
    for sweep in range(sweeps):
        for pair in pairs:
            leave(*pair)
            seat(*pair)
        if sweep >= burn_in:
            for u, w in {p for t in asked for p in t}:
                own = sum(sizes[u, w]) - discount * len(sizes[u, w]) if (u, w) in sizes else 0
                chances[u, w] += (own + (1 + discount * opened[u]) * parent(w)) / (1 + customers[u])
    return [sum(np.log10(chances[p] / (sweeps - burn_in)) for p in t) for t in asked]


def test_language_model_equals_one_that_seats_customers_singly(spark):
    draw = random.Random(8)
    follows = {w: draw.sample(VOCABULARY, 4) for w in VOCABULARY}
    texts = []
    for _ in range(60):
        text = [draw.choice(VOCABULARY[:6])]
        while len(text) < 25:
            text.append(draw.choice(follows[text[-1]]) if draw.random() < 0.8 else draw.choice(VOCABULARY))
        texts.append(text)
    texts.append(draw.sample(texts[0], 25))  # the same words in another order
    texts.append(["never", "seen", *texts[1]])
    rows = [(i, " ".join(t), i >= 50) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r.score for r in language_model.score(table).collect()}
    plain = _plain_language_model([_words(" ".join(t)) for t in texts[:50]], [_words(" ".join(t)) for t in texts])
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain, rel=0.02)
    assert found[60] < found[0] - 5
