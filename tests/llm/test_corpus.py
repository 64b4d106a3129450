"""Line and near-duplicate removal, language model and quality models on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from oreline.llm import language_model, line_dedup, quality_classifier, quality_rules, simhash
from oreline.llm.components import connected_components

RNG = random.Random(5)
WORDS = [f"{RNG.choice('abcdefgh')}{i}" for i in range(400)]


def sentence(n: int) -> list[str]:
    return [RNG.choice(WORDS) for _ in range(n)]


def edited(words: list[str], changes: int) -> list[str]:
    out = list(words)
    for _ in range(changes):
        out[RNG.randrange(len(out))] = f"new{RNG.randrange(10**6)}"
    return out


@pytest.fixture(scope="module")
def texts():
    base = [sentence(RNG.randrange(5, 40)) for _ in range(15)]
    lines = [" ".join(edited(RNG.choice(base), RNG.randrange(0, 5))) for _ in range(150)] + ["a b", "", "The End"] * 10
    RNG.shuffle(lines)
    return [None, ""] + ["\n".join(lines[i:i + 4]) for i in range(0, len(lines), 4)]


def test_lines_that_match_an_earlier_one_go(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("removed_lines", F.lit("old"))
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept, gone = [], []
        for n, line in enumerate((text or "").split("\n")):
            words = set(line.lower().split())
            match = any(10 * len(words & s) >= 8 * len(words | s) for s in seen)
            seen += [words] if words else []
            (gone.append(n) if match else kept.append(line))
        expected[i] = (None if text is None else "\n".join(kept), gone)
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == expected and sum(len(g) for _, g in expected.values()) > 20


def test_short_lines_go_too(spark):
    rows = [(1, "All rights reserved.\none two three four\nmore\n"), (2, "all rights  reserved.\nfive four three two one\nmore text\n\nMore\nall rights")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.removed_lines for r in got.collect()} == {1: [], 2: [0, 1, 4]}


def test_long_lines_without_likeness_are_not_compared(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.sample(WORDS, min(150, len(set(WORDS)))))) for i in range(60)]
    lines = line_dedup.describe_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text", 80)
    starts = lines.withColumnRenamed("doc", "id").withColumn("place", F.lit(0)).withColumn("word", F.explode("prefix")).cache()
    assert starts.groupBy("word").count().where("count > 1").count() > 50
    assert line_dedup.candidates(starts, starts, 80).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_near_pairs_equal_brute_force(spark):
    prints = {RNG.getrandbits(64) for _ in range(150)}
    for f in list(prints):
        for bits in (1, 3, 4, 5):
            prints.add(f ^ sum(1 << b for b in RNG.sample(range(64), bits)))
    values = [f - 2**64 if f >= 2**63 else f for f in prints]
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    got = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "f bigint"), "f").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_fingerprints_and_groups_equal_brute_force(spark):
    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = sentence(400)
    texts = [" ".join(edited(base, RNG.randrange(0, 12))) for _ in range(120)] + [" ".join(sentence(30)) for _ in range(40)] + [None, "", "one", "One"]
    prints = [fingerprint(t) for t in texts]
    groups = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and groups[i] != groups[j]:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.link_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert got == {i: (f, g) for i, (f, g) in enumerate(zip(prints, groups))}
    assert max(Counter(groups).values()) > 20


def test_one_of_each_group_stays(spark):
    text = " ".join(sentence(3000))
    rows = [(5, text), (3, text + " more"), (9, text.upper()), (2, " ".join(sentence(50))), (4, ""), (6, None), (8, "\t")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit("kept"))
    got = {r.doc_id: r.component_id for r in simhash.link_near_duplicates(docs).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 2: 2, 4: 4, 6: 4, 8: 4}
    left = simhash.keep_one_of_each(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4]


def test_different_texts_stay_under_one_id(spark):
    a, b, c, d = (" ".join(sentence(300)) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, a), (None, c), (None, d), (None, a), (3, d)]
    left = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (1, b), (None, c), (3, d)])


def test_language_model_counts_and_beats_single_words(spark):
    chain = {w: [RNG.choice(WORDS) for _ in range(2)] for w in WORDS}  # each word has two successors

    def text(n: int) -> str:
        words = [RNG.choice(WORDS)]
        for _ in range(n):
            words.append(RNG.choice(chain[words[-1]]))
        return " ".join(words)

    rows = [(i, text(80), i % 5 if i % 5 < 2 else 1 + (i % 5 == 2)) for i in range(200)] + [(900, None, None), (901, "Unseen", 0)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, role int"), "role").collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    counts = Counter(w for i, _, role in rows if role for w in tokens[i])
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert math.isfinite(r.score)
    unseen = [r for r in got if r.role == 0 and r.doc_id < 900]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, ". ".join(" ".join(sentence(12)) for _ in range(6)) if i % 4 else " | ".join(w + "$$" for w in sentence(60)), int(i % 4 > 0))
            for i in range(200)]
    odd = [(500, None, None), (501, "", None), (502, "too short", None), (503, "again and again " * 40, None)]
    return spark.createDataFrame(rows + odd, "doc_id bigint, text string, quality int")


def test_quality_rules(judged):
    docs, labels = judged.select("doc_id", "text", F.lit("old").alias("kept")), judged.select("doc_id", "quality")
    got = {r.doc_id: r for r in quality_rules.apply_rules(docs, labels).collect()}
    assert len(got) == 204 and all(got[i].kept == bool(i % 4) for i in range(200))
    assert all(got[i].base_failed and not got[i].kept for i in (500, 501, 502, 503))
    assert (got[503].n_words, got[503].n_repeat_words, got[500].word_chars) == (120, 120, 0)
    none = quality_rules.apply_rules(docs, labels.where("false"))
    assert none.where("kept").count() == 200


def test_falling_features_never_raise_a_score():
    rng = np.random.default_rng(0)
    x = rng.random((600, len(quality_rules.FEATURES)))
    forest = quality_rules.fit(x, (rng.random(600) < 0.3 + 0.4 * x[:, 2]).astype(float))
    for k in [i for i, name in enumerate(quality_rules.FEATURES) if name in quality_rules.FALLING]:
        more = x.copy()
        more[:, k] += rng.random(600)
        assert (forest.score(more) <= forest.score(x) + 1e-12).all()


def test_quality_scores(judged):
    docs = judged.select("doc_id", "text", F.lit("old").alias("score"))
    scored = quality_classifier.score_quality(docs, judged.where("doc_id % 5 != 0").select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in scored.collect()}
    assert all((got[i] >= 0.5) == bool(i % 4) for i in range(200)) and all(0 <= s <= 1 for s in got.values())
    alone = quality_classifier.score_quality(docs, judged.where("quality = 1").select("doc_id", "quality"))
    assert {r.score for r in alone.collect()} == {0.5}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, role int")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for result in (line_dedup.remove_repeated_lines(docs), simhash.keep_one_of_each(docs), quality_rules.apply_rules(docs, labels),
                   quality_classifier.score_quality(docs, labels), language_model.score_texts(docs, "role")):
        assert result.count() == 0


def test_many_repeated_lines_of_one_document_go(spark):
    text = "\n".join(["one line that comes again and again"] * 30_000 + ["another line that comes only once here"])
    (got,) = line_dedup.remove_repeated_lines(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert got.text.split("\n") == ["one line that comes again and again", "another line that comes only once here"]
    assert got.removed_lines == list(range(1, 30_000))
