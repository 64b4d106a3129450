"""Phrase mining against brute force on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from oreline.llm import phrases


def brute_force(rows, longest, least, contained, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if " " in p and a >= least}
        scored = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * b >= contained * a for p, b in frequent.items()):
                continue
            w = phrase.split(" ")
            cuts = [(counts[" ".join(w[:k])], counts[" ".join(w[k:])]) for k in range(1, len(w))]
            score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), *cuts[k]))
        out |= {(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


def made_up_rows():
    rng = random.Random(2)
    words = ["New", "york", "été", "zoë", "a", "b", "c", "d e", "Straße", "x-y", "ﬁn", "z\x1f", "ÄB"]
    rows = []
    for _ in range(160):
        text = "".join(rng.choice(words[:rng.randrange(3, 14)]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", ", "\x0b", "?! "]) for _ in range(40))
        rows.append((rng.choice(["en", "en", "en", "fr", None, "und"]), text))
    return rows + [("en", None), (None, ""), ("it", "only once"), ("en", "... !"), (None, None), ("en", rows[0][1])]


def test_phrases_equal_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, phrase string").repartition(5)
    for longest, least, contained, top in [(3, 10, 50, 2000), (4, 5, 30, 40), (2, 2, 50, 7)]:
        got = {tuple(r) for r in phrases.find_phrases(df, longest=longest, least=least, contained=contained, top=top).collect()}
        expected = brute_force(rows, longest, least, contained, top)
        assert got == expected and len(got) > 20


def test_full_bit_set_changes_nothing(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "lang string, text string")
    assert {tuple(r) for r in phrases.find_phrases(df, room=64).collect()} == brute_force(rows, 3, 10, 50, 2000)


def test_no_phrases(spark):
    df = spark.createDataFrame([("en", "a b c"), ("en", None)], "lang string, text string")
    assert phrases.find_phrases(df).count() == 0
    assert phrases.find_phrases(df.where("false")).count() == 0


def test_chunks_are_written_and_read_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 1)  # each text becomes a chunk of its own
    df = spark.createDataFrame([("en", f"a b {i}") for i in range(60)], "lang string, text string").coalesce(1)
    staged = phrases.stage_chunks(phrases.word_relation(df), "word-occurrences")
    (file,) = staged.inputFiles()
    groups = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert staged.count() == 60
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= phrases.GROUP_CHUNKS
