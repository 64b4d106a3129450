"""Fingerprints, packing, token files, page text and byte-level BPE on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.llm import byte_bpe, html_text, packing, token_files, tokens
from oreline.llm.fingerprints import fingerprint, likeness
from oreline.llm.tokens import Encoder, vocabulary_path

LONG = " ".join(f"word{i % 997}, {i}" for i in range(9000))
TEXTS = [None, "", "  \n\t ", "a", "It's  the 2nd\r\n\r\nline — naïve Ωmega 中文字!", "x" * 300, "same text here", "same text here", LONG]
SCHEMA = "doc_id bigint, text string, ids string, length int"  # the last two clash with names of results


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other", 7) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def expected():
    with open(vocabulary_path(), encoding="utf-8") as f:
        tokenizer = Encoder(f.read()).tokenizer
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_fingerprints_estimate_the_shared_shingles(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(900)]
    rows = [(" ".join(words[:600]), " ".join(words[:600])), (" ".join(words[:600]), " ".join(words[200:800])),
            (" ".join(words[:300]), " ".join(words[400:])), ("", None), ("", "one"), ("one two", "one  TWO")]
    df = fingerprint(spark.createDataFrame(rows, "a string, b string"), {"a": "x", "b": "y"})
    got = [r[0] for r in df.select(likeness(F.col("x"), F.col("y"))).collect()]
    assert got == pytest.approx([1, 396 / 796, 0, 1, 0, 1], abs=0.08)
    assert got[0] == got[3] == got[5] == 1


def test_packing_keeps_every_token_once(docs, expected):
    rows = packing.pack(docs, vocabulary_path(), length=256).collect()
    parts, sequences = {}, {}
    for r in rows:
        parts.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in parts.items()} == {i: ids + [1] for i, ids in expected.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_open_windows_are_joined_when_there_are_too_many():
    packer, rng = packing.SumOfSquares(64, max_open=3), random.Random(1)
    docs = [np.arange(rng.randrange(1, 200), dtype=np.uint32) for _ in range(300)]
    windows = [w for i, d in enumerate(docs) for w in packer.place(i, d)]
    assert all(sum(len(p[3]) for p in w) == 64 for w in windows) and packer.open <= 4
    windows += packer.join()
    assert sum(len(p[3]) for w in windows for p in w) == sum(map(len, docs))


def test_an_open_window_keeps_no_whole_document():
    packer = packing.SumOfSquares(64)
    packer.place(1, np.zeros(64 * 1000 + 5, np.uint32))
    ((kept,),) = packer.windows[5]
    assert kept[1] == 64_000 and len(kept[3]) == 5 and kept[3].base is None


def test_single_words_go_straight_to_the_model(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED", 4)
    with open(vocabulary_path(), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    whole, split = encoder.tokenizer, []

    class Watched:
        model = whole.model

        def encode_batch_fast(self, texts, **options):
            split.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    texts = ["Ores and  more ores", "it's naïve, and so on", None, "ores  ", "and 12 more Ġ"] * 2
    for text in texts:  # the memory starts anew several times
        assert encoder.encode([text])[0].tolist() == whole.encode(text or "", add_special_tokens=False).ids
    assert " naïve" in split and not {"Ores", " ores", " and", " more"} & set(split)


def test_token_files_round_trip_and_single_documents(spark, docs, expected, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, vocabulary_path())
    start = 0
    for r in sorted(token_files.read_token_files(spark, folder).collect()):
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, expected[r.doc_id] + [2])
        start += len(expected[r.doc_id]) + 1
    wanted = spark.createDataFrame([(4,), (99,)], "id bigint")
    assert [r.doc_id for r in token_files.read_token_files(spark, folder, wanted).collect()] == [4]


def test_a_damaged_frame_is_noticed(tmp_path):
    path = tmp_path / "a.tokens"
    with open(path, "wb") as sink:
        writer = token_files.FrameWriter(sink)
        writer.write(b"first" * 50)
        writer.write(b"second" * 50)
        writer.finish()
    data = bytearray(path.read_bytes())
    data[len(data) - token_files.FOOTER.itemsize - 1] ^= 1  # damage the last checksum on purpose
    path.write_bytes(data)
    reader = token_files.FrameReader(token_files.fs.LocalFileSystem().open_input_file(str(path)))
    assert reader.read(0) == b"first" * 50
    with pytest.raises(ValueError):
        reader.read(1)


def test_byte_bpe_equals_the_tokenizer_and_decodes(docs, expected):
    ranks = vocabulary_path("byte_bpe_50k.tiktoken")
    short = docs.where("doc_id < 8")
    rows = byte_bpe.encode(short, ranks).withColumn("bytes", byte_bpe.decode(F.col("ids"), ranks)).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: expected[i] for i in range(8)}
    assert all(bytes(r.bytes).decode() == (TEXTS[r.doc_id] or "") for r in rows)


def test_byte_bpe_numbers_pieces_alike_at_both_ends_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BATCH_BYTES", 40)
    texts = ["orezzle drillux orezzle", "drillux zinqor zinqor", "", "orezzle tailingo drillux", "zinqor tailingo orezzle"] * 3  # made-up words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    with open(vocabulary_path(), encoding="utf-8") as f:
        tokenizer = Encoder(f.read()).tokenizer
    for common, remembered in ((0, 1000), (0, 3), (1000, 1000)):
        monkeypatch.setattr(byte_bpe, "COMMON", common)
        monkeypatch.setattr(byte_bpe, "REMEMBERED", remembered)
        got = {r.doc_id: r.ids for r in byte_bpe.encode(docs, vocabulary_path("byte_bpe_50k.tiktoken")).collect()}
        assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


PAGE = """<html><head><title>No</title></head><body class="home menu"><header><h1>Site</h1></header>
<div id=cookie-notice>We use cookies, many of them &amp; more.</div><main><article><h2>A &lt;title&gt;</h2><p>Text with a
 <a href=x>link</a>, and   more.<p>Yes.<ul><li>one</ul><aside>Related things</aside><form><label>Mail</label></form></article>
<section class="comments"><article>I disagree with all of this.</article></section></main><footer>2020</footer>
<script>if (a < b) "</p>"</script></body></html>"""


def test_page_text(spark):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "only text", "old"), (5, "<p>a<p>b &am", "old")]
    got = html_text.extract_text(spark.createDataFrame(rows, "id int, html string, text string"))
    assert got.columns == ["id", "text"]
    assert [r.text for r in got.orderBy("id").collect()] == [
        "A <title>\nText with a link, and more.\nYes.\none", "", "", "only text", "a\nb &am"]


def test_layout_wrappers_keep_their_article():
    article = "<h1>Ore news</h1><p>" + "word " * 60 + "</p>"
    nav, comments = "<div class=nav><a>Home</a></div>", "<div id=comments>" + ("<article><p>" + "reply " * 50 + "</p></article>") * 5 + "</div>"
    expected = "Ore news\n" + " ".join(["word"] * 60)
    for inner in (f"<main>{article}</main>", f"<article>{article}</article>", f"<div>{article}</div>"):
        page = nav + inner + comments
        for wrapped in (page, f'<div class="content has-sidebar">{page}</div>', f"<form id=f><div class=with-nav>{page}</div></form>"):
            assert html_text.main_text(f"<body>{wrapped}</body>") == expected
    assert html_text.main_text(f"<div class=sidebar><p>{'side ' * 300}</p></div><article>{article}</article>") == expected


def test_words_and_links_decide_where_names_do_not():
    long = " ".join(["word"] * 40)
    page = (f"<article><h1>Ore news</h1><p>{long}</p><section id=alert-levels><h2>Levels</h2><p>Green means calm.</p></section>"
            f"<div class=promo-code-table><p>Codes for spring and for autumn</p></div><div class='related-ores-list'><a href=x>Tin</a> <a>Lead and zinc</a></div>"
            f"<div class=ad-slot>Buy now</div><p>It is <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p></article>")
    assert html_text.main_text(page) == f"Ore news\n{long}\nLevels\nGreen means calm.\nCodes for spring and for autumn\nIt is x=2."
    bare = f"<div><a>Home</a></div><div><a>All news</a></div><h1>Ore news of today</h1><p>{long}</p><h2>Tin</h2><p>{long}</p><div><a>Next</a></div><p>All rights reserved by us</p>"
    assert html_text.main_text(bare) == f"Ore news of today\n{long}\nTin\n{long}"


def test_odd_tags():
    for page, text in [("<p title=it's>Text one here</p><p title=it's>Text two here</p>", "Text one here\nText two here"),
                       ("<p>a <svg width=1 /> b</p>", "a b"), ("<p title='a>b' x=\"c>d\">one</p>", "one"), ("<p>one <b title='x>y", "one y"),
                       ("<p>kept</p><script a='b' " + "c='d' " * 5000, "kept"), ("<p>x<script>1</script >y</p>", "xy")]:
        assert html_text.main_text(page) == text


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(empty, vocabulary_path()).count() == 0
    assert byte_bpe.encode(empty, vocabulary_path("byte_bpe_50k.tiktoken")).count() == 0
    assert fingerprint(empty, {"text": "f"}).schema["f"].dataType == T.BinaryType()
    token_files.write_token_files(empty, str(tmp_path / "none"), vocabulary_path())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
