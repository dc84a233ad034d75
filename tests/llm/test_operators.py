"""Corpus operators against brute force, exact round trips and small cases worked by hand."""

import base64
import random
import re
import time

import numpy as np
import tiktoken

from planar.llm import bpe, decontaminate, line_blocks, minmax_dedup, outliers, secrets, suffix_dedup
from planar.llm.fm_index import FMIndex
from planar.llm.fuzzy_lexicon import FuzzyLexicon

PLAIN = "doc_id long, text string"


def test_tokens_are_those_of_the_common_library(spark):
    path = bpe.ranks_path()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["I'd've  it's\n\n x", "naïve 日本語 \U0001f389 <|endoftext|>", "a" * 3000, "  lead", "trail  ", "unhappinessless 12345 ###",
             "x\0", "x", "x\0secret", "\0"]
    docs = spark.createDataFrame(list(enumerate(texts)), PLAIN)
    encoded = bpe.encode_documents(spark, docs)
    assert {r["doc_id"]: r["token_ids"] for r in encoded.collect()} == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: bytes(r["content"]).decode() for r in bpe.decode_documents(spark, encoded).collect()} == dict(enumerate(texts))


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 400)
    index = FMIndex(text, 3)
    phrases = rng.integers(1, 4, (40, 3))
    low, high = index.search(phrases, np.full(40, 3))
    for phrase, a, b in zip(phrases, low, high):
        assert sorted(index.locate(np.arange(a, b))) == [i for i in range(398) if (text[i:i + 3] == phrase).all()]


def test_passages_are_cut_and_the_rest_stays(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}! After"), (2, "one two three four five")], PLAIN)
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert dict(decontaminate.remove_passages(spark, docs, benchmark).collect()) == {1: "Before, ! After", 2: "one two three four five"}
    found = decontaminate.find_passages(spark, docs, benchmark).where("doc_id = 1").first()
    assert (found["starts"], found["ends"], found["item_ids"]) == ([1], [12], ["7"])


def test_passages_of_many_items_do_not_depend_on_blocks(spark, monkeypatch):
    words = [f"w{i}" for i in range(30)]
    span = lambda a, b: " ".join(words[a:b])
    # The first two items overlap in a text; the third would match only across the gap that a cut leaves.
    benchmark = spark.createDataFrame([(1, span(0, 12)), (2, span(6, 20)), (3, f"x1 x2 x3 x4 x5 {span(20, 25)}")], "item_id long, text string").coalesce(1)
    rows = [(5, f"A {span(0, 20)} z"), (5, f"x1 x2 x3 x4 x5 {span(0, 12)} {span(20, 25)}"), (5, "Nothing here"), (6, None)]
    docs = spark.createDataFrame(rows, PLAIN)
    for size in (decontaminate.BLOCK_ITEMS, 1):
        monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", size)
        left = decontaminate.remove_passages(spark, docs, benchmark).collect()
        assert sorted(map(tuple, left), key=str) == [(5, "A  z"), (5, "Nothing here"), (5, f"x1 x2 x3 x4 x5  {span(20, 25)}"), (6, None)]
        found = decontaminate.find_passages(spark, docs, benchmark).collect()
        assert sorted(map(tuple, found), key=str) == [
            (5, 2, [], [], []), (5, 22, [1], [21], ["1", "2"]), (5, 22, [5], [17], ["1"]), (6, 0, [], [], [])]


def test_lexicon_accepts_one_mistake():
    def close(a, b):
        return a == b or len(b) >= 5 and any(
            a == b[:i] + c + b[i + k:] for i in range(len(b) + 1) for k in (0, 1) for c in ("", *"abcdez") if k or c)

    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randint(3, 7)))
    terms = sorted({word() for _ in range(12)})
    lexicon, alphabet = FuzzyLexicon(terms), FuzzyLexicon(terms).alphabet()
    for w in {word() for _ in range(2000)} | set(terms):
        codes = np.array([alphabet[min(ord(c), len(alphabet) - 1)] for c in w])
        term, errors = lexicon.find(codes, np.array([0]), np.array([len(w)]))
        assert (term[0] >= 0) == any(close(w, t) for t in terms) and (errors[0] == 0 and term[0] >= 0) == (w in terms)


def test_repeated_strings_go_and_first_ones_stay(spark):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(150))
    docs = spark.createDataFrame([(5, "start " + passage + " end"), (2, passage), (9, passage[:99])], PLAIN)
    found = {r["doc_id"]: (r["starts"], r["ends"]) for r in suffix_dedup.find_repeats(spark, docs).collect()}
    assert found == {2: ([], []), 5: ([6], [156]), 9: ([], [])}


def test_large_clusters_give_the_same_groups(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(80)]
    copies = [(i, " ".join(w if rng.random() > 0.02 else f"new{i}" for w in base)) for i in range(60)]
    docs = spark.createDataFrame(copies, PLAIN)
    shingles = [{tuple(t.split()[k:k + 3]) for k in range(78)} for _, t in copies]
    label = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    for size in (minmax_dedup.CELL_SHINGLES, 500):
        monkeypatch.setattr(minmax_dedup, "CELL_SHINGLES", size)
        found = minmax_dedup.find_near_duplicates(spark, docs, 3, 85)
        assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(label))


def test_weak_parts_need_a_complement(spark):
    # All credentials here are made up for the test.
    token = "Abcdef0123456789Abcdef0123456789xyZ"
    docs = spark.createDataFrame([(1, f"user_id = alice7 then {token} at https://db.example.net/x"), (2, f"{token} alone"),
                                  (3, f"user_id = alice7 {'far ' * 100} {token}"), (4, 'Token: "abcdef1"')], PLAIN)
    found = secrets.find_secrets(spark, docs).select("doc_id", secrets.spans_text("strong"), secrets.spans_text("linked"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {
        1: ("", "identifier:0:16,candidate:22:57,endpoint:61:85"), 2: ("", ""), 3: ("", ""), 4: ("assign:0:15", "")}
    assert re.search("alone", secrets.mask_secrets(spark, docs).where("doc_id = 2").first()["text"])


def test_scope_counts_from_the_end_of_a_long_part(spark):
    # The signature and the ids are made up for the test.
    signature = ("Ab3" * 114)[:342]
    docs = spark.createDataFrame([
        (1, f"{signature} user_id = alice7"), (2, f"user_id = alice7 {'.' * 298} {signature}"), (3, f"user_id = alice7 {'.' * 299} {signature}"),
        (4, f"{signature * 9} {'.' * 298} user_id = alice7")], PLAIN)
    found = secrets.find_secrets(spark, docs).select("doc_id", secrets.spans_text("linked"))
    assert dict(map(tuple, found.collect())) == {
        1: "candidate:0:342,identifier:343:359", 2: "identifier:0:16,candidate:316:658", 3: "", 4: "candidate:0:3078,identifier:3378:3394"}


def test_main_text_of_pages():
    menu = "<nav><a href=/>Home</a><a href=/b>News</a></nav>"
    page = f"<body>{menu}<article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text<p>Last.</article><footer>About</footer>"
    assert line_blocks.main_text(page) == "Title & more\n\nFirst bold text\n\nLast."
    assert line_blocks.main_text(f"{menu}<div>Some text here</div><div class='ad'>Buy</div><p>and on</p><div id=comments><p>Nice!</p></div>") == "Some text here\n\nand on"
    assert line_blocks.main_text(None) == line_blocks.main_text("<script>x</p></script>") == ""


def test_text_on_both_sides_of_a_long_menu_is_kept():
    links = "".join(f"<div><a href=/{i}>Related story {i}</a></div>" for i in range(9))
    page = f"<div>First paragraph.</div>{links}<div>The second and longer paragraph.</div><ul class=menu>{'<li>Item' * 6}</ul><div>Last one.</div>"
    assert line_blocks.main_text(page) == "First paragraph.\n\nThe second and longer paragraph.\n\nLast one."


def test_windows_of_lines_decide_what_is_main_text():
    menu = "<ul class=site-menu><li>One<li>Two<li>Three<li>Four</ul>"
    text = "A paragraph of the article that is long enough to make a surge. " * 5 + "So it ends."
    page = f"<div>Home</div><div>Contact</div>{menu}<div>Title</div><div>{text}</div><div>End.</div>{menu}<div>Top</div>"
    assert line_blocks.main_text(page) == f"Title\n\n{text}\n\nEnd."
    # Where the article is named, its shortest line stays, wherever it stands.
    assert line_blocks.main_text(f"<div>{text}</div><article>{text}{menu}<p>End.</article>") == f"{text}\n\nEnd."


def test_names_of_topics_are_no_adverts():
    page = """<article><section id="ad-spending"><p>Spending rose.</section><p class="share-prices">Prices fell.<div class="ad-slot top">Buy</div>
              <div class='x cookie_notice2'>We use</div><p data-id=ad>Last.</article>"""
    assert line_blocks.main_text(page) == "Spending rose.\n\nPrices fell.\n\nLast."


def test_broken_markup_takes_no_longer_than_its_length():
    for part in ("<div ", "<p class='x ", '<a href="', "</script ", "<!-- ", "<b", "<script>", "<p>a <"):
        started = time.monotonic()
        line_blocks.main_text("<p>Text</p>" + part * 200_000)
        line_blocks.main_text("<p>Text</p>" + part * 200_000 + ">")
        assert time.monotonic() - started < 20
    assert line_blocks.main_text("<p>Text</p><!-- open <p>x</p> y") == "Text"


def test_small_groups_are_held_against_all_documents(spark):
    # Invented texts: plain ones from a large source, and texts of symbols, alone or among their like.
    rng = random.Random(5)
    plain = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(80, 160)))
    junk = lambda: " ".join(f"{rng.choice('#$%&')}{rng.choice('*|<>')}{rng.randint(0, 999)}##$$%%" for _ in range(100))
    large = [(i, plain(), "en", "large") for i in range(300)]
    kept = lambda rows: {r["doc_id"] for r in outliers.judge(
        spark, spark.createDataFrame(large + rows, f"{PLAIN}, lang string, source string")).where("kept and doc_id >= 1000").collect()}
    assert kept([(1000, junk(), "en", "single")]) == set()
    assert kept([(1000 + i, junk(), "en", "few") for i in range(20)] + [(1100, plain(), "fr", "plain"), (1101, plain(), None, None)]) == {1100, 1101}
