"""Operators on texts against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from tokenizers import Tokenizer

from docshift.llm import (benchmark_items, domain_scores, near_duplicates, pieces, quality_model, quality_rules,
                          repeated_lines, token_counts, url_filter)
from docshift.llm.main_text import extract_main_text, main_text
from docshift.llm.text import shingle_hashes, word_hashes
from docshift.sources.sinks import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, kept string"
ODD = [None, "", " ", "\n\n", "one", "two words", "Été ÉTÉ naïve", "a  b   c ", "x" * 3000]


def random_text(rng, n, words=300):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd texts, random texts, edited copies of one of them, and repeated rows."""
    rng = random.Random(5)
    texts = ODD + [random_text(rng, rng.randrange(5, 120)) for _ in range(60)]
    base = random_text(rng, 100).split()
    for k in range(40):
        copy = list(base)
        for _ in range(k % 12):
            copy[rng.randrange(100)] = f"new{rng.randrange(999)}"
        texts.append(" ".join(copy))
    texts += ["Shared  Line\n" + t for t in texts[20:34]] + ["shared  line \n"]
    out = [(i, t, [None, "en"][i % 2], "s", "clash", "clash") for i, t in enumerate(texts)]
    return out + [(3, texts[3], "en", "s", "", ""), (None, texts[30], "en", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = {r[0]: shingles(r[1], 2) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    found = near_duplicates.near_duplicates(docs, 2).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found if r.doc_id is not None} == set(group.items())
    assert near_duplicates.near_duplicates(empty, 2).count() == 0
    stay = near_duplicates.keep_one_of_each(docs, 2)
    assert sorted(r.doc_id for r in stay.collect() if r.doc_id is not None) == sorted(set(group.values()))


def test_altered_copies_that_overlap_just_enough(spark):
    """Many copies of one text, altered in their own ways: few pairs reach 0.8."""
    rng = random.Random(8)
    base, texts = random_text(rng, 150, 3000).split(), []
    for _ in range(150):
        copy = list(base)
        for at in rng.sample(range(150), rng.randrange(5, 14)):
            copy[at] = f"new{rng.randrange(99)}"
        texts.append(" ".join(copy[:rng.randrange(135, 151)]))
    sets = [shingles(t, 2) for t in texts]
    group = list(range(len(sets)))
    linked = 0
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                linked += 1
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 0 < linked < 150 * 149 / 4
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows, 2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_texts_without_copies_take_little_disk(spark):
    """The shingle sets of texts that resemble no other are not written."""
    rng = random.Random(11)
    rows = [(i, random_text(rng, 1500, 5000)) for i in range(150)]
    written = Path(shared_dir(spark)) / "docshift"
    before = set(written.glob("*"))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert found.filter("kept").count() == len(rows)
    size = sum(f.stat().st_size for d in set(written.glob("*")) - before for f in d.glob("*.parquet"))
    assert size < sum(len(text) for _, text in rows) / 4


def test_common_lines_equal_counting(docs, rows, empty):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    count = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    expected = sorted(hashlib.md5("\n".join(x for x in (r[1] or "").split("\n") if not (key(x) and count[key(x)] >= 10))
                                  .encode()).hexdigest() for r in rows)
    found = repeated_lines.drop_common_lines(docs).collect()
    assert sorted(hashlib.md5((r.text or "").encode()).hexdigest() for r in found) == expected
    assert sum(r.n_dropped for r in found) == 15
    assert repeated_lines.drop_common_lines(empty).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    index = repeated_lines.PerfectHash.of(np.unique(keys))
    assert sorted(index.places(np.unique(keys))) == list(range(len(np.unique(keys))))


def test_repeated_windows_equal_brute_force(docs, spark, rows):
    text = "a b c d e f g h i j " * 3 + "end"
    more = spark.createDataFrame([(900, text, "en", "s", "", "")], SCHEMA)
    found = {r.row.doc_id: r for r in quality_rules.judge(docs.unionByName(more)).collect()}
    assert found[900].n_repeat_words == 30 and found[900].base_failed and not found[900].kept
    assert found[0].n_words == 0 and found[8].word_chars == 3000
    assert len(found) == len({r[0] for r in rows}) + 1


def test_quality_rules_on_an_empty_table(empty):
    assert quality_rules.keep_good(empty).columns == empty.columns and quality_rules.keep_good(empty).count() == 0


def test_items_are_found_inside_long_texts(spark, docs, empty):
    rng = random.Random(9)
    items = [random_text(rng, n, 5000) for n in (5, 9, 14, 30, 59, 200)] + ["", None, "three word item"]
    texts = [random_text(rng, 3000, 5000) + " " + (x or "").upper() + " " + random_text(rng, 50) for x in items]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    long = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = benchmark_items.contained_items(long, table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(6)}
    assert benchmark_items.without_items(long, table).count() == 3
    assert benchmark_items.contained_items(empty, table).count() == 0
    assert benchmark_items.without_items(docs, table.limit(0)).count() == docs.count()


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(docs, rows, empty):
    file = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = ODD + ["a\tb\r\n", "漢字 \U0001f600!", "▁x", "    four  blanks    ", "\x00 <s>"]
    vocabulary = pieces.load_vocabulary(file)
    ids = pieces.encode_texts(pa.array(texts), vocabulary, pieces.Neighbours(vocabulary))
    assert ids.to_pylist() == [model.encode(t or "") for t in texts]
    assert all(r.round_trip for r in pieces.encode_documents(docs, file).collect())
    assert pieces.encode_documents(empty, file).count() == 0


def test_token_counts_equal_the_library(docs):
    file = tokenizer_file("byte_bpe_50k.json")
    model = Tokenizer.from_file(file)
    texts = ODD + ["I'm  here\n\n x", "a  <|endoftext|> b", "漢 字", " \n", "tab\t tab "]
    expected = [len(model.encode(t or "", add_special_tokens=False)) for t in texts]
    assert token_counts.count_tokens(pa.array(texts), model).tolist() == expected
    assert token_counts.with_token_counts(docs, file).filter("n_tokens IS NULL").count() == 0


def test_quality_model_separates_held_out_texts(spark):
    rng = random.Random(2)  # poor texts are made up of symbols behind every word
    made = [(i, random_text(rng, 40) if i % 3 else random_text(rng, 40).replace(" ", "### "), int(i % 3 > 0))
            for i in range(600)] + [(601, None, None), (602, "", 1)]
    docs = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = quality_model.fit_quality_model(docs.drop("quality"), docs.filter("doc_id < 400").drop("text"))
    scored = quality_model.score_quality(docs, model).collect()
    test = [r for r in scored if 400 <= r.doc_id < 600]
    assert sum((r.score >= 0.5) == r.quality for r in test) >= 0.97 * len(test)
    assert all(0 <= r.score <= 1 for r in scored)


def test_texts_like_the_target_score_lower(spark, empty):
    rng = random.Random(4)
    made = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(20)}" for _ in range(50))) for i in range(200)] + [(200, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    found = {r.doc_id: r for r in domain_scores.score_domain(docs, docs.filter("doc_id % 4 = 0")).collect()}
    assert max(found[i].difference for i in range(0, 200, 2)) < min(found[i].difference for i in range(1, 200, 2))
    assert found[200].difference is None and found[200].n_tokens == 0
    assert domain_scores.score_domain(empty, docs).count() == 0


def test_rare_words_count_in_a_large_corpus(spark, monkeypatch):
    texts = [" ".join(f"{'near' if i % 2 else 'far'}{k}" for k in range(i % 5, i % 5 + 30)) for i in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (20, "filler " * 3_000_000)], "doc_id long, text string")
    target = docs.filter("doc_id IN (1, 3, 5)")

    def scores():
        return {r.doc_id: (r.n_tokens, r.target_loss, r.background_loss)
                for r in domain_scores.score_domain(docs, target).collect()}

    found = scores()
    difference = {i: t - b for i, (_, t, b) in found.items()}
    assert max(difference[i] for i in range(7, 20, 2)) < min(difference[i] for i in range(0, 20, 2)) - 1
    for held, numbered in ((0, 0), (40, 7)):  # joined terms give the same scores as held ones
        monkeypatch.setattr(domain_scores, "HELD", held)
        monkeypatch.setattr(domain_scores, "NUMBERED", numbered)
        joined = scores()
        assert joined.keys() == found.keys()
        assert all(joined[i] == pytest.approx(found[i]) for i in found)


def test_listed_urls_and_rules(spark):
    pages = spark.createDataFrame(
        [(1, "http://www.Bad.com/x.html?q=1"), (2, "https://good.com/x"), (3, "http://a.bad.com/ok/1"),
         (4, None), (5, "no-scheme"), (6, "http://bad.com"), (7, "http://bad.com/ok/")], "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.com/x/",), ("http://a.bad.com/ok/1",), (None,)], "url string")
    rules = [url_filter.Rule("allow", "bad.com", "/ok/"), url_filter.Rule("block", "com", "/ok/")]
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert found == {1: (None, "block"), 2: (None, "allow"), 3: ("bad.com/ok/", "allow"), 4: (None, "allow"),
                     5: (None, "allow"), 6: (None, "allow"), 7: ("bad.com/ok/", "allow")}


def test_main_text_without_its_surroundings(spark):
    body = "<p>A first   sentence &amp; more.</p><p>Short.</p>" + "<p>" + "Many words follow. " * 9 + "</p>"
    expected = "A first sentence & more.\nShort.\n" + ("Many words follow. " * 9).strip()
    around = ("<nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use cookies</div>{}"
              "<aside>Other</aside><form>Name<input></form><div id=comments><p>Nice!</p></div><footer>2020</footer>")
    assert main_text(around.format(f"<article>{body}</article>")) == expected
    assert main_text(around.format(f"<div class=story>{body}</div>")) == expected
    assert main_text(None) == main_text("<script>x</script>") == ""
    pages = spark.createDataFrame([(1, None, "a"), (2, "<p>Hi", "b")], "page_id long, html string, text string")
    assert {(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()} == {(1, "", 0), (2, "Hi", 2)}


def test_main_text_keeps_short_and_far_stretches():
    long, short = ("Many words follow. " * 500).strip(), "The end."
    page = (f"<div><h1>Title</h1></div><div><p>{long}</p><div class=advert>Buy</div><p>{short}</p></div>"
            f"<section><p>{long[:1499]}</p></section>")
    assert main_text(page) == "\n".join(["Title", long, short, long[:1499].strip()])
    card = "<article><p>Read this as well.</p></article>"
    assert main_text(f"<div><p>{long}</p></div>{card}") == f"{long}\nRead this as well."


def test_items_of_few_words_are_found_in_long_texts():
    rng = random.Random(12)
    items = [random_text(rng, 5 + i % 4, 50_000) for i in range(1500)]
    texts = [f"{random_text(rng, 100)} {item} {random_text(rng, 100)}" for item in items]
    index = benchmark_items.ItemIndex(np.arange(len(items)), pa.array(items))
    hashes = shingle_hashes(*word_hashes(pa.array(texts), pc.utf8_lower), benchmark_items.SHINGLE_WORDS)
    assert [(d, i) for d, i, _ in index.matches(*hashes)] == [(i, i) for i in range(len(items))]


def test_only_parts_around_special_strings_are_encoded(monkeypatch):
    model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = ["some words " * 50 + end for end in ("<|endoftext|>", " <|endoftext|><|endoftext|>  more\n <|endoftext|> ")]
    expected = [len(model.encode(t, add_special_tokens=False)) for t in texts]
    encoded, sizes = [], token_counts._sizes
    monkeypatch.setattr(token_counts, "_sizes", lambda t, parts: encoded.extend(parts) or sizes(t, parts))
    assert token_counts.count_tokens(pa.array(texts), model).tolist() == expected
    assert max(map(len, encoded)) < 20


def test_limits_change_little_when_a_group_grows_by_one(spark):
    fence = quality_rules.Fence("share", 0.1)

    def limit(n):
        rows = spark.range(1000 + n).selectExpr(
            "'en' lang", f"IF(id < {n}, 'small', 'large') source", f"IF(id < {n}, 5D, 1D) share", "false base_failed")
        return quality_rules.thresholds(rows, (fence,)).filter("of_source = 'small'").first().most_share

    assert limit(200) == pytest.approx(limit(199), abs=0.05)
