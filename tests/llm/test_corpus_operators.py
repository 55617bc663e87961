"""Corpus operators against brute force, round trips and held-out accuracy, odd rows included.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from conftest import data_dir
from wayfarer.llm import jobs
from wayfarer.llm.bpe import SPLIT, BytePairEncoder, encode_texts, read_ranks
from wayfarer.llm.components import connected_components
from wayfarer.llm.decontaminate import RADIUS, ItemIndex, _BlockIndex, find_benchmark_passages
from wayfarer.llm.language import fit_language_dictionaries, identify_language
from wayfarer.llm.line_dedup import remove_repeated_passages
from wayfarer.llm.main_text import extract_main_text, learn_tag_costs, main_text
from wayfarer.llm.ngram_join import ngram_components
from wayfarer.llm.quality_model import fit_quality_rules, score_quality
from wayfarer.llm.quality_rules import quality_ledger, rule_ablations
from wayfarer.llm.text import held_out
from wayfarer.llm.toxicity import AFTER, BEFORE, CONTEXT, DEEPEST, MARK, _count_words, _Distance, fit_toxicity, score_toxicity
from wayfarer.llm.url_filter import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "!!", "été \U0001f642", "x" * 50_000, "a b " * 20_000]


def _docs(spark, texts, extra=True):
    rows = [(k, t, "kept", 0.5) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string, score double")
    return docs if extra else docs.select("doc_id", "text")


def _prose(seed, words, size=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(size)}" for _ in range(words))


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}


def _brute_components(texts, size, top, bottom):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    parent = list(range(len(texts)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and bottom * shared >= top * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return [(k, len(s), root(k)) for k, s in enumerate(sets)]


@pytest.mark.parametrize("size, similarity, top, bottom", [(3, "0.9", 9, 10), (5, "0.8", 4, 5)])
def test_ngram_join_equals_brute_force(spark, size, similarity, top, bottom):
    rng, texts = random.Random(size), list(ODD_TEXTS)
    for seed in range(25):
        words = _prose(seed, rng.choice([4, 30, 120])).split()
        for _ in range(rng.randrange(1, 6)):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.01 else "Changed" for w in words]
    found = ngram_components(_docs(spark, texts), size=size, similarity=similarity)
    assert sorted(map(tuple, found.collect())) == _brute_components(texts, size, top, bottom)
    assert ngram_components(_docs(spark, texts).limit(0)).count() == 0


def test_benchmark_passages_are_found_and_others_are_not(spark):
    items = [_prose(k + 500, n, 5000) for k, n in enumerate([3, 12, 25, 60, 200])]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    around = lambda k, text: f"{_prose(k, 37 + k, 5000)} {text} {_prose(k + 50, 20, 5000)}"
    changed = items[3].split()
    changed[30] = "other"
    texts = [around(k, t) for k, t in enumerate(items)] + [around(9, " ".join(changed)), _prose(77, 900, 5000), *ODD_TEXTS]
    found = find_benchmark_passages(_docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 3)]
    assert {r.doc_id: r.start_word for r in found}[2] == 39
    in_parts = find_benchmark_passages(_docs(spark, texts), benchmark, part_words=70).collect()
    assert sorted((r.doc_id, r.item_id) for r in in_parts) == sorted((r.doc_id, r.item_id) for r in found)
    assert find_benchmark_passages(_docs(spark, texts).limit(0), benchmark).count() == 0
    assert find_benchmark_passages(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_hamming_index_equals_comparing_all_fingerprints():
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 64, 300, np.uint64)
    prints[50:80] = prints[0]
    windows = rng.integers(0, 1 << 64, 900, np.uint64)
    for k in range(600):
        flipped = rng.choice(64, k % 15, replace=False).astype(np.uint64)
        windows[k] = prints[k % 300] ^ np.bitwise_or.reduce(np.uint64(1) << flipped, initial=np.uint64(0))
    indexes = [_BlockIndex(values) for values in ItemIndex._blocks(prints)]
    distance = np.bitwise_count(windows[:, None] ^ prints)
    expected = [(w, p, distance[w, p]) for w, p in np.argwhere(distance <= RADIUS)]
    assert list(ItemIndex._near(windows, prints, indexes, part=128)) == expected and len(expected) > 450


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))
    reference = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    alphabet = "abcdeéß \n\t  \x1c\x85\xa0　中文\U0001f642 0123'st'll.,!<|>\x00\r"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)] + ODD_TEXTS[3:6] + ["a" * 2000, "<|endoftext|>"]
    encoder = BytePairEncoder(ranks)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    rows = encode_texts(_docs(spark, [None, "", "one two"]), ranks, ["doc_id"], with_ids=True).collect()
    assert [(r.n_tokens, r.ids) for r in rows] == [(0, []), (0, []), (2, reference.encode_ordinary("one two"))]


def test_long_words_take_the_same_tokens_in_little_time():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))
    reference = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng, encoder = random.Random(5), BytePairEncoder(ranks)
    for alphabet in ("a", "ab", "aab", "etaoinshr", "éü中"):
        text = "".join(rng.choices(alphabet, k=6000))
        assert encoder.encode([text])[0].tolist() == reference.encode_ordinary(text)
    word = "".join(rng.choices("etaoinshr", k=1_000_000))
    assert encoder.decode(encoder.encode([word])[0]) == word.encode()


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(_prose(k, 15) for k in range(12))
    paragraph = _prose(70, 60)
    texts = [f"first start\n{passage}\nfirst end", f"other start here\n{passage}\nother end", paragraph, f"so\n{paragraph}\nit ends", "short line", "short line", None, ""]
    docs = _docs(spark, texts)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert [rows[k].text for k in (0, 2, 4, 5, 6, 7)] == [texts[k] for k in (0, 2, 4, 5, 6, 7)]
    assert rows[3].text == "so\nit ends" and rows[3].n_removed_lines == 1
    assert rows[1].text == "other start here\nother end" and rows[1].n_removed_lines == 12
    assert remove_repeated_passages(docs).columns == [*docs.columns, "n_removed_lines"]
    twice = remove_repeated_passages(docs.union(docs))
    assert twice.where("doc_id = 0").select("text").distinct().count() == 1 and twice.count() == 2 * len(texts)


def _brute_passages(texts):
    """Every text without the lines of each run that occurs earlier."""
    lines = [t.split("\n") for t in texts]
    seen, kept = {}, []
    for d, own in enumerate(lines):
        gone = set()
        for a in range(len(own)):
            for b in range(a, len(own)):
                if sum(len(x.split()) for x in own[a : b + 1]) >= (50 if a == b else 20):
                    doc, end = seen.setdefault(tuple(own[a : b + 1]), (d, b))
                    if doc < d or end < a:
                        gone |= set(range(a, b + 1))
        kept.append("\n".join(x for k, x in enumerate(own) if k not in gone))
    return kept


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    pool = [_prose(k, rng.choice([1, 3, 8, 15, 19, 20, 30, 49, 50, 70])) for k in range(60)]
    texts = []
    for k in range(80):
        start = rng.randrange(50)
        texts.append("\n".join([_prose(k + 900, 6), *pool[start : start + rng.randrange(1, 9)], *rng.choices(pool, k=3)]))
    texts += ["\n".join([pool[2]] * 40), "\n".join(_prose(k + 2000, 30) for k in range(2)), texts[0], texts[7]]
    found = remove_repeated_passages(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == _brute_passages(texts)
    assert [r.text for r in found[-2:]] == ["", ""]


def test_blank_lines_go_with_the_line_above(spark):
    one, two = _prose(1, 15), _prose(2, 15)
    texts = [f"{one}\n{two}", f"\n \n{one}\n\n{two}\n", f"start\n\n{one}\n\n{two}\n\nend\n"]
    found = remove_repeated_passages(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed_lines) for r in found] == [(texts[0], 0), ("", 6), ("start\n\nend\n", 4)]


def test_main_text_of_a_page():
    costs = learn_tag_costs(["<nav><a>x</a></nav><article><h1>t</h1><p>a</p></article><footer>f</footer>"] * 3)
    page = (
        "<html><head><title>no</title><script>if (a<b) '</p>'</script></head><body><ul class='menu'><li>no</li></ul>"
        "<!-- <p>no</p> --><article><h1>A &amp; B</h1><p>one\n <b>t</b>wo<p>x &lt;p&gt; <div class='ad box'>no</div>"
        "<p title='a>b'>End.</p></article><footer>no no no no</footer>"
    )
    assert main_text(page, costs) == "A & B\none two\nx <p>\nEnd."
    assert main_text(None, costs) == main_text("<p></p>", costs) == main_text("", {}) == ""


def test_main_text_keeps_links_lists_and_tables():
    menu = "<nav><ul>" + "<li><a href='/'>menu</a></li>" * 9 + "</ul><table><tr><td>x</td></tr></table></nav>"
    costs = learn_tag_costs([f"{menu}<article><p>some text</p></article>"] * 500)
    items = "".join(f"<li>item {k}</li>" for k in range(5))
    cells = "".join(f"<tr><td>{k}</td><td>{k + 1}</td></tr>" for k in range(5))
    body = f"<p>A short start</p><p><a href='/x'>link</a> {_prose(1, 30)}</p><ul>{items}</ul><p>{_prose(2, 30)}</p><table>{cells}</table><p>{_prose(3, 30)}</p>"
    found = main_text(f"{menu}<article>{body}</article>", costs).split("\n")
    assert found[0] == "A short start" and found[-1] == _prose(3, 30)
    assert {"item 0", "item 4", "0", "5", _prose(2, 30)} <= set(found)


def test_names_with_another_sense_stay_in_the_article():
    page = (
        '<article><p class="share-price">Prices rose.</p><section id="social-history"><p>History.</p></section>'
        '<h2 id="related-work">Related work</h2><div class="comment-list">no</div><p>End.</p><div class="share box_2">no</div></article>'
    )
    assert main_text(page, {}) == "Prices rose.\nHistory.\nRelated work\nEnd."


def test_the_scan_alone_finds_the_article():
    comments = f"<section><p>{_prose(4, 40)}</p><p>{_prose(5, 40)}</p></section>"
    assert main_text(f"<div><p>{_prose(1, 9)}</p></div><article><p>{_prose(2, 30)}</p></article>{comments}", {}) == _prose(2, 30)
    # Without an element for the article, a list of single words loses against running text.
    costs = learn_tag_costs(["<i>x</i><i>x</i><article><p>text</p></article>"] * 50)
    links = "<i>one</i><i>two</i>" * 20
    assert main_text(f"{links}<p>{_prose(3, 30)}</p>{links}", costs) == _prose(3, 30)
    assert main_text("<p>first two</p><i></i><i></i><p>other two</p>", costs) == "first two"


def test_pages_keep_one_row_each(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", "<p>two words"), (None, None, "")], "page_id long, url string, html string")
    assert [r.n_chars for r in extract_main_text(pages, {}, ["page_id", "url"]).collect()] == [0, 9, 0]


def test_url_rules_and_malformed_urls(spark):
    urls = {
        "http://a.COM/x?y": ("a.com", "/x", "com/", "allow"),
        "https://m.example.com/en/1#t": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://b.net/es/": ("b.net", "/es/", "net/es/", "block"),
        "http://notexample.com": ("notexample.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("host", F.lit("clash"))
    found = judge_urls(pages, jobs.URL_RULES, ["url"]).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls


def test_rare_sections_without_labels_are_allowed(spark):
    urls = [f"http://big.net/es/{k}" for k in range(30)] + [f"http://big.net/{chr(97 + k % 26)}{chr(97 + k // 26)}x/1" for k in range(2000)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    blocked = [r.url for r in judge_urls(pages, jobs.URL_RULES, ["url"]).where("verdict = 'block'").collect()]
    assert sorted(blocked) == sorted(urls[:30])


def test_quality_measurements_equal_brute_force(spark):
    texts = [*ODD_TEXTS, "x y z\nx y z\n\n\nq", "a b c d e f g h i a b c d e f g h", "# $ % a", _prose(1, 300, 3)]
    for row in quality_ledger(_docs(spark, texts), ["doc_id"]).collect():
        text = texts[row.doc_id] or ""
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        count = Counter(windows)
        repeated = {p for k, g in enumerate(windows) if count[g] > 1 for p in range(k, k + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)
        )
    ledger = spark.createDataFrame([(0,), (1,), (3,)], "failed long")
    assert {r.rule: (r.failing, r.only_this_rule) for r in rule_ablations(ledger, "base").collect()} == {
        "too_short": (2, 1), "repeated_windows": (1, 0)
    }


def test_models_on_held_out_rows(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = lambda rows, column, label: rows.where("held_out").agg(F.avg((F.col(column) == F.col(label)).cast("double"))).first()[0]
    assert right(jobs.quality_scores(spark, folder).join(labels, "doc_id"), "predicted", "quality") > 0.95
    assert right(jobs.identify_languages(spark, folder).join(langs, "doc_id"), "lang_pred", "lang") > 0.95
    toxic = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in toxic.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.85
    assert counts.get((0, 1), 0) / (counts[0, 0] + counts.get((0, 1), 0)) < 0.01


def test_short_toxic_words_count(spark):
    # Made-up texts: random words, and short insults in every second one.
    insults = ["idiot", "scum", "loser", "clown"]
    text = lambda k: _prose(k, 60) + (f" {insults[k % 4]} and {insults[k // 4 % 4]} " if k % 2 else " ") + _prose(k + 1000, 60)
    labelled = spark.createDataFrame([(text(k), k % 2) for k in range(120)], "text string, toxic int")
    scored = score_toxicity(_docs(spark, [text(k) for k in range(200, 240)]), fit_toxicity(labelled), ["doc_id"])
    assert {r.doc_id: r.predicted for r in scored.collect()} == {k: k % 2 for k in range(40)}


def test_one_word_count_serves_every_pair_of_dictionaries():
    # Made-up words and insults; the texts mix alphabets, digits and repeats.
    idiot, plain = (MARK + MARK.join(words) + MARK + CONTEXT for words in ([b"idiot", b"scum"], [b"idea", b"school"]))
    pairs = [(_Distance(*pair), _Distance(*pair).compress) for pair in ((idiot, plain), (plain, idiot))]
    letters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for text in [None, "", "12 _ 3", "Idiot idiot, an IDEA!", "scum2school_\u00fcber\u0416a\u00bd idiots \u4e2d\u6587x", letters]:
        words = _count_words(text)
        assert words == Counter(re.findall(r"[^\W\d_]+", (text or "").lower()))
        short = Counter({w: n for w, n in words.items() if len(w) < 100})
        for distance, (ordinary, toxic) in pairs:
            size = lambda compress, w: len(compress(BEFORE + w.encode() + AFTER))
            saved = [min(max(size(ordinary, w) - size(toxic, w), 0), DEEPEST) for w in short.elements()]
            deep = np.array([sum(s >= k for s in saved) for k in range(1, DEEPEST + 1)])
            expected = [*np.log1p(deep), *(5 * np.sqrt(deep / (len(saved) + 1))), 1.0]
            assert distance.features(short) == pytest.approx(expected)
            assert distance.features(short) == pytest.approx(expected)  # now from memory


def test_models_take_odd_rows_and_no_labels(spark):
    docs = _docs(spark, ODD_TEXTS)
    empty = docs.limit(0).withColumns({"lang": F.lit("en"), "toxic": F.lit(1), "quality": F.lit(1)})
    assert {r.lang_pred for r in identify_language(docs, fit_language_dictionaries(empty)).collect()} == {"und"}
    known = identify_language(docs, {"en": b"one of the words", "fr": b"un des mots"}).orderBy("doc_id").collect()
    assert [r.lang_pred for r in known][:5] == ["und", "und", "und", "en", "und"]
    for rows in (
        score_toxicity(docs, fit_toxicity(empty), ["doc_id"]),
        score_quality(docs, fit_quality_rules(empty), ["doc_id", "component"]),
    ):
        assert all(0 <= r.score <= 1 for r in rows.collect()) and rows.count() == len(ODD_TEXTS)
    ids = spark.createDataFrame([(None,), (5,)], "id long")
    assert [r[0] for r in ids.select(held_out(F.col("id"), 1, 0)).collect()] == [False, True]
