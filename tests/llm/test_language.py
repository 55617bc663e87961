"""Language identification on small made-up texts."""

import random

from wayfarer.llm.language import fit_language_dictionaries, identify_language

VOCABULARIES = {"xa": "lorem ipsum dolor amet sit", "xb": "kuka mika missa kanssa tama", "xc": "guten tag welt schon heute"}


def _texts(lang, count, words, seed=1):
    rng = random.Random(f"{lang}{seed}")
    return [" ".join(rng.choices(VOCABULARIES[lang].split(), k=words)) for _ in range(count)]


def test_a_language_of_short_texts_only_is_learned(spark):
    rows = [(t, lang) for lang, size in (("xa", 40), ("xb", 2), ("xc", 40)) for t in _texts(lang, 60, size)]
    labelled = spark.createDataFrame([*rows, (None, "xa"), ("x", None), ("12 !", "xd")], "text string, lang string")
    dictionaries = fit_language_dictionaries(labelled)
    assert set(dictionaries) == set(VOCABULARIES)
    texts = [(lang, t) for lang in VOCABULARIES for t in _texts(lang, 20, 12, seed=2)]
    docs = spark.createDataFrame(texts, "score string, text string")
    found = identify_language(docs.withColumnRenamed("score", "truth"), dictionaries)
    assert found.where("lang_pred != truth or score <= 0.5").count() == 0


def test_what_has_no_letter_is_undetermined_and_ties_go_to_the_commoner(spark):
    docs = spark.createDataFrame([("½ ²",), ("_ 1",), ("",), (None,), ("é",), ("zzz",)], "text string")
    same = {"first": b"one two", "second": b"one two"}
    assert [r.lang_pred for r in identify_language(docs, same).collect()] == ["und"] * 4 + ["first"] * 2
    assert identify_language(docs.limit(0), same).count() == 0


def test_the_end_of_long_texts_counts(spark):
    # The sampled texts of xb start with words of xa.
    rows = [(t, "xa") for t in _texts("xa", 30, 20)]
    rows += [(f"{a} {b}", "xb") for a, b in zip(_texts("xa", 30, 30, seed=3), _texts("xb", 30, 60))]
    dictionaries = fit_language_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert b"missa" in dictionaries["xb"] and b"missa" not in dictionaries["xa"]
