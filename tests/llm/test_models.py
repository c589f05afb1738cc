"""Learned operators: accuracy on held-out rows, and defined results for odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import language, maintext, quality, toxicity
from recordflow.llm.dom import parse
from recordflow.llm.page_examples import labelled_pages

STEMS = {"xx": "ba be bi bo", "yy": "zum zim zam zom"}


def _text(rng, lang, n=40):
    return " ".join("".join(rng.choices(STEMS[lang].split(), k=2)) for _ in range(n))


def test_language_of_held_out_and_odd_texts(spark):
    rng = random.Random(0)
    rows = [(i, _text(rng, lang), lang) for i in range(120) for lang in STEMS]
    model = language.fit_languages(spark.createDataFrame(rows[:160], "id int, text string, lang string"))
    test = spark.createDataFrame([(t, l) for _, t, l in rows[160:]] + [(None, None), ("", None), ("12 !?", None), ("zumzim " * 20_000, "yy")], "text string, score string")
    found = language.identify_languages(test, model).collect()
    assert [r["lang_pred"] for r in found] == [l for *_, l in rows[160:]] + ["und"] * 3 + ["yy"]
    assert all(0 <= r["score"] <= 1 for r in found)
    empty = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("words") == ("und", 0.0, True)


def test_toxicity_without_penalty_for_naming_a_group(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        bad = i % 2
        # Group names are common in the toxic texts, and a third of these lack the telling word: a plain classifier leans on the names.
        rows.append((_text(rng, "xx", 12) + " women" * (rng.random() < (0.8 if bad else 0.05)) + " nastyword" * (bad and i % 3 > 0) + ".", bad))
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    fair, plain = toxicity.fit_toxicity(labelled), toxicity.fit_toxicity(labelled, swap_weight=0.0)
    neutral = _text(rng, "xx", 12)
    gap = lambda m: m.score(neutral + " women") - m.score(neutral)
    assert fair.score(neutral + " nastyword") > 0.7 > fair.score(neutral + " women")
    assert gap(plain) > 0.3 and abs(gap(fair)) < gap(plain) / 4
    odd = spark.createDataFrame([(None, 1.0), ("", 2.0), ("nastyword " * 20_000, 3.0)], "text string, score double")
    assert [r["predicted"] for r in toxicity.score_toxicity(odd, fair).collect()] == [0, 0, 1]
    assert 0 <= toxicity.fit_toxicity(labelled.limit(0)).score("text") <= 1


def test_every_sentence_that_names_a_group_is_swapped():
    terms = ["women", "men", "blind"]
    text = "Women vote. Rain fell. Blind men vote! Women vote"
    pairs = toxicity.swapped_sentences(text, terms)
    assert [before for before, _ in pairs] == ["Women vote", "Blind men vote"]  # a repeated sentence counts once
    for before, after in pairs:
        changed = [(a.lower(), b) for a, b in zip(before.split(), after.split()) if a != b]
        assert len(changed) == sum(w.lower() in terms for w in before.split()) and all(b in terms and a != b for a, b in changed)
    (before, after), = toxicity.swapped_sentences("Rain fell.", terms)
    assert before != after and toxicity.swapped_sentences(" .\n", terms) == toxicity.swapped_sentences("", terms) == []


def test_quality_views_agree_with_labels(spark):
    rng = random.Random(2)
    rows = [(_text(rng, "xx" if good else "yy"), f"s{good if rng.random() < 0.9 else 1 - good}", "l", good if i < 150 else None, good)
            for i in range(400) for good in (0, 1)]
    frame = spark.createDataFrame(rows, "text string, source string, lang string, quality int, truth int")
    scored = quality.score_quality(frame, quality.fit_quality(frame.drop("truth")))
    assert scored.where("quality is null").agg(F.avg(((F.col("quality_score") >= 0.5).cast("int") == F.col("truth")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None, None, None)], "text string, source string, lang string")
    assert 0 <= quality.score_quality(odd, quality.fit_quality(frame.drop("truth").limit(0))).first()["quality_score"] <= 1


def test_unlabelled_copies_of_labelled_rows_are_left_out(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, "xx" if i % 2 else "yy"), f"s{i % 2}", "l", i % 2 if i < 60 else None) for i in range(160)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    labelled = frame.where("doc_id < 60 or doc_id >= 140").select("doc_id")
    everything = frame.where("quality is not null").unionByName(frame.withColumn("quality", F.lit(None).cast("int")))
    scores = [quality.score_quality(frame, model).orderBy("doc_id").toPandas()["quality_score"].tolist()
              for model in (quality.fit_quality(everything, labelled=labelled), quality.fit_quality(frame.where("doc_id < 140")))]
    assert scores[0] == pytest.approx(scores[1])


def test_quality_scores_follow_the_share_outside_the_sample(spark, monkeypatch):
    rng = random.Random(4)
    # Neither text nor source tells good from bad, so that a score can only be the share of good texts.
    rows = [(i, _text(rng, "xx", 12), "s", "l") for i in range(2000)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1900)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    monkeypatch.setattr(quality, "LABELLED_ROWS", 600)
    found = quality.document_quality(spark, folder).agg(F.avg("quality_score"), F.avg(F.col("good").cast("int"))).first()
    assert abs(found[0] - 0.8) < 0.1 and found[1] > 0.9


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            '<div class="cookie-notice">We use cookies on this site to please you.</div><article><h1>Title &amp; more</h1><p>First  <b>bold</b>\n text goes here.'
            '<p>One.</p><div class="ad">Buy this thing now, it is cheap.</div></article><section class="comments"><p>I like it very much indeed.</p></section><footer>&copy; me</footer>')
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "", ""), (4, "u", "<p"), (5, "u", "<div>" * 3000)], "page_id bigint, url string, html string")
    found = {r["page_id"]: r for r in maintext.extract_main_text(rows).collect()}
    assert found[1]["text"] == "Title & more\nFirst bold text goes here.\nOne."
    assert found[1]["n_chars"] == len(found[1]["text"]) and [found[i]["text"] for i in (2, 3, 5)] == [""] * 3



def test_text_after_custom_and_self_closing_elements_stays():
    body = "<article><p>The whole article.</p></article>"
    for icon in ("<svg-icon></svg-icon>", "<button-group></button-group>", "<svg/>", '<svg class="a>b" />', "<SVG\n/>", "<svg><title>x</title><path/></svg>", '<svg a="/>"><text>x</text></svg>', "<select><option>x</select >"):
        assert [t for t in parse(icon + body).text if t] == ["The whole article."], icon


def test_main_text_of_held_out_layouts():
    pages = labelled_pages(200, seed=77)
    model = maintext.fit_pages(labelled_pages())
    right = total = 0
    for page, text in zip(pages, maintext.main_texts(pages, model)):
        tree, lines = parse(page), set(text.split("\n"))
        right += sum((t in lines) == (l == "1") for t, l in zip(tree.text, tree.label) if t)
        total += sum(map(bool, tree.text))
    assert right / total > 0.95


@pytest.mark.parametrize("page,text", [
    ("<body><nav><a href='/'>Home</a></nav><h2 title=Ann's>A heading</h2><p>Some words that make a sentence here.</p><p>It's another one, of more words.</p></body>",
     "A heading\nSome words that make a sentence here.\nIt's another one, of more words."),
    ('<article><p class="a"">The first sentence has several words.</p><p title="x > y">The second sentence has some too.</p></article>',
     "The first sentence has several words.\nThe second sentence has some too."),
    ("<body><p>The first sentence has several words.</p><p>The second sentence has some too.</p><p>And so does the third of them.</p></body>",
     "The first sentence has several words.\nThe second sentence has some too.\nAnd so does the third of them."),
    ("<html><body>Only text, without any block around it, but with enough words.</body></html>", "Only text, without any block around it, but with enough words."),
    ("Only text, without any markup around it, but with enough words.", "Only text, without any markup around it, but with enough words.")])
def test_main_text_of_loose_markup(page, text):
    assert list(maintext.main_texts([page], maintext.fit_pages(labelled_pages()))) == [text]


def test_marginals_equal_those_of_all_labellings():
    forest = maintext.Forest([parse('<div><p>One two.</p><ul class="menu"><li>a</li></ul></div>')])
    rng = np.random.default_rng(1)
    weights, pair = rng.normal(size=len(maintext._NUMBER)), rng.normal(size=(2, 2))
    n = len(forest.parent)
    own = np.bincount(forest.owner, weights[forest.feature], n)
    labels = np.array(list(itertools.product((0, 1), repeat=n)))
    scores = np.exp(labels @ own + sum(pair[labels[:, forest.parent[i]], labels[:, i]] for i in range(n) if forest.parent[i] >= 0))
    assert np.allclose(forest.marginals(weights, pair)[0], (labels * scores[:, None]).sum(0) / scores.sum())


def test_scorers_replace_columns_of_clashing_names(spark):
    rows = spark.createDataFrame([("ba be bi", 1, 2, 3, 4, "s", "l", 1, 1)],
                                 "text string, Score int, LANG_PRED int, Quality_Score int, `a.b` int, source string, lang string, quality int, toxic int")
    found = {"toxicity": toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows)), "language": language.identify_languages(rows, language.fit_languages(rows)),
             "quality": quality.score_quality(rows, quality.fit_quality(rows))}
    for name, new in (("toxicity", "score"), ("language", "lang_pred"), ("quality", "quality_score")):
        assert [c.lower() for c in found[name].columns].count(new) == 1
        row = found[name].select(new, "`a.b`").first()
        assert row[1] == 4 and not isinstance(row[0], int)


@pytest.mark.parametrize("job,column,modulus,rest", [(language.document_languages, "lang", 4, 2), (toxicity.document_toxicity, "toxic", 3, 1)])
def test_held_out_labels_change_nothing(spark, small, job, column, modulus, rest):
    source = "labels" if column == "toxic" else "documents"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        if name == source:
            held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == rest
            other = F.lit("zz") if column == "lang" else 1 - F.col(column)
            rows = rows.withColumn(column, F.when(held, other.cast(rows.schema[column].dataType)).otherwise(F.col(column)))
        rows.write.parquet(f"{folder}/{name}.parquet")
    assert sorted(map(tuple, job(spark, folder).collect())) == sorted(map(tuple, job(spark, small).collect()))
