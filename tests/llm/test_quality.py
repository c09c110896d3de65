"""Held-out accuracy of the classifiers, rule counts by brute force, and page layout."""

import os
import re

from pyspark.sql import functions as F

from tripyard.llm.html_text import pages_to_text, visible_text
from tripyard.llm.quality_classifier import keep_good_texts, quality_scores
from tripyard.llm.tables import read_documents
from tripyard.llm.toxicity import LexiconAutomaton, context_factor, toxicity_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def held_out_accuracy(scores, labels, label):
    rows = scores.join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull())
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_and_toxicity_hold_on_rows_not_learned_from(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    assert held_out_accuracy(quality_scores(docs, labels), labels, "quality") > 0.98
    assert held_out_accuracy(toxicity_scores(docs, labels), labels, "toxic") > 0.95


def test_scores_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (None, "some text", 7)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for scores in (quality_scores(docs, labels), toxicity_scores(docs, labels)):
        assert all(0 <= r.score <= 1 for r in scores.collect()) and scores.count() == 3
    assert keep_good_texts(docs, labels).columns == docs.columns
    assert quality_scores(docs.limit(0), labels.limit(0)).count() == 0


def test_automaton_finds_misspellings():
    # invented terms stand in for a lexicon
    automaton = LexiconAutomaton(["grump", "blockhead", "fuz"])
    found = {w: automaton.find(w) for w in
             ["grump", "grumps", "grmp", "gruump", "gurmp", "grxmp", "blokched", "fuz", "fux", "gravel", "block"]}
    assert [w for w, hit in found.items() if hit is None] == ["fux", "gravel", "block"]
    assert found["grump"] == (0, 0) and found["grmp"] == found["gurmp"] == (1, 0) and found["blokched"] == (2, 1)


def test_context_tells_quotation_from_address():
    quoted, plain, address = 'They wrote "what a grump" there', "what a grump there", "you are a grump"
    at = [(t, t.index("grump"), t.index("grump") + 5) for t in (quoted, plain, address)]
    assert context_factor(*at[0]) < context_factor(*at[1]) < context_factor(*at[2])


def test_page_layout(spark):
    page = """<title>x</title><h1>Head  line</h1><p>One<p>Two <b>bold</b><br>next<ul><li>a<li>b</ul>
        <p hidden>no</p><div style="display: none">no</div><script>no</script>
        <table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>tail &amp; end"""
    want = "Head line\n\nOne\n\nTwo bold\nnext\n\n- a\n- b\n\nName       Qty\napple pie  3\n\ntail & end"
    assert visible_text(page) == want
    assert visible_text("<div>" * 5000 + "deep" + "</p></td>") == "deep"
    rows = spark.createDataFrame([(1, page, "t"), (2, None, "t"), (None, "<p>a", "t")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in pages_to_text(rows).collect()} == {1: want, 2: "", None: "a"}


def test_tables_and_form_fields_lose_no_text():
    assert visible_text("<table><tbody><td>a<td>b</table>") == "a  b"
    assert visible_text("<table><tbody><form><tr><td>a</td></tr></form><tr><td>b</table>") == "a\nb"
    assert visible_text("<table><tbody><div>x<tr><td>a</div><tr>loose <b>text</b><td>b</table>") == "x\nloose text\na\nb"
    assert visible_text("<table><tr><td>a<table><tr><td>in</table><td>b</table>") == "a   b\nin"
    assert visible_text("<p>Pick <select><option>one<option>two</select> now") == "Pick\none\ntwo\nnow"
    assert visible_text("<p>Say <textarea>first\n  second</textarea>") == "Say\nfirst\n  second"
    for depth in range(140, 155):
        assert visible_text("<div>" * depth + "<table><tr><td>a<td>b").split() == ["a", "b"]


def test_hidden_parts_stay_hidden_at_any_depth():
    page = "<div>" * 400 + "<script>var x</script><div hidden>no<p>no<b>no</b></div><style>p {}</style>seen"
    assert visible_text(page) == "seen"
    assert visible_text("<div hidden>" * 3000 + "no" + "</div>" * 3000 + "seen") == "seen"


def test_formulas_and_drawings_show_their_text():
    assert visible_text("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then") == "If x=2 then"
    assert visible_text("<svg><title>no</title><text>Label</text></svg>") == "Label"


def test_cells_over_several_columns_and_rows_keep_the_others_in_place():
    table = """<table><tr><th colspan=2>Both<th>Last<tr><td rowspan=2>left<td>middle<td>1<tr><td>under<td>2
               <tr><td colspan="2">wider than both of them<td>3</table>"""
    assert visible_text(table) == ("Both                     Last\nleft  middle             1\n      under              2\n"
                                   "wider than both of them  3")
