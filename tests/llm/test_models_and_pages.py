"""Classifiers on held-out texts, page extraction, url verdicts and licences, on data made up for the tests."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm import toxicity as toxicity_module
from tripmart.llm.html_text import DecisionTree, extracted, labelled_blocks, main_text
from tripmart.llm.licenses import _TEXTS, licensed_files
from tripmart.llm.quality_model import quality_scores
from tripmart.llm.toxicity import held_out, toxicity
from tripmart.llm.url_filter import judged_urls


def labelled_texts(spark, documents, mark):
    """Texts of which every third is changed by ``mark`` and labelled 1; the last 100 have no label."""
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(20, 80))
        rows.append((i, " ".join(mark(words, rng) if i % 3 == 0 else words)))
        labels.append((i, int(i % 3 == 0)))
    odd = [(600, None), (601, ""), (602, "?")]
    return documents(rows + odd), labels[:500]


def test_toxic_texts_are_found(spark, documents):
    # "meanword" and its kin stand for insults.
    docs, labels = labelled_texts(spark, documents, lambda w, rng: [*w[:5], rng.choice(["meanword", "meanwords"]), *w[5:], "meanish"])
    got = toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), with_row=True).collect()
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got)
    right = [r.rejected == (r.doc_id % 3 == 0) for r in got if 500 <= r.doc_id < 600]
    assert np.mean(right) >= 0.95
    none = toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.where("rejected").count() == 0


def test_classifier_learns_from_every_labelled_text_in_parallel(spark, documents, monkeypatch):
    # "meanword" stands for an insult; every text has a number that only it has.
    rows = [(i, f"a plain text {i} " + ("meanword" if i % 10 == 0 else "friend")) for i in range(9000)]
    docs, labels = documents(rows), spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in rows], "doc_id long, toxic int")
    seen, learn = [], toxicity_module._learn_round
    monkeypatch.setattr(toxicity_module, "TEXTS_PER_TASK", 1000)
    monkeypatch.setattr(toxicity_module, "_learn_round", lambda model, texts, tasks, *a: seen.append((texts, tasks)) or learn(model, texts, tasks, *a))
    got = toxicity(docs, labels).where(held_out(F.col("doc_id"))).collect()
    assert np.mean([r.rejected == (r.doc_id % 10 == 0) for r in got]) >= 0.99
    texts, tasks = seen[0]
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0  # thresholds come from these
    assert tasks >= 5 and texts.count() == labels.where(~held_out(F.col("doc_id")) & ~apart).count() > 5000


def test_poor_texts_score_low(spark, documents):
    docs, labels = labelled_texts(spark, documents, lambda w, rng: [x.upper() + "###" for x in w])
    table = spark.createDataFrame([(d, 1 - x) for d, x in labels], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_scores(docs, table).collect()}
    assert len(got) == 603
    assert np.mean([(got[d] < 0.5) == (d % 3 == 0) for d in range(500, 600)]) >= 0.97
    assert {r.score for r in quality_scores(docs, table.where("quality = 1")).collect()} == {0.5}


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    html = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><main><article>
    <header><h1>Title &amp; more</h1></header><p>First  part<p>second &eacute;<aside>An advert</aside><p>see <a href=x>this</a></p>
    <form>Sign up <input></form><div id="comments"><p>What a long comment that a reader wrote below the article</p></div>
    </article></main><footer>&copy; all</footer>"""
    tree = DecisionTree(labelled_blocks())
    assert main_text(html, tree) == "Title & more\nFirst part\nsecond é\nsee this"
    assert [main_text(h, tree) for h in (None, "", "<article>cut <b>of", "<article></article>")] == ["", "", "cut of", ""]
    pages = spark.createDataFrame([(1, "u", html, "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert {(r.page_id, len(r.text)) for r in extracted(pages).collect()} == {(1, 41), (None, 0)}


def test_class_names_that_only_sound_like_adverts_keep_their_text():
    tree = DecisionTree(labelled_blocks())
    names = ["share-price", "social-policy", "ad-hoc", "related-work", "notice-of-intent", "intro header-image"]
    html = "<article>" + "".join(f'<p class="{n}">{n}</p>' for n in names) + '<div class="share-buttons">x</div><div id=cookie-notice>y</div></article>'
    assert main_text(html, tree) == "\n".join(names)


def test_pages_without_named_parts_are_judged_by_words_and_links():
    rng, tree = random.Random(2), DecisionTree(labelled_blocks())
    for _ in range(100):
        def words(low, high):
            return " ".join(rng.choices(["stone", "lake", "river", "hill"], k=rng.randint(low, high)))

        article = [words(4, 12), *(words(15, 120) for _ in range(rng.randint(2, 9)))]
        menu = "".join(f"<li><a href=x>{words(1, 2)}</a></li>" for _ in range(6))
        body = "".join(f"<p>{a}</p>" for a in article)
        assert main_text(f"<div><ul>{menu}</ul></div><div>{words(6, 11)}</div><div>{body}</div><div>{words(4, 12)}</div>", tree) == "\n".join(article)


def test_broken_markup_takes_time_in_proportion():
    tree = DecisionTree(labelled_blocks())
    for bad in ("<a b ", "<!x ", "</script ", "<a 'b", "<div></x>"):
        start = time.process_time()
        main_text(bad * (1_000_000 // len(bad)), tree)
        assert time.process_time() - start < 5


def test_urls_follow_the_longest_rule_or_their_neighbours(spark):
    pages = [(1, "https://a.example.net/en/1?x=/", None), (2, "HTTP://B.example.NET/de/", None), (3, "no address", None), (4, None, None),
             (5, "http://x.org/fr/#a", '<a href="https://friend.test/">'), (6, "http://friend.test", None),
             (7, "http://farm.test/", '<a href="//b.example.net/de/">'), (8, "http://org/fr", None)]
    got = {r.page_id: r for r in judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in got.items()} == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("b.example.net", "/de/", "net/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("x.org", "/fr/", "org/fr/", "allow"),
        6: ("friend.test", "", None, "allow"), 7: ("farm.test", "/", None, "block"), 8: ("org", "/fr", None, "allow")}
    assert got[6].trust > 0 and got[7].distrust > 0


def test_distrust_reaches_hosts_many_links_away(spark):
    # A chain of hosts, each linking to the next; only the last one is blocked by a rule.
    chain = [f"h{i}.test" for i in range(14)] + ["bad.net"]
    pages = [(i, f"http://{a}/", f'<a href="http://{b}/">') for i, (a, b) in enumerate(zip(chain, chain[1:], strict=False))]
    got = judged_urls(spark.createDataFrame([*pages, (99, "http://bad.net/", ""), (100, "http://alone.test/", "")], "page_id long, url string, html string"))
    verdicts = {r.page_id: r.verdict for r in got.collect()}
    assert [i for i, v in verdicts.items() if v == "allow"] == [100]


def test_licences_are_stated_or_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/one.txt", "plain"), ("a/two.txt", None),
             ("a/b/three.txt", "text\nLicensed under the Apache License, Version 2.0.\n"), ("d/four.txt", "no licence was ever asked for here"),
             ("a/b/c/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."), (None, "x")]
    got = {r.path: (r.license, r.inherited_from) for r in licensed_files(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c/one.txt": ("GPL-3.0", "a/b/c"), "a/two.txt": ("MIT", "a"),
                   "a/b/three.txt": ("Apache-2.0", None), "d/four.txt": (None, None), "a/b/c/LICENSE.txt": ("GPL-3.0", None), None: (None, None)}


def test_wrapped_headers_and_whole_licence_texts_are_found(spark):
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed "
           "with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.")
    gpl = ("{} is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    commented = "\n".join(f" * {line}" for line in gpl.format("This program", 3).split("\n"))
    files = [("s/mpl.c", "/* " + mpl + " */\nint main;"), ("s/gpl.c", f"/*\n * Copyright (C) 2020 A. Author\n *\n{commented}\n */\nint main;"),
             ("s/named.py", "# " + gpl.format("Thingamajig", 2).replace("\n", "\n# ") + "\nimport os\n" + "x = call(os)\n" * 50),
             ("s/amid.txt", "stone lake river " * 30 + "\n" + mpl + "\n" + "stone lake river " * 30),
             ("p/prose.txt", "They asked about the licence of the program, and nobody had\nan answer to what the public may copy or modify."),
             ("p/long.txt", "The licence of the work is a matter for the owner of the work, and of the users, if any, to the extent that it may be so. " * 40)]
    expected = {"s/mpl.c": "MPL-2.0", "s/gpl.c": "GPL-3.0", "s/named.py": "GPL-2.0", "s/amid.txt": "MPL-2.0", "p/prose.txt": None, "p/long.txt": None}
    for name, text in _TEXTS.items():
        files += [(f"{name}/COPYING", text), (f"{name}/a/b.c", "int main;"), (f"{name}-text/c.txt", text.replace("the", "teh", 9)), (f"{name}-text/a/b.c", "")]
        expected |= dict.fromkeys((f"{name}/COPYING", f"{name}/a/b.c", f"{name}-text/c.txt", f"{name}-text/a/b.c"), name)
    table = spark.createDataFrame(files, "path string, text string")
    assert {r.path: r.license for r in licensed_files(table, any_name=True).collect()} == expected
