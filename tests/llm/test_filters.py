"""Quality, toxicity and url filters: held-out accuracy and odd rows."""

import numpy as np

from tidebook.llm import linear, quality, toxicity, urls
from tidebook.llm.urls import Rule

DOCS = "doc_id long, text string, score string, label string"
PLAIN = [a + b for a in ("ba", "co", "di", "fu", "ga", "le") for b in ("ran", "mit", "sol", "pek", "tur")]


def sentences(random, n):
    return [" ".join(random.choice(PLAIN, 40)) for _ in range(n)]


def check_scores(spark, score, texts, marks, column):
    """Rows are right on held-out ids; null, empty and very long texts get a score."""
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    odd = [(9000, None, "x", "y"), (9001, "", "x", "y"), (9002, "word " * 50_000, "x", "y"),
           (None, "no id", "x", "y"), rows[0]]
    docs = spark.createDataFrame(rows + odd, DOCS)
    labels = spark.createDataFrame([(i, int(m), 7) for i, m in enumerate(marks)] + [(9001, None, 7), (None, 1, 7)],
                                   f"doc_id long, {column} int, text int")
    found = score(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < len(texts)]
    assert np.mean([r.predicted == marks[r.doc_id] for r in held]) > 0.95
    assert score(docs.limit(0), labels).count() == 0
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_on_held_out_documents(spark):
    random = np.random.default_rng(1)
    good, lists = sentences(random, 200), [s.replace(" ", " | ") for s in sentences(random, 200)]
    check_scores(spark, quality.score_quality, good + lists, [1] * 200 + [0] * 200, "quality")


def test_toxicity_on_held_out_documents(spark):
    """The insults are made up for the test, and a third of them is disguised."""
    random = np.random.default_rng(2)
    insults = ["idiot", "moron", "loser", "1d10t", "m0r0n", "l o s e r"]
    toxic = [f"{s} {random.choice(insults)} {s[:50]} {random.choice(insults)}" for s in sentences(random, 250)]
    check_scores(spark, toxicity.score_toxicity, sentences(random, 250) + toxic, [0] * 250 + [1] * 250, "toxic")


def test_disguised_words_are_restored(spark):
    corpus = spark.createDataFrame([("the loser and the idiot met a clown and a moron",), (None,)], "text string")
    model = toxicity.language_model(toxicity.count_characters(corpus))
    disguised = {"1d10t": "idiot", "m0r0n,": "moron", "cl0wn": "clown", "idioooot": "idiot", "l.o.s.e.r": "loser",
                 "the": "the", "2024": "2024", "": ""}
    assert {word: toxicity.plain_word(word, model) for word in disguised} == disguised
    assert toxicity.restore("t h e c l o w n", model).replace(" ", "") == "theclown"


def test_long_symbol_and_spaced_disguises_are_restored_whole(spark):
    """The insults are made up for the test."""
    corpus = spark.createDataFrame([("the loser is as daft as an ass and the ass met a clown",)] * 20, "text string")
    model = toxicity.language_model(toxicity.count_characters(corpus))
    disguised = {"l" + "o" * 90 + "ser": "loser", "a$$": "ass", "@$$": "ass", "@$$!!": "ass", "clown!": "clown",
                 "cl0wn!!!": "clown", "clown$$": "clown", "l.o.s.e.r!": "loser", "the!)!": "the", "$100": "$100"}
    assert {word: toxicity.plain_word(word, model) for word in disguised} == disguised
    of = toxicity.restored_words(model)()
    loser = set(of("loser")[0])
    for text in ("l o s e r.", "you l o s e r!", '"l o s e r", he said', "l o s e r"):
        assert loser <= set(of(text)[0]), text
    assert len(of("_" * 200 + "name " + "x1y2" * 20_000)[0])


def test_held_out_is_a_fixed_fifth(spark):
    from zlib import crc32
    rows = spark.range(200).select("id", linear.held_out("id").alias("held")).collect()
    assert all(r.held == (crc32(str(r.id).encode()) % 5 == 0) for r in rows)


RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/")]


def test_urls_are_judged_by_the_longest_rule_and_then_by_trees(spark):
    cases = {
        "http://A.Example.COM/en/1?x=/de/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/es/?q": ("a.net", "/es/", "net/es/", "block"),
        "https://a.com": ("a.com", "", None, None), "https://b.org?u=http://c.com/": ("b.org", "", None, None),
        "no scheme.com/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
    }
    many = [f"http://s{i}.{'com/de' if i % 2 else 'net/es'}/{i}" for i in range(60)]
    rows = [(i, u, "x") for i, u in enumerate([*cases, *many, many[0]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r.page_id: r for r in urls.judge(pages, RULES).collect()}
    assert len(found) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict in ([verdict] if verdict else ["allow", "block"])
    assert urls.judge(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in urls.judge(pages, []).collect()} == {"allow"}


def test_sites_outside_the_sample_keep_their_known_share(spark):
    """Only the site tells the urls apart, and the trees learn from fewer urls than there are sites."""
    sites = [(i, f"http://s{100 + i}.org/{'ab'[i % 2]}/{k}") for i in range(300) for k in range(10)]
    asked = [(1000 + i, f"http://s{100 + i}.org/c/1") for i in range(300)]
    pages = spark.createDataFrame(sites + asked, "page_id long, url string")
    rules = [Rule("allow", "org", "/a/"), Rule("block", "org", "/b/")]
    found = urls.judge(pages, rules, rows=200).where("rule is null").collect()
    assert len(found) == 300
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in found)
