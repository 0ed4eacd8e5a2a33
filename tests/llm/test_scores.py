"""Quality, likelihood and URL classifiers by held-out accuracy; fingerprints and archives by brute force."""

import hashlib
import random

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starwright.llm.masked_lm import CLASSES, Network, pseudo_likelihood
from starwright.llm.quality import isotonic, score_quality
from starwright.llm.storage import new_folder
from starwright.llm.syncmers import anchors, fingerprint, likeness
from starwright.llm.url_filter import judge_urls, labelled_urls
from starwright.llm.warc import read_chunks, record_number, write_archives

LEFT, RIGHT = "the cat sat on a mat".split(), "der hund lief durch das haus".split()


def test_words_are_likelier_among_words_of_their_language(table, odd_rows):
    rng = random.Random(0)
    rows = [(100 + i, " ".join(rng.choices((LEFT, RIGHT)[i % 2], k=60))) for i in range(400)]
    mixed = [(900 + i, " ".join(rng.choices(LEFT + RIGHT, k=60))) for i in range(20)]
    found = {r.doc_id: r for r in pseudo_likelihood(table([*rows, *mixed, *odd_rows[:3]])).collect()}
    pure = np.mean([found[i].mean_log_likelihood for i, _ in rows])
    assert pure > np.mean([found[i].mean_log_likelihood for i, _ in mixed]) + 1
    assert (found[2].n_words, found[2].log_likelihood, found[2].mean_log_likelihood) == (0, 0.0, None)
    assert pseudo_likelihood(table([])).count() == 0 and pseudo_likelihood(table(odd_rows)).count() == len(odd_rows)


def test_a_training_step_changes_only_the_classes_seen_and_lowers_the_loss():
    network, rng = Network.new(), np.random.default_rng(1)
    around, target = rng.integers(0, 9, (300, 4)).astype(np.uint8), rng.integers(0, 5, 300)
    loss = [-network.forward(around)[1][np.arange(300), target].mean()]
    before = network.parts()[0].copy()
    network.learn(around, target, np.full(len(network.weights), 1e-3, np.float32), 0.01)
    loss.append(-network.forward(around)[1][np.arange(300), target].mean())
    changed = (network.parts()[0] != before).any(2)
    assert loss[1] < loss[0]
    assert [set(np.flatnonzero(c)) for c in changed] == [set(around[:, i]) for i in range(4)] and changed.shape[1] == CLASSES + 1


def test_quality_is_learned_from_the_allowed_labels(spark, table, odd_rows):
    rng = random.Random(0)
    good = [(i, " ".join(rng.choices(LEFT + RIGHT, k=40)) + ".") for i in range(10, 210)]
    poor = [(i, " ".join(w.upper() + "$$$" for w in rng.choices(LEFT + RIGHT, k=40))) for i in range(210, 410)]
    labels = spark.createDataFrame([(i, int(i < 210)) for i, _ in good + poor], "doc_id long, label int")
    docs = table([*good, *poor, *odd_rows])
    found = {r.doc_id: r.score for r in score_quality(docs, labels, F.col("doc_id") % 4 != 2).collect()}
    assert all((found[i] > 0.5) == (i < 210) for i in range(10, 410) if i % 4 == 2)
    assert all(0 <= x <= 1 for x in found.values()) and {None, 2, 3} <= set(found)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(table([]), labels).count() == 0


def test_isotonic_values_rise_and_keep_their_mean():
    values, weights = np.array([0.2, 0.1, 0.5, 0.4, 0.9]), np.array([1, 3, 1, 1, 2])
    assert np.allclose(isotonic(values, weights), [0.125, 0.125, 0.45, 0.45, 0.9])


def test_urls_follow_rules_then_the_classifier(spark):
    urls = {
        1: ("HTTP://A.Example.NET/en/x?q", "a.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        3: ("x://badexample.com/de/1", "badexample.com", "/de/1", None, "allow"),
        4: ("x://example.com/de/1#a", "example.com", "/de/1", "example.com/de/", "block"),
        5: ("x://www.mega-casino.example.com/en/5", "www.mega-casino.example.com", "/en/5", None, "block"),
        6: ("x://morning.example.com/en/5", "morning.example.com", "/en/5", None, "allow"),
        7: (None, "", "", None, None),
        8: ("no scheme/en", "", "", None, None),
        9: ("a://b.org?x=://c.net/", "b.org", "", None, None),
    }
    df = spark.createDataFrame([(i, u[0], "h", "r") for i, u in urls.items()], "page_id long, url string, host string, rule string")
    found = {r.page_id: r for r in judge_urls(df, labelled_urls(spark)).collect()}
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None
    assert judge_urls(df.limit(0), labelled_urls(spark)).count() == 0


def test_urls_are_judged_in_a_session_that_has_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    urls = spark.createDataFrame([(1, "http://example.net/de/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(urls, labelled_urls(spark)).collect()] == ["block"]


def test_anchors_depend_on_their_own_text_only(spark, table, odd_rows):
    rng = random.Random(0)
    a, b = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(200)) for _ in range(2))
    rows = [(100, a), (101, f"some words before {a}"), (102, b), (103, a[: len(a) // 2] + b[: len(b) // 2]), *odd_rows]
    docs = table(rows).withColumns({"print": fingerprint(F.col("text")), "found": anchors(F.col("text"))})
    rows = {r.doc_id: r for r in docs.collect()}
    own, moved = ({(x.position, x.hash) for x in rows[i].found} for i in (100, 101))
    assert {(p + 5, h) for p, h in own} <= moved and 0.3 * 400 < len(own) < 0.9 * 400
    pairs = docs.select("doc_id", F.col("print").alias("a")).crossJoin(docs.select(F.col("doc_id").alias("other"), F.col("print").alias("b")))
    near = {(r.doc_id, r.other): r.near for r in pairs.withColumn("near", likeness(F.col("a"), F.col("b"))).collect()}
    assert near[100, 101] > 0.9 and near[100, 102] < 0.05 and 0.2 < near[100, 103] < 0.5
    assert near[4, 5] == near[2, 3] == near[3, 7] == 1 and near[1, 3] == 0


def test_fingerprints_show_order_and_single_changes(table):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(20_000)]
    changed = [*words[:9000], "changed", *words[9001:]]
    texts = {1: words, 2: changed, 3: words[10_000:] + words[:10_000], 4: ["new", *words], 5: words[:10_000] * 2}
    docs = table([(i, " ".join(w)) for i, w in texts.items()]).select("doc_id", fingerprint(F.col("text")).alias("b"))
    first = docs.where("doc_id = 1").select(F.col("b").alias("a"))
    near = {r.doc_id: r.near for r in docs.crossJoin(first).select("doc_id", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near[1] == 1 and 0.999 < near[2] < 1 and 0.999 < near[4] < 1
    assert abs(near[3] - 1 / 3) < 0.02 and abs(near[5] - 1 / 3) < 0.02


def test_archives_give_back_every_payload(spark):
    big = "".join(chr(97 + i % 23) for i in range(5000)) + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\né"
    pages = [(3, "http://a/", big), (1, "http://b/\n", big), (2, None, None), (4, "u", "short"), (5, "u", "short"), (6, "v", big), (None, "w", big), (1, "again", big)]
    df = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, digest string, id int")
    path = new_folder(spark, "archives")
    write_archives(df, path, segment_bytes=700)
    chunks = read_chunks(spark, path, chunk_bytes=300).withColumn("page_id", record_number("record_id")).collect()
    last = [r for r in chunks if r.is_last]
    assert sorted(str(r.page_id) for r in last) == sorted(str(p[0]) for p in pages)
    for r in last:
        html = next(p[2] for p in pages if p[0] == r.page_id) or ""
        assert (r.payload_bytes, r.digest) == (len(html.encode()), hashlib.sha256(html.encode()).hexdigest())
        assert r.record_type == ("revisit" if r.page_id in (3, 6, None) else "response")
        assert r.refers_to == ("urn:record:1" if r.record_type == "revisit" else None)
    two = [bytes(r.data) for r in chunks if r.page_id == 1]
    assert len(two) > 30 and b"".join(two) == 2 * big.encode() and max(map(len, two)) <= 300
    write_archives(df.limit(0), empty := new_folder(spark, "archives"))
    assert read_chunks(spark, empty).count() == 0
