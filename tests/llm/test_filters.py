"""Quality rules, site quality, SimHash groups and benchmark search against plain versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shoplake.llm import decontamination, quality_rules, simhash, site_quality
from shoplake.operators.components import component_roots

SPACES = "[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def rule_counts(text):
    text = text or ""
    words = re.findall(SPACES, text)
    lines = [line for line in text.split("\n") if re.search(SPACES, line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    hit = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit), failed)


def test_rule_counts_match_a_plain_count(odd_docs):
    got = by_text(row[:7] for row in quality_rules.judge_documents(odd_docs).collect())
    assert got == by_text((r.doc_id, *rule_counts(r.text)) for r in odd_docs.collect())


def test_cascade_keeps_the_same_documents_in_any_order(odd_docs):
    measured = quality_rules.measure_texts(odd_docs.select("doc_id", "text"))
    rules = quality_rules.production_rules()
    kept = [by_text(quality_rules.quality_cascade(measured, order, 5).where("kept").select("doc_id").collect())
            for order in (rules, rules[::-1])]
    assert kept[0] == kept[1] == [(0,), (0,), (1,), (2,), (None,)]


def test_rules_run_only_on_what_earlier_rules_keep(spark):
    measured = spark.createDataFrame([(1, 5), (2, 50), (3, 500)], "doc_id long, n_words long")
    fails = F.when(F.col("n_words") < 20, F.raise_error(F.lit("ran on a rejected document")).cast("boolean"))
    judged = quality_rules.apply_rules(measured, [
        quality_rules.Rule("few", F.col("n_words") < 20),
        quality_rules.Rule("many", fails.otherwise(F.col("n_words") > 100))])
    assert [tuple(r) for r in judged.select("doc_id", "failed_rule", "kept").orderBy("doc_id").collect()] == [
        (1, "few", False), (2, None, True), (3, "many", False)]


def test_measured_order_of_rules(spark):
    rows = [(i, "some words, and more of them. " * 100) for i in range(300)]
    sample = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    slow = F.regexp_count("text", F.lit("(?:[a-z]+ )+[a-z]+x")) > 0
    rejected = {"slow": slow | (F.col("doc_id") < 100), "cheap": F.col("doc_id") < 90, "rare": F.col("doc_id") < 3,
                "common": F.col("doc_id") < 250}
    rules = [quality_rules.Rule(name, rejects) for name, rejects in rejected.items()]
    orders = {tuple(r.name for r in quality_rules.order_rules(sample, rules)) for _ in range(3)}
    assert len(orders) == 1 and [name for name in orders.pop() if name != "slow"] == ["common", "cheap", "rare"]


# Texts made up for the test, each with one fault.
def test_text_rules(spark):
    plain = " ".join(f"word{'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'xyz'[i % 3]}" for i in range(60))
    lines = [f"Line {a} tells about {b} and more" for a in "abcdef" for b in ("rain", "wind")]
    texts = {None: plain, "capitals": plain.upper(), "cut_lines": "\n".join(f"{line}... " for line in lines),
             "list_items": "\n".join(f" - {line}" for line in lines),
             "no_letters": " ".join(str(i * 37) for i in range(80)) + " and a few words"}
    docs = spark.createDataFrame([(name, text) for name, text in texts.items()], "doc_id string, text string")
    judged = quality_rules.apply_rules(quality_rules.measure_texts(docs), quality_rules.production_rules())
    assert {r.doc_id: r.failed_rule for r in judged.collect()} == {name: name for name in texts}


def test_empty_tables(spark, odd_docs):
    empty = odd_docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge_documents(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert decontamination.contamination_report(empty, benchmark).count() == 0
    assert site_quality.judge_documents(empty, labels).count() == 0
    assert decontamination.clean_documents(odd_docs, benchmark).count() == odd_docs.count()
    assert site_quality.good_documents(odd_docs, labels).count() == odd_docs.count()


def plain_fingerprint(text):
    words = re.findall(SPACES, (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    got = [(r.doc_id, r.fingerprint % 2**64) for r in simhash.add_fingerprints(odd_docs, 3).collect()]
    assert by_text(got) == by_text((r.doc_id, plain_fingerprint(r.text)) for r in odd_docs.collect())


def test_trie_join_connects_exactly_the_near_fingerprints(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:40]:  # clusters and chains around some of them
        for _ in range(6):
            start ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(start)
    values = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    group = np.arange(len(values))
    while (new := np.where(near, group[None, :], len(values)).min(axis=1)).tolist() != group.tolist():
        group = new
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    for most in (4096, 5):  # walked in one task, and split over a table first
        roots = {r.node % 2**64: r.root % 2**64 for r in
                 component_roots(simhash.near_links(table, 3, most), "a", "b").collect()}
        found = Counter(frozenset(int(v) for v in values if roots.get(int(v), int(v)) == root)
                        for root in {roots.get(int(v), int(v)) for v in values})
        assert found == Counter(frozenset(values[group == g].tolist()) for g in set(group.tolist()))


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.one_per_component(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = {r.root for r in simhash.near_duplicates(odd_docs).collect()}
    assert kept.count() == len(groups)
    assert kept.where("text LIKE 'The harbour%' AND length(text) < 1000").count() <= 2


def contamination(text, items):
    def words_of(t):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        parts = words_of(item)
        size = min(len(parts), 10)
        for i in range(len(parts) - size + 1 if parts else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == parts[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def test_benchmark_passages(spark, odd_docs):
    items = [(1, "Boats came back, and nobody on the pier spoke about the storm!"), (2, "na NA na na"),
             (3, "one"), (4, None), (5, "..."), (10, "under a known id"), (11, "the storm that never was seen"),
             (12, "x " * 12), (3, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_docs.where("doc_id IS NULL OR doc_id <> 10")
    got = decontamination.contamination_report(docs, benchmark).collect()
    assert by_text(row[:6] for row in got) == by_text((r.doc_id, *contamination(r.text, items)) for r in docs.collect())
    clean = decontamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not r.contaminated for r in got)


def test_benchmark_items_with_shared_or_missing_ids(spark, odd_docs):
    # Invented items of several benchmarks: words that no document uses share an id with a passage.
    items = [(0, "boats came back and nobody on the pier spoke about the storm"),
             (0, "zq1 zq2 zq3 zq4 zq5 zq6 zq7 zq8 zq9 zq10 zq11 zq12"), (None, "under a known id")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [row[:6] for row in decontamination.contamination_report(odd_docs, benchmark).collect()]
    named = [("" if item_id is None else item_id, text) for item_id, text in items]
    assert by_text(got) == by_text((r.doc_id, *contamination(r.text, named)) for r in odd_docs.collect())
    assert decontamination.clean_documents(odd_docs, benchmark).where("text LIKE '%known id'").count() == 0


def test_passages_with_a_word_added_dropped_or_changed(spark):
    passage = "every spring the river carries new sand past the old mill and leaves it there".split()
    ten = passage[:10]
    texts = {"exact": (passage, 0, True), "changed": ([*ten[:4], "creek", *ten[5:]], 1, False),
             "added": ([*ten[:6], "very", *ten[6:]], 1, False), "dropped": (ten[:7] + ten[8:], 1, False),
             "two changed": ([*ten[:2], "a", "b", *ten[4:]], 0, False), "shuffled": (ten[::-1], 0, False)}
    docs = spark.createDataFrame([(name, " ".join(["some", "words", *words, "and", "more", "words"]))
                                  for name, (words, *_) in texts.items()], "doc_id string, text string")
    benchmark = spark.createDataFrame([("i", " ".join(passage)), ("j", " ".join(passage[:10]))], "item_id string, text string")
    got = {r.doc_id: (r.n_near, r.contaminated) for r in decontamination.contamination_report(
        docs, benchmark.where("item_id = 'j'")).collect()}
    assert got == {name: tuple(expected) for name, (_, *expected) in texts.items()}
    both = {r.doc_id: (r.n_items, r.n_near) for r in decontamination.contamination_report(docs, benchmark).collect()}
    assert both["exact"] == (2, 0) and both["added"] == (0, 2)


def test_long_repetitive_texts(spark):
    docs = spark.createDataFrame([(1, "0 " * 200_000), (2, "0 " * 9), (3, "0 1 " * 20_000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "0 " * 200), ("b", "0 1 " * 30)], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in
           decontamination.contamination_report(docs, benchmark).collect()}
    assert got == {1: (200_000, 200_000, 1), 2: (9, 0, 0), 3: (40_000, 40_000, 1)}


def test_site_quality_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    judged = site_quality.judge_documents(docs, labels.where("doc_id % 2 = 0"))
    assert judged.count() == docs.count()
    held = (judged.select("doc_id", "kept").join(labels.where("doc_id % 2 = 1"), "doc_id")
            .selectExpr("avg(int(kept = (quality = 1)))").first()[0])
    assert held > 0.95


def test_sites_shrink_towards_their_host(spark):
    # Two hosts of opposite quality; the second has a path with a single good document.
    rows = [("good", "a", 0.95)] * 200 + [("bad", "a", 0.1)] * 200 + [("bad", "b", 0.9)]
    groups = (spark.createDataFrame(rows, "host string, path string, p double").groupBy("host")
              .agg({"p": "sum", "*": "count"}).selectExpr(
                  "host", "`count(1)` AS n", "`sum(p)` AS total", "0.525 AS overall"))
    shrunk = {r.host: r.posterior for r in site_quality._shrunk(
        groups.selectExpr("*", "total * total / n + 1 AS squares"), "overall").collect()}
    assert 0.525 < shrunk["good"] < 0.95 and 0.1 < shrunk["bad"] < 0.525
