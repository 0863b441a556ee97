"""Find benchmark passages in training documents with a positional inverted index.

The index holds one posting (document, position, term) for every document word
that some benchmark item uses. The phrases looked up are the distinct windows of
consecutive benchmark words, each in the first item that has it. For each phrase, the
three terms with the fewest postings are looked up and their positions shifted by their
places in the item. Documents where two shifted lists agree are candidates. Candidates
are few; they are compared word by word with the document. Phrases found exactly
make a document contaminated. Phrases with one word added, dropped or changed, but two
of their rarest terms at their distance, are reported as near matches.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased. Everything runs as Spark SQL operations. Documents are
identified by id and a hash of their text, and so are benchmark items: repeated or
missing ids cannot mix results.

Defined results: a null or empty text has no words and no hits; a repeated row
gets the same result each time; items without words match nothing; an empty
benchmark leaves every document clean. Only the named columns are read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.expressions import DOC_KEY, bound, document_key, rows_by_key
from shoplake.session import materialize

WINDOW_WORDS = 10
#: Beyond so many distinct benchmark terms (about 100 MB) they are joined by shuffle.
BROADCAST_TERMS = 1_000_000
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """The words of a text; one empty word if it has none."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    trimmed = F.btrim(F.coalesce(lower, F.lit("")), F.lit(SEPARATORS))
    return F.split(trimmed, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, item, item_words) of every benchmark item that has words; ``item`` stands for them."""
    return (benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
            .where(F.element_at("item_words", 1) != "").distinct()
            .withColumn("item", F.xxhash64("item_words")))


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item_id, item, place, phrase) of every window; a short item is one window."""
    places = F.sequence(F.lit(0), F.greatest(F.size("item_words") - window_words, F.lit(0)))
    windows = F.transform(places, lambda at: F.xxhash64(F.slice("item_words", at + 1, window_words)))
    return items.select("item_id", "item", F.posexplode(windows).alias("place", "phrase"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Write postings (doc_id, key, n_words, pos, term) for words in ``terms`` (term_word, term).

    The first position of every document is always written, with a null term if no item uses
    it, so the index also lists all documents with their word counts.
    """
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    words = docs.select("doc_id", document_key()[1], words_of(F.col("text")).alias("words"))
    counted = words.select(
        "doc_id", "text_key", F.when(F.element_at("words", 1) == "", 0).otherwise(F.size("words"))
        .alias("n_words"), F.posexplode_outer("words").alias("pos", "term_word"))
    postings = (counted.join(terms, "term_word", "left")
                .where(F.col("term").isNotNull() | (F.col("pos") == 0)).drop("term_word"))
    return materialize(postings, "postings").withColumn("id_key", F.xxhash64("doc_id"))


def _rarest_terms(items: DataFrame, terms: DataFrame, postings_per_term: DataFrame,
                  window_words: int) -> DataFrame:
    """Lookups (term, item, place, alone): the three rarest places of each listed window.

    ``items`` has item, item_words and ``windows``; ``alone`` marks items of a single word.
    """
    placed = (items.select("item", F.posexplode("item_words").alias("place", "term_word"))
              .join(terms, "term_word").join(postings_per_term, "term", "left"))
    weighed = placed.groupBy("item").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.coalesce("postings", F.lit(0)).alias("postings"), "term"))).alias("places"))
    rarest = F.transform("windows.place", lambda at: F.slice(F.sort_array(F.transform(
        F.slice("places", at + 1, window_words), lambda p: F.struct(
            p["postings"].alias("postings"), p["place"].alias("place"), p["term"].alias("term")))), 1, 3))
    return (weighed.join(items.select("item", "windows"), "item")
            .select("item", (F.size("places") == 1).alias("alone"), F.explode(F.array_distinct(F.flatten(rarest))).alias("r"))
            .select("r.term", "item", "r.place", "alone"))


def candidate_alignments(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """Where two rare terms of an item stand at their distance in a document.

    ``shift`` is a document position less its place in the item; ``low`` and ``high`` are the
    outermost places that agree.
    """
    return (index.where(F.col("term").isNotNull()).join(lookups, "term")
            .groupBy(*DOC_KEY, "item", (F.col("pos") - F.col("place")).alias("shift"))
            .agg(F.min("place").alias("low"), F.max("place").alias("high"), F.bool_or("alone").alias("alone"))
            .where("low < high or alone").drop("alone"))


def _one_word_off(words: Column, phrase: Column, start: Column, length: int) -> Column:
    """Whether the phrase stands at ``start`` but for one word added, dropped or changed."""
    def equal(shift: int) -> Column:
        there = F.slice(words, F.greatest(start + (shift + 1), F.lit(1)), length)
        return F.zip_with(phrase, there, lambda a, b: F.coalesce(a == b, F.lit(False)))

    def run(flags: Column) -> Column:
        stop = F.array_position(flags, F.lit(False))
        return F.when(stop == 0, F.lit(length)).otherwise(stop - 1)

    before = run(equal(0))
    return ((before + run(F.reverse(equal(0))) >= length - 1) | (before + run(F.reverse(equal(1))) >= length)
            | ((start > 0) & (before + run(F.reverse(equal(-1))) >= length - 1)))


def phrase_matches(docs: DataFrame, alignments: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """(document key, ``found``): phrases that stand in each document, as (start, words, phrase, exact).

    Phrases that are not exact have one word added, dropped or changed.
    """
    wanted = (alignments.groupBy(*DOC_KEY, "item").agg(F.collect_list(F.struct("shift", "low", "high")).alias("at"))
              .join(items, "item").groupBy(*DOC_KEY)
              .agg(F.collect_list(F.struct("item_words", "windows", "at")).alias("wanted")))
    texts = docs.select(*document_key(), "text").join(wanted, DOC_KEY).dropDuplicates(DOC_KEY)

    def compared(words: Column, item: Column, at: Column, window: Column) -> Column:
        phrase = F.slice(item["item_words"], window["place"] + 1, window_words)
        start = window["place"] + at["shift"]
        exact = (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(phrase)) == phrase)
        near = (F.size(phrase) == window_words) & F.exists(
            F.array(start - 1, start, start + 1),
            lambda s: (s >= 0) & _one_word_off(words, phrase, F.greatest(s, F.lit(0)), window_words))
        return F.when(exact | near, F.struct(start.alias("start"), F.size(phrase).alias("words"),
                                             window["phrase"].alias("phrase"), exact.alias("exact")))

    def windows(words: Column, item: Column, at: Column) -> Column:
        touched = F.filter(item["windows"], lambda w: (w["place"] > at["low"] - window_words) & (w["place"] <= at["high"]))
        return F.filter(F.transform(touched, lambda w: compared(words, item, at, w)), lambda m: m.isNotNull())

    found = bound(words_of(F.col("text")), lambda words: F.flatten(F.transform("wanted", lambda item: F.flatten(
        F.transform(item["at"], lambda at: windows(words, item, at))))))
    return texts.select(*DOC_KEY, found.alias("found")).where(F.size("found") > 0)


def _covered_words(matches: Column) -> Column:
    """Words inside any match; ``matches`` come by ascending start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(matches, start, lambda seen, m: F.struct(
        F.greatest(seen["end"], m["start"] + m["words"]).alias("end"),
        (seen["total"] + F.greatest(
            m["start"] + m["words"] - F.greatest(seen["end"], m["start"]), F.lit(0))).alias("total")),
        lambda seen: seen["total"].cast("long"))


def find_contamination(docs: DataFrame, items: DataFrame, windows: DataFrame,
                       window_words: int) -> tuple[DataFrame, DataFrame]:
    """All documents (doc_id, key, n_words), and (key, found) of those with matches."""
    first = (windows.groupBy("phrase").agg(F.min(F.struct("item", "place")).alias("first"))
             .groupBy("first.item").agg(F.collect_list(F.struct("first.place", "phrase")).alias("windows")))
    items = materialize(items.select("item", "item_words").distinct().join(first, "item"), "benchmark-items")
    distinct_words = items.select(F.explode("item_words").alias("term_word")).distinct()
    terms = materialize(distinct_words.select(
        "term_word", F.monotonically_increasing_id().alias("term")), "benchmark-terms")
    index = build_index(docs, terms)
    per_term = (index.where(F.col("term").isNotNull()).groupBy("term")
                .agg(F.count(F.lit(1)).alias("postings")))
    lookups = materialize(_rarest_terms(items, terms, per_term, window_words), "rarest-terms")
    matches = phrase_matches(docs, candidate_alignments(index, lookups), items, window_words)
    return index.where(F.col("pos") == 0).select("doc_id", *DOC_KEY, "n_words"), matches


def contamination_report(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words inside benchmark windows, and which items occur.

    ``n_near`` counts further items with a window that occurs but for one word. Items count by id;
    those without one count as a single item with an empty id.
    """
    items = benchmark_items(benchmark)
    windows = materialize(item_windows(items, window_words), "phrases")
    listed, matches = find_contamination(docs, items, windows, window_words)
    matches = materialize(matches, "matches")
    spans = F.array_sort(F.filter("found", lambda f: f["exact"]))
    covered = matches.select(*DOC_KEY, _covered_words(spans).alias("n_hit"))
    item = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = (matches.select(*DOC_KEY, F.explode(F.array_distinct(F.transform("found", lambda f: F.struct(
                 f["phrase"].alias("phrase"), f["exact"].alias("exact"))))).alias("f"))
             .select(*DOC_KEY, "f.phrase", "f.exact")
             .join(windows.select("phrase", item.alias("item_id")).distinct(), "phrase")
             .groupBy(*DOC_KEY, "item_id").agg(F.bool_or("exact").alias("exact"))
             .groupBy(*DOC_KEY).agg(F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
                                    F.count_if(~F.col("exact")).alias("n_near")))
    item_ids = F.coalesce("items", F.array().cast("array<string>"))
    return listed.join(covered.join(items, DOC_KEY), DOC_KEY, "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size(item_ids) > 0).alias("contaminated"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any exact benchmark passage, with their own columns."""
    items = benchmark_items(benchmark)
    windows = item_windows(items, window_words)
    _, matches = find_contamination(docs.select("doc_id", "text"), items, windows, window_words)
    hit = matches.where(F.exists("found", lambda f: f["exact"])).select(*DOC_KEY)
    return rows_by_key(docs).join(hit, DOC_KEY, "left_anti").select("doc.*")
