"""Rule-based document quality as a short-circuit cascade.

A rule is a boolean column that is true for a document to reject. The cascade
stops at the first rule that rejects a document, so the order of the rules
decides how much work is done, never which documents are kept. The order comes
from a small sample: each rule's rejection rate divided by its measured
evaluation time, highest first.

Counts that are reported for every document are taken first, in
:func:`measure_texts`. Rules that search the text for something else do so
inside the cascade, and only for documents that the rules before them keep.

Words are runs of characters other than ASCII white space. Everything is
expressed with Spark SQL functions over one row at a time: no shuffle, and a
very long document costs time in proportion to its length.

Defined results: a null or empty text has no words, all counts are 0 and it is
rejected as too short; repeated rows are judged alike, one result each; an empty
table gives an empty result. Columns other than the id and the text are not
read, so their names cannot clash.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.expressions import bound
from shoplake.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A named condition that is true for documents to reject."""

    name: str
    rejects: Column


def _joined_hashes(items: Column, gap: int) -> Column:
    """Hash each element together with the one ``gap`` places later."""
    pairs = F.greatest(F.size(items) - gap, F.lit(0))
    return F.zip_with(F.slice(items, 1, pairs), F.slice(items, gap + 1, pairs),
                      lambda a, b: F.xxhash64(a, b))


def _repeated_window_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more.

    Sorting (hash, position) puts equal windows side by side; the positions found are
    sorted again, and each window adds the words up to the next one's start.
    """
    def tail(items: Column) -> Column:
        return F.slice(items, 2, F.greatest(F.size(items), F.lit(1)))

    def equal_neighbours(placed: Column) -> Column:
        # The shorter side is padded with null, which equals nothing.
        found = F.zip_with(placed, tail(placed), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(found))))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, tail(starts), lambda a, b: F.least(
            F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return bound(bound(placed, equal_neighbours), covered)


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that rules refer to.

    n_words; word_chars (code points in words); n_symbols (characters of ``#*$%&|<>``);
    n_lines and n_dup_lines (lines with a word; those equal to an earlier line);
    n_repeat_words (words in windows of eight words that occur twice or more).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    squeezed = text
    for space in WHITE_SPACE:
        squeezed = F.replace(squeezed, F.lit(space), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    carried = docs.columns
    staged = docs.select(
        *carried,
        F.split(F.btrim(text, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+").alias("_words"),
        F.length(squeezed).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("_lines"))
    # One step per doubling: pairs, then four words, then eight. Each intermediate array is
    # read more than once above its projection, which keeps Spark from computing it twice.
    counts = ["word_chars", "n_symbols"]
    staged = staged.select(
        *carried, *counts,
        F.when(F.col("word_chars") == 0, F.lit(0)).otherwise(F.size("_words")).cast("long")
        .alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _joined_hashes(F.col("_words"), 1).alias("_pairs"))
    counts += ["n_words", "n_lines", "n_dup_lines"]
    staged = staged.select(*carried, *counts, _joined_hashes(F.col("_pairs"), 2).alias("_fours"))
    staged = staged.select(*carried, *counts, _joined_hashes(F.col("_fours"), 4).alias("_eights"))
    repeated = F.size(F.array_distinct("_eights")) < F.size("_eights")
    return staged.select(
        *carried, *counts,
        F.when(repeated, _repeated_window_words(F.col("_eights"))).otherwise(F.lit(0).cast("long"))
        .alias("n_repeat_words"))


def base_rules() -> list[Rule]:
    """Too few words, or too many of them in repeated windows."""
    return [
        Rule("few_words", F.col("n_words") < 20),
        Rule("repeated_windows", 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    ]


def production_rules(text_col: str = "text") -> list[Rule]:
    """The base rules, rules on other counts, and rules that search the text themselves."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))

    def found(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return base_rules() + [
        Rule("symbols", 10 * F.col("n_symbols") > words),
        Rule("repeated_lines", 10 * F.col("n_dup_lines") > 3 * lines),
        Rule("word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words)),
        Rule("capitals", 2 * found(r"\p{Lu}") > F.col("word_chars")),
        Rule("cut_lines", 10 * found(r"(?:\.\.\.|…)[\x20\t\x0B-\r]*+(?:\n|\z)") > 3 * lines),
        Rule("list_items", 10 * found(r"(?:\A|\n)[\x20\t\x0B-\r]*+[-*•]\x20") > 9 * lines),
        Rule("no_letters", 2 * found(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])") > words),
    ]


def order_rules(sample: DataFrame, rules: list[Rule], copies: int = 10, runs: int = 3) -> list[Rule]:
    """Order rules by rejection rate per second of evaluation, measured on ``sample``.

    Every rule is evaluated on ``copies`` of each row, and the fastest of ``runs`` counts, so that its work
    stands out from the time any job takes. Rules that don't stand out count as equally cheap; those
    that reject more go first, then those named first.
    """
    rows = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))

    def evaluate(condition: Column) -> tuple[float, int]:
        took = []
        for _ in range(runs):
            began = time.perf_counter()
            rejected = rows.agg(F.count_if(condition)).first()[0]
            took.append(time.perf_counter() - began)
        return min(took), rejected

    evaluate(F.col("_copy") > 0)  # starts executors and compiles the plan's common part
    idle, _ = evaluate(F.col("_copy") > 0)
    gains = {}
    for rule in rules:
        took, rejected = evaluate(rule.rejects)
        gains[rule.name] = rejected / max(took - idle, idle / 2)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def apply_rules(measured: DataFrame, ordered: list[Rule]) -> DataFrame:
    """Add ``failed_rule``, the first rule that rejects a document, and ``kept``.

    A rule is evaluated only for documents that all rules before it keep.
    """
    failed = F.lit(None).cast("string")
    for rule in reversed(ordered):
        failed = F.when(rule.rejects, F.lit(rule.name)).otherwise(failed)
    judged = measured.withColumn("failed_rule", failed)
    return judged.withColumn("kept", F.col("failed_rule").isNull())


def quality_cascade(measured: DataFrame, rules: list[Rule], sample_rows: int = 500,
                    sample_chars: int = 10_000, text_col: str = "text") -> DataFrame:
    """Judge documents by all rules, in the order that a sample suggests.

    The rules are timed on the first ``sample_rows`` documents of at most ``sample_chars`` code
    points. Where several rules reject a document, ``failed_rule`` is the one met first.
    """
    rows = measured.where(F.coalesce(F.length(text_col), F.lit(0)) <= sample_chars).take(sample_rows)
    if rows:
        sample = measured.sparkSession.createDataFrame(rows, measured.schema).coalesce(1)
        rules = order_rules(materialize(sample, "rule-sample"), rules)
    return apply_rules(measured, rules)


def judge_documents(docs: DataFrame, sample_rows: int = 500) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for each document."""
    measured = measure_texts(docs.select("doc_id", "text"))
    few, repeated = base_rules()
    return (quality_cascade(measured, production_rules(), sample_rows)
            .withColumn("base_failed", few.rejects | repeated.rejects)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept"))
