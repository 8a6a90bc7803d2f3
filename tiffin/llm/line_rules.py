"""Line-level quality filters: remove non-prose lines, then reject documents that lose too much of their text.

All rules run in a single projection of built-in functions, so there is no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.rows import with_struct_fields
from tiffin.llm.words import bind, index_range, shingle_hashes, split_on_whitespace

SYMBOL_PATTERN = r"[#*$%&|<>]"
PUNCTUATION_OR_SYMBOL_PATTERN = r"[\p{P}\p{S}]"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]{0,3}(?:\s|$)|[。！？]"""
MENU_SEPARATORS = ("|", "»", "›", ">", "•", "·", "/", "::")

# Link captions that mark a line as navigation when they are its only content.
NAVIGATION_CAPTIONS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "contact us",
    "about us",
    "share this",
)

# A short line that contains any of these phrases is treated as boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "items in cart",
    "lorem ipsum",
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the line and document filters. Ratios are integer percentages, so boundary cases are exact."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 30
    max_marks_per_100_words: int = 150
    free_marks: int = 6
    max_separators_per_100_words: int = 15
    max_boilerplate_words: int = 25


def clean_lines(documents: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Add ``clean_text``, the lines that pass every rule, and ``kept``, whether the document passes the filter.

    ``removed_lines`` lists each distinct rejected line with the rule it failed:

    - ``navigation``: a menu of delimited link captions, or a single link caption;
    - ``boilerplate``: a short line containing a boilerplate phrase;
    - ``punctuation``: a line with no sentence-ending punctuation, or with excessive punctuation and symbols.

    Blank and duplicate lines are also removed. ``lost_share`` is the fraction of word characters removed.
    A document is kept unless it loses too much text or is ``base_failed``: too short or too repetitive. The document
    metrics are computed on the full input text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by an n-gram that occurs more than once).

    Null text is treated as empty: all counts are 0 and it is not kept. Each row is evaluated independently, without
    truncation. Empty input yields empty output, and existing columns with the output names are overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = bind(
        F.struct(split_on_whitespace(text).alias("words"), lines.alias("lines")),
        lambda doc: F.struct(
            F.size(doc.words).cast("long").alias("n_words"),
            _count_characters(doc.words).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            (F.size(doc.lines) - F.size(F.array_distinct(doc.lines)))
            .cast("long")
            .alias("n_dup_lines"),
            _count_repeated_words(doc.words, limits.repeat_window).alias(
                "n_repeat_words"
            ),
            F.transform(
                F.array_distinct(doc.lines), lambda line: _evaluate_line(line, limits)
            ).alias("lines"),
        ),
    )
    return with_struct_fields(
        documents,
        bind(metrics, lambda doc_metrics: _evaluate_document(doc_metrics, limits)),
    )


def _evaluate_line(line: Column, limits: Thresholds) -> Column:
    def apply_rules(words: Column) -> Column:
        num_words = F.size(words).cast("long")
        num_separators = F.size(
            F.filter(words, lambda word: word.isin(*MENU_SEPARATORS))
        ).cast("long")
        is_menu = 100 * num_separators > F.greatest(
            limits.max_separators_per_100_words * num_words, F.lit(100)
        )
        is_caption = line.rlike(
            rf"(?i)^[^\p{{L}}\p{{N}}]*+(?:{'|'.join(NAVIGATION_CAPTIONS)})[^\p{{L}}\p{{N}}]*+$"
        )
        is_boilerplate = (num_words <= limits.max_boilerplate_words) & line.rlike(
            f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
        )
        extra_punctuation = (
            F.regexp_count(line, F.lit(PUNCTUATION_OR_SYMBOL_PATTERN)).cast("long")
            - limits.free_marks
        )
        has_excess_punctuation = (
            100 * extra_punctuation > limits.max_marks_per_100_words * num_words
        )
        failed_rule = (
            F.when(is_menu | is_caption, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                ~line.rlike(SENTENCE_END_PATTERN) | has_excess_punctuation,
                "punctuation",
            )
        )
        return F.struct(
            line.alias("line"),
            failed_rule.alias("rule"),
            _count_characters(words).alias("characters"),
        )

    return bind(split_on_whitespace(line), apply_rules)


def _evaluate_document(metrics: Column, limits: Thresholds) -> Column:
    passed_lines = F.filter(metrics.lines, lambda line: line.rule.isNull())
    failed_lines = F.filter(metrics.lines, lambda line: line.rule.isNotNull())
    removed_chars = metrics.word_chars - _total(passed_lines.characters)
    is_repetitive = (
        100 * metrics.n_repeat_words > limits.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < limits.min_words) | is_repetitive
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return F.struct(
        *(metrics[name].alias(name) for name in count_fields),
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & (100 * removed_chars <= limits.max_lost_percent * metrics.word_chars)
        ).alias("kept"),
        (removed_chars / F.greatest(metrics.word_chars, F.lit(1))).alias("lost_share"),
        F.transform(failed_lines, lambda line: line.dropFields("characters")).alias(
            "removed_lines"
        ),
        F.array_join(passed_lines.line, "\n").alias("clean_text"),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams. A hash check rules out most texts before the exact comparison."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == F.get(sorted_ngrams, i - 1).words) | (
                ngram.words == F.get(sorted_ngrams, i + 1).words
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return _total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(ngram_size)
                ),
            )
        )

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(" ", *(words[start + k] for k in range(ngram_size)))
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    ngrams = F.transform(index_range(F.size(words) - (ngram_size - 1)), build_ngram)
    has_duplicate_hashes = bind(
        shingle_hashes(words, ngram_size),
        lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes),
    )
    return F.when(
        has_duplicate_hashes,
        bind(bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _count_characters(words: Column) -> Column:
    return F.length(F.concat_ws("", words)).cast("long")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
