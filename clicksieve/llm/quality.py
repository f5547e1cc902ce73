"""Line-level quality filtering: remove failing lines, then reject documents that lose too much text.

All rules are built-in expressions evaluated per row. There is no shuffle, and a text of n words
takes O(n log n) time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from clicksieve.llm.expressions import (
    WORD_PATTERN,
    add_fields,
    array_sum,
    count_matches,
    let,
    text_or_empty,
    extract_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

_SENTENCE_END = r"""[.!?…؟।]["')\]»”’]*(?:\s|$)|[。！？]|:\s*$"""
_REPEATED_PUNCTUATION = r"([!?#*$%&=~^])\1++"
_MENU_SEPARATOR = r"[|>»›·•](?<!\S.)(?!\S)"

# Common link and button labels in English, German, French and Spanish.
NAVIGATION_LABELS = (
    *(
        "home",
        "menu",
        "log in",
        "sign in",
        "sign up",
        "read more",
        "next page",
        "previous page",
    ),
    *("back to top", "skip to content", "share this", "add to cart"),
    *("startseite", "anmelden", "weiterlesen"),
    *("accueil", "se connecter", "lire la suite"),
    *("inicio", "iniciar sesión", "leer más"),
)

# Patterns for legal notices, banners and placeholder text, in the same languages.
BOILERPLATE_NOTICES = (
    *("all rights reserved", "licensed under", "released under the .{1,40} licen[cs]e"),
    *("privacy policy", "cookie policy", "uses? cookies", "terms of (?:use|service)"),
    *("enable javascript", "subscribe to our newsletter", "lorem ipsum", r"© ?\d{4}"),
    *("alle rechte vorbehalten", "datenschutzerklärung"),
    *("tous droits réservés", "politique de confidentialité"),
    *("todos los derechos reservados", "política de privacidad"),
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    least_sentence_percent: int = 33
    """Minimum percentage of a line that must precede its last sentence terminator."""
    most_marked_percent: int = 25
    """Maximum runs of repeated punctuation, such as ``!!`` or ``###``, per 100 words of a line."""
    most_menu_item_words: int = 4
    """A line with two or more separators is a menu if its items average at most this many words."""
    most_notice_chars: int = 200
    """Maximum notice length. A longer line is prose, even if it mentions a privacy policy."""
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_notices: tuple[str, ...] = BOILERPLATE_NOTICES
    most_lost_percent: int = 50
    """Maximum percentage of a document's characters that may be removed with its failing lines."""
    least_words: int = 10
    most_repeated_percent: int = 20
    """Maximum percentage of a document's words that may be covered by repeated 5-grams."""


def _any_of(patterns: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(patterns) or '(?!)'})"


def failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return ``navigation``, ``boilerplate`` or ``punctuation``; null for a valid or blank line."""
    length = F.length(line).cast("long")
    word_count = count_matches(line, WORD_PATTERN)

    def is_menu(separator_count: Column) -> Column:
        max_words = (separator_count + 1) * rules.most_menu_item_words + separator_count
        return (separator_count >= 2) & (word_count <= max_words)

    def has_excess_punctuation(run_count: Column) -> Column:
        return (run_count >= 2) & (
            100 * run_count > rules.most_marked_percent * word_count
        )

    is_short = length <= rules.most_notice_chars
    is_label = is_short & line.rlike(
        rf"^\P{{L}}*+{_any_of(rules.navigation_labels)}\P{{L}}*$"
    )
    is_notice = is_short & line.rlike(_any_of(rules.boilerplate_notices))
    suffix = substr(line, (length * rules.least_sentence_percent / 100).cast("int") + 1)
    is_unterminated = ~suffix.rlike(_SENTENCE_END)
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(
            is_label | let(count_matches(line, _MENU_SEPARATOR), is_menu), "navigation"
        )
        .when(is_notice, "boilerplate")
        .when(
            is_unterminated
            | let(count_matches(line, _REPEATED_PUNCTUATION), has_excess_punctuation),
            "punctuation",
        )
    )


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start positions of word n-grams that occur more than once in the text.

    Sorting the n-gram hashes finds the few candidates. Only those are then compared as strings.
    """

    def pack_hash_and_position(_: Column, position: Column) -> Column:
        ngram = (get(words, position + offset) for offset in range(REPEAT_WINDOW))
        return shiftleft(F.hash(*ngram).cast("long"), 32) + position

    def extract_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = array_join(F.slice(words, position + 1, REPEAT_WINDOW), " ")
        return struct(ngram.alias("window"), position.alias("place"))

    def find_duplicates(values: Column, key) -> Column:
        def keep_adjacent_matches(sorted_values: Column) -> Column:
            return F.filter(
                sorted_values,
                lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
                | (key(value) == key(get(sorted_values, i + 1))),
            )

        return let(sort_array(values), keep_adjacent_matches)

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    candidates = find_duplicates(
        transform(first_words, pack_hash_and_position), lambda k: shiftright(k, 32)
    )
    duplicates = find_duplicates(
        transform(candidates, extract_ngram), lambda candidate: candidate["window"]
    )
    return sort_array(duplicates["place"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one n-gram, given ascending start positions."""
    gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
    return array_sum(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW)))


def _text_statistics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_duplicate_lines(sorted_lines: Column) -> Column:
        return size(
            F.filter(sorted_lines, lambda line, i: line == get(sorted_lines, i - 1))
        )

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": let(sort_array(non_blank_lines), count_duplicate_lines),
            "n_repeat_words": let(_repeated_window_starts(words), _count_covered_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), compute_statistics)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def check_line(line: Column) -> Column:
        return struct(line.alias("line"), failed_rule(line, rules).alias("failed"))

    def build_result(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return size(F.filter(lines["failed"], lambda failed: failed == rule)).cast(
                "long"
            )

        passed_lines = F.filter(lines, lambda line: line["failed"].isNull())["line"]
        failed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())["line"]
        return struct(
            array_join(passed_lines, "\n").alias("clean_text"),
            array_sum(failed_lines, F.length).alias("lost_chars"),
            count_failures("punctuation").alias("punctuation_lines"),
            count_failures("navigation").alias("navigation_lines"),
            count_failures("boilerplate").alias("boilerplate_lines"),
        )

    return let(transform(split(text, "\n"), check_line), build_result)


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to each row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    original text; ``base_failed`` flags it as too short or too repetitive.
    ``lost_chars`` and the three ``<rule>_lines`` columns count what was removed. A document is kept
    unless it is ``base_failed`` or too much of its text was removed.

    Rows are evaluated independently, so duplicate rows get equal results and nulls in other columns
    have no effect. A null text is treated as empty and fails the minimum word count. Long texts are
    not truncated. Input columns that share a name with an added column are overwritten.
    """
    df = add_fields(documents, _text_statistics(text_or_empty()))
    df = add_fields(df, _clean_lines(text_or_empty(), rules))
    word_count = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > rules.most_repeated_percent * word_count
    )
    base_failed = (word_count < rules.least_words) | is_repetitive
    length = F.length(text_or_empty()).cast("long")
    exceeds_loss_limit = 100 * col("lost_chars") > rules.most_lost_percent * length
    return df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | exceeds_loss_limit)}
    )
