"""Quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.common import read_corpus

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "was", "that", "for", "it", "with", "as", "on", "be", "by",
              "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "des", "nicht", "ein", "eine", "auf",
              "le", "la", "les", "et", "du", "un", "une", "dans", "que", "est", "pour", "qui", "sur",
              "el", "los", "las", "y", "en", "por", "con", "para", "del", "se", "su", "de")


@dataclass(frozen=True)
class Rule:
    """``measure`` (SQL over the base columns) must lie within the limits."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def fails(self) -> str:
        sides = [f"{self.measure} < {self.least}"] * (self.least is not None)
        sides += [f"{self.measure} > {self.most}"] * (self.most is not None)
        return " or ".join(sides)


# The base limits: too short, or half of the words in repeated passages.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_words", "100 * n_repeat_words / n_words", most=50),
)
RULES = (
    Rule("word_length", "word_chars / n_words", least=2, most=15),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    Rule("stop_words", "n_stop_words / n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.5),
)

SPACE = r"[\\x20\\x09-\\x0D]"


def quality_columns(documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per row of ``documents``: its id, the base counts, and the verdict.

    Words are runs of characters other than ASCII white space.  Returns the id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, n_lines, n_stop_words and failed_rules (names).  A null or blank text
    has zero counts and fails the base limits.  Repeated rows are judged alike;
    other columns are ignored, whatever their names.
    """
    return _measured(documents.select(F.col(id_column), F.col(text_column).alias("text")), rules).drop("text")


def _measured(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    stop_words = ", ".join(f"'{w}'" for w in STOP_WORDS)
    names = documents.columns
    tokens = documents.selectExpr(
        "*",
        f"array_remove(split(coalesce(text, ''), '{SPACE}+'), '') as words",
        f"filter(split(coalesce(text, ''), '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]') as lines")
    # Windows of three words as hashes, sorted so that equal ones are neighbours.
    windows = tokens.selectExpr(
        "*",
        """case when size(words) < 3 then array() else sort_array(transform(sequence(0, size(words) - 3),
           i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as window, i as at))) end as windows""")
    # The id adds nothing, but a filter on the verdict then stays above this
    # projection; pushed below, it would build the arrays anew for every element.
    counts = windows.selectExpr(
        *names,
        "size(words) + shiftright(monotonically_increasing_id(), 63) as n_words",
        "cast(length(array_join(words, '')) as bigint) as word_chars",
        "cast(regexp_count(coalesce(text, ''), '[#*$%&|<>]') as bigint) as n_symbols",
        "cast(size(lines) - size(array_distinct(lines)) as bigint) as n_dup_lines",
        """cast(size(array_distinct(flatten(transform(
             filter(windows, (w, i) -> w.window <=> get(windows, i - 1).window or w.window <=> get(windows, i + 1).window),
             w -> array(w.at, w.at + 1, w.at + 2))))) as bigint) as n_repeat_words""",
        "cast(size(lines) as bigint) as n_lines",
        f"cast(size(filter(words, w -> lower(w) in ({stop_words}))) as bigint) as n_stop_words")
    base = " or ".join(f"({r.fails()})" for r in BASE_RULES)
    # A text without words has failed already; the ratios are not taken then.
    named = ", ".join(f"if(n_words > 0 and ({r.fails()}), '{r.name}', null)" for r in (*BASE_RULES[1:], *rules))
    judged = counts.selectExpr(
        "*", f"n_words = 0 or {base} as base_failed",
        f"array_compact(array(if({BASE_RULES[0].fails()}, '{BASE_RULES[0].name}', null), {named})) as failed_rules")
    return judged.selectExpr(*names, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             "base_failed", "size(failed_rules) = 0 as kept", "n_lines", "n_stop_words", "failed_rules")


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` (text in column ``text``) that pass every rule, all columns as they are."""
    whole = documents.select(F.struct("*").alias("row"), F.col("text"))
    return _measured(whole, rules).where("kept").select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure and judge every document of the corpus."""
    return quality_columns(read_corpus(spark, source_dir, "documents"))
