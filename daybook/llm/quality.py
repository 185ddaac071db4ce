"""Score document quality with weak supervision, using only Spark SQL.

Each rule votes good or bad, or abstains. No labels are needed: expectation-maximisation (EM) estimates each
rule's accuracy from the agreement between rules across the corpus (Dawid and Skene, 1979; Ratner et al.,
"Data Programming", 2016). Documents are then classified by their posterior probability of being good, so
a single unreliable rule cannot reject a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.functions.sql import literal, literal_list
from daybook.llm.corpus import TEXT_DIGEST_SQL, store, select_texts, exclude_keys
from daybook.llm.expressions import index_range, let
from daybook.operators.frames import project, summarize

REPEAT_WORDS = 5

# Three possible votes per rule give up to 3 ** MAX_RULES vote patterns, which fitting collects into a single row.
MAX_RULES = 12

# The most common function words in English, French, German and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that for it as was with be by on are this from at or an not have
    le la les de des du un une et en est que qui pour dans par sur au pas
    der die das und den dem von zu mit ist nicht ein eine auf sich im
    el los las del y una es se por con para al su lo no
""".split()


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by SQL conditions on the columns of ``compute_quality_metrics``.

    The rule abstains when neither condition is true.
    """

    name: str
    bad: str
    good: str = "FALSE"

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule("length", bad="n_words < 10"),
    Rule("word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 10 * n_words"),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.5 * n_letters"),
    Rule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    Rule(
        "function_words",
        bad="n_words >= 30 AND n_function_words < 0.06 * n_words",
        good="n_function_words > 0.12 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentence_lines < 0.12 * n_lines",
        good="n_sentence_lines > 0.6 * n_lines",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_words", bad="n_repeat_words > 0.2 * n_words"),
)

# Reject documents that are too short to score or too repetitive to train on, regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy when it does not abstain."""

    rules: Sequence[Rule]
    prior: float
    accuracies: Sequence[float]

    @property
    def probability(self) -> str:
        """SQL for the posterior probability that a document is good, given its ``compute_quality_metrics`` columns."""
        weights = (literal(_log_odds(accuracy)) for accuracy in self.accuracies)
        evidence_sql = " + ".join(
            f"{weight} * {rule.vote}" for weight, rule in zip(weights, self.rules)
        )
        return f"1 / (1 + exp(-({literal(_log_odds(self.prior))} + {evidence_sql})))"


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest`` and the counts used by the rules. Null text is treated as empty."""
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(squeezed)",
        "n_symbols": _count_class_chars("[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
        "n_letters": "length(squeezed) - length(unusual) + "
        + _count_class_chars(r"[\p{L}\p{M}]"),
        "n_capitals": _count_class_chars(r"\p{Lu}"),
        "n_exclamations": _count_class_chars("[!?]"),
        "n_function_words": f"size(filter(words, word -> word IN ({literal_list(FUNCTION_WORDS)})))",
        "n_lines": "size(lines)",
        "n_sentence_lines": f"size(filter(lines, line -> right(rtrim(' \\t\\r', line), 1) IN ({literal_list('.!?"”»。')})))",
    }
    fields = ", ".join(f"'{name}', bigint({sql})" for name, sql in metric_exprs.items())
    metrics_sql = let(
        f"named_struct({fields})",
        words=f"regexp_extract_all(text, {literal(r'[^\x20\x09-\x0D]+')}, 0)",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {literal(r'[^\x20\x09-\x0D]')})",
        squeezed="array_join(words, '')",
        unusual="regexp_replace(squeezed, '[a-z]+', '')",
    )
    return select_texts(docs).selectExpr(
        "doc_id", f"{TEXT_DIGEST_SQL} AS digest", f"inline(array({metrics_sql}))"
    )


def fit_label_model(
    metrics_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    iterations: int = 100,
    initial_accuracy: float = 0.8,
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of ``metrics_df``.

    Documents with identical votes are interchangeable, so EM iterates over one count per vote pattern.
    Each accuracy starts at ``initial_accuracy``, which also acts as a prior with a pseudo-count of ten votes.
    A rule that always abstains keeps that value.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes_df = project(
        metrics_df, votes=f"array({', '.join(rule.vote for rule in rules)})"
    )
    patterns_df = summarize(
        summarize(votes_df, ["votes"], n="count(*)"),
        [],
        seen="sort_array(collect_list(struct(*)))",
    )

    evidence_sql = "zip_with(p.votes, model.accuracies, (vote, accuracy) -> vote * ln(accuracy / (1 - accuracy)))"
    log_odds_sql = f"aggregate({evidence_sql}, ln(model.prior / (1 - model.prior)), (total, term) -> total + term)"
    e_step_sql = f"transform(seen, p -> struct(p.votes AS votes, p.n AS n, 1 / (1 + exp(-{log_odds_sql})) AS good))"

    def weighted_sum(value: str, pseudo_count: float) -> str:
        return f"aggregate(expected, {literal(pseudo_count)}, (total, e) -> total + e.n * ({value}))"

    correct_votes_sql = weighted_sum(
        "CASE e.votes[r] WHEN 1 THEN e.good WHEN -1 THEN 1 - e.good ELSE 0 END",
        10 * initial_accuracy,
    )
    accuracies_sql = f"transform(sequence(0, {len(rules) - 1}), r -> {correct_votes_sql} / {weighted_sum('abs(e.votes[r])', 10.0)})"
    m_step_sql = f"struct({weighted_sum('e.good', 1.0)} / {weighted_sum('1', 2.0)} AS prior, {accuracies_sql} AS accuracies)"
    initial_model_sql = f"struct(0.5D AS prior, array_repeat({literal(initial_accuracy)}, {len(rules)}) AS accuracies)"
    fit_sql = f"aggregate(sequence(1, {iterations}), {initial_model_sql}, (model, step) -> {let(m_step_sql, expected=e_step_sql)})"
    return LabelModel(rules, *patterns_df.selectExpr(fit_sql).first()[0])


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``compute_quality_metrics`` columns plus ``base_failed``, ``kept`` and ``quality_probability``.

    A document is kept unless it matches ``BASE_FAILURE_CONDITION`` or scores below ``min_probability``. Null
    and empty texts are therefore rejected, and a score equal to the threshold passes. Texts are never
    truncated. Duplicate rows each contribute to the fit and each produce an output row. Other columns are
    ignored, and empty input produces empty output.
    """
    metrics_df = store(compute_quality_metrics(docs))
    probability_sql = fit_label_model(metrics_df, rules).probability
    keep_condition = f"NOT ({BASE_FAILURE_CONDITION}) AND {probability_sql} >= {literal(min_probability)}"
    return project(
        metrics_df,
        "*",
        base_failed=BASE_FAILURE_CONDITION,
        kept=keep_condition,
        quality_probability=probability_sql,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``assess_quality``, preserving all columns."""
    return exclude_keys(
        docs,
        TEXT_DIGEST_SQL,
        assess_quality(docs, rules, min_probability)
        .filter("NOT kept")
        .select("digest"),
    )


def _count_class_chars(character_class: str) -> str:
    """Return SQL that counts the words' characters matching a regex character class, excluding a-z."""
    return f"length(unusual) - length(regexp_replace(unusual, {literal(character_class + '+')}, ''))"


def _count_repeated_words() -> str:
    """How many words lie in a window that the text holds more than once. Sorting brings such windows together."""
    ngram_words_sql = ", ".join(
        f"words[i + {offset}]" for offset in range(REPEAT_WORDS)
    )
    is_duplicate_sql = (
        "w.phrase = get(sorted, i - 1).phrase OR w.phrase = get(sorted, i + 1).phrase"
    )
    covered_words_sql = f"least({REPEAT_WORDS}, get(starts, i + 1) - start)"
    count_sql = let(
        f"aggregate(transform(starts, (start, i) -> {covered_words_sql}), 0, (total, n) -> total + n)",
        sorted="sort_array(transform(phrases, (phrase, i) -> struct(phrase AS phrase, i AS start)))",
        starts=f"sort_array(filter(sorted, (w, i) -> {is_duplicate_sql}).start)",
    )
    return let(
        f"IF(size(array_distinct(phrases)) = size(phrases), 0, {count_sql})",
        phrases=f"transform({index_range(f'size(words) - {REPEAT_WORDS - 1}')}, i -> concat_ws(' ', {ngram_words_sql}))",
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
