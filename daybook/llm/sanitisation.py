"""Mask identifiers and the terms that could re-identify them, using only Spark SQL.

Masking an address is of little use if a rare name next to it links to the same person elsewhere in the
corpus. Following Sánchez and Batet ("C-sanitized", 2016), a term's disclosure of a protected entity is
PMI(entity; term) / IC(entity), with probabilities estimated over all documents. The protected entities are
the identifiers detected in a text. A term in that text whose disclosure is too high is generalised to its
prefix, or removed if the prefix still discloses too much. Texts without identifiers are left unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.functions.sql import literal, quoted
from daybook.llm.corpus import TEXT_DIGEST_SQL, drop_stored_tables, store, select_texts
from daybook.llm.expressions import let, prefix_scan
from daybook.llm.identifiers import (
    DETECTORS,
    IDENTIFIER_PREFILTER_SQL,
    identifier_spans,
    regex_matches,
)
from daybook.operators.frames import project, summarize
from daybook.operators.joins import join_dimension

# Listing a-z first lets most characters skip the slower Unicode category checks.
_TERM_CHARACTERS = r"a-z\p{L}\p{M}\p{N}"
TERM_PATTERN = f"[{_TERM_CHARACTERS}]+"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Thresholds for masking terms that disclose a protected entity.

    A term is masked if its disclosure is at least ``max_disclosure`` and it co-occurs with the entity in at
    least ``min_texts`` distinct texts. A ``min_texts`` of 1 protects against attackers who can search the
    original corpus, since a term that occurs only with the entity identifies it directly. With 2, a term is
    never masked on the evidence of its own text alone. A generalised term keeps ``stem_chars`` characters.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    stem_chars: int = 3

    def stem(self, term: str) -> str:
        """Return SQL that generalises a term to its prefix, or yields null if the term is too short."""
        return f"IF(length({term}) > {self.stem_chars}, left({term}, {self.stem_chars}) || '*', NULL)"

    def discloses(self, joint_count_sql: str, num_docs: int) -> str:
        """Return a SQL predicate for whether a term discloses an entity.

        The term occurs in ``n_term`` documents, the entity in ``n_entity``, and both in ``joint_count_sql``.
        """
        information_content_sql = f"ln({num_docs}D / n_entity)"
        pmi_sql = f"ln({joint_count_sql} / n_term) + {information_content_sql}"
        return f"n_entity < {num_docs} AND {pmi_sql} >= {literal(self.max_disclosure)} * {information_content_sql}"


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's ``doc_id`` and sorted ``spans`` of personal data.

    Each span has ``start`` and ``end`` code point offsets, a ``kind`` and a ``replacement``. The kind is a
    detector's kind or ``term``. Spans from different detectors may overlap. Null and empty texts have no spans,
    and texts are never truncated. Duplicate rows each produce an output row and count as separate documents,
    but as one distinct text. Other columns are ignored, and empty input produces empty output.
    """
    joined_df = join_dimension(
        project(docs, "doc_id", digest=TEXT_DIGEST_SQL),
        _find_spans_by_text(docs, policy),
        ["digest"],
    )
    return project(joined_df, "doc_id", spans="coalesce(spans, array())")


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Replace the spans from ``find_personal_data`` in ``text``, preserving all rows and columns of ``docs``.

    Overlapping spans use the first span's replacement. A null text stays null. If there is an ``n_chars``
    column, it is updated where the text changes. Only texts that may contain an identifier are shuffled.
    """
    candidates_df = project(
        docs.filter(IDENTIFIER_PREFILTER_SQL), row="struct(*)", digest=TEXT_DIGEST_SQL
    )
    joined_df = join_dimension(
        candidates_df, _find_spans_by_text(docs, policy), ["digest"]
    )
    masked_df = project(
        joined_df, "row", clean=f"IF(spans IS NULL, NULL, {_replace_spans('row.text')})"
    )
    updates = {
        "text": "coalesce(clean, row.text)",
        "n_chars": "coalesce(length(clean), row.n_chars)",
    }
    columns = (updates.get(name, f"row.{quoted(name)}") for name in docs.columns)
    return docs.filter(f"NOT {IDENTIFIER_PREFILTER_SQL}").union(
        masked_df.selectExpr(*columns)
    )


def _find_spans_by_text(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the ``spans`` of each distinct text, keyed by ``digest``. Texts without spans are omitted."""
    texts_df = select_texts(docs)
    candidates_df = texts_df.filter(IDENTIFIER_PREFILTER_SQL)
    detected_df = project(
        candidates_df,
        "text",
        identifiers=f"explode(filter(array({identifier_spans()}), s -> size(s) > 0))",
    )
    pii_texts_df = store(
        summarize(
            project(detected_df, "*", digest=TEXT_DIGEST_SQL),
            ["digest"],
            copies="count(*)",
            text="any_value(text)",
            identifiers="any_value(identifiers)",
        )
    )
    mentions_df = store(_find_recurring_entities(pii_texts_df, policy))
    at_risk_texts_df = pii_texts_df.join(
        summarize(mentions_df, ["digest"], n_entity="max(n_entity)"), "digest"
    )
    pairs_df = store(
        _find_co_occurrences(
            texts_df,
            at_risk_texts_df,
            mentions_df,
            policy,
            num_docs := texts_df.count(),
        )
    )
    pair_counts_df = summarize(
        pairs_df,
        ["entity", "term", "n_entity", "n_term"],
        together="sum(copies)",
        texts="count(*)",
    )
    disclosing_pairs_df = pair_counts_df.filter(
        f"texts >= {policy.min_texts} AND {policy.discloses('together', num_docs)}"
    )
    disclosures_df = join_dimension(
        pairs_df,
        disclosing_pairs_df.select("entity", "term"),
        ["entity", "term"],
        "inner",
    )
    risky_terms_df = store(disclosures_df.select("digest", "term").distinct())
    term_spans_df = _find_term_spans(at_risk_texts_df, risky_terms_df, policy)

    identifier_span_sql = _span_struct(
        "s.start", "s.rank", "s.end", "s.kind", "'[' || upper(s.kind) || ']'"
    )
    spans_sql = let(
        "filter(ordered, (s, i) -> s.kind <> 'term' OR s.end > reach[i])",
        ordered=f"sort_array(concat(transform(identifiers, s -> {identifier_span_sql}), coalesce(terms, array())))",
        reach=prefix_scan("ordered.end", "greatest({}, {})"),
    )
    result_df = store(
        project(
            pii_texts_df.join(term_spans_df, "digest", "left"),
            "digest",
            spans=spans_sql,
        )
    )
    drop_stored_tables(pii_texts_df, mentions_df, pairs_df, risky_terms_df)
    return result_df


def _find_recurring_entities(
    pii_texts_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``digest``, ``entity`` and document frequency ``n_entity`` for entities in at least ``min_texts`` texts.

    Entities that occur in exactly the same texts have identical statistics, so they are merged. Two versions of
    a long address list therefore need one pass over their terms instead of one per address.
    """
    mentions_df = project(
        pii_texts_df,
        "digest",
        "copies",
        name="explode(array_distinct(identifiers.entity))",
    )
    entities_df = summarize(
        mentions_df,
        ["name"],
        entity="bit_xor(xxhash64(digest))",
        n_entity="sum(copies)",
        n="count(*)",
    )
    recurring_df = join_dimension(
        mentions_df, entities_df.filter(f"n >= {policy.min_texts}"), ["name"], "inner"
    )
    return recurring_df.select("digest", "entity", "n_entity").distinct()


def _find_co_occurrences(
    texts_df: DataFrame,
    at_risk_texts_df: DataFrame,
    mentions_df: DataFrame,
    policy: SanitisationPolicy,
    num_docs: int,
) -> DataFrame:
    """Return each text's (entity, term or stem) pairs, pruning terms too frequent to ever disclose the entity."""
    doc_frequencies_df = summarize(
        _explode_terms(texts_df, policy), ["term"], n_term="count(*)"
    )
    text_terms_df = project(
        _explode_terms(at_risk_texts_df, policy),
        "digest",
        "copies",
        "term",
        most="n_entity",
    )
    is_rare_sql = f"n_term <= 1 + {num_docs} * pow(most / {max(num_docs, 1)}, {literal(policy.max_disclosure)})"
    rare_terms_df = join_dimension(
        text_terms_df, doc_frequencies_df, ["term"], "inner", where=is_rare_sql
    ).drop("most")
    return rare_terms_df.join(mentions_df, "digest").filter(
        policy.discloses("least(n_entity, n_term)", num_docs)
    )


def _explode_terms(texts_df: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Explode each row into one row per distinct lowercase ``term`` in its text, plus one per distinct stem."""
    normalised_df = project(
        texts_df,
        "*",
        spaced=f"lower(regexp_replace(text, {literal(f'[^ {_TERM_CHARACTERS}]+')}, ' '))",
    )
    prefixes_sql = f"array_distinct(regexp_extract_all(spaced, '([^ ]{{{policy.stem_chars}}})[^ ]+', 1))"
    stems_sql = f"split(array_join({prefixes_sql}, '* ') || '*', ' ')"
    exploded_df = project(
        normalised_df,
        "*",
        term=f"explode(concat(array_distinct(split(spaced, ' ')), {stems_sql}))",
    )
    return exploded_df.filter("term NOT IN ('', '*')")


def _find_term_spans(
    at_risk_texts_df: DataFrame, risky_terms_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return a span for every occurrence of a text's risky terms, grouped by ``digest``."""
    words_df = project(
        at_risk_texts_df.selectExpr("digest", f"inline({regex_matches(TERM_PATTERN)})"),
        "*",
        term="lower(value)",
    )
    matches_df = project(
        words_df.join(risky_terms_df, ["digest", "term"], "left_semi"),
        "*",
        stem=policy.stem("term"),
    )
    flagged_df = matches_df.join(
        project(risky_terms_df, "digest", stem="term", stem_reveals="TRUE"),
        ["digest", "stem"],
        "left",
    )
    replacement_sql = (
        f"coalesce(IF(stem_reveals, NULL, {policy.stem('value')}), '[REMOVED]')"
    )
    span_sql = _span_struct(
        "start", str(len(DETECTORS)), "end", "'term'", replacement_sql
    )
    return summarize(flagged_df, ["digest"], terms=f"collect_list({span_sql})")


def _span_struct(start: str, rank: str, end: str, kind: str, replacement: str) -> str:
    return f"struct({start} AS start, {rank} AS rank, {end} AS end, {kind} AS kind, {replacement} AS replacement)"


def _replace_spans(text: str) -> str:
    """Return SQL that replaces the ``spans`` in ``text``. Fixed-width UTF-32 allows slicing without a scan from the start."""

    def slice_text(start: str, end: str) -> str:
        return f"decode(X'0000FEFF' || substring(wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"

    preceding_text_sql = slice_text("reach[i]", "s.start")
    segments_sql = f"transform(spans, (s, i) -> IF(s.start < reach[i], '', {preceding_text_sql} || s.replacement))"
    return let(
        f"array_join({segments_sql}, '') || {slice_text('element_at(reach, -1)', f'length({text})')}",
        wide=f"encode({text}, 'UTF-32')",
        reach=prefix_scan("spans.end", "greatest({}, {})"),
    )
