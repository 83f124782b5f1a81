"""Detect licences in pure Spark SQL by matching passages to templates with the Dice coefficient.

Text is normalised to lowercase alphanumeric words, with copyright statements and list numbers
removed and spelling variants standardised. It is split into *clauses* at line breaks and sentence
boundaries. Candidate passages are all runs of consecutive clauses and all sliding windows of the
template's length. This detects licence files, concatenated licences, source file headers and
notices embedded in a sentence.

The coefficient is twice the number of bigrams shared by a passage and a template (including
duplicates), divided by their combined bigram count. It can reach a threshold `t` only if the smaller
is at least `t / (2 - t)` times the size of the larger, which prunes most templates before counting.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_text,
    materialize_with_join_hint,
    join_findings,
)
from forecourt.llm.expressions import let, sql_string_literal
from forecourt.llm.licence_texts import ALL_RIGHTS_RESERVED, STANDARD_TEMPLATES
from forecourt.operators.ranking import top_per_key

MIN_DICE = 0.8

# Maps spelling variants to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "https": "http",
    "non-commercial": "noncommercial",
}
_COPYRIGHT = r"(?:copyright|\(c\)|©) ?(?:\(c\)|©)? ?\d{4}[^.\n]*"
_LIST_NUMBER = r"[ \t#*/]*+\(?(?:\d\d?|[a-z])[.)] "
_CLAUSE_END = rf"\n(?:{_LIST_NUMBER})?|[.!?] |{_COPYRIGHT}"
_PASSAGE_KEY = [*DOCUMENT_KEY, "first_word", "last_word", "size"]


def build_template_table(
    spark: SparkSession, templates: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame with `licence` and `text` columns from (licence name, template text) pairs."""
    templates_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in templates]
    )
    parsed = F.from_json(
        F.lit(templates_json), "array<struct<licence: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _extract_bigrams(texts: DataFrame, *key_columns: str) -> DataFrame:
    """Explode texts into one row per bigram, where `place` is the position of its second word.

    `opening` and `closing` are the first and last word positions of the clauses the bigram spans.
    `is_inside` is true if both words are in the same clause.
    """
    normalised_text = "lower(text)"
    for variant, canonical in _SPELLING_VARIANTS.items():
        normalised_text = f"replace({normalised_text}, '{variant}', '{canonical}')"
    words = f"regexp_extract_all(clause, {sql_string_literal(r'[\pL\pN]+')}, 0)"
    previous_word = "if(at > 0, own[at - 1], element_at(get(clauses, number - 1), -1))"
    bigrams_expr = let(
        f"""flatten(transform(clauses, (own, number) -> transform(own, (word, at) -> named_struct(
            'bigram', xxhash64({previous_word}, word), 'is_inside', at > 0, 'text_words', n_words,
            'back', if(at > 0, at, size(get(clauses, number - 1))), 'forth', size(own) - 1 - at
        ))))""",
        clauses=f"""filter(transform(split({normalised_text}, {sql_string_literal(_CLAUSE_END)}), clause -> {words}),
            own -> size(own) > 0)""",
        n_words="aggregate(clauses, 0, (n, own) -> n + size(own))",
    )
    clause_bounds = ["place - one.back AS opening", "place + one.forth AS closing"]
    return (
        texts.selectExpr(*key_columns, f"posexplode({bigrams_expr}) AS (place, one)")
        .filter("place > 0")
        .selectExpr(
            *key_columns,
            "one.text_words",
            "one.bigram",
            "place",
            *clause_bounds,
            "one.is_inside",
        )
    )


def _build_postings(templates: DataFrame) -> DataFrame:
    """Build an inverted index with each bigram's frequency per template."""
    keyed_templates = templates.selectExpr(
        "licence", "xxhash64(text) AS wording", "text"
    ).dropna()
    return (
        _extract_bigrams(keyed_templates.distinct(), "licence", "wording")
        .groupBy(
            "bigram", "licence", "wording", F.expr("text_words - 1 AS template_size")
        )
        .agg(F.count("*").alias("in_template"))
    )


def _find_bigram_hits(documents: DataFrame, postings: DataFrame) -> DataFrame:
    """Collect the matching bigrams (`hits`) for each document and template, sorted by position.

    A hit counts as shared only in passages that start at or after word position `counts_from`.
    Passages that start earlier already contain that bigram as many times as the template does.
    """
    template_bigrams = materialize_with_join_hint(postings.select("bigram").distinct())
    hits_expr = """transform(places, (one, nth) -> named_struct(
        'place', one.place, 'opening', one.opening, 'closing', one.closing,
        'is_inside', one.is_inside,
        'counts_from', coalesce(get(places, int(nth - in_template)).place, 0)))"""
    return (
        _extract_bigrams(select_keyed_text(documents), *DOCUMENT_KEY)
        .join(template_bigrams, "bigram", "left_semi")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, "text_words", "bigram")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(place, opening, closing, is_inside))) places"
            )
        )
        .join(postings, "bigram")
        .groupBy(*DOCUMENT_KEY, "text_words", "licence", "wording", "template_size")
        .agg(F.expr(f"sort_array(flatten(collect_list({hits_expr}))) AS hits"))
    )


def _find_candidate_passages(hits: DataFrame, min_dice: float) -> DataFrame:
    """Find passages within each template's size bounds, with their `size` and `shared` bigram count.

    Only passages that start and end at a hit are considered, since no other can score higher.
    """
    min_size = f"greatest(int(template_size * {min_dice / (2 - min_dice)}D), 1)"
    max_size = (
        f"int(least(template_size * {(2 - min_dice) / min_dice}D + 1, text_words))"
    )
    clause_passages = f"""transform(
        filter(array_distinct(ahead.closing), closing -> closing - head.opening >= {min_size}),
        closing -> named_struct(
            'first_word', head.opening, 'last_word', closing, 'size', closing - head.opening,
            'shared', size(filter(ahead, hit -> hit.place <= closing)),
            'is_clause', head.is_inside AND closing = head.closing))"""
    window_passages = let(
        """array(named_struct(
            'first_word', head.place - 1, 'last_word', array_max(within), 'size', template_size,
            'shared', size(within), 'is_clause', false))""",
        within="filter(ahead.place, place -> place < head.place + template_size)",
    )
    passages_from_hit = let(
        f"""concat(if(get(hits, nth - 1).opening <=> head.opening, array(), {clause_passages}),
                   if(text_words > template_size, {window_passages}, array()))""",
        ahead=f"""filter(
            transform(sequence(nth, least(nth + {max_size}, size(hits)) - 1), at -> hits[at]),
            hit -> hit.counts_from < head.place AND hit.place < head.place + {max_size})""",
    )
    has_enough_hits = f"get(hits, nth + {min_size} - 1).place < head.place + {max_size}"
    passages = f"flatten(transform(hits, (head, nth) -> if({has_enough_hits}, {passages_from_hit}, array())))"
    return hits.filter(f"size(hits) >= {min_size}").selectExpr(
        *DOCUMENT_KEY, "licence", "template_size", f"inline({passages})"
    )


def _drop_partial_clause_matches(matches: DataFrame) -> DataFrame:
    """Drop matches contained in a clause that matches in full."""
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("first_word", F.desc("last_word"), F.desc("is_clause"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_clause_end = F.max(F.expr("if(is_clause, last_word, NULL)")).over(
        preceding_window
    )
    return matches.withColumn("reached", max_clause_end).filter(
        "reached IS NULL OR reached < last_word"
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Select the non-overlapping matches that maximise the sum of `shared * dice` per document.

    Uses weighted interval scheduling: in start order, each match extends the best chain of matches
    that ends before it.
    """
    best_chain = "array_max(filter(chains, chain -> chain.reached < one.first_word))"
    selected_matches = f"""aggregate(
        matches,
        array(named_struct('total', 0D, 'reached', -1, 'members', slice(matches, 1, 0))),
        (chains, one) -> concat(
            filter(chains, chain -> chain.reached >= one.first_word),
            array({best_chain}, named_struct(
                'total', {best_chain}.total + one.shared * one.dice, 'reached', one.last_word,
                'members', concat({best_chain}.members, array(one))))),
        chains -> array_max(chains).members)"""
    match_struct = "struct(first_word, last_word, size, licence, dice, shared)"
    return (
        matches.groupBy(*DOCUMENT_KEY)
        .agg(F.expr(f"sort_array(collect_list({match_struct})) AS matches"))
        .selectExpr(*DOCUMENT_KEY, f"inline({selected_matches})")
    )


def _drop_adjacent_rights_reserved(matches: DataFrame, min_dice: float) -> DataFrame:
    """Drop "All rights reserved" if an adjacent licence would still match with the phrase included."""
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word")
    is_grant = F.col("licence") != ALL_RIGHTS_RESERVED
    grant = F.when(is_grant, F.struct("first_word", "last_word", "dice", "shared"))
    is_part_of_grant = " OR ".join(
        f"""({side}.last_word + 1 = first_word OR last_word + 1 = {side}.first_word)
            AND 2 * {side}.shared / (2 * {side}.shared / {side}.dice + size + 1) >= {min_dice}"""
        for side in ("earlier", "later")
    )
    neighbours = {
        "earlier": F.lag(grant).over(document_window),
        "later": F.lead(grant).over(document_window),
    }
    return matches.withColumns(neighbours).filter(
        is_grant | F.expr(f"({is_part_of_grant}) IS NOT TRUE")
    )


def find_licence_matches(
    documents: DataFrame, templates: DataFrame | None = None, min_dice: float = MIN_DICE
) -> DataFrame:
    """Find non-overlapping passages that match a template with a score of at least `min_dice`.

    Each result has the document key, `first_word`, `last_word`, `size`, and the best template's
    `licence` and `dice`. Overlaps are resolved by keeping the highest-scoring combination, but a
    clause that matches in full is never split. Ties between templates are broken by ascending
    licence name. `templates` has `licence` and `text` columns and defaults to `STANDARD_TEMPLATES`;
    rows with a null in either column are ignored. Only bigrams found in a template are shuffled.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("The least Dice coefficient must be above 0 and at most 1.")
    if templates is None:
        templates = build_template_table(documents.sparkSession, STANDARD_TEMPLATES)
    scored = (
        _find_candidate_passages(
            _find_bigram_hits(
                documents, materialize_with_join_hint(_build_postings(templates))
            ),
            min_dice,
        )
        .withColumn("dice", F.expr("2 * shared / (size + template_size)"))
        .filter(f"dice >= {min_dice}")
    )
    best_matches = top_per_key(
        scored, _PASSAGE_KEY, [F.desc("dice"), "licence", F.desc("is_clause")], 1
    )
    disjoint_matches = _resolve_overlaps(_drop_partial_clause_matches(best_matches))
    return _drop_adjacent_rights_reserved(disjoint_matches, min_dice).select(
        *_PASSAGE_KEY, "licence", "dice"
    )


def scan_licences(
    documents: DataFrame, templates: DataFrame | None = None, min_dice: float = MIN_DICE
) -> DataFrame:
    """Return each row's `doc_id`, the `licence` and `dice` of its longest match, and all `licences`.

    Unmatched text, including null or empty text, gets a null licence and an empty list.
    Duplicate rows get the same result, ids may be null, and other columns are ignored.
    """
    matches_by_document = find_licence_matches(documents, templates, min_dice).groupBy(
        *DOCUMENT_KEY
    )
    summary = matches_by_document.agg(
        F.expr("min_by(licence, struct(-size, -dice, licence)) AS licence"),
        F.expr("max_by(dice, struct(size, dice)) AS dice"),
        F.expr("array_sort(collect_set(licence)) AS licences"),
    )
    licence_bytes_expr = "octet_length(array_join(licences, '')) + 16 * size(licences)"
    return join_findings(
        select_keyed_text(documents),
        materialize_with_join_hint(summary, licence_bytes_expr),
    ).selectExpr("doc_id", "licence", "dice", "coalesce(licences, array()) AS licences")
