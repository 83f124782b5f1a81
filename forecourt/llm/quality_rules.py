"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

Statistics and filter decisions are computed in Spark SQL over each full text, without a shuffle.
Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import materialize_with_join_hint
from forecourt.llm.decision_lists import DecisionList, learn_decision_list
from forecourt.llm.expressions import let, sql_string_literal
from forecourt.session import materialize_with_count

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TRAINING_ROWS = 20_000

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = sql_string_literal(r"[^\x20\x09-\x0D]+")


def _count_chars_sql(char_class: str) -> str:
    return f"(length(text) - length(regexp_replace(text, {sql_string_literal(char_class + '+')}, '')))"


# Features available to rules. Applying a decision list computes only the ones it references.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": f"{_count_chars_sql(r'\p{Lu}')} / greatest(word_chars, 1)",
    "digit_share": f"{_count_chars_sql('[0-9]')} / greatest(word_chars, 1)",
    "punctuation_share": f"{_count_chars_sql(r'\p{Punct}')} / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "word_count": "double(n_words)",
}


def _count_repeat_words_sql() -> str:
    """Build SQL that counts the `words` covered by repeated trigrams, compared by 64-bit hash."""
    covered_words_sql = let(
        """size(array_distinct(flatten(transform(
            filter(ordered, (one, at) ->
                one.gram = get(ordered, at - 1).gram OR one.gram = get(ordered, at + 1).gram),
            one -> array(one.start, one.start + 1, one.start + 2)))))""",
        ordered="""sort_array(transform(grams,
            (gram, start) -> named_struct('gram', gram, 'start', start)))""",
    )
    count_sql = let(
        f"if(size(array_distinct(grams)) = size(grams), 0, {covered_words_sql})",
        grams="""transform(sequence(0, size(words) - 3),
            at -> xxhash64(words[at], words[at + 1], words[at + 2]))""",
    )
    return f"if(size(words) < 4, 0, {count_sql})"


def _compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Compute statistics, features and `base_failed`, keeping the input in a `row` struct."""
    statistics_sql = let(
        f"""array(named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(length(concat_ws('', words))),
            'n_symbols', bigint({_count_chars_sql("[#*$%&|<>]")}),
            'n_lines', size(lines),
            'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
            'n_repeat_words', bigint({_count_repeat_words_sql()})))""",
        words=f"regexp_extract_all(text, {_WORD}, 0)",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {_WORD})",
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        documents.select(
            F.struct("*").alias("row"), F.expr("coalesce(text, '') AS text")
        )
        .selectExpr("row", "text", f"inline({statistics_sql})")
        .withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})
        .withColumn("base_failed", F.expr(base_failed_sql))
    )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> DecisionList:
    """Learn a decision list that predicts `quality` 0 for documents that pass the fixed rules.

    The list is fitted on at most `training_rows` labelled documents, sampled by a hash of their id.
    Null labels and labels without a document are ignored. Conflicting labels resolve to the lowest
    quality. Without examples of both classes, the list is empty and rejects nothing.
    """
    valid_labels, n_labels = materialize_with_count(
        labels.groupBy("doc_id")
        .agg(F.expr("min(quality) = 0 AS is_poor"))
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    # Prefilter to about twice the sample size, since the final top-k runs in a single task.
    sample_key = F.expr(
        f"shiftrightunsigned(xxhash64(doc_id, {seed:d}), 1) / pow(2, 63)"
    )
    candidates = valid_labels.filter(sample_key * n_labels <= 2 * training_rows + 100)
    sample = candidates.orderBy(sample_key, "doc_id").limit(training_rows)
    labelled = documents.select("doc_id", "text").join(
        materialize_with_join_hint(sample), "doc_id"
    )
    examples = sorted(
        _compute_text_statistics(labelled)
        .filter("NOT base_failed")
        .groupBy("row.doc_id", "row.is_poor")
        .agg(F.min(F.array(*FEATURES)).alias("features"))
        .collect()
    )
    features = [row.features for row in examples]
    targets = [row.is_poor for row in examples]
    return learn_decision_list(list(FEATURES), features, targets, seed=seed)


def _apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    return (
        _compute_text_statistics(documents)
        .withColumn("rule", F.expr(rules.sql()))
        .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's `doc_id`, `STATISTICS`, `base_failed`, `kept` and rejecting `rule`, if any.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, `n_dup_lines`
    the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words covered by
    repeated trigrams. The fixed rules reject texts with fewer than 50 words (including null and
    empty texts) or with over half their words repeated. Each input row produces one output row,
    even if its id is null or duplicated. Other columns are ignored.
    """
    return _apply_quality_rules(documents, rules).select(
        "row.doc_id", *STATISTICS, "base_failed", "kept", "rule"
    )


def filter_by_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their original columns."""
    return _apply_quality_rules(documents, rules).filter("kept").select("row.*")
