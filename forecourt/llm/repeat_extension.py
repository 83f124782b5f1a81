"""Extend repeats that are maximal within short segments until they are maximal in the full texts.

Overlapping repeats that occur at the same locations are merged first, without reading the text.
Any further extension comes from a more frequent passage adjacent to a repeat, and is found by
comparing the flanking bytes of all occurrences. The longest common prefix of all flanks equals that
of their lexicographic minimum and maximum, so each task emits only two flanks per repeat and side,
regardless of the number of occurrences.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_text,
    materialize_with_join_hint,
    join_findings,
)
from forecourt.llm.expressions import let
from forecourt.operators.joins import join_per_group
from forecourt.session import materialize, materialize_with_metrics

_INITIAL_FLANK_BYTES = 512
_FLANK_GROWTH = 8


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping repeats that occur at the same two or more locations."""
    position_sql = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, start)"
    origins = occurrences.groupBy("repeat").agg(
        F.expr(f"min({position_sql}).start AS origin")
    )
    relative_positions = materialize(
        join_per_group(occurrences, origins, ["repeat"], "doc_id, start").selectExpr(
            "repeat", "origin", "n_bytes", *DOCUMENT_KEY, "start - origin AS shift"
        )
    )
    window_spec = Window.partitionBy("places").orderBy("origin", "n_bytes")
    prev_max_end = F.max(F.expr("origin + n_bytes")).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        relative_positions.groupBy("repeat", "origin", "n_bytes")
        .agg(
            F.expr("bit_xor(xxhash64(doc_id, text_hash, shift)) AS places"),
            F.expr("count(*) AS n_occurrences"),
        )
        .filter("n_occurrences > 1")
        .withColumn("opens", F.coalesce(F.col("origin") > prev_max_end, F.lit(True)))
        .withColumn("chain", F.count_if("opens").over(window_spec))
        .groupBy("places", "chain")
        .agg(
            F.expr("min_by(repeat, struct(origin, n_bytes)) AS repeat"),
            F.expr("max(origin + n_bytes) - min(origin) AS length"),
        )
        .select("repeat", "length")
    )
    return join_per_group(
        relative_positions, merged, ["repeat"], "doc_id, shift"
    ).selectExpr(
        "repeat", "length AS n_bytes", *DOCUMENT_KEY, "origin + shift AS start"
    )


def _with_flanks(
    occurrences: DataFrame, documents: DataFrame, flank_bytes: int
) -> DataFrame:
    """Return up to `flank_bytes` `before` and `after` each occurrence, as hex read outwards."""
    per_document = occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.expr("collect_list(struct(repeat, start, n_bytes)) AS places")
    )
    flanks_sql = let(
        f"""transform(places, one -> struct(
            one.repeat AS repeat, one.start AS start,
            reverse(hex(substr(data, greatest(one.start - {flank_bytes}, 0) + 1,
                               least(one.start, {flank_bytes})))) AS before,
            hex(substr(data, one.start + one.n_bytes + 1, {flank_bytes})) AS after))""",
        data="binary(text)",
    )
    joined = join_findings(
        select_keyed_text(documents),
        materialize_with_join_hint(per_document, "64 * size(places)"),
    )
    return joined.selectExpr(*DOCUMENT_KEY, f"inline({flanks_sql})")


def _common_prefix_length_sql(side: str, flank_bytes: int) -> str:
    """Build SQL that binary searches for the common prefix length of a group's flanks, in bytes."""
    steps = ", ".join(
        str(2 << bit) for bit in reversed(range(flank_bytes.bit_length()))
    )
    match_sql = "n + step <= length(low) AND left(low, n + step) = left(high, n + step)"
    return let(
        f"aggregate(array({steps}), 0, (n, step) -> if({match_sql}, n + step, n)) div 2",
        low=f"least_{side}",
        high=f"greatest_{side}",
    )


def _extend_repeats(
    occurrences: DataFrame, documents: DataFrame, flank_bytes: int
) -> DataFrame:
    """Extend each repeat by up to `flank_bytes` per side, setting `is_open` if it may extend more.

    Repeats are rekeyed by first position and length, so those that extend to the same span merge.
    """
    sides = ("before", "after")
    extensions = (
        _with_flanks(occurrences, documents, flank_bytes)
        .groupBy("repeat")
        .agg(
            F.expr("min(struct(doc_id, text_hash, start)) AS first"),
            *(F.min(side).alias(f"least_{side}") for side in sides),
            *(F.max(side).alias(f"greatest_{side}") for side in sides),
        )
        .selectExpr(
            "repeat",
            "first",
            *(f"{_common_prefix_length_sql(s, flank_bytes)} AS {s}" for s in sides),
        )
    )
    length_sql = "before + n_bytes + after"
    key_sql = f"concat_ws(':', first.doc_id, first.text_hash, first.start - before, {length_sql})"
    return join_per_group(
        occurrences, extensions, ["repeat"], "doc_id, start"
    ).selectExpr(
        f"unhex(md5({key_sql})) AS repeat",
        f"{length_sql} AS n_bytes",
        *DOCUMENT_KEY,
        "start - before AS start",
        f"greatest(before, after) = {flank_bytes} AS is_open",
    )


def _complete_occurrences(
    occurrences: DataFrame, documents: DataFrame, windows: DataFrame
) -> DataFrame:
    """Search for each repeat that starts with one of `windows` at every position of that window.

    These repeats are rekeyed by content hash, so partial groups of the same repeat merge.
    """
    position_sql = "struct(doc_id, text_hash, start) AS place"
    occurrences = occurrences.selectExpr("repeat", "n_bytes", position_sql)
    windows = materialize(windows.selectExpr("head", position_sql))
    matched = materialize(occurrences.join(windows, "place"))
    candidates = join_per_group(
        windows, matched.select("head", "n_bytes").distinct(), ["head"], "place"
    )
    per_document = candidates.groupBy("place.doc_id", "place.text_hash").agg(
        F.expr("collect_list(struct(place, n_bytes)) AS spans")
    )
    hashed_spans_sql = let(
        """transform(
            filter(spans, one -> one.place.start + one.n_bytes <= length(data)),
            one -> struct(unhex(md5(substr(data, one.place.start + 1, one.n_bytes))) AS repeat,
                          one.n_bytes AS n_bytes, one.place AS place))""",
        data="binary(text)",
    )
    joined = join_findings(
        select_keyed_text(documents),
        materialize_with_join_hint(per_document, "64 * size(spans)"),
    )
    spans = materialize(joined.selectExpr(f"inline({hashed_spans_sql})").distinct())
    repeats = (
        spans.join(matched, ["place", "n_bytes"], "left_semi")
        .select("repeat")
        .distinct()
    )
    return (
        join_per_group(spans, repeats, ["repeat"], "place")
        .unionByName(occurrences.join(windows, "place", "left_anti"))
        .select("repeat", "n_bytes", "place.*")
    )


def find_maximal_repeats(
    occurrences: DataFrame, documents: DataFrame, periodic_windows: DataFrame
) -> DataFrame:
    """Return `group_id`, `n_bytes`, `n_occurrences`, `doc_id` and `start` per repeat occurrence.

    `occurrences` has one row per `repeat` (of length `n_bytes`), document key and `start`. The
    texts are rescanned for every eightfold increase in the longest extension. `periodic_windows`
    has the document key, `start` and hash `head` of each window where an occurrence may be missing.
    """
    active = materialize(_merge_overlapping_repeats(materialize(occurrences)))
    finished = []
    flank_bytes, n_open = _INITIAL_FLANK_BYTES, 1
    while n_open:
        updated, metrics = materialize_with_metrics(
            _extend_repeats(active, documents, flank_bytes).distinct(),
            n_open="count_if(is_open)",
        )
        finished.append(updated.filter("NOT is_open"))
        active = updated.filter("is_open").drop("is_open")
        n_open = metrics["n_open"]
        flank_bytes *= _FLANK_GROWTH
    extended = materialize(reduce(DataFrame.union, finished).distinct())
    all_occurrences = materialize(
        _complete_occurrences(extended, documents, periodic_windows)
    )
    counts = all_occurrences.groupBy("repeat").agg(F.expr("count(*) AS n_occurrences"))
    return join_per_group(
        all_occurrences, counts, ["repeat"], "doc_id, start"
    ).selectExpr(
        "lower(hex(repeat)) AS group_id", "n_bytes", "n_occurrences", "doc_id", "start"
    )
