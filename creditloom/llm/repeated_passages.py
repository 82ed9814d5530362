"""Deduplicate passages across a corpus by hashing paragraphs, lines, sentences or clauses.

Texts are split into units, which are normalised and hashed. Grouping by hash across the corpus
finds each unit's first occurrence, which is always kept; later occurrences are duplicates. Only
hashes, offsets and the texts with spans to remove are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.llm.corpus import (
    ID_COL,
    TEXT_COL,
    row_key,
    unique_column_name,
    with_spans,
)
from creditloom.llm.spans import evaluate_once, replace_spans, prefix_scan
from creditloom.operators.bloom import may_match

# Each pattern's matches cover the entire text. A unit includes its trailing whitespace.
UNIT_PATTERNS = {
    "paragraph": r"(?s)(?=.)\s*+(?:[^\n]++|\n(?![^\S\n]*+\n))*+\s*+",
    "line": r"(?s)(?=.)\s*+[^\n]*+\s*+",
    "sentence": r"(?s)(?=.)\s*+(?:[^\n.!?]++|[.!?](?=\S))*+[.!?]?\s*+",
    "clause": r"(?s)(?=.)\s*+(?:[^\n.!?,;:]++|[.!?,;:](?=\S))*+[.!?,;:]?\s*+",
}

# These patterns match only in the last unit of a line or paragraph, respectively.
_LINE_END = r"\S[^\S\n]*+\n"
_PARAGRAPH_END = _LINE_END + r"[^\S\n]*+\n"


def remove_duplicate_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    rank: Column | None = None,
    whole_lines: bool = False,
) -> DataFrame:
    """Remove duplicate passages from ``docs`` and list their original spans in ``removed``.

    Units are compared after lowercasing and collapsing whitespace. Sentences and clauses also end
    at line breaks, so they detect both duplicate lines and passages pasted into a line. The first
    occurrence is chosen by ascending ``rank``, if given, then id, then offset, with nulls last.
    Adjacent duplicates are merged into one span, which is removed if it has at least ``min_words``
    words. A threshold above 1 preserves short phrases that recur by chance.

    With ``whole_lines``, a line or paragraph that equals an earlier line or paragraph is also
    removed, regardless of length. These are hashed separately, so a new line made up of previously
    seen phrases is not a whole-line duplicate, while a rewrapped paragraph still matches.

    Each span has a ``start``, an ``end``, a ``words`` count and ``kept_in``, the id of the document
    with the first occurrence of the span's longest unit. Spans are never overlapping or adjacent.

    Returns one row per input row, even if its text becomes empty. Null and blank texts are
    unchanged, long texts are not truncated, and empty input yields empty output. Rows with the same
    id and text count as one document: they get the same result and are not duplicates of each other.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(f"Expected a unit among {', '.join(UNIT_PATTERNS)}")
    rank = F.lit(0) if rank is None else rank
    units = _split_into_units(docs, unit, rank, whole_lines)
    spans = _merge_spans(
        _filter_removable(
            _find_duplicate_units(stored(_hash_units(units), "units")), min_words
        )
    )
    spans_col = unique_column_name(docs, "repeats")
    deduplicated_text = replace_spans(
        F.col(TEXT_COL), F.col(spans_col), lambda _: F.lit("")
    )
    annotated = with_spans(docs, spans_col, spans)
    return annotated.withColumns(
        {TEXT_COL: deduplicated_text, "removed": F.col(spans_col)}
    ).drop(spans_col)


def _split_into_units(
    docs: DataFrame, unit_type: str, rank: Column, whole_lines: bool
) -> DataFrame:
    """Return one row per unit with its offsets and normalised text (``normal``).

    Units flagged ``whole`` are exempt from the minimum word count. Lines and paragraphs are
    assembled from their parts so that each text is normalised only once.
    """

    def append_paragraphs(lines: Column) -> Column:
        # Single-line paragraphs are already included as lines.
        return F.concat(lines, _merged(lines, _PARAGRAPH_END, min_parts=2))

    def build_whole_units(parts: Column) -> Column:
        return evaluate_once(_merged(parts, _LINE_END), append_paragraphs)

    def append_whole_units(units: Column) -> Column:
        return F.concat(
            units,
            evaluate_once(
                _extract_units("line") if unit_type == "paragraph" else units,
                build_whole_units,
            ),
        )

    units = (
        evaluate_once(_extract_units(unit_type), append_whole_units)
        if whole_lines
        else _extract_units(unit_type)
    )
    keyed = docs.select(row_key().alias("row"), rank.alias("rank"), TEXT_COL)
    return keyed.filter(F.col(TEXT_COL).rlike(r"\S")).select(
        "row", "rank", F.inline(units)
    )


def _extract_units(unit_type: str) -> Column:
    """Extract an array of ``unit_type`` units from a non-blank text."""

    def build_unit(unit: Column, end: Column) -> Column:
        return F.struct(
            F.lit(False).alias("whole"),
            (end - F.length(unit)).alias("start"),
            end.alias("end"),
            F.trim(F.regexp_replace(F.lower(unit), r"\s{2,}+|[\t-\r]", " ")).alias(
                "normal"
            ),
            unit.alias("last_part"),
        )

    def add_offsets(units: Column) -> Column:
        end_offsets = prefix_scan(F.transform(units, lambda unit: F.length(unit)))
        return F.zip_with(units, end_offsets, build_unit)

    return evaluate_once(
        F.regexp_extract_all(TEXT_COL, F.lit(UNIT_PATTERNS[unit_type]), 0), add_offsets
    )


def _merged(parts: Column, end_pattern: str, min_parts: int = 1) -> Column:
    """Merge consecutive ``parts`` into whole units, splitting after parts matching ``end_pattern``.

    Units with fewer than ``min_parts`` parts are dropped.
    """

    def is_boundary(idx: Column) -> Column:
        previous = F.get(parts, idx - 1)["last_part"]
        return (
            (idx == 0)
            | (idx == F.size(parts))
            | (previous.contains("\n") & previous.rlike(end_pattern))
        )

    def merge_range(start: Column, stop: Column) -> Column:
        normalised_parts = F.transform(
            F.sequence(start, stop - 1), lambda idx: parts[idx]["normal"]
        )
        unit = F.struct(
            F.lit(True).alias("whole"),
            parts[start]["start"].alias("start"),
            parts[stop - 1]["end"].alias("end"),
            F.array_join(normalised_parts, " ").alias("normal"),
            parts[stop - 1]["last_part"].alias("last_part"),
        )
        return F.when(stop - start >= min_parts, unit)

    def build_units(boundaries: Column) -> Column:
        return F.array_compact(
            F.zip_with(
                boundaries, F.slice(boundaries, 2, F.size(boundaries)), merge_range
            )
        )

    return evaluate_once(
        F.filter(F.sequence(F.lit(0), F.size(parts)), is_boundary), build_units
    )


def _hash_units(units: DataFrame) -> DataFrame:
    """Return each unit's position, word count and 96-bit hash (``digest``, ``check``)."""
    space_count = F.octet_length("normal") - F.octet_length(
        F.replace("normal", F.lit(" "))
    )
    return units.select(
        "row",
        "rank",
        "whole",
        "start",
        "end",
        (space_count + 1).alias("words"),
        F.xxhash64("normal", "whole").alias("digest"),
        F.hash("normal").alias("check"),
    )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return all but the first unit per hash, with the first one's document id as ``kept_in``."""
    sort_key = F.struct(
        F.col("rank").isNull().alias("unranked"),
        "rank",
        F.col("row")[ID_COL].isNull().alias("unnamed"),
        "row",
        "start",
    )
    counts = units.groupBy("digest").count()
    duplicate_digests = stored(
        counts.filter(F.col("count") > 1).select("digest"), "repeated-digests"
    )
    candidates = units.filter(may_match(duplicate_digests, "digest"))
    first_if_duplicated = F.when(F.count("*") > 1, F.min(sort_key)).alias("first")
    first_occurrences = (
        candidates.groupBy("digest", "check").agg(first_if_duplicated).dropna()
    )
    joined = candidates.join(
        stored(first_occurrences, "earliest-units"), ["digest", "check"]
    )
    first = F.col("first")
    is_duplicate = (F.col("row") != first["row"]) | (F.col("start") != first["start"])
    kept_in = first["row"][ID_COL].alias("kept_in")
    return joined.filter(is_duplicate).select(
        "row", "whole", "start", "end", "words", kept_in
    )


def _filter_removable(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Select duplicates that are ``whole`` or in a contiguous run of at least ``min_words`` words."""
    # Gaps and islands: the length of the preceding non-duplicate text is constant within a run.
    doc_window = Window.partitionBy("row", "whole").orderBy("start")
    run_id = F.col("end") - F.sum(F.col("end") - F.col("start")).over(doc_window)
    runs = duplicates.repartition("row").distinct().withColumn("run", run_id)
    meets_min_words = (
        F.sum("words").over(Window.partitionBy("row", "whole", "run")) >= min_words
    )
    return (
        runs.withColumn("goes", F.col("whole") | meets_min_words)
        .filter("goes")
        .drop("run", "goes")
    )


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Merge each run of adjacent or nested duplicates in a text into a single span."""
    # Units of different types overlap only when nested, and the outer unit sorts first.
    doc_window = Window.partitionBy("row").orderBy("start", F.desc("end"), "whole")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if(F.col("start") > F.col("reach")).over(doc_window)
    runs = duplicates.withColumn(
        "reach", F.coalesce(prev_max_end, F.lit(0))
    ).withColumn("run", run_id)
    precedence = F.struct(~F.col("whole"), "words", -F.col("start"))
    spans = runs.groupBy("row", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum(F.when(F.col("end") > F.col("reach"), F.col("words"))).alias("words"),
        F.max_by("kept_in", precedence).alias("kept_in"),
    )
    return spans.drop("run")
