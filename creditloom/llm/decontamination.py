"""Detect benchmark contamination in a corpus, so a model is not evaluated on its training data.

Items and documents use the same normalisation: A-Z is lower-cased, and a word is a run of ASCII
letters, digits and non-ASCII characters. A document matches where it contains ``window``
consecutive words of an item. An Aho-Corasick automaton scans each document once, and documents are
not shuffled.

The automaton indexes items as non-overlapping *anchors* of half a window, since every window
contains a complete anchor. Each benchmark word is therefore indexed once rather than once per
window. When an anchor matches, the few windows around it are verified by exact comparison.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from creditloom.frames import stored
from creditloom.llm.batches import sliced_udf
from creditloom.llm.corpus import ascii_lower, unique_column_name, text_or_empty

MAX_MATCHER_BYTES = 512 * 1024 * 1024

# Python worker memory per anchor byte, and overhead per window excluding its text.
_BYTES_PER_STATE = 50
_BYTES_PER_WINDOW = 200
# Long items are split into passages of this many windows so they can be spread across matchers.
_WINDOWS_PER_PASSAGE = 1024

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMAL_BYTES = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_OVERLAP = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " spans: array<struct<start: int, end: int, start_word: int, end_word: int>>>"
)

_ItemIdsByPassage = dict[bytes, list[str | None]]


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    name: str = "overlap",
    max_bytes: int = MAX_MATCHER_BYTES,
) -> DataFrame:
    """Add the struct column ``name`` describing each document's overlap with ``benchmark``.

    Its fields are ``n_words``, ``n_hit`` (words covered by a matching window), the sorted
    ``item_ids`` of those windows as strings, and the matched ``spans`` in the original text.
    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as a question and an
    answer. A field with fewer than ``window`` words is a single window; one with none is skipped.

    Matching uses up to about ``max_bytes`` per Python worker; the default fits roughly 800,000
    words. A larger benchmark is sharded across several automata. Each shard takes one pass over
    the corpus, and the result is the same.

    Each row is scanned independently and in full, so null ids, duplicates and long texts need no
    special handling. A null text has no words. An item with a null id still matches but is omitted
    from ``item_ids``, and a duplicate item is listed once. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    passages = stored(
        _extract_passages(benchmark, fields, window), "benchmark-passages"
    )
    estimated_bytes = (
        passages.agg(F.sum(_estimate_matcher_bytes(window))).first()[0] or 1
    )
    n_shards = math.ceil(estimated_bytes / max_bytes)
    docs = docs.withColumn(name, F.lit(None).cast(_OVERLAP))
    for shard in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item_id", "passage"), n_shards) == shard
        scan_udf = _make_overlap_scanner(passages.where(in_shard), window)
        docs = stored(docs, "partly-scanned") if shard else docs
        docs = docs.withColumn(name, scan_udf(text_or_empty(), name))
    return docs


def is_contaminated(overlap: Column, min_percent: int = 5) -> Column:
    """Return whether a document has matches covering at least ``min_percent`` of its words."""
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= min_percent * overlap["n_words"]
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged. Texts without words are kept."""
    overlap_col = unique_column_name(docs, "overlap")
    scanned = with_overlap(docs, benchmark, fields, window, overlap_col)
    return scanned.where(~is_contaminated(F.col(overlap_col), min_percent)).drop(
        overlap_col
    )


def _extract_passages(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Normalise ``fields`` and split them into distinct (``item_id``, ``passage``) rows."""
    texts = benchmark.select("item_id", F.explode(F.array(*fields)).alias("field"))
    words = F.regexp_extract_all(ascii_lower(F.col("field")), F.lit(_WORD), 0)
    items = texts.select(F.col("item_id").cast("string"), words.alias("words"))
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    passages = F.transform(
        F.sequence(F.lit(1), last_start, F.lit(_WINDOWS_PER_PASSAGE)),
        lambda start: F.array_join(
            F.slice("words", start, _WINDOWS_PER_PASSAGE + window - 1), " "
        ),
    )
    non_empty_items = items.where(F.size("words") > 0)
    return non_empty_items.select(
        "item_id", F.explode(passages).alias("passage")
    ).distinct()


def _estimate_matcher_bytes(window: int) -> Column:
    """Estimate a passage's memory use in a ``_WindowMatcher``, assuming no shared entries."""
    n_words = F.regexp_count("passage", F.lit(" ")) + 1
    n_windows = F.greatest(n_words - window + 1, F.lit(1))
    cost_per_byte = _BYTES_PER_STATE + F.least(n_windows, F.lit(window))
    text_cost = (F.octet_length("passage").cast("long") + 2) * cost_per_byte
    return (
        text_cost
        + n_windows * _BYTES_PER_WINDOW
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
    )


def _indexed(
    passages: Iterable[tuple[str | None, str]], window: int
) -> tuple[ahocorasick.Automaton, _ItemIdsByPassage]:
    """Build an automaton mapping anchors and short items to word counts, and item ids by window."""
    automaton = ahocorasick.Automaton()
    ids_by_window = {}
    for item_id, passage in passages:
        words = passage.encode().split(b" ")
        step = _anchor_word_count(window) if len(words) >= window else len(words)
        for start in range(0, len(words) - step + 1, step):
            automaton.add_word(_to_automaton_text(words[start : start + step]), step)
        for start in range(max(len(words) - window + 1, 1)):
            ids_by_window.setdefault(
                b" ".join(words[start : start + window]), []
            ).append(item_id)
    automaton.make_automaton()
    return automaton, ids_by_window


def _anchor_word_count(window: int) -> int:
    return (window + 1) // 2


@dataclass(frozen=True)
class _WindowMatcher:
    """Matches benchmark windows using the index built by ``_indexed``."""

    automaton: ahocorasick.Automaton
    items_of: _ItemIdsByPassage
    window: int

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, end, text) for each matching window in ``words``. May yield duplicates."""
        normalised = _to_automaton_text(words)
        prev_pos = 0
        words_read = 0
        for end_pos, length in self.automaton.iter(normalised) if self.items_of else ():
            words_read += normalised.count(" ", prev_pos + 1, end_pos + 1)
            prev_pos = end_pos
            for start, end in self._ranges_around(
                words_read - length, words_read, len(words)
            ):
                if (text := b" ".join(words[start:end])) in self.items_of:
                    yield start, end, text

    def _ranges_around(
        self, start: int, end: int, n_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the match (possibly a short item) and, for an anchor, each window containing it."""
        yield start, end
        if end - start == _anchor_word_count(self.window):
            for offset in range(
                max(end - self.window, 0), min(start, n_words - self.window) + 1
            ):
                yield offset, offset + self.window


def _make_overlap_scanner(passages: DataFrame, window: int):
    """Build a UDF that matches a text against ``passages`` and updates its previous overlap."""
    broadcast_index = passages.sparkSession.sparkContext.broadcast(
        _indexed(passages.collect(), window)
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_OVERLAP))

    def scan(texts: pa.Array, prev_overlaps: pa.Array) -> pa.Array:
        matcher = _WindowMatcher(*broadcast_index.value, window)
        rows = zip(texts.cast(pa.large_binary()).to_pylist(), prev_overlaps.to_pylist())
        return pa.array([_compute_overlap(matcher, *row) for row in rows], arrow_type)

    return sliced_udf(scan, _OVERLAP)


def _to_automaton_text(words: list[bytes]) -> str:
    """Format words as automaton input: one character per byte, with spaces around each word."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _compute_overlap(
    matcher: _WindowMatcher, text: bytes, previous: dict | None
) -> dict:
    words = text.translate(_NORMAL_BYTES).split()
    hits = (
        [(span["start_word"], span["end_word"]) for span in previous["spans"]]
        if previous
        else []
    )
    matched_windows = set()
    for start, end, window in matcher.occurrences(words):
        hits.append((start, end))
        matched_windows.add(window)
    item_ids = set(previous["item_ids"] if previous else ())
    item_ids.update(*(matcher.items_of[window] for window in matched_windows))
    ranges = _merged(hits)
    offsets = (
        [m.span() for m in re.finditer(_WORD, text.decode(errors="replace"))]
        if ranges
        else []
    )
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in ranges),
        "item_ids": sorted(item_ids - {None}),
        "spans": [
            (offsets[start][0], offsets[end - 1][1], start, end)
            for start, end in ranges
        ],
    }


def _merged(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged_ranges = []
    for start, end in sorted(ranges):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    return merged_ranges
