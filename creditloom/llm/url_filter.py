"""Apply host and path allowlists and blocklists to pages without a join.

Each URL expands to one key per candidate rule: every host suffix paired with every path prefix.
The keys of all pages form the universe of a Bloom filter cascade over the listed rules, which gives
exact membership lookups within the task that reads each page. Hot hosts therefore cause no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    build_cascade,
    fingerprint,
    make_membership_udf,
)
from creditloom.llm.corpus import ascii_lower, unique_column_name
from creditloom.llm.spans import evaluate_once

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each page's ``url``.

    ``rules`` has a ``verdict``, a ``host``, and a ``path`` that is empty or starts with a slash. A
    rule matches its host and all subdomains, ignoring ASCII case, if its path is a prefix of the
    page's path. The longest rule takes precedence; ties prefer blocking, then the longer host.
    Unmatched pages get a null rule and the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path. Returns one row per input page
    regardless of URL length, and either input may be empty. Duplicate rules count once, a null path
    is treated as empty, and rules with no host or a verdict outside ``VERDICTS`` are ignored.

    ``pages`` is read three times and must not change between reads: the cascade is exact only for
    the keys it was built from. The cascade may use up to ``max_bytes`` in each Python worker.
    """
    rules = stored(_normalise_rules(rules), "url-rules")
    max_labels, path_lengths = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    url = F.coalesce("url", F.lit(""))
    url_parts = {
        "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
    }
    candidates_col = unique_column_name(pages, "options")
    membership_col = unique_column_name(pages, "listed")
    parsed = pages.withColumns(url_parts).withColumn(
        candidates_col, _candidate_rules(max_labels or 1, path_lengths)
    )
    keys = F.transform(candidates_col, _key)

    cascade = build_cascade(
        rules.select(_key(F.struct("*")).alias("key")),
        parsed.select(F.explode(keys).alias("key")),
        max_bytes,
    )
    matched_rules = F.filter(candidates_col, lambda _, idx: F.col(membership_col)[idx])
    best_match = F.col(candidates_col)
    return (
        parsed.withColumn(
            membership_col, make_membership_udf(pages.sparkSession, cascade)(keys)
        )
        .withColumn(candidates_col, F.array_max(matched_rules))
        .withColumn("rule", F.concat(best_match["host"], best_match["path"]))
        .withColumn("verdict", F.coalesce(best_match["verdict"], F.lit(default)))
        .drop(candidates_col, membership_col)
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(F.col("verdict").isin(*VERDICTS) & (F.col("host") != ""))
    path = F.coalesce("path", F.lit("")).alias("path")
    return valid_rules.select("verdict", ascii_lower(F.col("host")).alias("host"), path)


def _key(rule: Column) -> Column:
    return fingerprint(F.concat_ws("#", rule["verdict"], rule["host"], rule["path"]))


def _candidate_rules(max_labels: int, path_lengths: list[int]) -> Column:
    """Generate every rule that could match a page, as structs that compare by precedence.

    Candidates are limited to the host depth and path lengths of the listed rules.
    """

    def get_host_suffixes(labels: Column) -> Column:
        label_counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.transform(
            label_counts,
            lambda count: F.array_join(F.slice(labels, -count, count), "."),
        )

    def build_rule(verdict: str, host: Column, path: Column) -> Column:
        return F.struct(
            (F.length(host) + F.length(path)).alias("length"),
            F.lit(verdict).alias("verdict"),
            F.length(host).alias("host_length"),
            host.alias("host"),
            path.alias("path"),
        )

    def build_host_rules(host: Column) -> Column:
        lengths = F.filter(
            F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length("path")
        )
        path_prefixes = F.transform(lengths, lambda length: F.left("path", length))
        return F.flatten(
            F.transform(
                path_prefixes,
                lambda path: F.array(*(build_rule(v, host, path) for v in VERDICTS)),
            )
        )

    return F.flatten(
        F.transform(
            evaluate_once(F.split("host", r"\."), get_host_suffixes), build_host_rules
        )
    )
