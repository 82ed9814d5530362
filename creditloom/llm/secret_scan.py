"""Finding credentials in a corpus through an inverted index of trigrams.

Each rule's pattern implies a Boolean query on trigrams. The postings tell which documents satisfy
it, and the pattern is run on those alone. A rule that needs no particular trigram is run on every
document. Only built-in functions are used.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.llm.corpus import ID_COL, TEXT_COL, ascii_lower, text_or_empty
from creditloom.llm.spans import find_valid_spans
from creditloom.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)
from creditloom.operators.bloom import may_match


@dataclass(frozen=True)
class SecretRule:
    """A Java ``pattern`` that never matches empty text. Of its leftmost non-overlapping matches,
    those in which ``confirm`` is found are secrets of this ``kind``."""

    kind: str
    pattern: str
    confirm: str = ""

    def spans(self, text: Column) -> Column:
        """The ``start``, ``end`` and ``kind`` of the secrets in ``text``."""
        return find_valid_spans(
            text, self.kind, self.pattern, lambda found: found.rlike(self.confirm)
        )


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        confirm=r"""^[^:=]*[:=] *["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Published formats of keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----"),
    SecretRule("github_token", "gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """The postings (``trigram``, ``doc_id``) of all trigrams of printable ASCII, in lower case.

    Stored sorted by trigram, the whole index serves any later rules. A single scan needs the
    postings of its own ``trigrams`` only, and those are far fewer.
    """
    places = ["[ -~]"] * 3
    if trigrams:
        used = (sorted(set(characters)) for characters in zip(*trigrams))
        places = [
            "[" + "".join(rf"\x{ord(c):02x}" for c in place) + "]" for place in used
        ]
    found = F.regexp_extract_all(TEXT_COL, F.lit(f"(?i)(?=({''.join(places)}))"), 1)
    distinct = F.array_distinct(F.transform(F.array_distinct(found), ascii_lower))
    postings = docs.select(F.explode(distinct).alias("trigram"), ID_COL)
    return (
        postings
        if trigrams is None
        else postings.filter(F.col("trigram").isin(*trigrams))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """One row per secret: ``doc_id``, ``start``, ``end`` and ``kind``, but not the secret itself.

    ``index`` is a stored ``trigram_index`` of ``docs``; without it, the needed part is built.

    Null and empty texts and empty tables give no rows, and a text of any length is searched whole.
    Each rule reports on its own, so spans of different kinds may coincide. A repeated row repeats
    its secrets, and those of a row without an id have none either.
    """
    if not rules:
        raise ValueError("Name at least one rule")
    texts = docs.select(ID_COL, text_or_empty().alias(TEXT_COL))
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed = {rule: query for rule, query in queries.items() if query != MATCH_ALL}
    findings = []
    if unindexed := [rule for rule in queries if rule not in indexed]:
        spans = F.concat(*(rule.spans(F.col(TEXT_COL)) for rule in unindexed))
        findings.append(texts.select(ID_COL, F.inline(spans)))
    if indexed:
        needed = sorted(set().union(*map(trigrams_of, indexed.values())))
        postings = build_trigram_index(texts, needed) if index is None else index
        found = stored(
            candidates(postings, list(indexed.values())), "secret-candidates"
        )
        findings.append(_verify_candidates(texts, found, list(indexed)))
    return reduce(DataFrame.unionByName, findings)


def candidates(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """The ``doc_id`` of each document that satisfies a query, and whether each one ``holds``.

    All posting lists are intersected in one aggregate, which gives a document a bit per trigram.
    """
    needed = sorted(set().union(*map(trigrams_of, queries)))
    numbers = {trigram: no for no, trigram in enumerate(needed)}
    number = (F.array_position(F.lit(needed), F.col("trigram")) - 1).cast("int")
    numbered = postings.filter(F.col("trigram").isin(needed)).select(
        ID_COL, number.alias("no")
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("no") % 64)
    words = [
        F.bit_or(F.when(F.shiftright("no", 6) == word, bit).otherwise(0)).alias(
            f"bits_{word}"
        )
        for word in range((len(needed) + 63) // 64)
    ]

    def holds(query: Query) -> Column:
        if isinstance(query, str):
            word, place = divmod(numbers[query], 64)
            return F.bit_get(f"bits_{word}", F.lit(place)) == 1
        combine = operator.and_ if isinstance(query, AllOf) else operator.or_
        return reduce(combine, map(holds, query.parts))

    present = numbered.groupBy(ID_COL).agg(*words)
    answers = present.select(ID_COL, F.array(*map(holds, queries)).alias("holds"))
    return answers.filter(F.array_contains("holds", True))


def _verify_candidates(
    texts: DataFrame, found: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """The secrets of each rule in the documents ``found`` for it."""
    likely = texts.filter(may_match(found.select(ID_COL), ID_COL))
    found = found.withColumnRenamed(ID_COL, "candidate")
    spans = [
        F.when(F.col("holds")[no], rule.spans(F.col(TEXT_COL)))
        for no, rule in enumerate(rules)
    ]
    joined = likely.join(found, F.col(ID_COL).eqNullSafe(F.col("candidate")))
    return joined.select(ID_COL, F.inline(F.flatten(F.array_compact(F.array(*spans)))))
