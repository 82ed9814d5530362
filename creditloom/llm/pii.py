"""Finding and masking personal data, by checked formats and by the contexts that they teach.

Email addresses, IP addresses, card numbers and phone numbers in their standard formats are the
seeds. Every token that could be an identifier is an *instance*, and the words around it are its
*patterns*. A pattern earns trust when nearly all its instances are known to be of one kind; its
other instances then become known, and in the next round lend their weight to further patterns.
So "call me at +1 202 555 0100" leads to "call me at 555-0199", which no format would accept.

An instance is a token of ASCII letters, digits and ``_@%`` that has a digit or an @; its parts may
be joined by ``-./+``, and groups of digits by a space or brackets. One that holds a format teaches
whatever its length, and so does a given seed of any shape. A new one can be discovered if it has an
@ inside a word, or ``Bootstrap.min_digits`` digits, or letters, digits and signs in the same places
as a given seed. Names and other plain words are found only if they are given.

Only built-in functions are used, and the graph of patterns and instances stays in tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.llm.corpus import (
    ID_COL,
    TEXT_COL,
    row_key,
    unique_column_name,
    text_or_empty,
    with_spans,
)
from creditloom.llm.spans import (
    find_valid_spans,
    extract_excerpts,
    evaluate_once,
    find_matches,
    replace_spans,
)
from creditloom.operators.bloom import may_match


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    at_most_255 = r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"
    return F.forall(F.split(value, r"\."), lambda part: part.rlike(at_most_255))


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        term = digit.cast("int") * (place % 2 + 1)
        return F.when(term > 9, term - 9).otherwise(term)

    def check(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda so_far, term: so_far + term)
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(
            False
        )

    return evaluate_once(_extract_digits(value), check)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# Each kind's format and check. The look-behinds and possessive repeats change no match. They keep
# a long run of letters or digits from taking quadratic time or overflowing the stack.
PII_FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

# A token with a digit or an @, together with the groups of digits that continue it.
_INSTANCE_PATTERN = (
    r"(?<![\w@%./+-])(?:\+|\((?=[0-9]++\)))?(?=[A-Za-z_%./+-]*+[0-9@])"
    r"[\w@%]++(?:(?:[-./+]|(?<=[0-9])\)? ?\(?(?=[0-9]))[\w@%]++)*+"
)
_IDENTIFIER_HINT_PATTERN = "[0-9@]"
_ANY_FORMAT_PATTERN = "|".join(pattern for pattern, _ in PII_FORMATS.values())
_WORD_CHAR = r"[\p{L}\p{N}]"
_WORD_OR_SYMBOL = rf"{_WORD_CHAR}++|\S"
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """How readily contexts are trusted.

    A pattern's confidence in a kind is the summed confidence of its instances of that kind, over
    one more than the number of all its instances. It is trusted from ``min_confidence`` on, given
    ``min_support`` known instances. An instance takes the kind and confidence of its best trusted
    pattern, unless under ``min_trusted_share`` of its patterns are trusted: that stops a common
    number from being masked everywhere because it once stood where a phone number could.

    Unknown tokens with under ``min_digits`` digits are taken for years, counts and the like, unless
    they have an @ or the shape of a given seed. At 1, every token with a digit can be discovered.
    """

    rounds: int = 3
    min_confidence: float = 0.7
    min_support: int = 5
    min_trusted_share: float = 0.1
    min_digits: int = 5


def format_spans(text: Column) -> Column:
    """The spans of ``text`` that have one of the ``FORMATS``, kind by kind and then by start."""
    spans = F.concat(
        *(find_valid_spans(text, kind, *rule) for kind, rule in PII_FORMATS.items())
    )
    return F.when(text.rlike(_IDENTIFIER_HINT_PATTERN), spans).otherwise(F.array())


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``format_spans`` and ``context_spans``, both lists of ``start``, ``end`` and ``kind``.

    The second holds every mention of an identifier that was learnt from its contexts or given in
    ``seeds``, a table of known identifiers (``value``, ``kind``) that may bring new kinds. A seed
    of any length and shape is found wherever it is written exactly so, except inside a longer word.

    Every row comes back once, also if it is repeated or has no id, and repeats add no evidence.
    A null or empty text has no spans, and a text of any length is searched whole. Between equally
    likely kinds the last by name wins. An empty table gives an empty table.
    """
    name = unique_column_name(docs, "learnt")
    columns = {
        "format_spans": format_spans(text_or_empty()),
        "context_spans": F.col(name),
    }
    return (
        _with_context_spans(docs, name, seeds, settings).withColumns(columns).drop(name)
    )


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """``docs`` with a tag like ``[EMAIL]`` in place of everything that ``find_pii`` finds.

    All rows and columns stay, and a row without personal data is not changed at all. In the
    others, ``length_column`` is set to the new length of the text.
    """

    def mask(text: Column, spans: Column) -> Column:
        return replace_spans(
            text,
            F.sort_array(spans),
            lambda span: F.format_string("[%s]", F.upper(span["kind"])),
        )

    def if_changed(masked: Column) -> Column:
        # A card number fails its check while the digits of an address adjoin it, so look again.
        return F.when(masked != F.col(TEXT_COL), mask(masked, format_spans(masked)))

    name = unique_column_name(docs, "learnt")
    masked = mask(F.col(TEXT_COL), F.concat(format_spans(F.col(TEXT_COL)), name))
    docs = _with_context_spans(docs, name, seeds, settings)
    docs = docs.withColumn(name, evaluate_once(masked, if_changed))
    if length_column:
        docs = docs.withColumn(length_column, F.coalesce(F.length(name), length_column))
    return docs.withColumn(TEXT_COL, F.coalesce(name, TEXT_COL)).drop(name)


def _with_context_spans(
    docs: DataFrame, name: str, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    mentions = stored(
        _build_mentions(_extract_instances(docs, seeds, settings.min_digits)),
        "pii-mentions",
    )
    if seeds is not None:
        further = _find_seed_matches(docs, seeds).join(
            mentions, ["row", "start", "end"], "anti"
        )
        mentions = mentions.unionByName(
            stored(_build_mentions(further), "pii-seed-mentions")
        )
    found = mentions.join(_learn_identifiers(mentions, seeds, settings), "value")
    return with_spans(docs, name, found.select("row", "start", "end", "kind"))


def _detect_format(value: Column) -> Column:
    """The kind of the longest of the formats that ``value`` holds, if any."""
    by_length = F.transform(
        format_spans(value),
        lambda span: F.struct(span["end"] - span["start"], span["kind"].alias("kind")),
    )
    return F.when(value.rlike(_ANY_FORMAT_PATTERN), F.array_max(by_length)["kind"])


def _extract_instances(
    docs: DataFrame, seeds: DataFrame | None, min_digits: int
) -> DataFrame:
    """The ``matches`` of the tokens that hold a format or can be discovered."""
    value = F.col("value")
    tokens = (
        docs.filter(F.col(TEXT_COL).rlike(_IDENTIFIER_HINT_PATTERN))
        .select(row_key().alias("row"), TEXT_COL)
        .select("row", F.inline(find_matches(F.col(TEXT_COL), _INSTANCE_PATTERN)))
    )
    is_long = F.length(_extract_digits(value)) >= min_digits
    qualifies = value.rlike(r"\w@\w") | is_long | _detect_format(value).isNotNull()
    if seeds is None:
        return tokens.filter(qualifies)
    shape = F.regexp_replace(F.regexp_replace(value, "[A-Za-z]", "a"), "[0-9]", "0")
    shapes = seeds.dropna(subset="kind").select(
        shape.alias("shape"), F.lit(True).alias("seeded")
    )
    marked = tokens.withColumn("shape", shape).join(shapes.distinct(), "shape", "left")
    return marked.filter(F.col("seeded") | qualifies).drop("shape", "seeded")


def _find_seed_matches(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """The ``excerpts`` that equal a seed, looked for wherever its first word or sign stands."""
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    seeds = seeds.dropna(subset="kind").select(value.cast("string"))
    heads = seeds.select(
        F.regexp_extract(value, _WORD_OR_SYMBOL, 0).alias("value"),
        (F.regexp_instr(value, F.lit(_WORD_OR_SYMBOL)) - 1).alias("offset"),
        F.length(value).alias("length"),
    )
    heads = stored(heads.dropna().distinct(), "pii-seed-heads")
    texts = docs.select(ID_COL, TEXT_COL, row_key().alias("row"))
    words = texts.select(
        "row", F.inline(find_matches(F.col(TEXT_COL), _WORD_OR_SYMBOL))
    )
    likely = words.filter(may_match(heads.select("value"), "value")).join(
        heads, "value"
    )
    likely = likely.withColumn("start", start - F.col("offset")).filter(start >= 0)
    places = likely.select("row", "start", (start + F.col("length")).alias("end"))
    cut = F.inline(extract_excerpts(F.col(TEXT_COL), F.col("places"), _CONTEXT_CHARS))
    found = with_spans(texts, "places", places).select("row", cut)
    goes_on = value.rlike(rf"{_WORD_CHAR}\z") & F.col("after").rlike(f"^{_WORD_CHAR}")
    return found.filter((F.length(value) == end - start) & ~goes_on).join(
        seeds, "value", "semi"
    )


def _build_mentions(instances: DataFrame) -> DataFrame:
    """Every instance's place, its patterns, and its kind if it holds one of the formats."""
    value = F.col("value")
    form = F.when(value.contains("@"), "<address>").when(
        value.rlike("[A-Za-z]"), "<code>"
    )
    form = form.otherwise("<number>")

    def word(context: Column, no: int) -> Column:
        words = F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        return F.try_element_at(words, F.lit(no))

    def phrase(*parts: Column) -> Column:
        return F.concat(*(F.concat(part, F.lit(" ")) for part in parts))

    before = F.right("before", F.lit(_CONTEXT_CHARS))
    after = F.left("after", F.lit(_CONTEXT_CHARS))
    patterns = F.array(
        phrase(word(before, -1), form),
        phrase(word(before, -2), word(before, -1), form),
        phrase(word(before, -1), form, word(after, 1)),
    )
    columns = {"patterns": patterns, "format": _detect_format(value)}
    return instances.withColumns(columns).drop("before", "after")


def _learn_identifiers(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """The ``value`` and ``kind`` of the identifiers that are given or have none of the formats."""
    pairs = mentions.select(
        "value", F.explode(F.array_compact("patterns")).alias("pattern")
    )
    edges = stored(pairs.distinct(), "pii-graph")
    certain = mentions.selectExpr("value", "format AS kind", "true AS formatted")
    if seeds is not None:
        certain = certain.union(seeds.select("value", "kind", F.lit(False)))
    certain = certain.dropna().groupBy("value")
    certain = certain.agg(
        F.max("kind").alias("kind"), F.min("formatted").alias("formatted")
    )
    certain = stored(certain.withColumn("confidence", F.lit(1.0)), "pii-seeds")
    open_edges = edges.join(certain, "value", "anti")

    known, count = certain, 0
    for _ in range(settings.rounds):
        trusted = stored(
            _select_trusted_patterns(edges, known, settings), "pii-patterns"
        )
        learnt = stored(
            _select_accepted_instances(open_edges, trusted, settings), "pii-instances"
        )
        known = certain.unionByName(learnt.withColumn("formatted", F.lit(False)))
        earlier, count = count, learnt.count()
        if count == earlier:
            break
    return known.filter(~F.col("formatted")).select("value", "kind")


def _best_kind(votes: DataFrame, node: str, weight: Column) -> DataFrame:
    """Per ``node`` of the graph: its ``degree``, and the ``kind`` among its neighbours with the
    greatest ``weight``, together with their number as ``support``."""
    support = F.count("*").alias("support")
    per_kind = votes.groupBy(node, "kind").agg(weight.alias("weight"), support)
    best = F.max(F.struct("weight", "kind", "support")).alias("best")
    totals = per_kind.groupBy(node).agg(best, F.sum("support").alias("degree"))
    return totals.select(node, "degree", "best.*").filter(F.col("kind").isNotNull())


def _select_trusted_patterns(
    edges: DataFrame, known: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    # Decimals add up alike in any order, so no partitioning can tip a pattern over the threshold.
    total = F.sum(F.col("confidence").cast("decimal(7, 6)")).cast("double")
    scored = _best_kind(edges.join(known, "value", "left"), "pattern", total)
    confidence = F.col("weight") / (F.col("degree") + 1)
    is_supported = F.col("support") >= settings.min_support
    is_trusted = is_supported & (confidence >= settings.min_confidence)
    return scored.filter(is_trusted).select(
        "pattern", "kind", confidence.alias("confidence")
    )


def _select_accepted_instances(
    edges: DataFrame, trusted: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    scored = _best_kind(
        edges.join(trusted, "pattern", "left"), "value", F.max("confidence")
    )
    accepted = scored.filter(
        F.col("support") >= settings.min_trusted_share * F.col("degree")
    )
    return accepted.select("value", "kind", F.col("weight").alias("confidence"))
