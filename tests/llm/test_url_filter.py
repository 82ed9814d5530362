import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.llm.bloom_cascade import build_cascade, fingerprint, make_membership_udf
from creditloom.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from creditloom.llm.url_filter import apply_url_rules
from tests.llm.support import (
    get_executed_plan,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb

RULES_SCHEMA = "verdict string, host string, path string"


def judged(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_local_df(spark, zip(urls), "url string"), "host", "rule"
    )
    return apply_url_rules(
        pages_df, create_local_df(spark, rules, RULES_SCHEMA), **options
    )


def test_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(100_000).withColumn(
        "key", fingerprint(F.col("id").cast("string"))
    )
    members_df = universe_df.filter("id % 50 = 0")
    levels = build_cascade(members_df, universe_df)
    is_member = make_membership_udf(spark, levels)(F.array("key"))[0]
    assert universe_df.filter(is_member != (F.col("id") % 50 == 0)).count() == 0
    assert len(levels) > 4 and sum(words.nbytes for *_, words in levels) < 3 * 2000
    with pytest.raises(ValueError, match="exceeds"):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(3)

    def random_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def reference_match(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), verdict, len(h), h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, _, rule = max(matches, default=(0, "block", 0, None))
        return host, path, rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(40)
    ]
    url_parts = [random_host_and_path() for _ in range(2000)] + [("a.b", "/x")] * 1000
    result_df = judged(
        spark, [f"http://{h}{p}?q" for h, p in url_parts], rules, default="block"
    )
    expected = Counter(reference_match(*parts) for parts in url_parts)
    assert (
        collect_row_counts(result_df.select("host", "path", "rule", "verdict"))
        == expected
    )
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 100_000 + "net"
    long_path = "/" + "x" * 10**6
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("x://Example.NET", "example.net", "", None, "allow"),
        (
            "x://É.Example.NET/en/A#b/c",
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("x://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://a.org?u=x://b.net/", "a.org", "", None, "allow"),
        (f"x://{long_host}{long_path}", long_host, long_path, "net/", "block"),
    ]
    rules = [
        *URL_RULES,
        *URL_RULES,
        (None, "org", ""),
        ("block", None, ""),
        ("block", "", None),
    ]
    result_df = judged(spark, [row[0] for row in expected], rules)
    assert collect_row_counts(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == Counter(expected)
    assert collect_row_counts(result_df.select("options", "listed").distinct()) == {
        ("mine", "mine"): 1
    }


def test_empty_tables(spark):
    assert judged(spark, [], URL_RULES).count() == 0
    no_rules_df = judged(spark, ["x://a.net/"], [])
    assert collect_row_counts(no_rules_df.select("rule", "verdict")) == {
        (None, "allow"): 1
    }


def test_url_verdicts_match_reference_sql(spark, small_dir):
    expected = connect_duckdb(small_dir).sql(URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(url_verdicts(spark, small_dir).toArrow(), expected)
