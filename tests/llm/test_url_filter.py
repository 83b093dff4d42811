"""Tests for URL filter rules and the underlying Bloom filter cascade."""

from random import Random

from pyspark.sql import functions as F

from reelrank.llm import queries, queries_sql
from reelrank.llm.bloom_cascade import build_cascade
from reelrank.llm.url_filter import classify_urls, create_rules_df
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    physical_plan,
    sample_data_dir,
)

PAGES_SCHEMA = "page_id bigint, url string"


def test_query_matches_reference_sql_without_joins_shuffles_or_python_udfs(spark):
    data_dir = sample_data_dir("sf0.01")
    verdicts = queries.url_verdicts(spark, data_dir)

    assert_tables_equal(verdicts, run_sql(data_dir, queries_sql.URL_VERDICTS))
    assert not [
        name
        for name in ("Join", "Exchange", "Python")
        if name in physical_plan(verdicts)
    ]


def test_cascade_is_exact_despite_first_level_false_positives(spark):
    universe = spark.range(20_000).select("id", F.col("id").cast("string").alias("key"))
    is_member = F.col("id") % 7 == 0
    key = F.col("key")
    cascade = build_cascade(universe.filter(is_member), universe, first_error_rate=0.5)

    assert len(cascade.levels) > 3
    assert universe.filter(cascade.levels[0].passes(key) & ~is_member).count() > 5_000
    assert universe.filter(cascade.contains(key) != is_member).isEmpty()


def test_random_rules_match_brute_force(spark):
    rng = Random(0)

    def random_url_parts(depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, depth)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randrange(depth)))

    rules = [(rng.choice(["allow", "block"]), *random_url_parts(3)) for _ in range(40)]
    url_parts = [random_url_parts(5) for _ in range(500)]

    def brute_force_classify(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return host, path, rule, verdict

    pages = make_df(
        spark,
        PAGES_SCHEMA,
        enumerate(f"http://{host}{path}" for host, path in url_parts),
    )
    verdicts = classify_urls(
        pages, create_rules_df(spark, rules), default="block", first_error_rate=0.5
    )
    assert_rows_equal(
        verdicts,
        [
            (page_id, *brute_force_classify(*parts))
            for page_id, parts in enumerate(url_parts)
        ],
    )


def test_handles_edge_case_rows(spark):
    long_path = "/fr/" + "x" * 200_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.net?/es/": ("a.net", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://internet/es/": ("internet", "/es/", None, "allow"),
        "HTTP://É.Example.COM/en/#x": (
            "É.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "x://example.com/EN/?u=y://net/fr/": ("example.com", "/EN/", "com/", "allow"),
        "x://www.example.com/en/\n": (
            "www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        f"x://net{long_path}": ("net", long_path, "net/fr/", "block"),
    }
    rows = [*enumerate(cases), (None, ""), (0, None)]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", None),
        (None, "com", "/"),
        ("block", "c", "om/"),
    ]
    rules = create_rules_df(spark, [*queries.URL_RULES, *invalid_rules])

    verdicts = classify_urls(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)), rules
    )
    assert_rows_equal(verdicts, [(page_id, *cases[url]) for page_id, url in rows])


def test_handles_empty_pages_and_empty_rules(spark):
    page = make_df(spark, PAGES_SCHEMA, [(1, "http://a.net/es/")])

    assert classify_urls(
        page.limit(0), create_rules_df(spark, queries.URL_RULES)
    ).isEmpty()
    assert_rows_equal(
        classify_urls(page, create_rules_df(spark, [])),
        [(1, "a.net", "/es/", None, "allow")],
    )
