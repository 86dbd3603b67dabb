"""Test that URL classification is exact regardless of Bloom filter false positives."""

from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, xxhash64

from cohortlens.llm import definitions, queries, url_filter
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import make_df, collect_sorted

PAGES_SCHEMA = {"page_id": "bigint", "url": "string"}
RULES_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}

# These URLs are synthetic test data.
HOSTS = [
    "com",
    "example.com",
    "WWW.Example.COM",
    "a.www.example.com",
    "myexample.com",
    "x.net",
    "",
]
HOSTS += [
    "example.com:80",
    "u@example.com",
    "example.com.",
    ".net",
    "É.net",
    "a." * 5000 + "org",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/1",
    "/en/1?x=/fr/#y",
    "?/en/",
    "#/es/",
    "/es/\n",
    "/fr/://z",
]
URLS = [f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]
URLS += [None, "", "example.com/en/", "://x.net/es/", "x?u=http://example.com/en/2"]
ROWS = [*enumerate(URLS), *enumerate(URLS[:20]), (None, URLS[13]), (0, URLS[13])]


def test_query_matches_reference_sql(spark, folder):
    pages = make_df(spark, PAGES_SCHEMA, ROWS)
    with_conflicting_columns(pages, "host", "hits", "rule").write.parquet(
        f"{folder}/pages.parquet"
    )
    expected = run_reference_sql(definitions.URL_VERDICTS, pages=pages)
    assert len({row[3] for row in expected}) == 1 + len(queries.URL_RULES)
    assert collect_sorted(queries.url_verdicts(spark, folder)) == expected


def test_saturated_bloom_filter_does_not_change_verdicts(spark):
    pages = make_df(spark, PAGES_SCHEMA, ROWS)
    unrelated_rules = [
        ("block", f"site{i}.test", "/" + "p" * (i % 6)) for i in range(2000)
    ]
    rules = make_df(spark, RULES_SCHEMA, queries.URL_RULES + unrelated_rules)
    classified_df = url_filter.classify_urls(pages, rules, max_filter_bytes=32).drop(
        "url"
    )
    assert collect_sorted(classified_df) == run_reference_sql(
        definitions.URL_VERDICTS, pages=pages
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    entries = spark.range(40_000).select("id", col("id").cast("string").alias("entry"))
    bloom_filter = url_filter.build_bloom_filter(
        entries.filter("id < 20000"), 16, 1 << 20
    )
    hashes = entries.select(xxhash64("entry")).toArrow()[0].to_numpy()
    hits = url_filter.might_contain(bloom_filter, hashes)
    assert (
        bloom_filter.nbytes == 40_000
        and hits[:20_000].all()
        and hits[20_000:].mean() < 0.005
    )


def test_blocklist_and_edge_case_rules(spark):
    urls = [
        "http://A.test/x?1",
        "http://a.test/xy",
        "http://ok.test/x",
        "http://b.test",
        None,
    ]
    rules = [
        ("allow", "OK.test", "/"),
        ("allow", "b.test", None),
        ("block", "b.test", ""),
    ]
    rules += [("block", None, "/"), ("block", "a.tes", "t/")]
    blocklist = make_df(
        spark, PAGES_SCHEMA, [(0, "https://a.test/x#top"), (1, urls[2]), (2, None)]
    )
    pages = make_df(spark, PAGES_SCHEMA, enumerate(urls))
    classified_df = url_filter.classify_urls(
        pages, make_df(spark, RULES_SCHEMA, rules), blocklist
    )
    assert collect_sorted(classified_df, "page_id", "rule", "verdict") == [
        (0, None, "block"),
        (1, None, "allow"),
        (2, "ok.test/", "allow"),
        (3, "b.test", "block"),
        (4, None, "allow"),
    ]


def test_equivalent_urls_share_canonical_form(spark):
    # These URLs and credentials are synthetic test data.
    variants = {
        "a.test/": [
            "http://a.test",
            "HTTPS://user:word@A.Test.:443//./?&#x",
            "//x://a.test:/.",
        ],
        "a.test:8080/X/.y/": ["http://a.test:8080/X//./.y/?utm_source=mail&gclid"],
        "a.test/p?a=1&b=?": ["http://a.test:80/p?b=?&fbclid=7&a=1#c=3"],
        "a.test/p": ["http://a.test/p#http://b.test/?q"],
        None: [None, "", "a.test/p", "file:///p"],
    }
    rows = [(url, canonical) for canonical, urls in variants.items() for url in urls]
    urls = make_df(spark, {"url": "string", "form": "string"}, rows)
    assert dict(urls.select("url", url_filter.canonical_url("url")).collect()) == dict(
        rows
    )


def test_blocklist_entry_with_query_string_blocks_only_equivalent_urls(spark):
    suffixes = ["?v=1&t=2", "?utm_medium=x&t=2&v=1", "?v=2&t=2", "?v=1", ""]
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        enumerate(f"http://a.test/watch{suffix}" for suffix in suffixes),
    )
    classified_df = url_filter.classify_urls(
        pages, make_df(spark, RULES_SCHEMA, []), pages.filter("page_id = 0")
    )
    assert collect_sorted(classified_df.filter("verdict = 'block'"), "page_id") == [
        (0,),
        (1,),
    ]


def test_unknown_verdict_raises(spark):
    with pytest.raises(SparkRuntimeException, match="must be allow or block"):
        url_filter.classify_urls(
            make_df(spark, PAGES_SCHEMA, ROWS),
            make_df(spark, RULES_SCHEMA, [("ban", "com", "/")]),
        )


def test_empty_inputs(spark):
    pages = make_df(spark, PAGES_SCHEMA, ROWS[:3])
    rules = make_df(spark, RULES_SCHEMA, queries.URL_RULES)
    assert url_filter.classify_urls(pages.limit(0), rules).collect() == []
    assert (
        collect_sorted(url_filter.classify_urls(pages, rules.limit(0)), "verdict")
        == [("allow",)] * 3
    )
