"""Tests for indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from plotworth.__main__ import main
from plotworth.llm import queries
from plotworth.llm.sql import URL_VERDICTS_SQL
from plotworth.llm.url_rules import filter_urls
from tests.llm.support import FORCE_SHUFFLE_CONF
from tests.support.rows import assert_rows_match, make_df

PAGE_SCHEMA = "id int, url string"
SITES = "verdict string, host string, path string"
PATTERNS = "verdict string, pattern string"


def reference_url_verdict(url, site_rules, pattern_rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.lower()
    site_matches = [
        (h + p, verdict)
        for verdict, h, p in site_rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    pattern_matches = [
        (pattern, verdict)
        for verdict, pattern in pattern_rules
        if url
        and re.search(
            re.escape(pattern).replace(r"\*", ".*").replace(r"\^", r"(^|[\W_]|$)"),
            url.lower(),
        )
    ]
    rule, verdict = max(
        site_matches or pattern_matches,
        key=lambda r: (len(r[0]), r[1] == "block", r[0]),
        default=(None, "allow"),
    )
    return {
        "host": host,
        "path": path,
        "verdict": verdict,
        "rule": None,
        "rule" if site_matches else "pattern": rule,
    }


def test_indexed_rule_lookup_matches_brute_force(spark, configure):
    configure(FORCE_SHUFFLE_CONF)
    rng = random.Random(4)

    def join_random_parts(parts, separators, max_parts):
        sampled = rng.choices(parts, k=rng.randint(1, max_parts))
        return sampled[0] + "".join(
            rng.choice(separators) + part for part in sampled[1:]
        )

    def random_verdict():
        return rng.choice(["allow", "block"])

    words = ["a", "ab", "b", "en", "net"]
    paths = [
        "",
        "/",
        *(f"/{join_random_parts([*words, 'EN', ''], '/', 2)}" for _ in range(30)),
    ]
    site_rules = [
        (random_verdict(), join_random_parts(words, ".", 3), rng.choice(paths))
        for _ in range(60)
    ]
    pattern_rules = [
        (
            random_verdict(),
            join_random_parts([*words, "^"], "/.*^=", 4) + rng.choice("^/b"),
        )
        for _ in range(40)
    ]
    hosts = [join_random_parts([*words, "NET"], "..-", 4) for _ in range(600)]
    urls = [
        f"http://{host}{rng.choice(paths)}{rng.choice(['', '?a=b/', '#en/'])}"
        for host in hosts
    ]
    urls += [
        None,
        "a.net/en/",
        "http://",
        "http://a.net:80/",
        "x?y=http://net/a://b/",
        *[urls[0]] * 300,
    ]

    input_dfs = (
        make_df(spark, PAGE_SCHEMA, list(enumerate(urls))),
        make_df(spark, SITES, site_rules),
        make_df(spark, PATTERNS, pattern_rules),
    )
    expected = [
        {"id": page_id, **reference_url_verdict(url, site_rules, pattern_rules)}
        for page_id, url in enumerate(urls)
    ]
    assert (
        min(
            sum(bool(row.get(column)) for row in expected)
            for column in ("rule", "pattern")
        )
        > 50
    )
    assert_rows_match(filter_urls(*input_dfs), expected, "id")


def test_handles_incomplete_rules_empty_inputs_and_column_name_collisions(spark):
    pages_df = make_df(spark, PAGE_SCHEMA, [(1, "http://a.org/x")]).withColumns(
        {"verdict": F.lit(0), "token": F.lit("mine")}
    )
    site_rules_df = make_df(spark, SITES, [(None, "org", "/"), ("allow", None, "/")])
    for rules_df in site_rules_df, site_rules_df.limit(0):
        (row,) = filter_urls(pages_df, rules_df, default="block").collect()
        assert row == (1, "http://a.org/x", "mine", "a.org", "/x", None, "block", None)
    assert filter_urls(pages_df.limit(0), site_rules_df).count() == 0


def test_url_verdicts_query_matches_sql(spark, data_dir, text_sql):
    assert_rows_match(
        queries.url_verdicts(spark, data_dir), text_sql(URL_VERDICTS_SQL), "page_id"
    )


def test_cli_runs_query_and_saves_result(spark, data_dir, text_sql, tmp_path):
    main(["url_verdicts", data_dir, "--save", f"{tmp_path}/verdicts"], [queries])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(
        text_sql("SELECT page_id FROM pages")
    )
