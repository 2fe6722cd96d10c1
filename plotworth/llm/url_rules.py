"""Filter URLs by site rules and wildcard patterns without evaluating every rule against every URL.

Each rule compiles to a regex and the literal tokens that any matching URL must contain. The rule is indexed by
whichever token is rarest in the input URLs. An equi-join on token finds each URL's few candidate rules, and
only their regexes are evaluated. Rules are stored in a DataFrame, so the approach scales to millions of them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.staging import checkpointed, prepare_lookup

# URLs with no useful training text: logins, carts, adverts, downloads, spam, gambling, pornography.
BLOCKED_URL_PATTERNS = (
    "/wp-login.php",
    "/wp-admin/",
    "/checkout/",
    "^add-to-cart=",
    "^ads^",
    "/adserver/",
    "/banner/*/click^",
    ".exe^",
    ".apk^",
    "^spam^",
    "^cheap^*pills^",
    "^casino^",
    "^bets^",
    "^adult^",
    "^porn^",
    "^xxx^",
)

_HOST_PATH_REGEX = r"(?s)://([^/?#]*)([^?#]*)"
_TOKEN_REGEX = "[a-z0-9]+"
# Require a delimiter on both sides: a token next to a wildcard or at either end of the pattern may be partial.
_WHOLE_TOKEN_REGEX = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
_SPECIAL_CHAR_REGEX = "([^A-Za-z0-9])"


def filter_urls(
    pages: DataFrame,
    sites: DataFrame,
    patterns: DataFrame | None = None,
    default: str = "allow",
) -> DataFrame:
    """Add host, path, rule, verdict and pattern columns to `pages` (url, ...), replacing any that already exist.

    The host runs from the first `://` to the next `/`, `?` or `#`, and is ASCII-lowercased. The path runs from
    there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.

    A site rule (verdict, host, path) matches its host and all subdomains when its path is a prefix of the URL's.
    The longest matching site rule sets the verdict and is returned as `rule`. If none matches, the longest matching
    pattern rule (verdict, pattern) applies, falling back to `default`. Patterns are ASCII case-insensitive; `*`
    matches anything, and `^` matches either end of the URL or a non-alphanumeric character. For rules of equal
    length, block takes precedence over allow. Rules with a null verdict, host or pattern are ignored.
    """
    rules = (
        _build_site_rules(sites)
        if patterns is None
        else _build_site_rules(sites).unionByName(_build_pattern_rules(patterns))
    )
    urls = checkpointed(pages.select("url").dropna().distinct())
    # Add the empty token to every URL as the join key for rules that have no literal token.
    tokens = F.array_union(
        F.regexp_extract_all(_ascii_lower("url"), F.lit(_TOKEN_REGEX), 0), F.lit([""])
    )
    tokens = urls.select("url", F.explode(tokens).alias("token"))

    candidates = tokens.join(
        prepare_lookup(_index_rules_by_token(rules.dropna(), tokens)), "token"
    )
    match_target = F.when(
        F.col("is_site"), F.concat(*_parse_host_and_path("url"))
    ).otherwise(_ascii_lower("url"))
    priority = F.struct(
        "is_site", F.length("name"), F.col("verdict") == "block", "name", "verdict"
    )
    best_matches = (
        candidates.filter(F.regexp_like(match_target, "expression"))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )

    rows = pages.drop("host", "path", "rule", "verdict", "pattern").select(
        "url", F.struct("*").alias("row")
    )
    host, path = _parse_host_and_path("url")
    return rows.join(prepare_lookup(best_matches), "url", "left").select(
        "row.*",
        host.alias("host"),
        path.alias("path"),
        F.when(F.col("best.is_site"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(~F.col("best.is_site"), F.col("best.name")).alias("pattern"),
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _parse_host_and_path(url: str) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_REGEX, group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, _SPECIAL_CHAR_REGEX, r"\\$1")


def _build_site_rules(sites: DataFrame) -> DataFrame:
    host = _ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        F.lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    return _build_rules(
        sites,
        True,
        F.concat(host, path),
        regex,
        F.concat(F.lit("."), host, F.lit("/"), _ascii_lower(path)),
    )


def _build_pattern_rules(patterns: DataFrame) -> DataFrame:
    regex = _escape_regex(_ascii_lower("pattern"))
    for wildcard, replacement in ((r"\*", ".*"), (r"\^", r"(?:\A|[^a-z0-9]|\z)")):
        regex = F.replace(regex, F.lit(wildcard), F.lit(replacement))
    return _build_rules(
        patterns,
        False,
        F.col("pattern"),
        F.concat(F.lit("(?s)"), regex),
        _ascii_lower("pattern"),
    )


def _build_rules(
    df: DataFrame, is_site: bool, name: Column, regex: Column, token_source: Column
) -> DataFrame:
    tokens = F.regexp_extract_all(token_source, F.lit(_WHOLE_TOKEN_REGEX), 0)
    columns = {
        "is_site": F.lit(is_site),
        "name": name,
        "expression": regex,
        "tokens": tokens,
    }
    return df.select("verdict", *(column.alias(key) for key, column in columns.items()))


def _index_rules_by_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index distinct rules by their rarest `token`. Rules with a token in no URL cannot match and are dropped."""
    counts = url_tokens.groupBy("token").count()
    rule_tokens = rules.withColumn(
        "token", F.explode(F.array_append("tokens", ""))
    ).join(prepare_lookup(counts), "token", "left")
    rarest = F.min(
        F.struct(F.zeroifnull("count").alias("n_urls"), -F.length("token"), "token")
    )
    rules = rule_tokens.groupBy("is_site", "name", "verdict", "expression").agg(
        rarest.alias("rarest")
    )
    return (
        rules.filter("rarest.n_urls > 0")
        .withColumn("token", F.col("rarest.token"))
        .drop("rarest")
    )
