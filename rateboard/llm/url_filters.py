"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
one token that any matching URL must contain, choosing the token that is rarest among the URLs.
Joining on a URL's tokens gives a few candidate rules, and only their regexes are evaluated.

Patterns are matched against the URL with its scheme removed and its host lowercased:

    ||  at the start: start of the host or a parent domain     *  any text
    |   at the end: end of the URL                             ^  non-alphanumeric, or end of URL

All other characters match literally.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.functions import col

from rateboard.llm.columns import lower_ascii, text_or_empty
from rateboard.operators.salting import join_lookup
from rateboard.sources.literals import empty_table, literal_table

ALLOW, BLOCK = "allow", "block"

# Sentinel token added to every URL. Rules with no literal token are indexed under it.
ANY_URL = ""

RULE_SCHEMA = (
    "pattern string, verdict string, priority int, match_case boolean, name string"
)


class Rule(NamedTuple):
    """A row of a rule table. If several rules match a URL, the highest `priority` wins."""

    pattern: str
    verdict: str = BLOCK
    priority: int = 0
    match_case: bool = False
    name: str = ""


def make_site_rule(verdict: str, host: str, path: str) -> Rule:
    """Create a named rule matching paths that start with `path` on a host and its subdomains.

    The rule takes precedence over rules with the default priority.
    """
    return Rule(
        f"||{host}{path}", verdict, priority=1, match_case=True, name=host + path
    )


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small list of rules. Use a Spark reader for large rule sets."""
    rules = list(rules)
    return (
        literal_table(spark, rules, Rule._fields)
        if rules
        else empty_table(spark, RULE_SCHEMA)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule`, `pattern` and `verdict` for every page.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased,
    and the path from there to the next `?` or `#`. Among matching rules, the highest priority
    wins, then the longest pattern, then `block`. `pattern` and `rule` hold that rule's pattern and
    its name, if any. If no rule matches, both are null and the verdict is `default`.

    A URL that is null or has no `://` has an empty host and path. Long URLs are not truncated.
    Duplicate rows and null ids are preserved, and empty input gives empty output. Rules without a
    pattern or a verdict are ignored, as are other columns of either table. Frequent tokens do not
    skew the join: the rule index is broadcast if it is small, and otherwise replicated for a
    salted join.
    """
    urls = _parse_urls(pages.select("page_id", "url"))
    tokens = array_append(_extract_url_tokens(col("address")), ANY_URL)
    # Count duplicate rows per partition, so that no group is larger than one partition.
    url_tokens = urls.withColumn("part", spark_partition_id()).withColumn(
        "token", explode(tokens)
    )
    url_tokens = url_tokens.withColumn("opens_row", col("token") == ANY_URL)
    candidates = join_lookup(
        url_tokens,
        _build_rule_index(rules, urls),
        ["token"],
        struct("page_id", "url", "part"),
        "left",
    )
    matched_outcome = when(regexp_like("address", "regex"), col("outcome"))
    best_matches = candidates.groupBy("page_id", "url", "host", "path", "part").agg(
        F.max(matched_outcome).alias("winner"),
        count_if(col("opens_row") & col("regex").isNull()).cast("int").alias("copies"),
    )
    return best_matches.withColumn(
        "copy", explode(array_repeat(lit(0), "copies"))
    ).select(
        "page_id",
        "url",
        "host",
        "path",
        nullif("winner.name", lit("")).alias("rule"),
        "winner.pattern",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path, query_and_fragment = (
        regexp_extract(text_or_empty("url"), "(?s)://([^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    parsed_urls = pages.withColumns({"host": lower_ascii(host), "path": path})
    return parsed_urls.withColumn("address", concat("host", "path", query_and_fragment))


def _extract_url_tokens(address: Column) -> Column:
    return array_distinct(regexp_extract_all(lower_ascii(address), lit("[a-z0-9]+"), 0))


def _extract_literal_tokens(pattern: Column) -> Column:
    """Extract tokens every matching URL must have: those not next to a wildcard or unanchored end."""
    token_regex = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    return array_distinct(regexp_extract_all(lower_ascii(pattern), lit(token_regex), 0))


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    """Convert a pattern to a regex, with atomic groups between wildcards to prevent backtracking."""
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    body = regexp_replace(body, r"[\\.$|?+()\[\]{}]", r"\\$0")
    body = replace(body, lit("*"), lit(")(?>.*?"))
    body = replace(body, lit("^"), lit(r"(?:[^A-Za-z0-9]|\z)"))
    return concat(
        when(match_case, r"(?s)\A").otherwise(r"(?si)\A"),
        when(pattern.startswith("||"), r"(?>(?:[^/?#]*?\.)??").otherwise("(?>.*?"),
        body,
        when(pattern.endswith("|"), r"\z)").otherwise(")"),
    )


def select_rarest_tokens(patterns: DataFrame, addresses: DataFrame) -> DataFrame:
    """For each `pattern`, select the literal `token` that occurs in the fewest `address` values."""
    url_tokens = addresses.select(
        explode(_extract_url_tokens(col("address"))).alias("token")
    )
    candidate_tokens = patterns.select(
        "pattern", explode_outer(_extract_literal_tokens(col("pattern"))).alias("token")
    ).join(url_tokens.groupBy("token").count(), "token", "left")
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rarest_token = coalesce(min_by("token", sort_key), lit(ANY_URL))
    return candidate_tokens.groupBy("pattern").agg(rarest_token.alias("token"))


def _build_rule_index(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Index the rules by token and add a sentinel row that joins to every URL exactly once."""
    rules = rules.select(*Rule._fields).filter(
        (col("pattern") != "") & col("verdict").isNotNull()
    )
    outcome = struct(
        coalesce("priority", lit(0)).alias("priority"),
        length("pattern").alias("length"),
        "verdict",
        "pattern",
        "name",
    )
    indexed_rules = rules.join(select_rarest_tokens(rules, urls), "pattern").select(
        "token",
        _pattern_to_regex(col("pattern"), col("match_case")).alias("regex"),
        outcome.alias("outcome"),
    )
    sentinel = literal_table(rules.sparkSession, [(ANY_URL,)], ["token"])
    return indexed_rules.unionByName(sentinel, allowMissingColumns=True)
