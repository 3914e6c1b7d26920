"""URL allowlists and blocklists, matched by an equi-join on hashed expressions.

Each URL is expanded into every ``host suffix + path prefix`` expression that could match a rule.
The join key is a four-byte SHA-256 prefix, and the full digest confirms a match. The cost per URL
depends on the rules' distinct host depths and path lengths, not on the number of rules. Everything
runs in the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    expr,
    flatten,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from meterhouse.llm.corpus import (
    ascii_lower,
    create_literal_table,
    repeat_rows,
    sanitize_text,
)
from meterhouse.scratch import broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build :func:`apply_url_rules` rules from a mapping like ``{"example.org/ads/": "block"}``."""
    rows = ({"rule": rule, "verdict": verdict} for rule, verdict in verdicts.items())
    return create_literal_table(spark, rows, "rule: string, verdict: string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` is a table of any size with columns ``rule`` (a host followed by a path) and
    ``verdict``. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence, with ties going to block rules and then the longer host. If
    none matches, ``rule`` is null and the verdict is ``default``. Rules without a host or verdict
    are ignored. Duplicate rows and null ids are preserved, and empty input gives empty output.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    hashed_rules = materialize(_hash_rules(rules, prefix_bytes))
    depths, lengths = hashed_rules.agg(
        collect_set("depth"), collect_set("path_length")
    ).first()
    expressions = _hash_url_expressions(
        pages, sorted(depths) or [1], sorted(lengths) or [0]
    )
    probes = expressions.withColumn(
        "prefix", _digest_prefix(col("digest"), prefix_bytes)
    )
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    best_matches = (
        probes.join(broadcast_if_small(hashed_rules), "prefix", "left")
        .groupBy("page_id", "url")
        .agg(
            F.max(match_precedence).alias("winner"),
            _count_page_occurrences().alias("copies"),
        )
    )
    return repeat_rows(best_matches, "copies").select(
        "page_id",
        "url",
        *_parse_host_and_path(),
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate and hash rules, adding host depth, path length and a row number per prefix."""
    host, path = col("host"), col("path")
    rule = concat(host, path)
    parsed = rules.select(
        ascii_lower(substring_index("rule", "/", 1)).alias("host"),
        regexp_extract("rule", "(?s)/.*", 0).alias("path"),
        "verdict",
    )
    hashed = (
        parsed.filter("host != '' AND verdict IS NOT NULL")
        .distinct()
        .select(
            _digest_prefix(sha2(rule, 256), prefix_bytes).alias("prefix"),
            sha2(rule, 256).alias("rule_digest"),
            size(split(host, r"\.")).alias("depth"),
            length(path).alias("path_length"),
            struct(
                length(rule).alias("length"),
                (col("verdict") == BLOCK).alias("blocks"),
                length(host).alias("host_length"),
                rule.alias("rule"),
                "verdict",
            ).alias("precedence"),
        )
    )
    return hashed.selectExpr(
        "*", "row_number() OVER (PARTITION BY prefix ORDER BY precedence) nth"
    )


def _hash_url_expressions(
    pages: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Explode each URL into one or more expressions, each with an ``index`` and a ``digest``."""
    hosts = transform(
        lit(depths),
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    paths = array_distinct(transform(lit(lengths), lambda n: left("path", n)))
    expressions = transform(
        array_distinct(hosts),
        lambda host: transform(paths, lambda path: concat(host, path)),
    )
    return (
        pages.select("page_id", "url", *_parse_host_and_path())
        .select(
            "page_id",
            "url",
            posexplode(flatten(expressions)).alias("index", "expression"),
        )
        .withColumn("digest", sha2("expression", 256))
    )


def _count_page_occurrences() -> Column:
    """Count a page's input rows despite the fan-out from the explode and join.

    Each input row yields exactly one row pairing its first expression with a first rule or none.
    """
    return count_if(expr("index = 0 AND coalesce(nth, 1) = 1"))


def _parse_host_and_path() -> list[Column]:
    url = sanitize_text(col("url"))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def _digest_prefix(digest: Column, num_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * num_bytes), 16, 10).cast("long")
