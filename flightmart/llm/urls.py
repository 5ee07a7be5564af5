"""URL allowlist and blocklist matching using equi-joins and native Spark expressions.

Testing every rule against every URL would require a cross join. Instead, each URL is expanded into a few lookup
keys, each combining a host suffix with a path prefix. These are joined to the rules on a short SHA-256 prefix,
matches are verified against the full digest, and the longest matching rule takes precedence.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.tables import PAYLOAD, payload_struct
from flightmart.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = "://([^/?#]*)([^?#]*)"
VERDICT_COLUMNS = ("host", "path", "rule", "verdict")


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) and lowercase A-Z. Empty if absent."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``). Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(verdict, host, path)`` tuples. Read large rule sets from storage instead."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(0, 1, 1, 1).select(
        F.inline(rows.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Match each page's ``url`` against the rules, adding ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule wins, with ties going to block rules and
    then to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Null URLs and URLs without ``://`` get an empty host and path. Rules with no host or verdict are ignored, and rules
    with no path match every path. Duplicate pages are preserved and duplicate rules count once. Other columns pass
    through unless overwritten by the four output columns. Either input may be empty. URLs are expanded only to the
    host label counts and path lengths found in the rules, regardless of URL length.
    """
    rules = rules.filter((F.col("host") != "") & F.isnotnull("verdict")).select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    parsed = pages.select(
        payload_struct(pages, *VERDICT_COLUMNS),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )

    digests = _lookup_digests(parsed.select("host", "path"), rules)
    probes = digests.withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    hits = lookup_join(
        probes,
        _rules_by_prefix(rules, prefix_bytes),
        "prefix",
        "inner",
        spread_by=["host", "path"],
    )
    matches = hits.select("host", "path", "digest", F.inline("rules")).filter(
        F.col("digest") == F.col("rule_digest")
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("ranked").alias("best"))

    joined = lookup_join(
        parsed, best_matches, ["host", "path"], spread_by=[_row_hash(parsed)]
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return joined.select(f"{PAYLOAD}.*", "host", "path", "best.rule", verdict)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _row_hash(pages: DataFrame) -> Column:
    """Hash the payload's integer and string fields into a salt that spreads a hot URL's rows across tasks."""
    fields = pages.schema[PAYLOAD].dataType
    hash_cols = [
        field.name
        for field in fields
        if field.dataType.typeName() in ("long", "integer", "string")
    ]
    return F.hash(*[F.col(PAYLOAD)[name] for name in hash_cols])


def _digest(host_col: str, path_col: str) -> Column:
    return F.unhex(F.sha2(F.concat_ws("#", host_col, path_col), 256))


def _rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group rules by hash prefix, collecting their full digests and a ``ranked`` struct that sorts by precedence."""
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule),
        F.col("verdict") == BLOCK,
        F.length("host"),
        rule.alias("rule"),
        "verdict",
    )
    return (
        rules.groupBy(_digest("host", "path").alias("rule_digest"))
        .agg(F.max(precedence).alias("ranked"))
        .groupBy(F.substring("rule_digest", 1, prefix_bytes).alias("prefix"))
        .agg(F.collect_list(F.struct("rule_digest", "ranked")).alias("rules"))
    )


def _lookup_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each (host suffix, path prefix) pair, using only lengths that occur in the rules.

    Only three sets of lengths are collected to the driver, so their size is bounded by the longest rule.
    """
    is_directory = F.col("path").endswith("/")
    length_sets = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.when(is_directory, F.length("path"))),
        F.collect_set(F.when(~is_directory, F.length("path"))),
    ).first()
    label_counts, dir_lengths, other_lengths = (
        F.lit(sorted(lengths)).cast("array<int>") for lengths in length_sets
    )

    def path_prefixes(lengths: Column) -> Column:
        return F.transform(lengths, lambda length: F.left("path", length))

    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    dir_prefixes = F.filter(
        path_prefixes(dir_lengths), lambda prefix: prefix.endswith("/")
    )
    return (
        urls.withColumn("host_suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn(
            "path_prefix",
            F.explode(F.array_union(dir_prefixes, path_prefixes(other_lengths))),
        )
        .select("host", "path", _digest("host_suffix", "path_prefix").alias("digest"))
    )
