"""URL allowlists and blocklists, applied with a Bloom filter cascade instead of a join.

A rule specifies a host and a path prefix. Each URL is expanded into the keys of all rules that
could match it. The cascade is exact over the candidate keys of the whole corpus, so millions of
rules can be broadcast to the executors at a few bytes per rule.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tiermart.llm.bloom import BloomCascade

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` to the next `/`, `?` or `#`.

    ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def extract_path(url: Column) -> Column:
    """Extract the path without its query or fragment, or an empty string if the URL has no `://`."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    unlisted: str = "allow",
    max_cascade_bytes: int = 256 << 20,
) -> DataFrame:
    """Add `host`, `path`, the best-matching `rule` (its host and path) and `verdict` to each row.

    `rules` has columns `verdict` (allow or block), `host` and `path`. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence,
    with ties broken by longer host, then block over allow. If no rule matches, `rule` is null and
    the verdict defaults to `unlisted`.

    Null URLs and URLs without `://` get an empty host and path and match no rule. A rule with a
    null path matches every path. Rules with no host, an unknown verdict or a non-empty path that
    does not start with `/` are ignored. URL length is unlimited, duplicate rows get the same
    verdict, and either input may be empty. Other columns pass through unless they share a name
    with an output column.
    """
    rules = rules.select(
        "verdict",
        F.translate("host", _UPPER, _LOWER).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).filter(
        "verdict IN ('allow', 'block') AND host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    rule_shapes = rules.selectExpr(
        "size(split(host, '[.]')) AS labels", "length(path) AS reach"
    )
    parsed = pages.withColumns(
        {
            "host": extract_host(F.col(url_column)),
            "path": extract_path(F.col(url_column)),
        }
    )
    candidate_keys = _candidate_rule_keys(rule_shapes.distinct().collect())
    cascade = BloomCascade.of(
        listed=rules.selectExpr("concat(verdict, ' ', host, path) AS key"),
        universe=parsed.select(F.explode(candidate_keys).alias("key")),
        max_bytes=max_cascade_bytes,
    )
    parsed = cascade.with_listed(parsed, candidate_keys, "rule")
    best_match = F.array_max(F.transform("rule", _rule_priority))
    return parsed.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(unlisted)),
        }
    )


def _candidate_rule_keys(rule_shapes: list[Row]) -> Column:
    """Build a row's candidate rule keys for each (host depth, path length) pair used by the rules."""
    host_depths = F.lit([shape.labels for shape in rule_shapes]).cast("array<int>")
    path_lengths = F.lit([shape.reach for shape in rule_shapes]).cast("array<int>")

    def build_rule(host_depth: Column, path_length: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -host_depth
        )
        return F.when(
            F.length("path") >= path_length,
            F.concat(domain, F.left("path", path_length)),
        )

    def with_verdicts(rule: Column) -> Column:
        return F.array(F.concat(F.lit("allow "), rule), F.concat(F.lit("block "), rule))

    return F.flatten(
        F.transform(
            F.array_compact(F.zip_with(host_depths, path_lengths, build_rule)),
            with_verdicts,
        )
    )


def _rule_priority(key: Column) -> Column:
    verdict, rule = (F.split(key, " ", 2)[part] for part in (0, 1))
    return F.struct(
        F.length(rule).alias("length"),
        F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
        verdict.alias("verdict"),
        rule.alias("rule"),
    )
