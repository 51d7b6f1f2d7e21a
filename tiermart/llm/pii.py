"""PII detection by bootstrapping from validated seeds, using only DataFrame functions.

Seeds are email addresses, IP addresses, card numbers and phone numbers that pass validation. The
one or two words before them are lexical patterns. Patterns and the distinct identifiers that follow
them form a bipartite graph, which is scored iteratively: each pattern by its identifiers, and each
identifier by its best pattern. A trusted pattern can therefore discover identifiers in formats that
no seed regex covers, and those can make further patterns trusted (Agichtein and Gravano, 2000).

Three safeguards limit semantic drift. Matches that fail validation count against their patterns and
are never promoted. A pattern needs several distinct identifiers, so duplicate texts add no support.
It must also be specific: "card number" usually precedes an identifier, "the" almost never does.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.llm.documents import DOCUMENT_KEY, document_key_columns, sanitize_text
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import broadcast_if_small, lookup_join
from tiermart.storage.scratch import brief_tables, materialize

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
# Luhn checksum: double every second digit from the right and sum the digits of the results.
_LUHN_SUM_SQL = f"""aggregate(
    transform(split(reverse({_DIGITS_SQL}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term))"""


@dataclass(frozen=True)
class PiiType:
    """A PII type's cheap SQL prefilter (`hint`), regex (`pattern`) and SQL validation (`check`)."""

    name: str
    hint: str
    pattern: str
    check: str


# The regexes start only where a leftmost match can, and avoid backtracking. This keeps matching
# time linear and stack depth constant on very long runs of letters or digits.
SEED_PII_TYPES = (
    PiiType(
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    PiiType(
        "ip",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    PiiType(
        "card",
        "has_digit",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        f"{_LUHN_SUM_SQL} % 10 = 0",
    ),
    PiiType(
        "phone",
        "has_digit AND contains(text, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
    ),
)
# Candidates for discovery have at least six characters and are either grouped digits or a token
# containing a digit, an underscore or an at sign.
DISCOVERED_PII_TYPE = PiiType(
    "identifier",
    "has_digit OR contains(text, '@') OR contains(text, '_')",
    r"(?<![\p{L}0-9@_.+/-])(?:\(?[0-9][0-9 ().-]{4,}[0-9](?![\p{L}0-9@_])"
    r"|(?=[\p{L}.+/-]*+[0-9@_])[\p{L}0-9@][\p{L}0-9@_.+/-]{4,}[\p{L}0-9])",
    "NULL",
)
PII_TYPES = (*SEED_PII_TYPES, DISCOVERED_PII_TYPE)

CONTEXT_CHARACTERS = 80
# Number of hash buckets for prefiltering words against the patterns. Bounds the broadcast size.
PREFILTER_SIZE = 1 << 22

_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the maximum number of graph scoring iterations.

    Support is the sum of the scores of a pattern's distinct identifiers. Confidence is support /
    (identifier count + 1). Specificity is the fraction of occurrences followed by an identifier.
    """

    min_support: float = 3.0
    min_confidence: float = 0.5
    min_specificity: float = 0.25
    max_turns: int = 4


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the detected PII `spans` for each input row.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, and a `confidence`,
    which is 1 for seeds. Spans are sorted by start, then in `PII_TYPES` order. Seeds are the
    leftmost non-overlapping matches of each type, excluding those that fail validation. A
    discovered identifier is reported wherever it occurs outside a match of a seed type.

    Null or empty texts have no spans, and long texts are not truncated. Null IDs are treated like
    any other ID, and duplicate rows get identical results. Empty input returns no rows, and other
    columns are ignored.
    """
    mentions = materialize(find_mentions(docs), "mentions")
    with brief_tables(docs.sparkSession, "patterns") as materialize_temp:
        graph = materialize_temp(
            build_pattern_graph(docs, mentions, bootstrap, materialize_temp)
        )
        discovered = materialize(
            score_graph(graph, bootstrap, materialize_temp), "identifiers"
        )
    scored = lookup_join(mentions, broadcast_if_small(discovered), ["instance"], "left")
    scored = scored.withColumn(
        "confidence", F.expr("if(passed IS NULL, score, double(passed))")
    )
    spans_sql = "sort_array(collect_list(struct(start, kind, end, confidence)))"
    doc_spans = aggregate_by(
        scored.filter("confidence > 0"), DOCUMENT_KEY, spans=spans_sql
    )
    type_names = F.lit([pii_type.name for pii_type in PII_TYPES])
    return lookup_join(
        docs.select(document_key_columns()),
        doc_spans,
        DOCUMENT_KEY,
        "left",
        nulls_match=True,
    ).withColumn(
        "spans",
        F.transform(
            F.coalesce("spans", F.array()),
            lambda span: F.struct(
                type_names[span["kind"]].alias("kind"),
                *(span[field].alias(field) for field in ("start", "end", "confidence")),
            ),
        ),
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per match per distinct document, with the document's row count as `copies`.

    `kind` is an index into `PII_TYPES`, `instance` is a hash of the value, and `patterns` holds the
    preceding words. `passed` is the validation result, or null for candidates yet to be scored.
    """
    texts = docs.select(*document_key_columns(), sanitize_text("text").alias("text"))
    texts = texts.withColumn("has_digit", F.col("text").rlike("[0-9]"))
    values = [
        F.when(
            F.expr(pii_type.hint),
            F.regexp_extract_all("text", F.lit(pii_type.pattern), 0),
        )
        for pii_type in PII_TYPES
    ]
    matches = texts.select(
        *DOCUMENT_KEY, "text", F.array(values).alias("values")
    ).select(
        *DOCUMENT_KEY,
        F.posexplode(F.concat(*map(_matches, range(len(PII_TYPES))))).alias(
            "place", "match"
        ),
    )
    # Only matches are shuffled, and each window partition covers at most one document.
    matches = matches.select(*DOCUMENT_KEY, "place", "match.*")
    matches = aggregate_by(matches, matches.columns, copies="count(*)").repartition(
        *DOCUMENT_KEY
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    kind_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("place")
    spans = matches.withColumn(
        "end", F.sum(F.col("gap") + F.length("value")).over(kind_window)
    )
    spans = spans.withColumn("start", F.col("end") - F.length("value"))

    is_seed = F.col("kind") < len(SEED_PII_TYPES)
    seed_end = F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
    seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = ~is_seed & (
        (seed_end > F.col("start")) | (seed_start < F.col("end"))
    )
    validation_cases = " ".join(
        f"WHEN {index} THEN {pii_type.check}"
        for index, pii_type in enumerate(PII_TYPES)
    )
    words = _words(F.col("before"))
    return (
        spans.withColumn("covered", overlaps_seed)
        .filter("covered IS NOT true")
        .select(
            *DOCUMENT_KEY,
            "kind",
            "start",
            "end",
            "copies",
            F.xxhash64(F.lower("value")).alias("instance"),
            F.expr(f"CASE kind {validation_cases} END").alias("passed"),
            F.array_compact(_patterns_ending_at(words, F.size(words) - 1)).alias(
                "patterns"
            ),
        )
    )


def build_pattern_graph(
    docs: DataFrame,
    mentions: DataFrame,
    bootstrap: BootstrapConfig,
    materialize_temp: Callable,
) -> DataFrame:
    """Return the edges (`pattern`, `instance`, `passed`) of all frequent and specific patterns."""
    pattern_mentions = mentions.withColumn("pattern", F.explode("patterns"))
    edges = aggregate_by(
        pattern_mentions,
        ["pattern", "instance"],
        passed="max(passed)",
        uses="sum(copies)",
    )
    edges = materialize_temp(edges)
    patterns = aggregate_by(edges, ["pattern"], instances="count(*)", uses="sum(uses)")
    patterns = materialize_temp(
        patterns.filter(F.col("instances") >= bootstrap.min_support)
    )

    words = docs.select(_words(sanitize_text("text")).alias("words"))
    positions = words.select(
        "words", F.posexplode_outer("words").alias("place", "word")
    )
    ngrams = positions.select(
        F.explode_outer(_patterns_ending_at(F.col("words"), F.col("place")))
    )
    bucket = F.pmod(F.xxhash64("pattern"), F.lit(PREFILTER_SIZE)).alias("slot")
    prefilter = F.broadcast(patterns.select(bucket).distinct())
    ngrams = (
        ngrams.toDF("pattern").select("pattern", bucket).join(prefilter, "slot", "semi")
    )
    pattern_counts = patterns.join(
        aggregate_by(ngrams, ["pattern"], occurrences="count(*)"), "pattern"
    )
    specific_patterns = pattern_counts.filter(
        F.col("uses") >= bootstrap.min_specificity * F.col("occurrences")
    )
    return lookup_join(
        edges.drop("uses"), specific_patterns.select("pattern"), ["pattern"]
    )


def score_graph(
    graph: DataFrame, bootstrap: BootstrapConfig, materialize_temp: Callable
) -> DataFrame:
    """Return each discovered `instance` with its best trusted pattern's confidence as `score`."""
    candidate_edges = graph.filter("passed IS NULL")
    scored = graph.withColumn("score", F.lit(0.0))
    discovered_count = 0
    discovered = scored.select("instance", "score").filter("false")
    for _ in range(bootstrap.max_turns):
        patterns = aggregate_by(
            scored,
            ["pattern"],
            support="sum(coalesce(double(passed), score, 0))",
            size="count(*)",
        ).withColumn("confidence", F.expr("support / (size + 1)"))
        trusted_patterns = patterns.filter(
            (F.col("support") >= bootstrap.min_support)
            & (F.col("confidence") >= bootstrap.min_confidence)
        )
        trusted_edges = lookup_join(candidate_edges, trusted_patterns, ["pattern"])
        discovered = materialize_temp(
            aggregate_by(trusted_edges, ["instance"], score="round(max(confidence), 9)")
        )
        discovered_count, previous_count = discovered.count(), discovered_count
        if discovered_count == previous_count:
            break
        scored = lookup_join(graph, discovered, ["instance"], "left")
    return discovered


def _matches(kind: int) -> Column:
    """Return one PII type's matches, each with the length and suffix of the gap before it.

    A gap is the text since the previous match. Offsets can then be computed with running sums,
    without rescanning the text for each match.
    """

    def build_match_struct(value: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            value.alias("value"),
            F.length(gap).alias("gap"),
            F.right(gap, F.lit(CONTEXT_CHARACTERS)).alias("before"),
        )

    values = F.col("values")[kind]
    gaps = F.slice(F.split("text", PII_TYPES[kind].pattern), 1, F.size(values))
    return F.when(
        F.size(values) > 0, F.zip_with(values, gaps, build_match_struct)
    ).otherwise(F.array())


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _patterns_ending_at(words: Column, index: Column) -> Column:
    last_word = F.get(words, index)
    return F.array(last_word, F.concat(F.get(words, index - 1), F.lit(" "), last_word))
