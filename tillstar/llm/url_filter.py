"""URL filtering with allow and block rules, using only built-in DataFrame functions.

A rule is a host with an optional path prefix, such as ``example.org`` or ``example.org/shop/``. It matches that
host and its subdomains. In both parts ``*`` matches any text and ``^`` matches a word boundary, so ``*^casino^*``
matches every host containing that word.

A token is a maximal run of ASCII letters and digits. Each rule is indexed by one token that every matching URL must
contain: the one that is rarest among the URLs. Joining on token yields a few candidate rules per URL, and only their
regular expressions are evaluated. The cost therefore scales with the number of URLs rather than URLs times rules.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import StructType

from tillstar.functions.columns import column, create_small_df, concat_text
from tillstar.llm.tables import Materialiser, working_tables
from tillstar.operators.joins import Lookup, join_lookups
from tillstar.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Rules without a complete token must be evaluated against every URL. Exceeding this limit raises an error.
MAX_UNINDEXED_RULES = 100

# Hostname keywords that indicate gambling, pharmacy spam, pornography, ad servers and link farms.
SPAM_WORDS = (
    "casino poker bets betting pills viagra adult porn xxx ads adserver spam".split()
)
SPAM_RULES = {f"*^{word}^*": BLOCK for word in SPAM_WORDS}

_WORD = "[A-Za-z0-9]"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ANY_URL = ""


def build_rule_table(
    spark: SparkSession, verdicts: Mapping[str, str], priority: int = 0
) -> DataFrame:
    """Build a rules DataFrame for ``with_url_verdicts`` from a small mapping of rules to verdicts."""
    rows = [(rule, verdict, priority) for rule, verdict in verdicts.items()]
    return create_small_df(
        spark, rows, StructType.fromDDL("rule string, verdict string, priority int")
    )


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` (if any) and the ``verdict``.

    ``rules`` can be any size and has the columns ``rule``, ``verdict`` and optionally ``priority``. Matching rules are
    ranked by highest priority, then longest pattern, then block over allow. Rows with a null rule or verdict are
    ignored.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The path runs
    from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``. URLs are matched without
    truncation, and identical URLs get the same verdict.
    """
    url = coalesce(column("url"), lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    parsed = pages.select(
        struct("*").alias("page"), host.alias("host"), path.alias("path")
    )
    parsed = parsed.withColumn("target", concat("host", "path"))

    with working_tables(pages.sparkSession) as materialiser:
        token_array = array_distinct(regexp_extract_all("target", lit(f"{_WORD}+"), 0))
        targets = materialiser(parsed.select("target").distinct())
        url_tokens = targets.withColumn(
            "token", explode(array_append(token_array, _ANY_URL))
        )
        rule_index = _build_rule_index(_compile_rules(rules), url_tokens, materialiser)
        candidates = join_lookups(
            url_tokens, Lookup(rule_index, ["token"], "inner"), spread_by=["target"]
        )
        best = F.max(
            struct(
                "priority", length("rule"), col("verdict") == BLOCK, "rule", "verdict"
            )
        )
        matches = candidates.filter(regexp_like("target", "expression"))
        verdicts = materialize(
            matches.groupBy("target").agg(
                *[best[name].alias(name) for name in ("rule", "verdict")]
            )
        )

    salt_cols = [f"page.{name}" for name in ("page_id", "url") if name in pages.columns]
    joined = join_lookups(
        parsed, Lookup(verdicts, ["target"]), spread_by=salt_cols
    ).fillna(default, "verdict")
    added_cols = ["host", "path", "rule", "verdict"]
    passthrough_cols = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return joined.select(*passthrough_cols, *added_cols)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's regular ``expression`` and complete ``tokens``. Paths are matched as prefixes."""
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    subdomains = when(host.startswith("*"), "").otherwise(r"(?:[^/]*\.)?")
    expression = concat_text(
        "(?s)^",
        subdomains,
        _pattern_to_regex(host, "[^/]*"),
        r"(?=/|\z)",
        _pattern_to_regex(path, ".*"),
    )
    full_pattern = concat_text(host, path, when(path == "", "").otherwise("*"))
    tokens = regexp_extract_all(
        full_pattern, lit(rf"(?<!{_WORD}|\*){_WORD}++(?!\*)"), 0
    )
    priority = coalesce("priority", lit(0)) if "priority" in rules.columns else lit(0)
    derived_cols = (
        priority.alias("priority"),
        expression.alias("expression"),
        tokens.alias("tokens"),
    )
    return rules.dropna(subset=["rule", "verdict"]).select(
        "rule", "verdict", *derived_cols
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit(f"(?:(?<!{_WORD})|(?!{_WORD}))"))
    return replace(with_boundaries, lit("*"), lit(wildcard_regex))


def _build_rule_index(
    rules: DataFrame, url_tokens: DataFrame, materialiser: Materialiser
) -> DataFrame:
    """Index each distinct rule by its rarest ``token``, dropping rules with a token that appears in no URL."""
    frequencies = materialiser(url_tokens.groupBy("token").count())
    rule_tokens = rules.withColumn("token", explode_outer("tokens")).fillna(
        _ANY_URL, "token"
    )
    with_counts = join_lookups(
        rule_tokens, Lookup(frequencies, ["token"]), spread_by=["rule"]
    ).fillna(0, "count")
    rarest_token_aggs = min_by("token", struct("count", "token")).alias("token"), F.min(
        "count"
    ).alias("count")
    keyed_rules = with_counts.groupBy("rule", "verdict", "priority", "expression").agg(
        *rarest_token_aggs
    )
    rule_index = materialiser(keyed_rules.filter(col("count") > 0).drop("count"))
    if rule_index.filter(col("token") == _ANY_URL).count() > MAX_UNINDEXED_RULES:
        raise ValueError(
            f"more than {MAX_UNINDEXED_RULES} rules have no whole word to be found by"
        )
    return rule_index
