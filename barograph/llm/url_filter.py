"""Allow or block URLs using a rule trie keyed on reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    translate,
)

from barograph.llm.batches import text_udf
from barograph.llm.frames import fold_shards, unique_column_name, valid_text

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Field order sets rule precedence: the greatest struct wins, and "block" sorts after "allow".
_MATCH_TYPE = "struct<length: int, host_length: int, verdict: string, rule: string>"
_ARROW_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)

# Trie nodes are dicts keyed by host labels and complete path segments prefixed with "/". This sentinel key
# holds the rules that end at a node, keyed by their trailing partial path segment.
_TERMINAL_KEY = None


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_trie(rules: Iterable[Row]) -> dict:
    root = {}
    for host, path, verdict in rules:
        if verdict not in VERDICTS:
            raise ValueError(
                f"The rule for {host}{path} must say one of {VERDICTS}, not {verdict!r}."
            )
        *segments, prefix = path.split("/")
        node = root
        for edge in [
            *reversed(host.split(".")),
            *(f"/{segment}" for segment in segments),
        ]:
            node = node.setdefault(edge, {})
        node_rules = node.setdefault(_TERMINAL_KEY, {})
        match = (len(host + path), len(host), verdict, host + path)
        node_rules[prefix] = max(match, node_rules.get(prefix, match))
    return root


def _find_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie
        for segment in path.split("/"):
            if node_rules := node.get(_TERMINAL_KEY):
                prefixes = (
                    node_rules
                    if len(node_rules) < len(segment)
                    else (segment[:n] for n in range(len(segment) + 1))
                )
                yield from (
                    node_rules[prefix]
                    for prefix in prefixes
                    if prefix in node_rules and segment.startswith(prefix)
                )
            if (node := node.get(f"/{segment}")) is None:
                break


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url_column: str = "url",
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``, without a shuffle.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's. The longest rule wins; ties go to the longer host and then to "block". If no rule matches,
    ``rule`` is null and the verdict is ``default``. Rules are broadcast in shards of ``shard_bytes``.

    The host is everything between ``://`` and the path, with ASCII letters lowercased. A URL that is null or has no
    ``://`` gets an empty host and path. A rule with a null or empty path covers the whole host, including the empty
    path. Rules with no host or no verdict are ignored. Pages are not deduplicated.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    url = valid_text(url_column)
    match_column = unique_column_name(pages, "_best")

    def apply_rule_shard(df: DataFrame, shard: list[Row]) -> DataFrame:
        trie = df.sparkSession.sparkContext.broadcast(_build_trie(shard))

        def find_best_matches(paths: pa.Array, hosts: pa.Array) -> pa.Array:
            urls = zip(hosts.to_pylist(), paths.to_pylist())
            return pa.array(
                [
                    max(_find_matching_rules(trie.value, *parts), default=None)
                    for parts in urls
                ],
                _ARROW_MATCH_TYPE,
            )

        return df.withColumn(
            match_column,
            greatest(
                match_column, text_udf(find_best_matches, _MATCH_TYPE)("path", "host")
            ),
        )

    parsed = pages.withColumns(
        {
            "host": _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_PATH_PATTERN, 2),
            match_column: lit(None).cast(_MATCH_TYPE),
        }
    )
    normalised_rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        valid_text("path").alias("path"),
        "verdict",
    )
    with_matches = fold_shards(
        parsed,
        normalised_rules.where("host <> '' AND verdict IS NOT NULL"),
        shard_bytes,
        apply_rule_shard,
    )
    verdict = coalesce(col(match_column)["verdict"], lit(default))
    return with_matches.withColumns(
        {"rule": col(match_column)["rule"], "verdict": verdict}
    ).drop(match_column)
