"""Apply allow and block rules to URLs using a sort-merge range join.

Reversing the domain labels turns ``www.example.org`` into ``org.example.www.``, so a host and its subdomains form one
contiguous key interval. Any two intervals are either nested or disjoint. When rules and URLs are sorted together, a
single scan with a stack of open intervals therefore finds every rule matching a host. Rules are never broadcast.
"""

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfrank.core.matrices import Batches
from shelfrank.llm.columns import lower_ascii, null_to_empty

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 20


def apply_url_rules(
    df: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to a DataFrame with a ``url`` column.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to ``block``. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated as empty, and rules with
    a null host or an unknown verdict are ignored.

    The host is parsed after the first ``://``, ASCII-lowercased, and includes any port. A URL that is null or has no
    ``://`` gets an empty host and path. Duplicate rows are preserved, empty input gives empty output, and existing
    columns with the added names are overwritten. All columns are shuffled, so select only the required ones first.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = (
        df.drop("host", "path", "rule", "verdict")
        .select(
            F.struct("*").alias("row"),
            lower_ascii(host).alias("host"),
            path.alias("path"),
        )
        .withColumns(
            {
                "key": _host_key(),
                "lot": F.shiftrightunsigned(F.xxhash64(F.to_json("row")), 1),
            }
        )
    )
    intervals = (
        rules.where(F.col("host").isNotNull() & F.col("verdict").isin(*VERDICTS))
        .select(
            lower_ascii(F.col("host")).alias("host"),
            null_to_empty("path").alias("path"),
            "verdict",
        )
        .withColumns({"key": _host_key(), "end": _host_key(ending="/")})
    )
    merged = _partition_by_range(urls, intervals).repartition("range")
    # Sort rules (non-null verdict) first so they are on the stack before URLs with the same key are processed.
    merged = merged.sortWithinPartitions("range", "key", F.isnull("verdict"))
    added_fields = [
        StructField(name, StringType()) for name in ("host", "path", "rule", "verdict")
    ]
    evaluated = merged.mapInArrow(
        _match_sorted_urls, StructType([merged.schema["row"], *added_fields])
    )
    return evaluated.select(
        "row.*",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _host_key(ending: str = ".") -> Column:
    """Build a reversed-domain sort key. Ending in ``/``, the byte after ``.``, gives the interval's upper bound."""
    return F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(ending)
    ).cast("binary")


def _partition_by_range(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Assign each URL to one key ``range`` and replicate each rule to every range its interval overlaps.

    Boundaries are sampled and only affect partition balance. They include the salt (``lot``) to split skewed hosts.
    """
    n_ranges = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_samples = n_ranges * _SAMPLES_PER_RANGE
    sample = (
        urls.select("key", "lot")
        .sample(min(1.0, n_samples / max(urls.count(), 1)), seed=0)
        .limit(2 * n_samples)
    )
    bounds = sorted((bytes(key), salt) for key, salt in sample.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    @F.arrow_udf("int")
    def find_range(keys: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            [
                bisect_right(bounds, pair)
                for pair in zip(keys.to_pylist(), salts.to_pylist())
            ],
            pa.int32(),
        )

    overlapping_ranges = F.sequence(
        find_range("key", F.lit(-1)), find_range("end", F.lit(-1))
    )
    bucketed_urls = urls.withColumn("range", find_range("key", "lot")).drop("lot")
    return bucketed_urls.unionByName(
        intervals.withColumn("range", F.explode(overlapping_ranges)).drop("end"), True
    )


class _HostRules(NamedTuple):
    """Rules for a single host: verdicts keyed by path prefix, and the distinct prefix lengths."""

    key: bytes
    host: str
    verdicts: dict[str, str]
    lengths: set[int]

    def add(self, path: str, verdict: str) -> None:
        self.lengths.add(len(path))
        if self.verdicts.get(path) != "block":
            self.verdicts[path] = verdict

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.lengths:
            if verdict := self.verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _match_sorted_urls(batches: Batches) -> Batches:
    """Match URLs to rules in one sorted scan, keeping only rules for the current host and its parents in memory."""
    stack: list[_HostRules] = []
    current_range = None
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist()
            for name in ("range", "key", "host", "path", "verdict")
        )
        for key_range, key, host, path, verdict in zip(*columns):
            while stack and not (
                key_range == current_range and key.startswith(stack[-1].key)
            ):
                stack.pop()
            current_range = key_range
            if verdict is None:
                matches = (
                    match
                    for host_rules in reversed(stack)
                    for match in host_rules.fitting(path)
                )
                best_matches.append(
                    max(matches, key=lambda match: len(match[0]), default=(None, None))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host, {}, set()))
            stack[-1].add(path, verdict)
        if best_matches:
            urls = batch.filter(batch["verdict"].is_null()).select(
                ["row", "host", "path"]
            )
            rules, verdicts = (
                pa.array(column, pa.string()) for column in zip(*best_matches)
            )
            yield urls.append_column("rule", rules).append_column("verdict", verdicts)
