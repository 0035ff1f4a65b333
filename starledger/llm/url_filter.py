"""Host and path rules for URLs, held in a Bloom filter cascade.

Level 1 holds the listed keys, level 2 the keys of the corpus that level 1 wrongly accepts,
level 3 the listed keys that level 2 wrongly accepts, and so on until no error is left. For
every key that occurs in the corpus the cascade then answers exactly, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class BloomFilter:
    """A Bloom filter of strings; ``seed`` makes filters of different levels independent."""

    def __init__(self, keys: Iterable[str], error_rate: float, seed: int):
        keys = list(keys)
        self.seed = seed
        self.size = max(8, math.ceil(-len(keys) * math.log(error_rate) / math.log(2) ** 2))
        self.hashes = max(1, round(self.size / max(1, len(keys)) * math.log(2)))
        self.bits = bytearray(self.size // 8 + 1)
        for key in keys:
            for at in self._places(key):
                self.bits[at >> 3] |= 1 << (at & 7)

    def _places(self, key: str) -> Iterator[int]:
        h = xxhash.xxh3_128_intdigest(key, self.seed)
        step, at = h >> 64 | 1, h & (1 << 64) - 1
        return ((at + i * step) % self.size for i in range(self.hashes))

    def __contains__(self, key: str) -> bool:
        return all(self.bits[at >> 3] >> (at & 7) & 1 for at in self._places(key))


class Cascade:
    """Exact membership of ``listed`` for every key tested against the first level while building."""

    def __init__(self, listed: set[str], universe_size: int):
        # About as many corpus keys pass the first level wrongly as there are listed keys.
        rate = min(0.5, max(1, len(listed)) / max(1, universe_size))
        self.levels = [BloomFilter(listed, rate, 0)] if listed else []
        self.listed = listed

    def wrongly_accepts(self, key: str) -> bool:
        return bool(self.levels) and key in self.levels[0] and key not in self.listed

    def complete(self, accepted: set[str]) -> Cascade:
        """Adds levels until the listed keys and the wrongly ``accepted`` ones are told apart."""
        encode, test = accepted, self.listed
        while encode:
            self.levels.append(BloomFilter(encode, 0.5, len(self.levels)))
            encode, test = {key for key in test if key in self.levels[-1]}, encode
        self.listed = set()
        return self

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def _candidates(rules: dict[str, str]) -> Column:
    """Every host suffix and path prefix of a row that has the shape of some rule, longest first."""
    split = [rule.partition("/") for rule in rules]
    labels = sorted({host.count(".") + 1 for host, _, _ in split})
    lengths = sorted({len(slash + path) for _, slash, path in split})
    keys = [F.when(F.length("path") >= n, F.concat(F.substring_index("host", ".", -k), F.substring("path", 1, n)))
            for k in labels for n in lengths]
    found = F.array_distinct(F.array_compact(F.array(*keys))) if keys else F.array().cast("array<string>")
    return F.array_sort(found, lambda a, b: F.length(b) - F.length(a))


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    ``rules`` maps a host and path start, like ``example.com/en/``, to ``allow`` or ``block``.
    A rule fits its host and all subdomains if the path starts with the rule's; the longest
    wins. Without one, ``rule`` is null and the verdict is ``default``. The rules and about as
    many wrongly accepted keys pass through the driver, never the keys of the corpus.
    Null and malformed URLs have an empty host and path, which no rule fits.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("keys", _candidates(rules))
    shapes = len({r.partition("/")[0].count(".") for r in rules}) * len({len(r) - r.find("/") for r in rules})
    size = pages.count() * shapes
    cascades = {v: Cascade({r for r, is_ in rules.items() if is_ == v}, size) for v in ("allow", "block")}

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column(0).flatten().unique().to_pylist()
            found = [(v, key) for v, cascade in cascades.items() for key in seen if cascade.wrongly_accepts(key)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, _ in found], pa.string()), pa.array([k for _, k in found], pa.string())],
                ["verdict", "key"])

    wrong = parts.select("keys").mapInArrow(errors, "verdict string, key string").distinct().collect()
    done = {v: cascade.complete({r.key for r in wrong if r.verdict == v}) for v, cascade in cascades.items()}

    @F.pandas_udf("rule string, verdict string")
    def judge(keys: pd.Series) -> pd.DataFrame:
        known: dict[str, str | None] = {}

        def verdict(key: str) -> str | None:
            if key not in known:
                known[key] = next((v for v, cascade in done.items() if key in cascade), None)
            return known[key]

        found = [next(((key, v) for key in row if (v := verdict(key))), (None, default)) for row in keys]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    return parts.withColumn("found", judge("keys")).select("page_id", "host", "path", "found.rule", "found.verdict")
