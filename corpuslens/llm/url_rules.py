"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is a host and a path prefix. It fits its host and all subdomains, for
paths that begin with its path; the longest fitting rule decides. Rule lists may
hold many millions of entries, so they are never put into a Python dictionary or
a join with every page. They are written once as an index: sorted 64-bit
xxhash keys and, beside them, the full rule strings. Tasks map the key file into
memory, look up all candidate keys of a batch of URLs with one vectorised binary
search, and compare the stored string of each hit, so a digest collision never
decides.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.session import scratch_path

ALLOW, BLOCK = "allow", "block"
# Host, path and verdict of the default rules.
DEFAULT_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
SHARD_RULES = 4_000_000


def build_index(rules: DataFrame, folder: str | None = None, shard_rules: int = SHARD_RULES) -> DataFrame:
    """Write ``rules (host, path, verdict)`` as sorted shards; return the table of shards.

    Each shard covers a range of keys and holds about ``shard_rules`` rules.
    ``folder`` must be reachable by all executors and defaults to a fresh one
    below the checkpoint folder. Where a rule is given twice, blocking wins.
    Rules with a NULL field are ignored.
    """
    spark = rules.sparkSession
    folder = folder or scratch_path(spark, "url-rules")
    keyed = (
        rules.where("host is not null and path is not null and verdict is not null")
        .groupBy(F.concat("host", "path").alias("rule"), F.length("path").alias("path_length"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", F.xxhash64("rule"))
    )
    shards = max(1, -(-keyed.count() // shard_rules))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if not parts or not sum(map(len, parts)):
            return
        shard = pd.concat(parts)
        name = f"{folder}/{xxhash.xxh64_hexdigest(shard['rule'].iloc[0])}-{len(shard)}"
        text = [r.encode() + (b"+" if v == ALLOW else b"-") for r, v in zip(shard["rule"], shard["verdict"])]
        _write_array(f"{name}.keys", shard["key"].to_numpy(np.int64))
        _write_array(f"{name}.ends", np.cumsum([len(t) for t in text], dtype=np.int64))
        _write_array(f"{name}.text", np.frombuffer(b"".join(text), np.uint8))
        lengths = sorted(set(shard["path_length"].tolist()))
        longest = int((shard["rule"].str.len() - shard["path_length"]).max())
        yield pd.DataFrame(
            {"shard": [name], "low": [shard["key"].iloc[0]], "path_lengths": [lengths], "longest_host": [longest]}
        )

    table = (
        keyed.repartitionByRange(shards, "key")
        .sortWithinPartitions("key")
        .mapInPandas(write, "shard string, low long, path_lengths array<int>, longest_host int")
    )
    listing = f"{folder}/shards"
    table.write.parquet(listing)
    return spark.read.schema(table.schema).parquet(listing)


def _file(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if urlsplit(uri).scheme else f"file://{uri}")


def _write_array(uri: str, values: np.ndarray) -> None:
    fs, path = _file(uri)
    fs.create_dir(path.rpartition("/")[0])
    buffer = io.BytesIO()
    np.save(buffer, values)
    with fs.open_output_stream(path) as out:
        out.write(buffer.getbuffer())


def _open_array(uri: str) -> np.ndarray:
    """The stored array, mapped into memory where the shared folder is mounted."""
    fs, path = _file(uri)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with fs.open_input_file(path) as source:
        return np.load(io.BytesIO(source.read()))


class RuleIndex:
    """Lookups in the shards of an index."""

    def __init__(self, shards: list[tuple[str, int, list[int], int]]):
        shards = sorted(shards, key=lambda s: s[1])
        self.lows = np.array([low for _, low, _, _ in shards], np.int64)
        self.path_lengths = sorted({n for _, _, lengths, _ in shards for n in lengths})
        self.longest_host = max((longest for *_, longest in shards), default=0)
        self.parts = [[_open_array(f"{name}.{part}") for part in ("keys", "ends", "text")] for name, *_ in shards]

    def find(self, rules: list[str]) -> list[str | None]:
        """The verdict of each string that is a rule, else None."""
        keys = np.array([xxhash.xxh64_intdigest(r.encode("utf-8", "surrogatepass"), 42) for r in rules], np.uint64).view(np.int64)
        verdicts: list[str | None] = [None] * len(rules)
        shard_of = np.searchsorted(self.lows, keys, "right") - 1
        for s in np.unique(shard_of[shard_of >= 0]):
            stored, ends, text = self.parts[s]
            mine = np.flatnonzero(shard_of == s)
            left, right = (np.searchsorted(stored, keys[mine], side) for side in ("left", "right"))
            for i, low, high in zip(mine[left < right], left[left < right], right[left < right]):
                for at in range(low, high):  # more than one only where digests collide
                    entry = text[ends[at - 1] if at else 0 : ends[at]].tobytes()
                    if entry[:-1] == rules[i].encode("utf-8", "surrogatepass"):
                        verdicts[i] = ALLOW if entry[-1:] == b"+" else BLOCK
        return verdicts

    def judge(self, hosts: pd.Series, paths: pd.Series, default: str) -> pd.DataFrame:
        """The longest fitting rule of each URL and its verdict."""
        candidates, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            starts = [0, *(at + 1 for at, c in enumerate(host) if c == ".")] if host else []
            for start in starts:
                if len(host) - start > self.longest_host:
                    continue  # longer than the host of any rule
                domain = host[start:]
                fitting = [domain + path[:n] for n in self.path_lengths if n <= len(path)]
                candidates += fitting
                owner += [i] * len(fitting)
        rule: list[str | None] = [None] * len(hosts)
        verdict = [default] * len(hosts)
        for i, text, found in zip(owner, candidates, self.find(candidates)):
            if found and (rule[i] is None or len(text) > len(rule[i])):
                rule[i], verdict[i] = text, found
        return pd.DataFrame({"rule": rule, "verdict": verdict})


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, default: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages (page_id, url)``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; the path follows up to ``?``, ``#`` or the end.
    Both are empty for NULL and for URLs without ``://``. A URL that no rule
    fits has a NULL rule and the ``default`` verdict. Repeated rows give
    repeated results. ``rules (host, path, verdict)`` default to
    ``DEFAULT_RULES``.
    """
    spark = pages.sparkSession
    if rules is None:
        rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    shards = [(r.shard, r.low, r.path_lengths, r.longest_host) for r in build_index(rules).collect()]

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(shards)
        for hosts, paths in batches:
            yield index.judge(hosts, paths, default)

    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, rest, 1), upper, lower).alias("host"),
        F.regexp_extract(url, rest, 2).alias("path"),
    )
    return split.withColumn("found", judge("host", "path")).select("page_id", "host", "path", "found.*")
