"""Near-duplicate documents by SimHash over word shingles.

Each text is reduced to a 64-bit fingerprint. Fingerprints that differ in at
most ``max_bits`` bits are linked, and linked documents form groups.

The search goes down a tree over the fingerprints' Gray-code order (see
:mod:`corpuslens.llm.gray_tree`). It covers all different fingerprints together
and returns a spanning set of links, never all pairs, so a group of copies of
any size costs links in proportion to its number of different fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.components import connected_components
from corpuslens.llm.gray_tree import link_fingerprints
from corpuslens.llm.staging import row_key, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_VOTE_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of one text.

    A-Z is lower-cased, words are runs without ASCII white space, and every
    run of ``shingle_words`` words votes with the bits of its XXH64 hash. A bit
    is set if it is set in over half of the hashes. A text with fewer words
    is one shingle; NULL, empty and blank texts have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _VOTE_BLOCK):
        block = hashes[at : at + _VOTE_BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, key, fp`` for every row of ``docs (doc_id, text)``; ``key`` tells different rows apart."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", row_key().alias("key"), fingerprint("text").alias("fp"))


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp, root, component_id`` for each different fingerprint of ``prints (doc_id, fp)``.

    ``root`` names the group; ``component_id`` is its smallest doc_id.
    """
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct, max_bits))
    member = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = staged(member.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    return staged(member.join(smallest, "root").select("fp", "root", "component_id"), "fingerprint-groups")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs (doc_id, text)``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the
    smallest doc_id reachable over links of at most ``max_bits`` bits, the
    document itself included. Repeated rows give repeated results. Texts
    without words all have fingerprint 0 and so form one group. A group whose
    doc_ids are all NULL has a NULL component_id. Other columns are ignored.
    """
    prints = staged(fingerprints(docs, shingle_words).drop("key"), "fingerprints")
    return prints.join(fingerprint_groups(prints, max_bits), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept.

    The row with the smallest doc_id stays; one without a doc_id stays only if
    its whole group has none. Rows are told apart by doc_id and text, so a
    repeated doc_id never removes another text, and of equal rows one stays.
    All columns are returned unchanged.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    grouped = prints.join(fingerprint_groups(prints, max_bits), "fp")
    kept = staged(grouped.groupBy("root").agg(first.alias("key")).select("key"), "kept-documents")
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("key")).join(kept, "key", "left_semi")
    if prints.join(kept, "key", "left_semi").count() > kept.count():
        rows = rows.dropDuplicates(["key"])
    return rows.select("row.*")
