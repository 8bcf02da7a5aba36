"""Near duplicates by SimHash fingerprints and meet-in-the-middle search.

Two 64-bit fingerprints that differ in at most ``2 r`` bits have a common
value within ``r`` bits of both.  So every fingerprint emits all variants
within ``r`` flipped bits, and equal variants reveal a link.  Conversely, two
fingerprints that share a variant differ in at most ``2 r`` bits, so each
collision is a true link.

The variants travel by their leading bits: a fingerprint is sent once to each
prefix its variants can have, and the receiving task spells out the variants
with that prefix.  This moves a few dozen rows per fingerprint, not thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.components import connected_components
from auditflow.llm.shared import saved, whole_texts

BITS = 64
SEED = 42
# A task spells out at most about this many variants at a time.
MAX_VARIANTS = 1 << 22


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the shingles of a text: A-Z lower-cased, words parted by
    ASCII white space, repeats counted.  A shorter text is one shingle; a
    text without words has fingerprint 0."""
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    if len(words) <= shingle_words:
        hashes = [xxh64_digest(joined, SEED)]
    else:
        starts = [0, *(e + 1 for e in ends)]
        shingles = map(joined.__getitem__, map(slice, starts, ends[shingle_words - 1 :]))
        hashes = list(map(xxh64_digest, shingles, repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(len(hashes), BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (signed 64-bit) of every document."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in whole_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(hash_texts, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


@lru_cache(maxsize=256)
def flips(bits: int, most: int) -> np.ndarray:
    """All masks of ``bits`` bits with at most ``most`` set."""
    return np.array([sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(bits), n)], np.uint64)


def colliding_pairs(prints: np.ndarray, prefix: int, prefix_bits: int, radius: int) -> Iterator[np.ndarray]:
    """Pairs of positions in ``prints`` (two columns) that share a variant
    with the given leading bits.  Splits the prefix while there are too many
    variants, so memory stays bounded."""
    rest = BITS - prefix_bits
    off = np.bitwise_count((prints >> np.uint64(rest)) ^ np.uint64(prefix)) if prefix_bits else np.zeros(len(prints), np.uint8)
    near = np.flatnonzero(off <= radius)
    variants = sum(int((off == n).sum()) * len(flips(rest, radius - n)) for n in range(radius + 1))
    if variants > MAX_VARIANTS and prefix_bits < BITS - 2 * radius:
        for bit in (0, 1):
            for pairs in colliding_pairs(prints[near], 2 * prefix + bit, prefix_bits + 1, radius):
                yield near[pairs]
        return
    low = prints & np.uint64((1 << rest) - 1)
    values, owners = [], []
    for n in range(radius + 1):
        own = np.flatnonzero(off == n)
        values.append((low[own][:, None] ^ flips(rest, radius - n)).ravel())
        owners.append(np.repeat(own, len(flips(rest, radius - n))))
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    same = np.flatnonzero(value[1:] == value[:-1])
    yield np.unique(np.stack([owner[same], owner[same + 1]], axis=1), axis=0)


def local_roots(n: int, pairs: list[np.ndarray]) -> np.ndarray:
    """For each of ``n`` positions the smallest one that ``pairs`` connect it to."""
    root = np.arange(n)
    a, b = np.concatenate([np.empty((0, 2), np.int64), *pairs]).T
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect every two values of ``fingerprint``
    (distinct) which differ in at most ``max_distance`` bits, directly or
    through other such links."""
    radius = max_distance // 2
    per_print = len(flips(BITS, radius))
    count = prints.count()
    # Longer prefixes for more fingerprints: a task's share stays the same.
    prefix_bits = min(24, max(6, (count * per_print >> 20).bit_length()))
    masks = F.array(*[F.lit(int(m)) for m in flips(prefix_bits, radius)])
    sent = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.shiftrightunsigned("fingerprint", BITS - prefix_bits).bitwiseXOR(F.col("mask")).alias("prefix"), "fingerprint"
    )

    def link(group: pa.Table) -> pa.Table:
        found = np.sort(group.column("fingerprint").to_numpy()).view(np.uint64)
        prefix = group.column("prefix")[0].as_py()
        root = local_roots(len(found), list(colliding_pairs(found, prefix, prefix_bits, radius)))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": found[linked].view(np.int64), "b": found[root[linked]].view(np.int64)})

    return sent.groupBy("prefix").applyInArrow(link, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                   max_distance: int = 4) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key reachable over links between
    fingerprints that differ in at most ``max_distance`` (an even number of)
    bits.  Null and blank texts share fingerprint 0 and are linked like any
    other; null keys are never a ``component_id`` unless the whole group has
    none."""
    if max_distance % 2:
        raise ValueError("max_distance must be even: each side flips half of it")
    marked = saved(with_fingerprints(docs, key, text, shingle_words), "fingerprints")
    per_print = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    parts = connected_components(near_links(per_print.select("fingerprint"), max_distance))
    # Copies collapse to their fingerprint before anything is gathered.
    rooted = per_print.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
