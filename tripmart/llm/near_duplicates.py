"""Exact similarity join of documents on their word shingles.

Two documents link when they share at least 80 % of their united shingles.
Each then misses at most a fifth of its own shingles in the other.  Shingles
are put in one order for all documents, rare ones first and the most frequent
ones last, so linked documents share a shingle early in that order:

* if the first one shared is rare, it lies in both prefixes: a rare shingle
  of the prefix is a key by itself;
* otherwise both prefixes, extended by one more shingle than there are
  classes of frequent shingles, share two of one class: pairs within a class
  are the keys of frequent shingles.

Documents with a common key are verified on their whole shingle sets, unless
small bitmaps of the sets already show that they differ too much.  They are
first compared with one member of the key only, its hub; what this links needs
no further comparison, so a group of thousands of copies costs one comparison
a copy.  What a small key still holds of different components is
then compared in one go.  In a large key each member is described by how it
differs from the hub: what a document that does not link with the hub has in
common with another it links with is more than the hub explains, so differences
are the finer keys of such a group.  Which shingles count as frequent and which
keys as small changes the work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import run_dir
from tripmart.llm.components import connected_components
from tripmart.llm.shingles import mix, shingle_set
from tripmart.llm.tables import id_and_text, keyed_rows, read_texts

#: Links need ``100 * shared >= PERCENT * united`` shingles.
PERCENT = 80
#: A shingle in more documents than this is frequent; the most frequent ones are kept, 12 MB at most.
FREQUENT, MOST_FREQUENT = 16, 1_000_000
#: Texts of fewer shingles use single keys for frequent shingles as well.
SHORT = 32
#: Members of a key up to which all of them are compared with each other.  Beyond, describing a member by its
#: differences takes fewer rows than comparing it with all others.
SMALL_KEY = 256
#: 64-bit columns that say which shingles of its hub a document lacks.
LOST_LONGS = 4
LOST = [f"lost_{k}" for k in range(LOST_LONGS)]
HUB_COLUMNS = ["key", "id", "n_shingles", "hub", "hub_size"]
#: Ids that are sent to all tasks at most, 8 bytes each; more are joined.
MOST_IDS = 1_000_000


def _needed(n: int) -> int:
    """Shingles that a document of ``n`` has in common with any linked one, at least."""
    return -(-PERCENT * n // 100)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle's last digits, two places a shingle at least; sizes are powers of two."""
    places = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    found = np.zeros(places, bool)
    found[(shingles & np.uint64(places - 1)).astype(np.int64)] = True
    return np.packbits(found)


def may_link(bits_a: np.ndarray, n_a: int, bits_b: np.ndarray, n_b: int) -> bool:
    """Whether sets of ``n_a`` and ``n_b`` shingles with these bitmaps can link.

    Every bit that only one of them has stands for a shingle, at least, that
    the other lacks.  A larger bitmap is folded to the size of the smaller.
    """
    size = min(len(bits_a), len(bits_b))
    a, b = (np.bitwise_or.reduce(bits.reshape(-1, size)) for bits in (bits_a, bits_b))
    both = np.bitwise_count(a & b).sum()
    shared = int(min(n_a - np.bitwise_count(a).sum() + both, n_b - np.bitwise_count(b).sum() + both))
    return 100 * shared >= PERCENT * (n_a + n_b - shared)


def rare_first(shingles: np.ndarray, frequent: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rare ones of sorted ``shingles``, and the frequent ones by frequency."""
    at = np.searchsorted(frequent, shingles)
    known = frequent[np.minimum(at, len(frequent) - 1)] == shingles if len(frequent) else np.zeros(len(shingles), bool)
    return shingles[~known], shingles[known][np.argsort(place[at[known]])]


def signature_keys(shingles: np.ndarray, frequent: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Keys of a document, of which linked documents have one in common.

    ``frequent`` holds the frequent shingles in ascending order, ``place``
    where each comes when they are ordered by frequency.
    """
    n = len(shingles)
    if not n:
        return shingles
    spare = n - _needed(n)
    rare, common = rare_first(shingles, frequent, place)
    keys = [rare[: spare + 1]]
    if len(rare) <= spare:
        if n < SHORT:
            keys.append(common[: spare + 1 - len(rare)])
        # The larger of two linked documents sets the number of classes; it may be this one or up to n / 0.8.
        for level in {n.bit_length(), (100 * n // PERCENT).bit_length()}:
            if 1 << level > SHORT:
                classes = (1 << level) // 16
                used = common[: spare + classes + 1 - len(rare)]
                own = mix(used) % np.uint64(classes)
                used = used[np.argsort(own, kind="stable")]
                own = np.sort(own)
                step = 1
                while step < len(used) and (same := own[step:] == own[:-step]).any():
                    first, second = used[:-step][same], used[step:][same]
                    keys.append(mix(mix(first + np.uint64(level)) + second))
                    step += 1
    return np.unique(np.concatenate(keys))


def _profile(docs: DataFrame) -> DataFrame:
    """Size, digest and bitmap of each shingle set; the first row of a batch has the shingles it often repeats."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in batch.column("text").to_pylist()]
            if not sets:
                continue
            found, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times > 2
            repeated = [list(zip(found[often].view(np.int64).tolist(), times[often].tolist(), strict=True))]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([bitmap(s).tobytes() for s in sets], pa.binary()),
                pa.array([[{"shingle": s, "times": t} for s, t in r] for r in repeated] + [None] * (len(sets) - 1),
                         pa.list_(pa.struct([("shingle", pa.int64()), ("times", pa.int64())]))),
            ], names=["doc_id", "n_shingles", "digest", "bits", "repeated"])

    return docs.mapInArrow(profile, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, digest binary, bits binary, "
                                    "repeated array<struct<shingle:long,times:long>>")


def _signatures(docs: DataFrame, shared: Broadcast) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in batch.column("text").to_pylist()]
            keys = [signature_keys(s, *shared.value) for s in sets]
            if keys:
                rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), batch.column("doc_id").take(pa.array(rows)),
                     pa.array(np.array([len(s) for s in sets], np.int32)[rows])],
                    names=["key", "id", "n_shingles"])

    return docs.mapInArrow(sign, f"key long, id {dict(docs.dtypes)['doc_id']}, n_shingles int")


def with_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key occurs more than once, each with the first of its key as ``hub``, of ``hub_size`` shingles.

    Rows come sorted by key; equal ones next to each other count once.
    """
    last = None  # held back until the next row tells whether its key is shared
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c) for c in ("key", "id", "n_shingles")]
        hubs = columns[1:]
        if last is not None:
            columns = [pa.concat_arrays([old, new]) for old, new in zip(last[:3], columns, strict=True)]
            hubs = [pa.concat_arrays([old, new]) for old, new in zip(last[3:5], hubs, strict=True)]
        keys, ids, sizes = columns
        key, size = keys.to_numpy(), sizes.to_numpy()
        same = key[1:] == key[:-1]
        repeated = same & (size[1:] == size[:-1]) & pc.equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
        # The row held back stands first and brings its own hub, so each run's first entry holds the hub of all.
        begin = np.maximum.accumulate(np.where(np.append(False, same), 0, np.arange(len(key))))
        fresh = np.append(True, ~repeated)
        rows = np.flatnonzero(fresh)
        same = key[rows][1:] == key[rows][:-1]
        shared = np.append(False, same) | np.append(same, False)
        shared[0] |= last is not None and last[5]
        table = [c.take(pa.array(rows)) for c in columns] + [h.take(pa.array(begin[rows])) for h in hubs]
        last = [*(c[-1:] for c in table), bool(shared[-1])]
        shared[-1] = False
        yield pa.RecordBatch.from_arrays(table, names=HUB_COLUMNS).filter(pa.array(shared))
    if last is not None and last[5]:
        yield pa.RecordBatch.from_arrays(last[:5], names=HUB_COLUMNS)


def _keys_with_hubs(signatures: DataFrame) -> DataFrame:
    """Shared keys with their hubs: one shuffle, then a pass over sorted rows."""
    ordered = signatures.repartition("key").sortWithinPartitions("key", F.xxhash64("id"), "id", "n_shingles")
    kind = dict(signatures.dtypes)["id"]
    return ordered.mapInArrow(with_hubs, f"key long, id {kind}, n_shingles int, hub {kind}, hub_size int")


def _bounded(ids: DataFrame) -> DataFrame:
    """``ids``, sent to all tasks if there are few enough."""
    return F.broadcast(ids) if ids.count() <= MOST_IDS else ids


def _with_ids(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` occurs in ``pairs``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return rows.join(_bounded(ids), "doc_id", "left_semi")


def _sets(docs: DataFrame) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["id", "shingles"])

    return docs.mapInArrow(sets, f"id {dict(docs.dtypes)['doc_id']}, shingles binary")


def _comparable(met: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different components whose sizes allow a link."""
    alike = F.least("n_shingles", "hub_size") * 100 >= F.greatest("n_shingles", "hub_size") * PERCENT
    return met.where((F.col("component") != F.col("hub_component")) & alike).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))


def _likely(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that may link by their bitmaps."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v.as_buffer(), np.uint8) for v in batch.column(c)] for c in ("x", "y"))
            sizes = (batch.column(c).to_pylist() for c in ("n_x", "n_y"))
            keep = [may_link(a, n, b, m) for a, b, n, m in zip(x, y, *sizes, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    profile = _with_ids(profile, pairs)
    first = profile.select(F.col("doc_id").alias("a"), F.col("bits").alias("x"), F.col("n_shingles").alias("n_x"))
    second = profile.select(F.col("doc_id").alias("b"), F.col("bits").alias("y"), F.col("n_shingles").alias("n_y"))
    return pairs.join(second, "b").join(first, "a").mapInArrow(likely, pairs.select("a", "b").schema).distinct()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that link."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(y, x)
                shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                linked.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    first, second = sets.alias("first"), sets.alias("second")
    both = pairs.join(second, F.col("b") == F.col("second.id")).join(first, F.col("a") == F.col("first.id"))
    both = both.select("a", "b", F.col("first.shingles").alias("x"), F.col("second.shingles").alias("y"))
    return both.mapInArrow(verify, pairs.select("a", "b").schema).distinct()


def difference_keys(own: np.ndarray, hub: np.ndarray, least: int, frequent: np.ndarray,
                    place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys by which a document that does not link with ``hub``, a far one, meets all it links with.

    Two flags come with each key: whether it serves the document as the far
    one of a pair, and whether it serves it as the other one.  ``least`` is the
    size of the smallest document compared with this hub.

    The last array says how many shingles that the hub lacks are ``left`` from
    this key on.  All documents have them in one order, so a pair that first
    meets at a key shares no more of them than the smaller number.

    Linked sets share PERCENT / (100 + PERCENT) of their sizes' sum, a far one
    less than that with the hub.  So it shares a shingle that the hub lacks with
    every linked document, unless that one is smaller than the hub.  Then that
    one may lack only few of the hub's shingles that the far one has: fewer
    than this part of the sizes' difference.
    """
    whole = 100 + PERCENT
    added = np.setdiff1d(own, hub, assume_unique=True)
    common = len(own) - len(added)
    far = common * whole < PERCENT * (len(own) + len(hub))
    # The least that it shares with any document it links with, and of that, what the hub lacks.
    shared = -(-PERCENT * (100 * len(own) + max(100 * least, PERCENT * len(own))) // (100 * whole))
    lacking = len(added)
    added = np.concatenate(rare_first(added, frequent, place))[: max(0, lacking - max(1, shared - common) + 1)]
    missing = np.setdiff1d(hub, own, assume_unique=True)
    few = max(0, -(-PERCENT * (len(hub) - len(own)) // whole))
    if not (far and shared <= common):
        missing = missing[:few]
    cell = mix(np.bitwise_xor.reduce(mix(hub), keepdims=True))
    as_far = np.full(len(added) + len(missing), far)
    as_far[len(added):] &= shared <= common
    as_other = np.arange(len(as_far)) < len(added) + few
    left = np.full(len(as_far), lacking)
    left[:len(added)] -= np.arange(len(added))
    return mix(np.concatenate([added, missing]) + cell), as_far, as_other, left


def lost_places(own: np.ndarray, hub: np.ndarray) -> np.ndarray:
    """Bits for the shingles of ``hub`` that ``own`` lacks.

    Two documents together lack at least as many as their united bits.
    """
    lost = np.zeros(64 * LOST_LONGS, bool)
    lost[np.flatnonzero(~np.isin(hub, own, assume_unique=True)) % len(lost)] = True
    return np.packbits(lost).view(np.int64)


def _differences(met: DataFrame, sets: DataFrame, shared: Broadcast) -> DataFrame:
    """The keys of each ``id``'s differences from its ``hub``, with ``n_shingles``, ``component``, both flags and what bounds a pair's common part."""
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, hubs = ([np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column(c)] for c in ("x", "y"))
            found = [difference_keys(x, y, n, *shared.value)
                     for x, y, n in zip(own, hubs, batch.column("least").to_pylist(), strict=True)]
            if found:
                keys, *rest = (np.concatenate(part) for part in zip(*found, strict=True))
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                lost = np.stack([lost_places(x, y) for x, y in zip(own, hubs, strict=True)])[rows]
                sizes = np.array([len(y) for y in hubs])[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), *[batch.column(c).take(pa.array(rows)) for c in ("id", "n_shingles", "component")],
                     *map(pa.array, [*rest, sizes, *lost.T])],
                    names=["key", "id", "n_shingles", "component", "as_far", "as_other", "left", "whole", *LOST])

    own, hubs = sets.withColumnRenamed("shingles", "x"), sets.select(F.col("id").alias("hub"), F.col("shingles").alias("y"))
    least = met.groupBy("hub").agg(F.min("n_shingles").alias("least"))
    both = met.join(own, "id").join(hubs.join(least, "hub"), "hub")
    kind = dict(met.dtypes)["id"]
    return both.select("id", "n_shingles", "component", "x", "y", "least").mapInArrow(
        differ, f"key long, id {kind}, n_shingles long, component {kind}, as_far boolean, as_other boolean, left long, whole long, "
                + ", ".join(f"{c} long" for c in LOST))


def _finer_pairs(changes: DataFrame) -> DataFrame:
    """Pairs with a common difference from their hub that may share enough of the hub and beyond it."""
    others = _as_hub(changes.where("as_other"), F.col("left").alias("hub_left"), *[F.col(c).alias(f"hub_{c}") for c in LOST])
    lost = sum(F.bit_count(F.col(c).bitwiseOR(F.col(f"hub_{c}"))) for c in LOST)
    most = F.col("whole") - lost + F.least("left", "hub_left")
    enough = most * (100 + PERCENT) >= PERCENT * (F.col("n_shingles") + F.col("hub_size"))
    return _comparable(changes.where("as_far").join(others, "key").where(enough))


def _different_keys(small: DataFrame) -> DataFrame:
    """One key of all that have the same members, SMALL_KEY at most."""
    members = F.array_sort(F.collect_list(F.struct("id", "n_shingles", "component"))).alias("members")
    return small.groupBy("key").agg(members).groupBy("members").agg(F.min("key").alias("key")).select("key", F.inline("members"))


def _as_hub(members: DataFrame, *more: Column) -> DataFrame:
    return members.select("key", F.col("id").alias("hub"), F.col("n_shingles").alias("hub_size"),
                          F.col("component").alias("hub_component"), *more)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents of ``docs`` (``doc_id``, ``text``).

    One row for each input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself
    included.  NULL texts and texts without words have no shingles and link
    with nothing.  Rows with the same ``doc_id`` are one document that has
    all links of its rows.  A row without ``doc_id`` stands alone.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = id_and_text(docs)
    profile = stored("profile", _profile(texts))
    often = (profile.select(F.inline("repeated")).groupBy("shingle").agg(F.sum("times").alias("times"))
             .where(F.col("times") > FREQUENT).orderBy(F.desc("times"), "shingle").limit(MOST_FREQUENT))
    often = often.orderBy("times", "shingle").select("shingle")
    by_frequency = np.array([r.shingle for r in often.collect()], np.int64).view(np.uint64)
    place = np.argsort(by_frequency).astype(np.int32)
    frequent = spark.sparkContext.broadcast((by_frequency[place], place))

    # Equal sets go on as one document, the one with the smallest id.
    known = profile.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored("copies", known.join(first, "digest").select("doc_id", "first", "n_shingles"))
    only_copies = copies.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("first")).alias("own")).where("NOT own")
    different = texts.where("doc_id IS NOT NULL").join(_bounded(only_copies.select("doc_id")), "doc_id", "left_anti")
    keys = stored("keys", _keys_with_hubs(_signatures(different, frequent)))
    keys = keys.withColumns({c: F.col(c).cast("long") for c in ("n_shingles", "hub_size")})

    links = copies.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    met = keys.select("id", "n_shingles", "hub", "hub_size", F.col("id").alias("component"), F.col("hub").alias("hub_component"))
    pairs = stored("hub-candidates", _comparable(met).distinct())
    pairs = stored("hub-pairs", _likely(pairs, profile))
    hub_links = stored("hub-links", _verified(pairs, _sets(_with_ids(texts, pairs))))
    links = links.union(hub_links)
    groups = stored("hub-groups", connected_components(links))

    placed = keys.drop("hub", "hub_size").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    mixed = stored("mixed-keys", mixed.where("low <> high").select("key", "members"))
    small = _different_keys(placed.join(mixed.where(F.col("members") <= SMALL_KEY), "key", "left_semi"))
    pairs = _comparable(small.join(_as_hub(small), "key").where("id < hub"))
    # The hub of a large key is now the member with most links: few differ much from it.
    linked = hub_links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("linked"))
    large = stored("large-keys", placed.join(mixed.where(F.col("members") > SMALL_KEY), "key", "left_semi").join(linked, "id", "left"))
    centre = F.max_by(F.struct("id", "n_shingles", "component"), F.struct(F.coalesce("linked", F.lit(0)), F.xxhash64("id")))
    centres = _as_hub(large.groupBy("key").agg(centre.alias("centre")).select("key", "centre.*"))
    met = stored("met", large.drop("linked").join(centres, "key").drop("key").distinct())
    pairs = pairs.union(_comparable(met))
    ids = met.select(F.col("hub").alias("a"), F.col("id").alias("b"))
    changes = stored("differences", _differences(met, _sets(_with_ids(texts, ids)), frequent))
    pairs = stored("candidates", pairs.union(_finer_pairs(changes)).distinct())
    pairs = stored("pairs", _likely(pairs, profile))
    links = stored("links", _verified(pairs, _sets(_with_ids(texts, pairs))))
    # What is left to join are the groups so far.
    for end in ("a", "b"):
        own = groups.withColumnRenamed("id", end)
        links = links.join(own, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = stored("groups", connected_components(links)).select(F.col("id").alias("component"), F.col("component").alias("whole"))
    rows = profile.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "doc_id")).join(joined, "component", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("whole", "component").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest ``doc_id``.

    Rows are grouped by their own texts, also where they share a ``doc_id``.
    All rows without ``doc_id`` stay.
    """
    rows = keyed_rows(docs)
    known = rows.where("row.doc_id IS NOT NULL")
    groups = near_duplicate_groups(known.select(F.col("key").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "key")
    kept = groups.join(known.select("key", "row.doc_id"), "key").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "key"))["key"].alias("key"))
    return known.join(kept, "key", "left_semi").union(rows.where("row.doc_id IS NULL")).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_texts(spark, data_dir, "documents", "doc_id", "text"))
