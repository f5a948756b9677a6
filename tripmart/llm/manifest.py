"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf.  The leaves of a subset, such as a language, are hashed
in runs up to the subset's own root, and these roots in turn up to one root.

Inner nodes are kept by their digest: a record names a node and the digests
below it, a few levels deep, so that following a path takes one join for all
these levels.  To prove rows, their requests start at the root and choose a
child by the digits of the row's rank.  The children that are not chosen are
collected on the way down; read in reverse they lead from the leaf to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import run_dir

#: Nodes that are hashed together, and levels that a record covers.
FAN_OUT, LEVELS = 2, 8
#: Digits of a rank at most; 256 ** 7 leaves have as many.
MOST_DIGITS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """``root``: the digest of all rows, NULL without rows.

    ``records``: ``digest`` of a node and ``below``, the digests of each level under it, nearest first.
    ``leaves``: the rows with ``address``, the digits that lead to them, and ``subroot``.
    """

    root: str | None
    records: DataFrame
    leaves: DataFrame


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of values in order, each with its size, so that no two rows read alike; ``-`` stands for NULL."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def with_rank(rows: DataFrame, path: str, *order: str) -> DataFrame:
    """``rows``, stored in ``order``, with ``rank`` from 0 on.

    Only the sizes of the sorted partitions come together in one task.  Equal
    rows are dealt out by their place in the input, so they don't pile up.
    """
    rows = rows.withColumn("_tie", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    ordered = _stored(ordered.withColumn("_at", F.monotonically_increasing_id()), path)
    part = F.shiftright("_at", 33)
    sizes = ordered.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    joined = ordered.withColumn("_part", part).join(F.broadcast(sizes), "_part")
    return joined.withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_before")


def _grown(level: list[str], fan_out: int, levels: int, whole: bool) -> list[list[str]]:
    """The levels over ``level``, topmost first: up to a single node if ``whole``, else ``levels`` of them."""
    grown = [level]
    while len(level) > 1 if whole else len(grown) <= levels:
        level = [sha256("".join(level[i: i + fan_out]).encode()).hexdigest() for i in range(0, len(level), fan_out)]
        grown.append(level)
    return grown[::-1]


def _trees(nodes: DataFrame, path: str, largest: int, fan_out: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """The top of each tree (``tree``, ``digest``) over ``nodes`` (``tree``, ``size``, ``rank``, ``digest``), and the records."""
    width = fan_out ** levels

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_grown([n["digest"] for n in run], fan_out, levels, size <= width)
                     for run, size in zip(batch.column("run").to_pylist(), batch.column("size").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), pa.array([-(-s // width) for s in batch.column("size").to_pylist()], pa.int64()),
                 batch.column("rank"), pa.array([f[0][0] for f in found], pa.string()),
                 pa.array([f[1:] for f in found], pa.list_(pa.list_(pa.string())))],
                names=["tree", "size", "rank", "digest", "below"])

    nodes = nodes.select("tree", "size", "rank", "digest")
    tops, records, tier = nodes.where("size = 1"), None, 0
    while largest > 1:
        runs = nodes.where("size > 1").groupBy("tree", "size", F.expr(f"rank div {width}").alias("rank")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("rank").alias("at"), "digest"))).alias("run"))
        grown = _stored(runs.mapInArrow(grow, "tree long, size long, rank long, digest string, below array<array<string>>"),
                        f"{path}-{tier}")
        nodes = grown.drop("below")
        tops = tops.union(nodes.where("size = 1"))
        found = grown.select("digest", "below")
        records = found if records is None else records.union(found)
        largest, tier = -(-largest // width), tier + 1
    if records is None:
        records = nodes.limit(0).selectExpr("digest", "cast(null as array<array<string>>) below")
    return tops.select("tree", "digest"), records


def _digits(rank: str, size: str, width: int) -> str:
    """SQL for the digits of ``rank``, as many as tell ``size`` nodes apart."""
    powers = ", ".join(f"{width ** i}L" for i in reversed(range(MOST_DIGITS)))
    return f"transform(filter(array({powers}), p -> p < {size}), p -> {rank} div p % {width})"


def build_manifest(leaves: DataFrame, subset: str, order: str, fan_out: int = FAN_OUT, levels: int = LEVELS) -> Manifest:
    """The manifest of ``leaves`` (``leaf`` digests, with columns named by ``subset`` and ``order``).

    The leaves of each ``subset`` value ascend by ``order``, ties by ``leaf``;
    the subsets' roots by their value.  NULLs come first.  Repeated rows are
    leaves of their own.  All columns of ``leaves`` stay.
    """
    spark = leaves.sparkSession
    folder, width = run_dir(spark, "manifest"), fan_out ** levels
    ranked = with_rank(leaves, f"{folder}/leaves", subset, order, "leaf")
    subsets = ranked.groupBy(subset).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    subsets = _stored(with_rank(subsets, f"{folder}/subsets", subset).withColumnRenamed("rank", "tree"), f"{folder}/trees")
    n_trees, largest = subsets.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    known = ranked.alias("l").join(subsets.alias("s"), F.col(f"l.{subset}").eqNullSafe(F.col(f"s.{subset}")))
    placed = known.select("l.*", "tree", "size", "first").withColumn("rank", F.col("rank") - F.col("first"))

    tops, records = _trees(placed.withColumnRenamed("leaf", "digest"), f"{folder}/records", largest, fan_out, levels)
    tops = _stored(tops, f"{folder}/subroots")
    whole, more = _trees(tops.select(F.lit(0).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("size"),
                                     F.col("tree").alias("rank"), "digest"), f"{folder}/top-records", n_trees, fan_out, levels)
    root = whole.first()
    address = F.expr(f"concat({_digits('tree', f'{n_trees}L', width)}, {_digits('rank', 'size', width)})")
    found = placed.withColumn("address", address).join(tops.withColumnRenamed("digest", "subroot"), "tree")
    return Manifest(root and root.digest, records.union(more).dropDuplicates(["digest"]),
                    found.select(*leaves.columns, "address", "subroot"))


def descend(below: list[list[str]], digit: int, fan_out: int) -> tuple[str, list[str]]:
    """The node numbered ``digit`` on the lowest level ``below``, and what stands left and right of the way there."""
    around = []
    for depth, level in enumerate(below):
        at = digit // fan_out ** (len(below) - 1 - depth)
        run = at - at % fan_out
        around += ["".join(level[run:at]), "".join(level[at + 1: run + fan_out])]
    return below[-1][digit], around


def folded(digest: str, around: list[str]) -> str:
    """The root that ``digest`` leads to between the siblings ``around`` it, given from the top."""
    for i in range(len(around) - 2, -1, -2):
        digest = sha256((around[i] + digest + around[i + 1]).encode()).hexdigest()
    return digest


def prove(manifest: Manifest, requests: DataFrame, claim: str = "leaf", fan_out: int = FAN_OUT) -> DataFrame:
    """``requests``, rows of ``manifest.leaves``, with their proofs.

    Adds ``siblings`` (from the leaf up; left and right of the path in turn)
    and ``folded_root``, to which the digest in column ``claim`` leads; it
    equals the root only if the digest is the leaf's.
    """
    spark = requests.sparkSession
    folder = run_dir(spark, "proofs")
    rows = F.struct(F.element_at(F.concat(F.array(F.lit(0).cast("long")), "address"), -1).alias("digit"),
                    F.col(claim).alias("claim"), F.struct(*requests.columns).alias("row"))
    groups = _stored(requests.groupBy(F.expr("slice(address, 1, greatest(size(address) - 1, 0))").alias("way"),
                                      (F.size("address") > 0).alias("deep")).agg(F.collect_list(rows).alias("rows")),
                     f"{folder}/requests")
    longest = groups.agg(F.coalesce(F.max(F.size("way")), F.lit(0))).first()[0]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, paths = [], []
            for node, path, digit, below in zip(*(batch.column(c).to_pylist() for c in ("node", "path", "digit", "below")), strict=True):
                if below and digit is not None:
                    node, around = descend(below, digit, fan_out)
                    path = path + around
                nodes.append(node)
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column("way"), batch.column("deep"), pa.array(nodes, pa.string()),
                                              pa.array(paths, pa.list_(pa.string()))], names=["way", "deep", "node", "path"])

    ways = groups.select("way", "deep", F.lit(manifest.root).cast("string").alias("node"), F.array().cast("array<string>").alias("path"))
    ways = _stored(ways, f"{folder}/ways")
    for i in range(longest):
        met = ways.join(manifest.records, F.col("node") == F.col("digest"), "left").withColumn("digit", F.get("way", F.lit(i)))
        ways = _stored(met.mapInArrow(step, ways.schema), f"{folder}/ways-{i}")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rows")
            flat = lists.flatten()
            paths, roots = [], []
            claims, digits = flat.field("claim").to_pylist(), flat.field("digit").to_pylist()
            counts = [len(x) for x in lists]
            start = 0
            for n, path, below in zip(counts, batch.column("path").to_pylist(), batch.column("below").to_pylist(), strict=True):
                for claim, digit in zip(claims[start: start + n], digits[start: start + n], strict=True):
                    around = path + descend(below, digit, fan_out)[1] if below else path
                    roots.append(claim and folded(claim, around))
                    paths.append([s for i in range(len(around) - 2, -1, -2) for s in around[i: i + 2]])
                start += n
            yield pa.RecordBatch.from_arrays([flat.field("row"), pa.array(paths, pa.list_(pa.string())), pa.array(roots, pa.string())],
                                             names=["row", "siblings", "folded_root"])

    last = ways.join(manifest.records, (F.col("node") == F.col("digest")) & F.col("deep"), "left").select("way", "deep", "path", "below")
    kind = groups.schema["rows"].dataType.elementType["row"].dataType.simpleString()
    proofs = groups.join(last, ["way", "deep"]).select("rows", "path", "below").mapInArrow(
        finish, f"row {kind}, siblings array<string>, folded_root string")
    return proofs.select("row.*", "siblings", "folded_root")


def document_proofs(docs: DataFrame) -> DataFrame:
    """Each document of ``docs`` (FIELDS) with its place in a manifest by language, and whether its claim holds.

    ``claimed`` is a column of ``docs`` with the digest that another copy of
    the row has; ``proof_sha256`` is the digest of all siblings.  NULL values
    are part of a row's digest, and repeated rows are proven one by one.
    """
    leaves = docs.select("doc_id", "lang", row_digest(*FIELDS).alias("leaf"), "claimed")
    leaves = _stored(leaves, run_dir(docs.sparkSession, "leaves"))
    manifest = build_manifest(leaves, "lang", "doc_id")
    root = F.lit(manifest.root).cast("string")
    return prove(manifest, manifest.leaves, "claimed").select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == root).alias("verified"))
