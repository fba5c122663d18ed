"""Merkle manifest of a document table, with an inclusion proof per document.

Every document is a leaf. The leaves of a source stand in order of their ids;
runs of three become the digest of their parts, level by level, until one node
is left, the subroot of the source. The subroots, in order of source, are
joined in the same way to the root of the dataset.

The manifest is a content-addressed graph: each inner node is a record from its
digest to the digests of its children. It is cut into segments of
``SEGMENT_LEVELS`` levels, so a task holds at most ``3 ** SEGMENT_LEVELS`` nodes
of one segment however large a source is. A proof is found from the root down:
the base-3 digits of a leaf's rank choose the child at each record, and the
children not chosen are the siblings. A segment above serves all leaves below it
with one descent; its part of the path is appended behind theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.staging import stored

FANOUT = 3
SEGMENT_LEVELS = 6

RECORDS = "tree string, segment bigint, top boolean, digest string, children array<string>"
SELF, NEXT_LEVEL = "*", "/"


def digest_of(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields in order, each as its length in bytes, a colon and
    its text, or ``-`` if null, so that no two rows share an encoding."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _ranked(nodes: DataFrame, order: str) -> DataFrame:
    """``nodes`` with their rank within ``tree`` by ``order`` (nulls first, then
    by digest) and the ``depth`` of the tree.

    Rows are sorted by range, so a large tree spreads over many tasks; only the
    length of each tree's run in each task is summed up. Equal rows may change
    places, which changes no digest.
    """
    keys = ["tree", order, "digest", "tie"]
    spread = nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(spread.drop("tie").withColumn("at", F.monotonically_increasing_id()), "merkle-order")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    powers = F.array(*[F.lit(FANOUT**level) for level in range(39)])
    size = F.sum("n").over(tree)
    runs = runs.select(
        "tree", "part", (before - F.col("first")).alias("shift"), F.size(F.filter(powers, lambda p: p < size)).alias("depth")
    )
    ranked = placed.join(runs, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift"))
    return ranked.drop("at", "part", "shift")


def _segment_records(key: tuple, nodes: pa.Table) -> pa.Table:
    """The records of one segment, its top node last. Without levels (a tree of a
    single leaf) the leaf itself is the top, a record without children."""
    nodes = nodes.sort_by("rank")
    level, levels = nodes["digest"].to_pylist(), nodes["levels"][0].as_py()
    records = [] if levels else [(level[0], [])]
    for _ in range(levels):
        runs = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
        level = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records += zip(level, runs)
    n = len(records)
    columns = [[key[0].as_py()] * n, [key[1].as_py()] * n, [False] * (n - 1) + [True], *zip(*records)]
    types = [pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.list_(pa.string())]
    return pa.table({name: pa.array(c, t) for name, c, t in zip(["tree", "segment", "top", "digest", "children"], columns, types)})


def _segment() -> Column:
    return F.floor(F.col("rank") / F.lit(FANOUT**SEGMENT_LEVELS)).cast("long").alias("segment")


def _build(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The records of all trees, one table per band of levels from the leaves up
    (tree, segment, top, digest, children, depth), and each tree's root (tree,
    digest). ``leaves`` has tree, rank, depth and digest."""
    deepest = leaves.agg(F.max("depth")).first()[0] or 0
    nodes, bands, roots = leaves.select("tree", "rank", "depth", "digest"), [], None
    for done in range(0, max(deepest, 1), SEGMENT_LEVELS):
        levels = F.least(F.lit(SEGMENT_LEVELS), F.col("depth") - done).alias("levels")
        segments = nodes.select("tree", _segment(), "rank", levels, "digest").groupBy("tree", "segment")
        depths = nodes.where("rank = 0").select("tree", "depth")
        records = stored(segments.applyInArrow(_segment_records, RECORDS).join(depths, "tree"), "merkle-records")
        bands.append(records)
        tops = records.where("top").select("tree", F.col("segment").alias("rank"), "depth", "digest")
        finished = tops.where(F.col("depth") <= done + SEGMENT_LEVELS).select("tree", "digest")
        roots = finished if roots is None else roots.union(finished)
        nodes = tops.where(F.col("depth") > done + SEGMENT_LEVELS)
    return bands, roots


def _descend(key: tuple, requests: pa.Table, records: pa.Table) -> pa.Table:
    """Follow each request's digits from the top of its segment to its node; the
    path is written from the node up and goes on with that of the segment."""
    children, top, above, subroot = {}, None, None, None
    columns = ("digest", "children", "top", "path", "subroot")
    for digest, kids, is_top, path, of_tree in zip(*(records[c].to_pylist() for c in columns)):
        if digest is None:
            above, subroot = path, of_tree
            continue
        children[digest] = kids
        top = digest if is_top else top
    levels, node = 0, top
    while children.get(node):
        node, levels = children[node][0], levels + 1
    paths = []
    for rank in requests["rank"].to_pylist():
        node, steps = top, []
        for level in range(levels - 1, -1, -1):
            kids = children[node]
            digit = rank // FANOUT**level % FANOUT
            steps.append("".join([*kids[:digit], SELF, *kids[digit + 1 :]]))
            node = kids[digit]
        steps.reverse()
        paths.append(NEXT_LEVEL.join([*steps, above] if above else steps))
    found = requests.drop_columns(["segment"]).append_column("subroot", pa.array([subroot] * len(paths), pa.string()))
    return found.append_column("path", pa.array(paths, pa.string()))


def _paths(leaves: DataFrame, bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with the ``path`` from each to the root: per level the run's
    digests with ``*`` for the node itself, levels separated by ``/``.

    ``above`` (tree, subroot, path) has the roots of the trees and what continues
    the paths behind them.
    """
    inherited, far = None, ["subroot", "path"]
    for band in range(len(bands) - 1, -1, -1):
        records, done = bands[band], band * SEGMENT_LEVELS
        ends_here = records.where("top").where(F.col("depth") <= done + SEGMENT_LEVELS).select("tree")
        start = ends_here.join(above, "tree").select("tree", F.lit(0).cast("long").alias("segment"), *far)
        if inherited is not None:
            start = start.union(inherited.select("tree", F.col("rank").alias("segment"), *far))
        known = records.drop("depth").unionByName(start, allowMissingColumns=True)
        asked = leaves
        if band:
            lower = bands[band - 1].where("top").where(F.col("depth") > done)
            asked = lower.select("tree", F.col("segment").alias("rank"))
        asked = asked.withColumn("segment", _segment())
        schema = asked.drop("segment").withColumns({c: F.lit("") for c in far}).schema
        pairs = asked.groupBy("tree", "segment").cogroup(known.groupBy("tree", "segment"))
        inherited = pairs.applyInArrow(_descend, schema)
        if band:
            inherited = stored(inherited, "merkle-paths")
    return inherited


def inclusion_proofs(documents: DataFrame, group: str, order: str, digest: str, carry: Sequence[str] = ()) -> DataFrame:
    """Proof that each row of ``documents`` belongs to the dataset.

    ``digest`` names the column with the row's leaf digest (``digest_of``), ``group``
    that of its source and ``order`` that which sorts a source. Returns one row per
    document: the columns ``carry`` in a struct ``row``, leaf, subroot, root and
    path (see ``folded``). A null group is a source of its own and comes first.
    Repeated rows are leaves of their own, side by side; an empty table gives no
    rows. Other columns are neither read nor returned, so their names are free.
    """
    source = F.col(group).cast("string")
    tree = F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source))
    leaves = documents.select(
        tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*dict.fromkeys([*carry, digest])).alias("row")
    )
    leaves = _ranked(stored(leaves, "merkle-leaves"), "order").drop("order")
    bands, subroots = _build(leaves)
    forest = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    forest = _ranked(forest, "source")
    upper, roots = _build(forest)
    root = roots.first()
    start = roots.select("tree", F.col("digest").alias("subroot"), F.lit("").alias("path"))
    above = _paths(forest, upper, start).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "path")
    found = _paths(leaves.select("tree", "rank", "row"), bands, stored(above, "merkle-subroots"))
    dataset = F.lit(root["digest"] if root else None).cast("string").alias("root")
    return found.select("row", F.col(f"row.{digest}").alias("leaf"), "subroot", dataset, "path")


def siblings(path: Column) -> Column:
    """The digests beside a path, level by level from the leaf, left to right."""
    return F.translate(path, SELF + NEXT_LEVEL, "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives with the siblings of ``path``: that of the
    manifest if, and only if, the document is unchanged."""
    levels = F.filter(F.split(path, NEXT_LEVEL), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(F.replace(level, F.lit(SELF), node), 256))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inclusion proof of every document, tried on the document as stored or, for
    half of them, on a copy that lost its line breaks."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    header = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    hashed = documents.select(
        "doc_id",
        "source",
        digest_of([*header, text]).alias("leaf"),
        F.when(tampered & text.contains("\n"), digest_of([*header, F.translate(text, "\n", "")])).alias("changed"),
    )
    proofs = inclusion_proofs(hashed, "source", "doc_id", "leaf", carry=["doc_id", "changed"])
    claimed = F.coalesce("row.changed", "leaf")
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root",
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        folded(claimed, F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
