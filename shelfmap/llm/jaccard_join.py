"""Near-duplicate documents by an exact Jaccard join of word shingles.

Shingles are ordered from rare to frequent. Two sets with Jaccard similarity of at
least the threshold share a shingle among the first few of both, their prefixes, and
share ``l`` shingles when both prefixes are ``l - 1`` longer. Each document picks its
``l`` by estimated cost: the longer prefix meets more postings, but only documents
that share ``l`` shingles are compared in full. As every shingle's document frequency
is known, shingles of a single document are never sent anywhere.

Documents that share prefix shingles, directly or through others, form a candidate
group. Small groups are compared whole, large ones in tiles of bounded size. What the
tiles connect is then compared through one document of each component, so that a large
family of copies soon is one. After that a document only visits the tiles where enough
of its prefix is held by documents that it isn't connected with yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.llm.blocks import Blocks, Counted, chosen
from shelfmap.llm.tables import cut, stored
from shelfmap.llm.text import mix, shingle_sets
from shelfmap.operators.graph import connected_labels
from shelfmap.sources.store import ensure_checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 75
SHARED_CHOICES = (1, 2, 4, 8, 16)
COMPARE_COST = 50
TILE_DOCUMENTS = 1000
SET_SCHEMA = "doc_id long, n_shingles long, node binary, need int, prefix array<long>, shingles binary"


def prefix_of(frequency: np.ndarray, order: np.ndarray) -> tuple[int, np.ndarray]:
    """How many shingles a partner must share, and the prefix for it, as places in the set.

    ``order`` sorts the set from rare to frequent. The places are those of shingles that
    other documents have too; there are none when no partner is possible.
    """
    size = len(order)
    least = -(-PERCENT * size // 100)
    if (frequency > 1).sum() < least:
        return 1, order[:0]
    postings = np.cumsum(frequency[order] - 1)
    choices = [k for k in SHARED_CHOICES if k <= least]
    costs = [postings[size - least + k - 1] * (1 + COMPARE_COST / k) for k in choices]
    need = choices[int(np.argmin(costs))]
    prefix = order[: size - least + need]
    return need, prefix[frequency[prefix] > 1]


def document_sets(docs: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Per row: number of shingles, ``node`` (equal for equal sets), ``need``, ``prefix`` and, with a prefix, the set.

    With ``among``, only rows whose ``doc_id`` it holds take part.
    """
    blocks = Blocks(docs)
    known = None if among is None else blocks.holding(among)
    part = (lambda values, _: values) if among is None else chosen

    def ask(texts: pa.Array, places: bytes) -> tuple[np.ndarray, np.ndarray]:
        sets = [s for _, s in shingle_sets(part(texts, places), SHINGLE_WORDS)]
        return np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)

    def answer(block: Counted) -> Iterator[pa.RecordBatch]:
        ids = part(block.ids, block.known)
        out = {c: [] for c in ("n_shingles", "node", "need", "prefix", "shingles")}
        for row, found in shingle_sets(part(block.texts, block.known), SHINGLE_WORDS):
            frequency = block.totals[np.searchsorted(block.values, found)].astype(np.int64)
            need, prefix = prefix_of(frequency, np.argsort(frequency, kind="stable")) if len(found) else (1, found[:0])
            name = np.array([found.sum(), mix(found ^ np.uint64(len(found))).sum()], np.uint64)
            if not len(found):
                name = np.array([0, hash(ids[row].as_py()) % 2**63], np.uint64)
            out["n_shingles"].append(len(found))
            out["node"].append(name.tobytes())
            out["need"].append(need)
            out["prefix"].append(found[prefix].view(np.int64) if len(prefix) else [])
            out["shingles"].append(found.tobytes() if len(prefix) else None)
        kinds = (pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.binary())
        yield pa.record_batch({"doc_id": ids, **{c: pa.array(x, kind) for (c, x), kind in zip(out.items(), kinds)}})

    return stored(blocks.counted(ask, answer, SET_SCHEMA, known), "sets")


class Postings:
    """Which of some sets hold each value, for overlaps of one set with all others."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        _, self.value = np.unique(np.concatenate(sets), return_inverse=True)
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(self.value, kind="stable")]
        self.count = np.bincount(self.value)
        self.start = np.cumsum(self.count) - self.count

    def overlaps(self, k: int) -> np.ndarray:
        own = self.value[self.first[k] : self.first[k + 1]]
        lengths = self.count[own]
        places = np.repeat(self.start[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.holders[places], minlength=len(self.sizes))


def tile_links(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect what is connected among the documents of a tile.

    Equal ``known`` says that documents are connected already. Visitors are compared with
    the tile's own documents only.
    """
    nodes = table["node"].to_pylist()
    rows = list({node: k for k, node in enumerate(nodes)}.values())
    visitor = table["visitor"].to_numpy()[rows]
    need = table["need"].to_numpy()[rows]
    _, first, component = np.unique(np.array(table["known"].to_pylist(), object)[rows], return_index=True, return_inverse=True)
    before = first[component]
    label = before.copy()
    prefixes = Postings([table["prefix"][k].values.to_numpy() for k in rows])
    sets = Postings([np.frombuffer(table["shingles"][k].as_py(), np.uint64) for k in rows])
    across = visitor.any()
    for k in range(len(rows)):
        possible = label != label[k]
        possible[: k + 1] = False
        if across:
            possible &= visitor != visitor[k]
        if not possible.any():
            continue
        possible &= prefixes.overlaps(k) >= np.minimum(need, need[k])
        if not possible.any():
            continue
        shared = sets.overlaps(k)
        linked = possible & (100 * shared >= PERCENT * (sets.sizes + sets.sizes[k] - shared))
        if linked.any():
            joined = np.unique(np.append(label[linked], label[k]))
            label[np.isin(label, joined)] = joined[0]
    moved = np.flatnonzero(label != before)
    name = lambda places: pa.array([nodes[rows[k]] for k in places], pa.binary())
    return pa.table({"a": name(moved), "b": name(label[moved])})


def tiled(groups: DataFrame) -> DataFrame:
    """``groups`` (node, label) with the number of tiles that a group takes and the tile of each node."""
    tiles = groups.groupBy("label").agg(F.ceil(F.count("*") / TILE_DOCUMENTS).alias("tiles"))
    return groups.join(tiles, "label").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))


def visits(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, label, known, tile): the tiles in which a node may have links to other components.

    Of two components the smaller one's documents travel. So a large family stays where
    it is, and a shingle held by one component alone moves nothing. Groups that are one
    component have no links left to find.
    """
    several = placed.groupBy("label").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low != high")
    placed = placed.join(several, "label", "left_semi")
    sizes = placed.groupBy("known").agg(F.count("*").alias("size"))
    ranked = placed.join(sizes, "known").withColumn("rank", F.struct("size", "known"))
    held = ranked.join(nodes.select("node", "need", "prefix"), "node").withColumn("shingle", F.explode("prefix")).drop("prefix")
    there = held.groupBy("shingle", F.col("tile").alias("other")).agg(F.max("rank").alias("top"), F.min("need").alias("least"))
    highest = there.groupBy("shingle").agg(F.max("top").alias("highest"))
    travelling = held.join(highest, "shingle").where("rank < highest")
    met = travelling.join(there, "shingle").where("other != tile AND rank < top")
    shared = met.groupBy("node", "label", "known", "other").agg(F.count("*").alias("shared"), F.min(F.least("need", "least")).alias("enough"))
    return shared.where("shared >= enough").select("node", "label", "known", F.col("other").alias("tile"))


class Comparison:
    """Links among the distinct shingle sets of ``able``, compared in tiles."""

    def __init__(self, able: DataFrame, nodes: DataFrame):
        self.able, self.nodes = able, nodes

    def links(self, groups: DataFrame) -> DataFrame:
        """Links (a, b) that connect what is connected within each group (node, label)."""
        placed = cut(tiled(groups).withColumn("known", F.col("node")))
        links = self.compared(placed)
        large = placed.where("tiles > 1")
        components = large.count()
        if not components:
            return links
        while True:
            large = self.joined(large, links)
            firsts = large.where("node = known").select("node", "label")
            left = firsts.count()
            # Tiles of first documents go on as long as they halve the components.
            if 2 * left > components:
                break
            components = left
            links = links.unionByName(self.compared(tiled(firsts).withColumn("known", F.col("node"))))
        guests = cut(visits(large, self.nodes))
        parts = guests.groupBy("label", "tile").agg(F.ceil(F.count("*") / TILE_DOCUMENTS).alias("parts"))
        guests = guests.join(parts, ["label", "tile"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        hosts = large.join(parts, ["label", "tile"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        columns = ["node", "label", "tile", "part", "known"]
        both = guests.select(*columns, F.lit(True).alias("visitor")).unionByName(hosts.select(*columns, F.lit(False).alias("visitor")))
        return links.unionByName(self.compared(both, "part"))

    def joined(self, placed: DataFrame, links: DataFrame) -> DataFrame:
        """``placed`` with the component that ``links`` put each node into as ``known``."""
        found = connected_labels(links).withColumnRenamed("label", "component")
        return cut(placed.join(found, "node", "left").withColumn("known", F.coalesce("component", "node")).drop("component"))

    def compared(self, placed: DataFrame, *part: str) -> DataFrame:
        if not part:
            placed = placed.withColumn("visitor", F.lit(False))
        places = placed.join(self.nodes.select("node", "first_doc"), "node").withColumnRenamed("node", "own")
        members = self.able.join(places, (F.col("node") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first_doc")))
        tile = ["label", "tile", *part]
        return cut(members.select(*tile, "visitor", "known", "node", "need", "prefix", "shingles").groupBy(*tile).applyInArrow(tile_links, "a binary, b binary"))


def near_duplicates(docs: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row, or of those whose ``doc_id`` is in ``among``.

    Documents with a Jaccard similarity of at least 0.75 over their distinct 5-word
    shingles are linked; A-Z count as lower case. ``component_id`` is the smallest
    ``doc_id`` reachable by links, itself included, and null only if all are. A text of
    fewer words is one shingle; null and empty texts have none and no links. Repeated
    rows are linked like any copies.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sets = document_sets(docs, among)
    able = sets.where(F.size("prefix") > 0)
    about = [F.min("doc_id").alias("first_doc"), F.any_value("need").alias("need"), F.any_value("prefix").alias("prefix")]
    nodes = stored(able.groupBy("node").agg(*about), "nodes")
    postings = nodes.select("node", F.explode("prefix").alias("shingle"))
    hubs = postings.groupBy("shingle").agg(F.min("node").alias("hub"))
    groups = connected_labels(postings.join(hubs, "shingle").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = Comparison(able, nodes).links(groups)
    found = nodes.select("node", "first_doc").join(connected_labels(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = found.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    named = found.join(smallest, "label").select("node", "component_id")
    return sets.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def first_of_each(docs: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """(doc_id) of one document of each near-duplicate group: the smallest. ``among`` as in ``near_duplicates``."""
    return near_duplicates(docs, among).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")


def one_of_each(docs: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``.

    Exact repeats of a row that stays are dropped. Rows that share a ``doc_id`` but not
    their text stay or go together. With ``among``, only documents whose ``doc_id`` it
    holds are compared, and all others go.
    """
    # Null ids are equal here. With these keys the join and the repeats need one shuffle of the texts, not two.
    keys = {"own_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "no_id": F.isnull("doc_id")}
    kept = first_of_each(docs, among).select(*[x.alias(c) for c, x in keys.items()])
    stays = docs.withColumns(keys).join(kept, list(keys), "left_semi")
    return stays.dropDuplicates([*keys, "text"]).select(docs.columns)
