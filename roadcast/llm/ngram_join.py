"""Near duplicates by Jaccard similarity of word n-grams, joined through prefix trees.

Sets of hashed shingles are put in one global order: rare shingles first, those
frequent in the corpus last. Similar sets must then share several shingles of
their prefixes, which leaves few documents and splits them into small candidate
groups. Within a group the sets are stored in a trie and each set walks it, so
sets with a common beginning share the work and subtrees that cannot reach the
required overlap are skipped. The result is exact: no candidate is capped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadcast.llm.shingles import shingle_set
from roadcast.llm.text import read_table
from roadcast.operators.components import components
from roadcast.session import ship_package
from roadcast.sources.workspace import written

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent of the union
EXTRA = 20  # per cent by which prefixes are longer than one common shingle needs
FREQUENT_SHARE = 0.004  # share of a block's documents from which a shingle counts as frequent
MOST_FREQUENT = 65536
BLOCK_SHINGLES = 1 << 20
GROUP_SETS = 4000  # sets of a candidate group above which it is cut into blocks
MOST_BLOCKS = 64


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size and digest, and rows for shingles frequent in a block of documents."""
    block: list[np.ndarray] = []
    rows: list[tuple] = []
    size = 0

    def flush() -> pa.RecordBatch:
        if block:
            shingles, counts = np.unique(np.concatenate(block), return_counts=True)
            often = counts >= max(8, FREQUENT_SHARE * len(block))
            rows.extend((None, None, None, int(s), int(c)) for s, c in
                        zip(shingles[often].view(np.int64), counts[often]))
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
            ["doc_id", "n_shingles", "digest", "shingle", "hits"])

    for doc_id, text in _texts(batches):
        found = shingle_set(text, SHINGLE_WORDS)
        rows.append((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), None, None))
        block.append(found)
        size += len(found)
        if size >= BLOCK_SHINGLES:
            yield flush()
            block, rows, size = [], [], 0
    if rows:
        yield flush()


def _prefixes(frequent: np.ndarray):
    """Rows (shingle, doc_id, often) of the prefixes; of equal sets in a task only the first is used."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                              ["shingle", "doc_id", "often"])

        for doc_id, text in _texts(batches):
            found = shingle_set(text, SHINGLE_WORDS)
            key = hashlib.blake2b(found.tobytes(), digest_size=12).digest()
            if doc_id is None or not len(found) or key in seen:
                continue
            seen.add(key)
            n = len(found)
            length = min(n, n - -(-SIMILARITY * n // 100) + 1 + EXTRA * n // 100)
            often = frequent[np.searchsorted(frequent, found)] == found
            order = np.argsort(often, kind="stable")[:length]
            parts.append((found[order].view(np.int64), np.full(length, doc_id, np.int64), often[order]))
            size += length
            if size >= 1 << 17:
                yield flush()
                parts, size = [], 0
        if parts:
            yield flush()

    return run


class Trie:
    """Sets of ascending numbers as a prefix tree whose edges carry runs of numbers.

    Nodes lie level by level. Each knows its parent, its run, the smallest and
    largest set below it and the set that ends in it, if any.
    """

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i4").tobytes())
        self.levels: list[dict[str, np.ndarray]] = []
        spans = [(0, len(sets), 0, -1)]
        while spans:
            runs, parents, depths, low, high, ends, below = [], [], [], [], [], [], []
            for first, last, depth, parent in spans:
                while first < last:
                    one = sets[order[first]]
                    stop = last
                    if len(one) > depth:  # the sets that go on with the same number lie together
                        a, b = first, last
                        while a < b:
                            middle = (a + b) // 2
                            if sets[order[middle]][depth] > one[depth]:
                                b = middle
                            else:
                                a = middle + 1
                        stop = a
                        other = sets[order[stop - 1]]
                        m = min(len(one), len(other))
                        apart = np.flatnonzero(one[depth:m] != other[depth:m])
                        end = depth + int(apart[0]) if len(apart) else m
                    else:
                        stop, end = first + 1, depth
                    sizes = [len(sets[order[i]]) for i in range(first, stop)]
                    here = len(parents)
                    runs.append(one[depth:end])
                    parents.append(parent)
                    depths.append(end)
                    low.append(min(sizes))
                    high.append(max(sizes))
                    done = first if len(one) == end else -1
                    ends.append(order[done] if done >= 0 else -1)
                    if stop - first > (done >= 0):
                        below.append((first + (done >= 0), stop, end, here))
                    first = stop
            lengths = np.array([len(r) for r in runs])
            self.levels.append({
                "numbers": np.concatenate(runs), "start": np.cumsum(lengths) - lengths, "length": lengths,
                "parent": np.array(parents), "depth": np.array(depths), "low": np.array(low), "high": np.array(high),
                "end": np.array(ends)})
            spans = below

    def similar(self, probes: list[np.ndarray], numbers: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (probe, stored set) that are similar. The probes, numbers below ``numbers``, walk the trie together.

        Each node adds its run's overlap to its parent's, so sets with a common
        beginning share that work. A subtree is left when, for every probe, even
        all numbers that remain could not reach the overlap required.
        """
        member = np.zeros((numbers, len(probes)), np.uint8)
        for i, probe in enumerate(probes):
            member[probe, i] = 1
        taken = np.zeros((numbers + 1, len(probes)), np.int32)
        np.cumsum(member, axis=0, out=taken[1:], dtype=np.int32)
        n = taken[-1]
        found = []
        nodes, above, place = np.arange(len(self.levels[0]["parent"])), None, None
        for level in self.levels:
            if above is not None:
                nodes = np.flatnonzero(place[level["parent"]] >= 0)
            if not len(nodes):
                break
            common = np.zeros((len(nodes), len(probes)), np.int32)
            start, length = level["start"][nodes], level["length"][nodes]
            full = np.flatnonzero(length)
            if len(full):
                run = level["numbers"][_ranges(start[full], length[full])]
                common[full] = np.add.reduceat(member[run], np.cumsum(length[full]) - length[full], axis=0,
                                               dtype=np.int32)
            if above is not None:
                common += above[place[level["parent"][nodes]]]
            depth = level["depth"][nodes][:, None]
            last = np.where(length > 0, level["numbers"][np.maximum(start + length - 1, 0)], -1)
            rest = n - taken[last + 1]
            best = np.clip(depth + rest, level["low"][nodes][:, None], level["high"][nodes][:, None])
            reach = common + np.minimum(rest, best - depth)
            alive = ((100 + SIMILARITY) * reach >= SIMILARITY * (n + best)).any(axis=1)
            ended = np.flatnonzero(level["end"][nodes] >= 0)
            row, probe = np.nonzero((100 + SIMILARITY) * common[ended] >= SIMILARITY * (n + depth[ended]))
            found.append((probe, level["end"][nodes[ended[row]]]))
            above = common[alive]
            place = np.full(len(level["parent"]), -1)
            place[nodes[alive]] = np.arange(alive.sum())
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after another."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(start - before, length)


def _linked_sets(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Links among one candidate group, or between two blocks of a large one: per set its count and smallest partner."""
    low, high = key[1].as_py(), key[2].as_py()
    ids, first = np.unique(table.column("doc_id").to_numpy(), return_index=True)
    table = table.take(pa.array(first))
    block = np.array(table.column("block").to_pylist())
    copies = np.array(table.column("copies").to_pylist())
    raw = [shingle_set(t, SHINGLE_WORDS) for t in table.column("text").to_pylist()]
    shingles, where, counts = np.unique(np.concatenate(raw), return_inverse=True, return_counts=True)
    rank = np.empty(len(shingles), np.int64)
    rank[np.lexsort((shingles, -counts))] = np.arange(len(shingles))  # common first: similar sets share long beginnings
    sets = [np.sort(x) for x in np.split(rank[where], np.cumsum([len(r) for r in raw])[:-1])]
    split = low != high
    stored, probes = np.flatnonzero(block == high), np.flatnonzero(block == low)
    if not len(stored) or not len(probes):  # no set has a size of one of the blocks
        return pa.table({"a": ids, "b": ids, "n_links": np.zeros(len(ids), np.int64)})
    trie = Trie([sets[i] for i in stored])
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    width = max(1, min(64, (1 << 25) // (5 * len(shingles) + 1)))
    for first in range(0, len(probes), width):
        some = probes[first:first + width]
        who, partner = trie.similar([sets[i] for i in some], len(shingles))
        who, partner = some[who], stored[partner]
        who, partner = who[who != partner], partner[who != partner]
        np.add.at(links, who, copies[partner])
        if split:
            np.add.at(links, partner, copies[who])
        for i, j in zip(who.tolist(), partner.tolist()):
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    group = np.array([ids[top(i)] for i in range(len(ids))], np.int64)
    return pa.table({"a": ids, "b": group, "n_links": links})


def _in_blocks(n_sets: DataFrame) -> DataFrame:
    """doc_id, component, copies, block and others: the blocks with which the set's block is compared, itself included.

    Sets of a group meet in one task. A large group is cut into blocks by set
    size, and sets of about one size further by a hash, so that no block grows
    with the group; each pair of blocks whose sizes allow similar sets is a task.
    """
    cuts = (n_sets.groupBy("component").agg(F.count("*").alias("members"), F.percentile_approx(
        "n_shingles", [i / MOST_BLOCKS for i in range(1, MOST_BLOCKS)]).alias("cuts"))
        .select("component", F.when(F.col("members") > GROUP_SETS, F.array_distinct("cuts"))
                .otherwise(F.array().cast("array<bigint>")).alias("cuts")))
    sized = n_sets.join(cuts, "component").withColumn(
        "size", F.size(F.filter("cuts", lambda cut: cut < F.col("n_shingles"))))
    parts = (sized.groupBy("component", "size").agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts"))
             .groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("size", "parts"))).alias("parts")))
    smallest = lambda size: F.coalesce(F.get("cuts", size - 1) + 1, F.lit(0))
    largest = lambda size: F.coalesce(F.get("cuts", size), F.lit(2**40))
    partners = F.filter(F.sequence(F.lit(0), F.size("cuts")), lambda other: F.map_contains_key("parts", other) & F.when(
        other < F.col("size"), 100 * largest(other) >= SIMILARITY * smallest(F.col("size"))).otherwise(
        100 * largest(F.col("size")) >= SIMILARITY * smallest(other)))
    block = lambda size, part: F.shiftleft(size.cast("long"), 32) + part
    return sized.join(parts, "component").select(
        F.col("node").alias("doc_id"), "component", "copies",
        block(F.col("size"), F.pmod(F.xxhash64("node"), F.try_element_at("parts", F.col("size")))).alias("block"),
        F.flatten(F.transform(partners, lambda size: F.transform(
            F.sequence(F.lit(0).cast("long"), F.try_element_at("parts", size) - 1), lambda part: block(size, part))))
        .alias("others"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, n_links (similar documents) and component_id.

    Two documents are similar when their sets of 5-word shingles (A-Z folded)
    share at least 80% of their union; component_id is the smallest doc_id
    reachable over such links. A text of fewer words is one shingle. Documents
    without words have no links, nor have rows without doc_id, whose
    component_id is null. Shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    summary = written(texts.mapInArrow(
        _summaries, "doc_id long, n_shingles long, digest binary, shingle long, hits long"), "shingle-sets")
    frequent = (summary.where("hits is not null").groupBy("shingle").agg(F.sum("hits").alias("hits"))
                .orderBy(F.desc("hits"), "shingle").limit(MOST_FREQUENT).select("shingle").toPandas())
    often = np.sort(np.append(frequent["shingle"].to_numpy(np.int64), -1).view(np.uint64))  # -1: above all others
    sets = summary.where("hits is null")
    equal = (sets.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
             .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies")))
    sets = written(sets.join(equal, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_id"))
        .alias("set_id"), "copies"), "equal-sets")

    # Prefix shingles that two sets share. Frequent ones are shared by definition, so they are dealt by document.
    prefixes = texts.mapInArrow(_prefixes(often), "shingle long, doc_id long, often boolean")
    group = Window.partitionBy("often", "dealt")
    shared = (prefixes.withColumn("dealt", F.when(F.col("often"), F.col("doc_id")).otherwise(F.col("shingle")))
              .withColumn("held", F.count("*").over(group)).where("often or held > 1")
              .select("shingle", "doc_id", F.when(F.col("often"), F.lit(2**40)).otherwise(F.col("held")).alias("held")))
    shared = written(shared, "shared-shingles")
    needed = 1 + F.floor(F.lit(EXTRA * SIMILARITY) * F.col("n_shingles") / 10000)
    candidates = (shared.groupBy("doc_id").agg(F.count("*").alias("n_shared")).join(sets, "doc_id")
                  .withColumn("spare", F.col("n_shared") - needed).where("spare >= 0")
                  .select("doc_id", "set_id", "copies", "spare"))
    candidates = written(candidates, "candidates")
    # Similar sets have that many of these shingles in common, so one is among the rarest that neither can spare.
    rarest = F.row_number().over(Window.partitionBy("doc_id").orderBy("held", "shingle"))
    hits = (shared.join(candidates, "doc_id").withColumn("rank", rarest).where("rank <= spare + 1")
            .select("shingle", "set_id"))
    hub = hits.groupBy("shingle").agg(F.min("set_id").alias("hub"))
    reach = written(components(hits.join(hub, "shingle").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
                               .distinct()), "candidate-groups")

    n_sets = reach.join(sets.where("doc_id = set_id").select("set_id", "n_shingles", "copies").distinct(),
                        F.col("node") == F.col("set_id")).drop("set_id")
    tasks = (texts.join(_in_blocks(n_sets).hint("shuffle_hash"), "doc_id").withColumn("other", F.explode("others"))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("others", "other"))
    links = written(tasks.groupBy("component", "low", "high").applyInArrow(
        _linked_sets, "a long, b long, n_links long"), "links")
    found = components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("n_links").alias("links"))
    result = (sets.join(found, F.col("set_id") == F.col("node"), "left")
              .join(counts, F.col("set_id") == F.col("a"), "left"))
    return result.select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .alias("n_links"),
        F.coalesce("component", "set_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
