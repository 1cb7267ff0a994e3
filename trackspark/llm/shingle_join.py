"""Similarity join of documents on word shingles, and the classes of near-duplicates it gives.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold, which bounds how
many shingles may differ. Each set gets a parity sketch: its shingles are dealt over the sketch's parts by
hash, and each part holds the XOR of its shingles' hashes. One differing shingle changes one part, so the
number of differing parts is a lower bound of the symmetric difference, and of any D + 1 parts of a similar
pair at least one is equal. So each set emits only its D + 1 rarest filled parts, and sets that meet in a part
become candidates. Sketch sizes go by bands of set sizes; a set near the top of its band also enters the next
one. Candidates are verified on their exact shingle sets.

Equal sets count as one node, so copies cost nothing. A part shared by many sets yields links to one leader
instead of all pairs; what the leader does not connect is compared in a second step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm import count_vectors
from trackspark.llm.components import connected_components
from trackspark.llm.sized import broadcast_if_small, small_batches
from trackspark.llm.text_arrays import Texts, mix, pieces, windows
from trackspark.session import work_dir

COUNTERS = 1 << 18
#: Up to this many shingles, every shingle is a part of its own.
SMALL = 48
#: Parts held by more sets than this link their sets to one leader first.
CROWD = 32
#: How often a crowd's components are connected by their closest pairs before every pair is compared.
CONNECTING_STEPS = 3
FLUSH_KEYS = 500_000


@dataclass(frozen=True)
class JoinParams:
    """``width``: words of a shingle; ``percent``: least similarity; ``bucket_bytes``: text per part bucket."""

    width: int = 5
    percent: int = 75
    bucket_bytes: int = 8 << 20


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has one shingle, its words."""
    starts, ends = texts.words
    edges, words = texts.edges_in(starts), texts.hashes(starts, ends)
    hashes, first = windows(words, edges, width)
    cuts = np.searchsorted(first, edges)
    out = []
    for i in range(len(texts)):
        own = hashes[cuts[i] : cuts[i + 1]]
        if not len(own) and edges[i] < edges[i + 1]:
            n = int(edges[i + 1] - edges[i])
            own, _ = windows(words[edges[i] : edges[i + 1]], np.array([0, n]), n)
            own = own + np.uint64(n)
        out.append(np.unique(own))
    return out


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a whole set."""
    return int(mix(np.array([np.sum(mix(shingles)) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def parity_bits(shingles: np.ndarray) -> bytes:
    """A small parity sketch: every shingle flips one bit. It has at least four bits for each shingle."""
    size = max(64, 4 << int(len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1, bitorder="little").tobytes()


def differing_bits(one: bytes, two: bytes) -> int:
    """Hamming distance of two parity sketches: no more than the number of shingles that only one set has."""
    x, y = sorted((np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)), key=len)
    folded = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(folded ^ x).sum())


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def part_keys(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the sketch parts that a set emits: two sets of the given similarity share at least one."""
    n = len(shingles)
    band = max(0, int(np.ceil(np.log2(n / SMALL))))  # 0: up to SMALL; k: up to SMALL * 2**k
    largest = n * 100 // percent
    top = SMALL << band
    out = []
    for k, partner in ((band, min(largest, top)), *([(band + 1, largest)] if largest > top else [])):
        differ = (n + partner) * (100 - percent) // (100 + percent)
        codes, rarity = mix(shingles), counts[_counter(shingles)]
        if k:
            part = (shingles % np.uint64(SMALL << k)).astype(np.int64)
            order = np.argsort(part)
            part = part[order]
            begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            codes = np.bitwise_xor.reduceat(codes[order], begins) + part[begins].astype(np.uint64)
            rarity = np.minimum.reduceat(rarity[order], begins)
        # One order of parts for all sets: by corpus count, then by code.
        if len(codes) > differ + 1:
            codes = codes[np.lexsort((codes, rarity))[: differ + 1]]
        out.append(mix(codes + np.uint64(k)))
    return np.concatenate(out)


def _describe(docs: DataFrame, params: JoinParams, path: str) -> tuple[DataFrame, np.ndarray]:
    """Per document its set's key and size, and how often the corpus has the shingles of each counter."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for texts in pieces(batch["text"], lower=True):
                sets = shingle_sets(texts, params.width)
                total += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
                n = len(sets)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(texts.first, n), "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "node": pa.array([set_key(x) if len(x) else None for x in sets], pa.int64()),
                    "sketch": pa.array([parity_bits(x) if len(x) else None for x in sets], pa.binary()),
                    "slice": pa.nulls(n, pa.int32()), "counts": pa.nulls(n, pa.binary()),
                })
        vector = count_vectors.as_batch(total)
        none = {"doc_id": pa.nulls(len(vector), batch["doc_id"].type), "n_shingles": pa.nulls(len(vector), pa.int64()), "node": pa.nulls(len(vector), pa.int64()), "sketch": pa.nulls(len(vector), pa.binary())} if total.any() else {}
        if none:
            yield pa.RecordBatch.from_pydict(none | {"slice": vector["slice"], "counts": vector["counts"]})

    small_batches(docs.select("doc_id", "text")).mapInArrow(describe, f"doc_id {id_type}, n_shingles long, node long, sketch binary, slice int, counts binary").write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    return stored.where("slice IS NULL").select("doc_id", "n_shingles", "node", "sketch"), count_vectors.summed(stored.where("slice IS NOT NULL").select("slice", "counts"), COUNTERS)


LINKS = "part long, a long, b long"


def _links(keys: np.ndarray, nodes: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Candidate links among nodes with equal keys, as rows of ``LINKS``, and the sorted distinct input.

    Few nodes give all their pairs. A crowd gives links to its smallest node, and a row (part, node, null)
    for each member, by which the second step finds the crowd again.
    """
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    begins = np.append(True, keys[1:] != keys[:-1])
    new = begins | np.append(True, nodes[1:] != nodes[:-1])
    size = np.diff(np.append(np.flatnonzero(begins), len(keys)))  # repeated rows count: they mark crowds
    crowd = np.repeat(size > CROWD, size)[new]
    keys, nodes = keys[new], nodes[new]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    run = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(keys))))
    leader = nodes[start][run]
    pairs = [np.stack([leader[crowd], nodes[crowd]])]
    for step in range(1, CROWD):
        near = np.flatnonzero((run[step:] == run[:-step]) & ~crowd[step:])
        if not len(near):
            break
        pairs.append(np.stack([nodes[near], nodes[near + step]]))
    a, b = np.concatenate(pairs, axis=1)
    a, b = a[a != b], b[a != b]
    code = mix(a.view(np.uint64)) + b.view(np.uint64)
    _, one = np.unique(code, return_index=True)
    rows = pa.RecordBatch.from_pydict({
        "part": pa.concat_arrays([pa.nulls(len(one), pa.int64()), pa.array(keys[crowd].view(np.int64))]),
        "a": np.concatenate([a[one], nodes[crowd]]),
        "b": pa.concat_arrays([pa.array(b[one]), pa.nulls(int(crowd.sum()), pa.int64())]),
    })
    return rows, keys, nodes


def _candidates(docs: DataFrame, counts: np.ndarray, params: JoinParams, path: str) -> DataFrame:
    """Candidate links and crowds (see ``_links``) of all sets."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // params.bucket_bytes))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys: list[np.ndarray] = []
        nodes: list[int] = []

        def flush() -> Iterator[pa.RecordBatch]:
            if not keys:
                return
            key, node = np.concatenate(keys), np.repeat(np.array(nodes, np.int64), [len(x) for x in keys])
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket)
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            key, node = (key[order] >> np.uint64(32)).astype("<u4"), node[order]
            there = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({
                "bucket": there,
                "keys": pa.array([key[cuts[i] : cuts[i + 1]].tobytes() for i in there], pa.binary()),
                "nodes": pa.array([node[cuts[i] : cuts[i + 1]].tobytes() for i in there], pa.binary()),
            })
            keys.clear(), nodes.clear()

        held = 0
        for batch in batches:
            for texts in pieces(batch["text"], lower=True):
                for shingles in shingle_sets(texts, params.width):
                    if len(shingles) and (node := set_key(shingles)) not in seen:
                        if len(seen) < 1_000_000:
                            seen.add(node)
                        keys.append(part_keys(shingles, counts, params.percent))
                        nodes.append(node)
                        held += len(keys[-1])
                if held > FLUSH_KEYS:
                    yield from flush()
                    held = 0
        yield from flush()

    def meet(table: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"part": pa.array([], pa.int64()), "a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        keys = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table["keys"]]).astype(np.uint64)
        nodes = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["nodes"]])
        bucket = np.uint64(table["bucket"][0].as_py())
        return pa.Table.from_batches([_links((keys << np.uint64(32)) | bucket, nodes)[0]])

    emitted = small_batches(docs.select("text")).mapInArrow(emit, "bucket long, keys binary, nodes binary")
    emitted.groupBy("bucket").applyInArrow(meet, LINKS).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _plausible(sets: DataFrame, pairs: DataFrame, params: JoinParams) -> DataFrame:
    """The pairs (a, b) that sizes and parity sketches do not rule out."""

    @F.pandas_udf("boolean")
    def plausible(n: pd.Series, m: pd.Series, one: pd.Series, two: pd.Series) -> pd.Series:
        most = (n + m) * (100 - params.percent) // (100 + params.percent)
        fits = np.minimum(n, m) * 100 >= params.percent * np.maximum(n, m)
        return pd.Series([bool(ok) and differing_bits(x, y) <= limit for ok, x, y, limit in zip(fits, one, two, most)], dtype=bool)

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.where(plausible("n_a", "n_b", "sketch_a", "sketch_b")).select("a", "b")


CROSSING = "a long, b long"


def _crossing(sets: DataFrame, crowds: DataFrame, params: JoinParams, every: bool, block: int = 2_000) -> DataFrame:
    """Plausible pairs (a, b) within the crowds (part, node, root) whose nodes have different roots.

    Sketches are compared inside the tasks, so only plausible pairs become rows. A crowd is dealt into blocks of
    about ``block`` nodes, and each pair of blocks is a group of its own. Unless ``every`` pair is asked for, a group
    gives the closest ones that connect whatever its plausible pairs connect: fewer pairs than it has nodes.
    """
    sketches = sets.select("node", "n_shingles", "sketch")
    blocks = crowds.groupBy("part").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = crowds.join(broadcast_if_small(blocks), "part").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "root").join(sketches, "node")

    def compare(table: pa.Table) -> pa.Table:
        own, low, high, node, root, n = (table[x].to_numpy() for x in ("own", "low", "high", "node", "root", "n_shingles"))
        root = root.copy()
        sketch = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["sketch"]]
        size = np.array([len(x) for x in sketch])
        found = []
        for width in np.unique(size):  # the smaller sketch of a pair sets the width; larger ones are folded to it
            to = np.flatnonzero(size >= width)
            folded = np.stack([np.bitwise_xor.reduce(sketch[i].reshape(-1, width), axis=0) for i in to])
            for i in np.flatnonzero(size == width):
                fits = (root[to] != root[i]) & ((size[to] > width) | (to > i)) & ((own[to] != own[i]) | (low[i] == high[i]))
                fits &= np.minimum(n[to], n[i]) * 100 >= params.percent * np.maximum(n[to], n[i])
                at = np.flatnonzero(fits)
                distance = np.bitwise_count(folded[at] ^ sketch[i]).sum(axis=1, dtype=np.int64)
                close = distance <= (n[to[at]] + n[i]) * (100 - params.percent) // (100 + params.percent)
                near = to[at[close]]
                if not every:
                    near = near[np.argsort(distance[close], kind="stable")]
                    near = near[np.sort(np.unique(root[near], return_index=True)[1])]  # the closest node of each root
                    root[np.isin(root, root[near])] = root[i]
                found.append(np.stack([np.minimum(node[near], node[i]), np.maximum(node[near], node[i])]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return dealt.groupBy("part", "low", "high").applyInArrow(compare, CROSSING).distinct()


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, params: JoinParams, path: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by their exact intersection; stored in ``path``."""
    spark = docs.sparkSession
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = sets.select("node", "doc_id").join(wanted, "node", "left_semi")
    chosen.write.parquet(f"{path}-chosen")
    chosen = broadcast_if_small(spark.read.parquet(f"{path}-chosen"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch["text"], lower=True):
                own = shingle_sets(texts, params.width)
                node = batch["node"].slice(texts.first, len(own)).to_pylist()
                same = [i for i, x in enumerate(own) if len(x) and set_key(x) == node[i]]  # an id may have several texts
                yield pa.RecordBatch.from_pydict({"node": pa.array([node[i] for i in same], pa.int64()), "shingles": pa.array([own[i].tobytes() for i in same], pa.binary())})

    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("node", "text")
    found = small_batches(texts).mapInArrow(shingled, "node long, shingles binary").dropDuplicates(["node"])

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            n, m = len(x) // 8, len(y) // 8
            both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= params.percent * (n + m - common))
        return pd.Series(out, dtype=bool)

    left = found.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = found.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b").write.parquet(path)
    return spark.read.parquet(path)


def near_duplicates(docs: DataFrame, params: JoinParams = JoinParams()) -> DataFrame:
    """Per document: doc_id, n_shingles (size of its set) and component_id.

    component_id is the smallest doc_id that links reach, the document's own included. A document without
    words, or with a null text, has an empty set and no links. Rows that share a doc_id are told apart by
    their texts. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "shingle-join")
    nodes, counts = _describe(docs, params, f"{path}/nodes")
    met = _candidates(docs, counts, params, f"{path}/met")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sets = nodes.where("node IS NOT NULL").groupBy("node").agg(*(F.min(x).alias(x) for x in ("doc_id", "n_shingles")), F.first("sketch").alias("sketch"))
    sets = stored("sets", sets)

    # Each set is first held against one partner. Only pairs that this leaves unconnected are verified as well.
    pairs = stored("pairs", _plausible(sets, met.where("part IS NULL").select("a", "b").distinct(), params))
    links = _verified(docs, sets, pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), params, f"{path}/links")
    roots = broadcast_if_small(connected_components(links))

    def apart(table: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            table = table.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
        return table.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")

    left = stored("left", apart(pairs).join(broadcast_if_small(links), ["a", "b"], "left_anti"))
    if not left.isEmpty():
        links = links.union(_verified(docs, sets, left, params, f"{path}/more-links"))
        roots = broadcast_if_small(connected_components(links))

    # Crowds whose members are not all connected: compare members of different components. If all pairs that would
    # connect them hold, nothing is left to find; if some fail, others are tried, and in the last step every one.
    crowds = met.where("part IS NOT NULL").select("part", F.col("a").alias("node"))
    every = False
    for step in range(CONNECTING_STEPS + 1):
        rooted = crowds.join(roots, "node", "left").select("part", "node", F.coalesce("root", "node").alias("root"))
        torn = rooted.groupBy("part").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("part")
        torn = stored(f"torn-{step}", rooted.join(torn, "part", "left_semi"))
        if torn.isEmpty():
            break
        crossing = stored(f"crossing-{step}", _crossing(sets, torn, params, every))
        found = _verified(docs, sets, crossing, params, f"{path}/crossing-links-{step}")
        n_found = found.count()
        if n_found:
            links = links.union(found)
            roots = broadcast_if_small(connected_components(links))
        if every or n_found == crossing.count():
            break
        every = not n_found or step + 1 == CONNECTING_STEPS

    rooted = nodes.join(roots, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
