"""Near-duplicate detection by SimHash and a join over segment bit counts.

A fingerprint has a bit for each position at which over half of the hashes of a text's
word shingles are 1, so texts that share most shingles differ in few bits.  To find all
pairs within a few bits, each half of a fingerprint is seen as a vector of the number of
ones in its two-bit segments.  The Manhattan distance of two such vectors is never more
than the number of differing bits.  Of two fingerprints within 5 bits, one half differs
in at most 2, so its vectors lie within distance 2 and have a grid cell in common when
each is entered in its own cell and all cells at distance 1.  Fingerprints that meet in
a cell are then compared bit by bit.

A cell that too many would enter is split: the other half of a fingerprint is cut into one
part more than bits may differ, so two fingerprints within the distance have a part in
common, and only those that share one meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.components import connected_components
from adfunnel.llm.texts import slices, staged, words

MAX_DISTANCE = 5
SEED = 42
CROWD = 10_000  # cells next to one that is home to more fingerprints are split
BROADCAST_CELLS = 1_000_000  # the most split cells (8 bytes each) sent to every executor
PAIRWISE = 32  # cells with more fingerprints are searched group by group


def _fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of words joined by single spaces, as a signed 64-bit number."""
    if not text:
        return 0
    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist()
    starts, ends = [0, *(x + 1 for x in blanks)], [*blanks, len(text)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:])]
                      or [digest(text, SEED)], np.uint64)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 4096):
        part = hashes[low:low + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4,
                     fingerprint: str = "fingerprint") -> DataFrame:
    """Add the 64-bit SimHash of each whole text as a long.

    Letters A-Z lose their case, ASCII white space parts words, and repeated shingles
    count each time.  A text of fewer words is one shingle; null and blank texts get 0.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for part in slices(batch):
                flat, bounds = words(part)
                texts = pc.binary_join(pa.LargeListArray.from_arrays(bounds, flat), pa.scalar(" ", flat.type))
                found += [_fingerprint(x.as_buffer().to_pybytes(), shingle) for x in texts]
            yield pa.array(found, pa.int64())

    return docs.withColumn(fingerprint, simhash(F.col(text)))


def _home(prints: np.ndarray, half: np.ndarray | int) -> np.ndarray:
    """The grid cell at distance 0: the number of ones in each two-bit segment of a half."""
    bits = prints.view(np.uint64)
    counts = bits - ((bits >> np.uint64(1)) & np.uint64(0x5555555555555555))
    half = np.asarray(half)
    return (counts >> (32 * half).astype(np.uint64) & np.uint64(0xFFFFFFFF)).astype(np.int64) | half << 32


def _around(here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid cells at distance 0 and 1 of these, and which of these each belongs to."""
    cells, rows = [here], [np.arange(len(here))]
    for segment in range(0, 32, 2):
        count = here >> segment & 3
        for step, there in ((1, count < 2), (-1, count > 0)):
            cells.append(here[there] + step * (1 << segment))
            rows.append(np.flatnonzero(there))
    return np.concatenate(cells), np.concatenate(rows)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Enter each fingerprint in the grid cells at distance 0 and 1 of either half."""
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        for half in (0, 1):
            cells, rows = _around(_home(prints, half))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells), pa.array(prints[rows]), batch.column("id").take(pa.array(rows))],
                ["cell", "fingerprint", "id"])


def _homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([_home(prints, 0), _home(prints, 1)]))], ["cell"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_around(batch.column("cell").to_numpy())[0])], ["cell"])


def split_crowded(cells: DataFrame, nodes: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Add ``part`` to the rows of cells: 0, or in a crowded cell a row for each part of the other half.

    A cell is entered from 33 homes at most, so one that stays whole has up to 33 times
    ``crowd`` rows.  The number of crowded homes is at most that of fingerprints over ``crowd``, twice.
    """
    homes = nodes.mapInArrow(_homes, "cell bigint").groupBy("cell").count().where(F.col("count") > crowd)
    crowded = staged(homes.select("cell").mapInArrow(_neighbours, "cell bigint").distinct(), "crowded-cells")
    count = crowded.count()
    if not count:
        return cells.withColumn("part", F.lit(0).cast("long"))
    crowded = crowded.withColumn("crowded", F.lit(True))
    upper = F.shiftrightunsigned("fingerprint", 32)
    other = F.when(F.col("cell") < 1 << 32, upper).otherwise(F.col("fingerprint").bitwiseAND((1 << 32) - 1))
    cuts = [32 * i // (distance + 1) for i in range(distance + 2)]
    parts = F.array(*[F.shiftright(other, low).bitwiseAND((1 << high - low) - 1) + (i << 32)
                      for i, (low, high) in enumerate(zip(cuts, cuts[1:]))])
    found = cells.join(F.broadcast(crowded) if count <= BROADCAST_CELLS else crowded, "cell", "left")
    return found.select(*cells.columns, F.explode(F.when(F.col("crowded"), parts).otherwise(
        F.array(F.lit(0).cast("long")))).alias("part"))


def _links(bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints of one cell just as all links within distance do."""
    left = np.arange(len(bits))
    while len(left):
        root, left = left[0], left[1:]
        front = [root]
        while front and len(left):
            near = np.bitwise_count(bits[left] ^ bits[front.pop()]) <= distance
            found, left = left[near].tolist(), left[~near]
            front += found
            yield from ((root, other) for other in found)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same numbers connected: each to the smallest it can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(root, root[end], low)
        while (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[root[linked]], nodes[linked]


def _search(distance: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the fingerprints of each cell and part; the rows of one follow one another."""
        held = None
        for batch in chain(batches, [None]):
            table = batch if held is None else held if batch is None else pa.concat_batches([held, batch])
            if table is None or not len(table):
                continue
            cell, part = table.column("cell").to_numpy(), table.column("part").to_numpy()
            first = np.flatnonzero((np.diff(cell, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
            done = len(cell) if batch is None else int(first[-1])
            held, first = table.slice(done), first[first < done]
            cell, prints = cell[:done], table.column("fingerprint").to_numpy()[:done]
            bits, home = prints.view(np.uint64), _home(prints, cell >> 32)
            size = np.diff(np.append(first, done))
            a, b = [], []
            for at, count in zip(first[size > PAIRWISE], size[size > PAIRWISE]):
                if home[at] != cell[at] and (home[at:at + count] == home[at]).all():
                    continue  # all of them meet in their own cell
                for x, y in _links(bits[at:at + count], distance):
                    a.append(at + x)
                    b.append(at + y)
            last = np.repeat(np.where(size > PAIRWISE, 0, first + size), size)
            row, step = np.arange(done), 1
            a, b = [np.array(a, np.int64)], [np.array(b, np.int64)]
            while len(row := row[row + step < last[row]]):
                near = row[np.bitwise_count(bits[row] ^ bits[row + step]) <= distance]
                near = near[(home[near] == cell[near]) | (home[near] != home[near + step])]
                a.append(near)
                b.append(near + step)
                step += 1
            # A fingerprint has rows in many cells, and all of them are one node.
            _, node, number = np.unique(bits, return_index=True, return_inverse=True)
            ends = _forest(number[np.concatenate(a)], number[np.concatenate(b)])
            ids = table.column("id")
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(node[end])) for end in ends], ["a", "b"])

    return search


def with_component(docs: DataFrame, key: str = "doc_id", fingerprint: str = "fingerprint",
                   component: str = "component_id", distance: int = 4, crowd: int = CROWD) -> DataFrame:
    """Add the smallest key reachable over links of at most ``distance`` differing bits.

    Equal fingerprints are one node of the graph, so a group of copies adds no pairs, and
    links inside a cell are reduced to those that keep it connected.  Cells near one that is
    home to more than ``crowd`` fingerprints are split over several tasks.  ``docs`` is read
    more than once and should come from files.  A row without a key takes part in no link
    but gets its fingerprint's component.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MAX_DISTANCE}")
    kind = docs.schema[key].dataType.simpleString()
    nodes = staged(docs.groupBy(F.col(fingerprint).alias("fingerprint")).agg(F.min(key).alias("id")), "fingerprints")
    known = nodes.where("id IS NOT NULL AND fingerprint IS NOT NULL")
    cells = known.mapInArrow(_cells, f"cell bigint, fingerprint bigint, id {kind}")
    met = split_crowded(cells, known, distance, crowd).repartition("cell", "part").sortWithinPartitions("cell", "part")
    found = connected_components(met.mapInArrow(_search(distance), f"a {kind}, b {kind}"))
    found = (nodes.join(found, nodes["id"] == found["node"], "left")
             .select(F.col("fingerprint").alias("_fingerprint"), F.coalesce("component", "id").alias("_component")))
    return (docs.join(found, docs[fingerprint].eqNullSafe(found["_fingerprint"]), "left")
            .withColumn(component, F.col("_component")).drop("_fingerprint", "_component"))
