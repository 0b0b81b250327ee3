"""Similarity join of documents on the Jaccard similarity of their word shingles, and its groups.

Every pair of documents whose sets of distinct word shingles have a Jaccard similarity of at least
``percent`` is linked, and documents that links connect form a group.

1. *Candidates.* Two similar sets have sizes within ``percent`` of each other, so they lie in the same
   or in adjacent size bands. For each of its two bands a document's shingles are dealt by hash into a
   few more buckets than two linked sets of the band can have differing shingles. At least one bucket
   is then equal in both, and documents that have an equal bucket become candidates of one cell. Only
   the buckets with most rare shingles count, so that a common passage alone makes no candidates.
2. *Tiles.* The documents of a cell are ordered by size and cut into blocks. Two blocks are a tile,
   which one task compares; tiles whose sizes are too far apart are skipped.
3. *Bitmaps.* In a tile, bits of one hashed bitmap that the other lacks bound the overlap from above.
4. *Exact intersection* of the sorted shingle arrays decides where the bound leaves a link possible.

Equal sets are joined by a digest, and one of them stands for all. Blocks are first compared with
themselves and the first of their cell; further tiles are needed only where that leaves several groups,
so a large group of near copies takes work in proportion to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.prefilter import BITS, bit_array, keep_possible, marked
from strata.llm.scratch import freed_shuffles
from strata.llm.words import mix, ngrams, pieces, word_hashes
from strata.operators.graph import connected_components
from strata.session import checkpoint_root

_DOCUMENT, _TILE, _EQUAL, _OPEN_TILE, _OPEN_EQUAL = range(5)
_ROWS = "kind int, route long, tile long, doc long, other long, size long"
_BITMAP_BITS = 2048
_ROW_SHIFT = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles as sorted 48-bit hashes, and the row offsets of the result.

    A text of fewer words than ``words`` has one shingle, its whole word sequence; a text without
    words has none. Takes at most 4096 rows.
    """
    hashes, at = word_hashes(column)
    shingles, shingles_at = ngrams(hashes, at, words)
    keys = [np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(shingles_at)) << _ROW_SHIFT | shingles >> np.uint64(16)]
    for n in range(1, words):
        rows = np.flatnonzero(np.diff(at) == n)
        if len(rows):
            own = np.concatenate([hashes[at[r]:at[r] + n] for r in rows])
            whole, _ = ngrams(own, np.arange(0, n * len(rows) + 1, n), n)
            keys.append(rows.astype(np.uint64) << _ROW_SHIFT | whole >> np.uint64(16))
    keys = np.unique(np.concatenate(keys))
    rows_at = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << _ROW_SHIFT)
    return keys & _LOW, rows_at


class _Bands:
    """Size bands and, for each, how many shingles may differ and how many buckets it has."""

    def __init__(self, percent: int):
        upper = [1]
        while upper[-1] < 1 << 40:
            upper.append(max(upper[-1] + 1, upper[-1] * 100 // percent))
        self.percent = percent
        self.upper = np.array(upper)
        self.differ = 2 * self.upper * (100 - percent) // (100 + percent)
        self.buckets = self.differ + 1 + self.differ // 4 + (self.differ > 0)

    def tiles(self, values: np.ndarray, at: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tiles of each row's set, as (row, tile). ``common`` marks slots of frequent shingles.

        A set that links with a row's has at most ``most`` buckets that differ, so the best of the equal
        ones is among the row's ``most + 1`` best, and so it is for the other row. Buckets are the better
        the more rare shingles they have, which keeps passages that many documents share from joining them.
        """
        sizes = np.diff(at)
        rare = ~marked(common, values)
        out: list[tuple[np.ndarray, np.ndarray]] = []
        element_row = np.repeat(np.arange(len(sizes)), sizes)
        scrambled = mix(values)
        for step in (0, 1):
            band = np.searchsorted(self.upper, sizes) + step
            most = np.minimum(sizes * (100 - self.percent) // self.percent, self.differ[band])
            count = np.where(sizes > 0, self.buckets[band], 0)
            begin = np.concatenate([[0], np.cumsum(count)])
            slot = begin[element_row] + (values % count[element_row].astype(np.uint64)).astype(np.int64)
            total = np.zeros(begin[-1], np.uint64)
            np.add.at(total, slot, scrambled)
            filled, rarest = (np.minimum(np.bincount(x, minlength=begin[-1]), 255).astype(np.uint64) for x in (slot, slot[rare]))
            full = np.flatnonzero(filled)
            row = np.repeat(np.arange(len(sizes)), count)[full]
            worth = ~(rarest[full] << np.uint64(56) | filled[full] << np.uint64(48) | mix(total[full]) >> np.uint64(16))
            order = np.lexsort((worth, row))
            used = np.bincount(row, minlength=len(sizes))
            place = np.arange(len(full)) - np.repeat(np.cumsum(used) - used, used)
            full, row = (x[order][place <= most[row]] for x in (full, row))
            name = band[row].astype(np.uint64) << np.uint64(48) | (full - begin[row]).astype(np.uint64)
            out.append((row, mix(total[full] ^ mix(name))))
            # With so few buckets in use, two sets could agree in empty ones only. They still share
            # one of their first shingles in any order, so rare ones come first.
            for r in np.flatnonzero((used <= most) & (sizes > 0)):
                own = np.concatenate([values[at[r]:at[r + 1]][rare[at[r]:at[r + 1]]], values[at[r]:at[r + 1]][~rare[at[r]:at[r + 1]]]])
                first = own[:sizes[r] - (sizes[r] * self.percent + 99) // 100 + 1]
                out.append((np.full(len(first), r), mix(first ^ mix(np.array([~np.uint64(band[r])])))))
        return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def _frequent(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Slots that far more documents of the partition have a shingle in than chance would give."""
    counts, total = np.zeros(BITS, np.uint32), 0
    for part in pieces(batches):
        values, _ = shingle_sets(part.column("text"), words)
        np.add.at(counts, (values & np.uint64(BITS - 1)).astype(np.int64), 1)
        total += len(values)
    yield pa.record_batch([pa.array(np.flatnonzero(counts >= 16 + 4 * total // BITS))], names=["slot"])


def _batch(kind: int, route: np.ndarray, tile: np.ndarray, doc: np.ndarray | pa.Array, other: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    n = len(doc)
    route, tile, other, size = (pa.array(np.broadcast_to(x, n).astype(np.uint64).view(np.int64)) for x in (route, tile, other, size))
    doc = doc if isinstance(doc, pa.Array) else pa.array(doc)
    return pa.record_batch([pa.array(np.full(n, kind, np.int32)), route, tile, doc, other, size],
                           names=["kind", "route", "tile", "doc", "other", "size"])


def _meet(kind: int, tile: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Joins each document with the smallest of its tile; returns the places of those smallest too."""
    order = np.lexsort((doc, tile))
    tile, doc = tile[order], doc[order]
    first = np.ones(len(tile), bool)
    first[1:] = tile[1:] != tile[:-1]
    smallest = doc[first][np.cumsum(first) - 1] if len(doc) else doc
    apart = doc != smallest
    spread = mix(doc[apart].view(np.uint64))
    return order[first], _batch(kind, spread, tile[apart], doc[apart], smallest[apart], np.zeros(1))


def _deal(batches: Iterator[pa.RecordBatch], words: int, bands: _Bands, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Document rows, what meets within the partition, and one row for each tile for others to meet."""
    seen: dict[int, int] = {}
    tiles, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    equal_digest, equal_doc = [], []
    for part in pieces(batches):
        ids = part.column("id")
        values, at = shingle_sets(part.column("text"), words)
        sizes = np.diff(at)
        doc = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        spread = mix(doc.view(np.uint64) + np.arange(len(doc), dtype=np.uint64))
        yield _batch(_DOCUMENT, spread, np.zeros(1), ids, np.zeros(1), sizes)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
        digests = mix(sums[at[1:]] - sums[at[:-1]] + sizes.astype(np.uint64)).tolist()
        known = np.asarray(ids.is_valid()) & (sizes > 0)
        new = np.zeros(len(doc), bool)
        for r in np.flatnonzero(known).tolist():
            new[r] = seen.setdefault(digests[r], int(doc[r])) == doc[r]
            if not new[r]:
                equal_digest.append(digests[r])
                equal_doc.append(int(doc[r]))
        keep = np.repeat(new, sizes)
        row, tile = bands.tiles(values[keep], np.concatenate([[0], np.cumsum(np.where(new, sizes, 0))]), common)
        tiles.append(tile)
        docs.append(doc[row])
    if equal_doc:
        doc = np.array(equal_doc)
        other = np.array([seen[d] for d in equal_digest])
        yield _batch(_EQUAL, mix(doc.view(np.uint64)), np.zeros(1), doc, other.view(np.uint64), np.zeros(1))
    digest, doc = np.array(list(seen), np.uint64), np.array(list(seen.values()), np.int64)
    yield _batch(_OPEN_EQUAL, digest, np.zeros(1), doc, np.zeros(1), np.zeros(1))
    tile, doc = np.concatenate(tiles), np.concatenate(docs)
    first, met = _meet(_TILE, tile, doc)
    yield met
    for begin in range(0, len(first), 1 << 18):
        part = first[begin:begin + (1 << 18)]
        yield _batch(_OPEN_TILE, tile[part], np.zeros(1), doc[part], np.zeros(1), np.zeros(1))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lets the open rows of a partition meet; tiles of one document end here."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {_OPEN_TILE: [], _OPEN_EQUAL: []}
    for batch in batches:
        kind = batch.column("kind").to_numpy()
        for k, rows in waiting.items():
            mine = pa.array(kind == k)
            part = batch.filter(mine)
            rows.append((part.column("route").to_numpy().view(np.uint64), part.column("doc").to_numpy(zero_copy_only=False).astype(np.int64)))
        yield batch.filter(pa.array(kind < _OPEN_TILE))
    for k, met in ((_OPEN_TILE, _TILE), (_OPEN_EQUAL, _EQUAL)):
        if waiting[k]:
            yield _meet(met, np.concatenate([t for t, _ in waiting[k]]), np.concatenate([d for _, d in waiting[k]]))[1]


def _packed(values: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Sorted shingle arrays as bytes."""
    for part in pieces(batches):
        values, at = shingle_sets(part.column("text"), words)
        yield pa.record_batch([part.column("id"), pa.array([_packed(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())],
                              names=["id", "shingles"])


def overlap_at_least(percent: int, overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether 100 times the intersection reaches ``percent`` times the union."""
    return 100 * overlap >= percent * (sizes - overlap)


def _possible_links(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For all pairs, whether their bitmaps leave a link possible."""
    bits = np.zeros((len(sets), _BITMAP_BITS), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % np.uint64(_BITMAP_BITS)).astype(np.int64)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    missing = np.zeros((len(sets), len(sets)), np.int32)
    for column in maps.T:
        missing += np.bitwise_count(column[:, None] & ~column)
    bound = np.minimum(sizes[:, None] - missing, sizes - missing.T)
    return overlap_at_least(percent, bound, sizes[:, None] + sizes)


def _overlaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """The sizes of all pairs' intersections, from the sorted shingles of all sets together."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    ordered = values[order]
    column = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
    shared = np.flatnonzero(np.bincount(column)[column] > 1)
    row, column = np.repeat(np.arange(len(sets)), sizes)[order[shared]], column[shared]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, len(row), 1 << 15):
        some = slice(begin, begin + (1 << 15))
        _, place = np.unique(column[some], return_inverse=True)
        has = np.zeros((len(sets), place.max() + 1), np.float32)
        has[row[some], place] = 1
        total += has @ has.T
        # A shingle that goes on in the next part also meets the sets seen here.
        if some.stop < len(row) and column[some.stop] == column[some.stop - 1]:
            mine, rest = row[some][column[some] == column[some.stop]], row[some.stop:][column[some.stop:] == column[some.stop]]
            total[np.ix_(mine, rest)] += 1
            total[np.ix_(rest, mine)] += 1
    return total.astype(np.int64)


def _tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected in a tile, one fewer than documents at most."""
    sizes = np.array([len(x) for x in sets])
    if not np.triu(_possible_links(sets, sizes, percent), 1).any():
        return []
    linked = overlap_at_least(percent, _overlaps(sets, sizes), sizes[:, None] + sizes)
    links, left = [], np.ones(len(sets), bool)
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        for i in reached:
            for j in np.flatnonzero(linked[i] & left).tolist():
                left[j] = False
                reached.append(j)
                links.append((int(ids[i]), int(ids[j])))
    return links


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The links of all tiles of a partition, whose rows come ordered by tile."""
    def told(rows: list[tuple]) -> pa.RecordBatch:
        links = _tile_links(np.array([r[1] for r in rows]), [_unpacked(r[2]) for r in rows], percent)
        return pa.record_batch([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], names=["src", "dst"])

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("tile", "id", "shingles")), strict=True):
            if rows and rows[0][0] != row[0]:
                yield told(rows)
                rows = []
            rows.append(row)
    if rows:
        yield told(rows)


def _forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join every node to the smallest that the given edges lead to."""
    ids, place = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = place[:len(src)], place[len(src):]
    least = np.arange(len(ids))
    while len(a):
        x, y = least[a], least[b]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(least, up := least[least]):
            least = up
        open_ = least[a] != least[b]
        a, b = a[open_], b[open_]
    leaf = np.flatnonzero(least != np.arange(len(ids)))
    return ids[leaf], ids[least[leaf]]


def _contract(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Fewer edges that connect the same: stars, from up to ``most`` edges of the partition at a time."""
    def stars() -> pa.RecordBatch:
        src, dst = _forest(*(np.concatenate([x[i] for x in waiting]) for i in (0, 1)))
        return pa.record_batch([pa.array(src), pa.array(dst)], names=["src", "dst"])

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        waiting.append((batch.column("src").to_numpy(), batch.column("dst").to_numpy()))
        if sum(len(x) for x, _ in waiting) >= most:
            yield stars()
            waiting = []
    if waiting:
        yield stars()


def _components(edges: DataFrame) -> DataFrame:
    """Connected components, of few edges for each node: those of a node meet and are contracted first."""
    known = edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL").repartition("src")
    return connected_components(known.mapInArrow(_contract, "src long, dst long"))


def _links(tiles: DataFrame, blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within ``tiles``, which have ``cell, a, b``: the numbers of two blocks, or of one twice."""
    named = tiles.withColumn("tile", F.struct("cell", "a", "b"))
    ends = named.select("cell", "tile", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    placed = ends.join(blocks.select("cell", "block", "id"), ["cell", "block"])
    return (placed.join(keep_possible(sets, "id", placed.select("id")), "id")
            .select(F.concat_ws(" ", "tile.cell", "tile.a", "tile.b").alias("tile"), "id", "shingles")
            .repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(partial(_compare, percent=percent), "src long, dst long"))


def _group(docs: DataFrame, words: int, percent: int, block: int) -> tuple[DataFrame, DataFrame]:
    """The rows that documents were dealt out as, and ``(id, component)`` of those with links. Both are checkpointed."""
    bands = _Bands(percent)
    common = bit_array(docs.mapInArrow(partial(_frequent, words=words), "slot long"))
    found = (docs.mapInArrow(partial(_deal, words=words, bands=bands, common=common), _ROWS)
             .repartition("route").mapInArrow(_gather, _ROWS).checkpoint())
    edges = found.filter(F.col("kind") != _DOCUMENT).select("kind", F.col("doc").alias("src"), F.col("other").alias("dst"))
    equal = edges.filter(F.col("kind") == _EQUAL).drop("kind")
    own = found.filter((F.col("kind") == _DOCUMENT) & F.col("doc").isNotNull()).groupBy(F.col("doc").alias("id")).agg(F.max("size").alias("size"), F.count("*").alias("texts"))
    # An id with several texts never lets another document stand for it.
    spoken_for = equal.select(F.col("src").alias("id")).join(own.filter("texts > 1"), "id", "left_anti").distinct()
    cells = _components(edges).withColumnRenamed("component", "cell")
    members = cells.join(spoken_for, "id", "left_anti").join(own, "id")
    by_size = Window.partitionBy("cell").orderBy("size", "id")
    blocks = (members.withColumn("block", F.floor((F.row_number().over(by_size) - 1) / block)).select("cell", "block", "id", "size").checkpoint())
    sets = keep_possible(docs, "id", blocks.select("id")).mapInArrow(partial(_sets, words=words), "id long, shingles binary").checkpoint()

    ranges = blocks.groupBy("cell", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.count("*").alias("n"))
    first = ranges.filter("n > 1 OR block > 0").select("cell", F.explode(F.array_distinct(F.array(F.lit(0).cast("long"), "block"))).alias("a"), F.col("block").alias("b"))
    links = equal.union(_links(first, blocks, sets, percent)).checkpoint()
    groups = _components(links)

    large = blocks.join(blocks.filter("block > 1").select("cell").distinct(), "cell", "left_semi")
    grouped = (large.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).groupBy("cell", "block")
               .agg(F.min("size").alias("low"), F.max("size").alias("high"), F.min("component").alias("least"), F.max("component").alias("most")))
    rest = (grouped.alias("x").join(grouped.alias("y"), "cell").filter("x.block > 0 AND y.block > x.block")
            .filter(F.col("x.high") * 100 >= F.col("y.low") * percent)
            .filter("NOT (x.least = x.most AND y.least = y.most AND x.least = y.least)")
            .select("cell", F.col("x.block").alias("a"), F.col("y.block").alias("b")).checkpoint())
    if not rest.isEmpty():
        known = groups.select(F.col("id").alias("src"), F.col("component").alias("dst"))
        groups = _components(known.union(_links(rest, blocks, sets, percent)))
    return found, groups


def similarity_groups(documents: DataFrame, words: int = 5, percent: int = 80, block: int = 256, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_shingles, component_id)``, one row for each row of ``documents``.

    ``component_id`` is the smallest id that links lead to, the row's own included. A NULL or empty
    text has no shingles and no links. Rows of one id count as one document with several texts. A row
    without an id has its ``n_shingles`` and a NULL ``component_id``. Other columns are ignored.
    ``block`` is the number of documents that a tile has on either side.
    """
    checkpoint_root(documents.sparkSession)
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    with freed_shuffles(documents.sparkSession):
        found, groups = _group(docs, words, percent, block)
    rows = found.filter(F.col("kind") == _DOCUMENT).select(F.col("doc").alias("id"), F.col("size").alias("n_shingles"))
    return (rows.join(groups, "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")))
