"""Near-duplicate documents, found with HyperMinHash sketches and confirmed on full sets.

Each distinct set of word shingles gets one sketch: every shingle falls into one
of 128 buckets, which keeps the leading zeros and ten mantissa bits of its
smallest hash. Bands of five registers name the sets that may be alike. Within a
band, all sets are first compared with the one of the smallest document, which
joins most of a family at once. Sets of a band that are still apart are then
compared with each other, in blocks, so no family is listed pair by pair.

Sketches miss a pair near the threshold now and then. Callers who need every link can
have the sets named by their rarest shingles instead of by bands: two sets that are
alike must share one of these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .storage import saved
from .words import NOT_SPACE, find_words, mix, slices, text_bytes

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND = 5
#: Bits of the map that bounds how many shingles two sets can share.
MAP_BITS = 2048
#: Sets of one band compared within a task at once.
BLOCK = 512
#: Standard deviations an estimate may lie below the threshold before a pair is dropped.
MARGIN = 5.0
#: Chance that two different minima of one bucket get equal registers, for sets of equal size:
#: 1 / (2 ln 2), the mean width of a mantissa step, over 4 and 2^10.
COLLISION = 1 / (8 * math.log(2)) / (1 << MANTISSA_BITS)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` words in a row; fewer words count as one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = words[:count]
    for i in range(1, size):
        out = mix(out * np.uint64(3) + words[i : i + count])
    return np.unique(out)


def registers(items: np.ndarray) -> np.ndarray:
    """One 16-bit register for each bucket: leading zeros + 1, then mantissa; 0 if empty."""
    bucket = (items >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.ones(len(items), dtype=bool)
    first[1:] = bucket[1:] != bucket[:-1]
    low = (items[first] << np.uint64(BUCKET_BITS)) | np.uint64(BUCKETS - 1)
    zeros = np.clip(64 - np.frexp(low.astype(np.float64))[1], 0, 53).astype(np.uint64)
    mantissa = (low << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros(BUCKETS, dtype=np.uint16)
    out[bucket[first]] = ((zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS)) | mantissa
    return out


def bit_map(items: np.ndarray) -> np.ndarray:
    bits = np.zeros(MAP_BITS, dtype=bool)
    bits[mix(items) % np.uint64(MAP_BITS)] = True
    return np.packbits(bits)


def may_be_alike(n_a, n_b, map_a, map_b, reg_a, reg_b, similarity: float, margin: float = MARGIN) -> np.ndarray:
    """Which pairs of sketches can reach the similarity.

    Sizes and bit maps give exact bounds; the registers give an estimate, corrected
    for equal registers of different minima and used with a wide margin.
    """
    ok = np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b) - 1e-9
    apart = np.bitwise_count(map_a ^ map_b).sum(axis=1)
    ok &= apart <= (n_a + n_b) * (1 - similarity) / (1 + similarity) + 1e-9
    held = np.maximum(((reg_a > 0) | (reg_b > 0)).sum(axis=1), 1)
    equal = ((reg_a == reg_b) & (reg_a > 0)).sum(axis=1) / held
    estimate = (equal - COLLISION) / (1 - COLLISION)
    return ok & (estimate >= similarity - margin * np.sqrt(similarity * (1 - similarity) / held))


def _sketched(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(*text_bytes(part.column("text")), NOT_SPACE)
                count, key, register, bits = [], [], [], []
                for i in range(part.num_rows):
                    items = shingles(words.hash[words.first[i] : words.first[i + 1]], size)
                    count.append(len(items))
                    key.append(np.array([items.sum(), mix(items + np.uint64(1)).sum()], dtype=np.uint64).tobytes())
                    register.append(registers(items).tobytes() if len(items) else None)
                    bits.append(bit_map(items).tobytes() if len(items) else None)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("copy"), pa.array(count, pa.int64()), pa.array(key, pa.binary()), pa.array(register, pa.binary()), pa.array(bits, pa.binary())], ["doc_id", "copy", "n_shingles", "set_key", "registers", "bits"])

    return run


def _stack(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    values, offsets = text_bytes(column)
    return values.view(kind).reshape(len(offsets) - 1, -1) if len(offsets) > 1 else np.zeros((0, 1), kind)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each band of a set that has a filled register."""
    for batch in batches:
        held, node = _stack(batch.column("registers"), np.uint16).astype(np.uint64), batch.column("node").to_numpy()
        for band in range(BUCKETS // BAND):
            part = held[:, band * BAND : (band + 1) * BAND]
            key = np.full(len(part), band, dtype=np.uint64)
            for column in part.T:
                key = mix(key * np.uint64(3) + column)
            full = part.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(key[full].view(np.int64)), pa.array(node[full])], ["band", "node"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of a set."""
    for batch in batches:
        values, offsets = text_bytes(batch.column("items"))
        node = np.repeat(batch.column("node").to_numpy(), np.diff(offsets) // 8)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(values.view(np.int64))], ["node", "item"])


def rarest_shingles(items: DataFrame, percent: int) -> DataFrame:
    """Name each set by its rarest shingles, as many as two sets of this similarity cannot all differ in.

    Shingles are ordered by the number of sets that hold them. Those of one set alone count
    in that order but name nothing.
    """
    listed = saved(items.mapInArrow(_listed, "node long, item long"))
    common = listed.groupBy("item").agg(F.count("*").alias("sets")).where("sets > 1")
    own = listed.groupBy("node").agg(F.count("*").alias("n"))
    shared = listed.join(common, "item")
    place = F.row_number().over(Window.partitionBy("node").orderBy("sets", "item"))
    held = F.count("*").over(Window.partitionBy("node"))
    named = shared.select("node", "item", place.alias("place"), held.alias("held")).join(own, "node")
    return named.where(F.expr(f"n - held + place <= n - ceil(n * {percent} / 100) + 1")).select(F.col("item").alias("band"), "node")


def _likely(similarity: float, margin: float):
    """Keep the pairs whose sketches allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index
            side = [(batch.column(at("n" + s)).to_numpy(), _stack(batch.column(at("bits" + s)), np.uint8), _stack(batch.column(at("registers" + s)), np.uint16)) for s in ("_a", "_b")]
            (n_a, map_a, reg_a), (n_b, map_b, reg_b) = side
            ok = pa.array(may_be_alike(n_a, n_b, map_a, map_b, reg_a, reg_b, similarity, margin))
            yield batch.select(["a", "b"]).filter(ok)

    return run


def _apart(similarity: float, margin: float):
    """Likely pairs between the two sides of a block that lie in different components.

    Rows arrive sorted by band and block; a block that spans batches is held until it is whole.
    """

    def pairs(block: pa.Table) -> pa.RecordBatch:
        node, component, n = (block.column(c).to_numpy() for c in ("node", "component", "n"))
        bits, held = _stack(block.column("bits"), np.uint8).view(np.uint64), _stack(block.column("registers"), np.uint16)
        right = np.flatnonzero(block.column("right").to_numpy(zero_copy_only=False))
        found = []
        for i in np.flatnonzero(block.column("left").to_numpy(zero_copy_only=False)):
            j = right[(component[right] != component[i]) & ((node[right] > node[i]) | (block["row"][0].as_py() != block["col"][0].as_py()))]
            if len(j):
                j = j[may_be_alike(n[i], n[j], bits[i], bits[j], held[i], held[j], similarity, margin)]
                found += [(min(node[i], x), max(node[i], x)) for x in node[j]]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            key = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("band", "row", "col")])
            cut = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1)]
            for start, end in zip(cut, cut[1:], strict=False):
                yield pairs(table.slice(start, end - start))
            rest = table.slice(cut[-1])
        if rest is not None:
            yield pairs(rest)

    return run


def _item_sets(size: int):
    """Full shingle sets of the wanted documents, if the text is the one that was sketched."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(*text_bytes(part.column("text")), NOT_SPACE)
                node, items = [], []
                for i, (own, key) in enumerate(zip(part.column("node").to_pylist(), part.column("set_key").to_pylist(), strict=True)):
                    found = shingles(words.hash[words.first[i] : words.first[i + 1]], size)
                    if np.array([found.sum(), mix(found + np.uint64(1)).sum()], dtype=np.uint64).tobytes() == key:
                        node.append(own)
                        items.append(found.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(items, pa.binary())], ["node", "items"])

    return run


def _confirmed(percent: int):
    """Keep the pairs whose full sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for a, b in zip(batch.column("items_a"), batch.column("items_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                ok.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, every_link: bool = False) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` needs ``doc_id`` (64-bit) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    of fewer than ``words`` words is one shingle.

    Of pairs at exactly 80%, about one in 20,000 shares no band and may be missed. With
    ``every_link`` none is, at any ``percent``; that lists and shuffles every shingle.

    Returns a row per input row: ``doc_id``, ``copy`` (a hash of the text, which tells
    rows of one doc_id apart), ``n_shingles`` (size of the set), ``component_id`` (smallest doc_id reachable over links, its own included) and
    ``kept`` (whether that is the row's own doc_id). A null or empty text, or one of
    white space alone, has no shingles and no links. A row without doc_id is linked
    with nothing: its component is null and it is kept. Repeated rows are each
    returned; if one doc_id has several texts, each text is grouped on its own.
    """
    similarity, margin = percent / 100, 1e9 if every_link else MARGIN
    rows = saved(documents.select(F.col("doc_id").cast("long"), F.hash("text").alias("copy"), "text").mapInArrow(_sketched(words), "doc_id long, copy int, n_shingles long, set_key binary, registers binary, bits binary"))
    sets = saved(
        rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers"), F.first("bits").alias("bits"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    def full_sets(wanted: DataFrame) -> DataFrame:
        """Shingles of the wanted sets; each text is read and hashed once."""
        keyed = wanted.join(sets.select("node", "first_id", "set_key"), "node")
        texts = documents.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(keyed, "first_id")
        return texts.select("node", "set_key", "text").mapInArrow(_item_sets(words), "node long, items binary")

    if every_link:
        bands = rarest_shingles(full_sets(sets.select("node")).dropDuplicates(["node"]), percent)
    else:
        bands = sets.select("node", "first_id", "registers").mapInArrow(_banded, "band long, node long")
    bands = bands.join(sets.select("node", "first_id"), "node")
    hubs = bands.groupBy("band").agg(F.min_by("node", "first_id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    shared = saved(bands.join(hubs, "band").select("band", "node", "hub", "members"))

    sketches = {s: sets.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}"), F.col("registers").alias(f"registers_{s}")) for s in "ab"}
    pairs = shared.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    likely = saved(pairs.join(sketches["a"], "a").join(sketches["b"], "b").mapInArrow(_likely(similarity, margin), "a long, b long"))

    def confirm(pairs: DataFrame) -> DataFrame:
        """Compare full sets."""
        items = saved(full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
        both = pairs.join(items.select(F.col("node").alias("a"), F.col("items").alias("items_a")), "a").join(items.select(F.col("node").alias("b"), F.col("items").alias("items_b")), "b")
        return saved(both.mapInArrow(_confirmed(percent), "a long, b long").distinct())

    links = confirm(likely)
    labels = connected_components(links)
    placed = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    cells = (
        placed.join(open_bands, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("band", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"), "node", "component",
                (F.col("own") <= F.col("other")).alias("left"), (F.col("own") >= F.col("other")).alias("right"))
        .join(sets.select("node", "n", "bits", "registers"), "node")
    )
    rest = saved(cells.repartition("band", "row", "col").sortWithinPartitions("band", "row", "col").mapInArrow(_apart(similarity, margin), "a long, b long").distinct())
    labels = connected_components(links.unionByName(confirm(rest)))

    grouped = sets.select("set_key", "node", "first_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = saved(grouped.join(smallest, "component").select("set_key", "component_id"))
    of_own = rows.select("doc_id", "copy", "n_shingles", "set_key").withColumn("linked", F.expr("n_shingles > 0 AND doc_id IS NOT NULL"))
    return (
        of_own.where("linked").join(found, "set_key").unionByName(of_own.where("NOT linked").withColumn("component_id", F.col("doc_id")))
        .select("doc_id", "copy", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that ``near_duplicates`` finds, with all its columns.

    That is the one of the smallest doc_id. Rows that repeat its doc_id and text stay once.
    """
    kept = near_duplicates(documents, words, percent).where("kept").select(F.struct("doc_id", "copy").alias("kept_key")).distinct()
    keyed = documents.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("copy")).alias("key"))
    found = keyed.join(saved(kept), F.col("key") == F.col("kept_key"), "left_semi")
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return found.withColumn("number", first).where("number = 1").select("row.*")
