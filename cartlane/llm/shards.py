"""Shards of equal row counts that keep equal texts together.

Documents of equal text are linked. They start in shards chosen by hash, and in each
round move to the shard where most of their copies are, as far as its quota allows.
Copies in one shard have the same neighbours, so a round works on the number of
copies of a text in a shard, never on single documents. Documents without copies go
where places are left, which makes the counts equal without cutting a link.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

#: Rows that one task numbers at a time.
PIECE_ROWS = 500_000
#: Rounds from which on each further one must bring more copies together, so that moves in circles end.
ROUNDS = 12


def running_total(table: DataFrame, keys: list[str], value: str | Column, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each one, within equal ``keys``.

    Each ``piece`` is summed on its own and then shifted by the pieces before it, so
    a key may hold any number of rows.
    """
    value = F.col(value) if isinstance(value, str) else value
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    pieces = table.groupBy(*keys, "piece").agg(F.sum(value).alias("total"))
    earlier = F.sum("total").over(before.partitionBy(*keys).orderBy("piece") if keys else before.orderBy("piece"))
    shift = pieces.select(*keys, "piece", F.coalesce(earlier, F.lit(0)).alias("shift"))
    own = F.sum(value).over(before.partitionBy(*keys, "piece").orderBy(*order))
    return table.withColumn(name, F.coalesce(own, F.lit(0))).join(shift, [*keys, "piece"]).withColumn(name, F.col(name) + F.col("shift")).drop("shift")


def _pick(values: list[int], at: str | Column) -> Column:
    """The entry of a short list at a position from 0."""
    listed = F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
    return F.element_at(listed, (F.col(at) if isinstance(at, str) else at).cast("int") + 1)


def move_quotas(wished: dict[tuple[int, int], int], room: list[int]) -> list[int]:
    """How many rows may move between each two shards, listed by source and target.

    Rows that want to change places always may; the others share the target's free room.
    """
    shards = len(room)
    out = [0] * shards**2
    for (source, target), wish in sorted(wished.items(), key=lambda x: (-x[1], x[0])):
        swapped = min(wish, wished.get((target, source), 0))
        extra = min(wish - swapped, room[target])
        room[target] -= extra
        out[source * shards + target] = swapped + extra
    return out


def _moved(cells: DataFrame, shards: int, capacity: int, pieces: int) -> tuple[DataFrame, int]:
    """One round: ``cells`` (text, shard, copies) after the moves the quotas allow, and their number."""
    load = {r["shard"]: r["load"] for r in cells.groupBy("shard").agg(F.sum("copies").alias("load")).collect()}
    room = [max(0, capacity - load.get(s, 0)) for s in range(shards)]
    rank = F.struct((_pick(room, "shard") > 0).alias("open"), "copies", F.xxhash64("text", "shard").alias("tie"), "shard")
    homes = cells.groupBy("text").agg(F.reverse(F.array_sort(F.collect_list(rank))).alias("ranked"), F.ceil(F.sum("copies") / max(capacity, 1)).cast("int").alias("needed"))
    homes = saved(homes.select("text", F.slice("ranked", 1, F.col("needed")).alias("homes")))

    chosen = F.element_at("homes", (F.pmod(F.xxhash64("text", "shard"), F.size("homes")) + 1).cast("int"))
    wishes = saved(
        cells.join(homes, "text").where(~F.array_contains("homes.shard", F.col("shard")))
        .select("text", "shard", "copies", chosen.alias("home")).where((F.col("home.copies") >= F.col("copies")) | (_pick(room, "home.shard") >= F.col("copies")))
        .select("text", "shard", "copies", F.col("home.shard").alias("target"), F.pmod(F.xxhash64("text", "shard"), F.lit(pieces)).alias("piece"))
    )
    wished = {(r["shard"], r["target"]): r["copies"] for r in wishes.groupBy("shard", "target").agg(F.sum("copies").alias("copies")).collect()}
    quota = _pick(move_quotas(wished, room), F.col("shard") * shards + F.col("target"))
    queued = running_total(wishes, ["shard", "target"], "copies", ["text"], "ahead")
    moves = saved(queued.select("text", "shard", "target", F.greatest(F.lit(0), F.least("copies", quota - F.col("ahead"))).alias("copies")).where("copies > 0"))
    changes = cells.unionByName(moves.select("text", "shard", (-F.col("copies")).alias("copies"))).unionByName(moves.select("text", F.col("target").alias("shard"), "copies"))
    return saved(changes.groupBy("text", "shard").agg(F.sum("copies").alias("copies")).where("copies > 0")), moves.count()


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Place every row in one of ``shards`` shards whose row counts differ by one at most.

    Rows of equal ``text`` share a shard wherever it has room; a null text counts as
    empty. Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (from 0, without gaps in a shard) for each row, repeated
    ones included. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = saved(documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text")))
    total = found.count()
    pieces = total // PIECE_ROWS + 64
    rows = found.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text"), F.lit(pieces)))

    first = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")
    cells = rows.groupBy("text", first).agg(F.count("*").alias("copies"))
    linked = cells.groupBy("text").agg(F.sum("copies").alias("all")).where("all > 1").select("text")
    cells = saved(cells.join(linked, "text"))
    together = -1
    for number in count(1):
        cells, moves = _moved(cells, shards, total // shards, pieces)
        if not moves:
            break
        if number >= ROUNDS:
            copies = F.col("copies").cast("decimal(18,0)")
            before, together = together, cells.agg(F.sum(copies * copies)).first()[0]
            if together <= before:
                break

    begin = F.sum("copies").over(Window.partitionBy("text").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    ranges = cells.withColumn("begin", F.coalesce(begin, F.lit(0))).groupBy("text").agg(F.array_sort(F.collect_list(F.struct("begin", "shard"))).alias("ranges"))
    counts = rows.groupBy("text", "piece").agg(F.count("*").alias("total"))
    earlier = F.sum("total").over(Window.partitionBy("text").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    places = saved(counts.withColumn("shift", F.coalesce(earlier, F.lit(0))).join(ranges, "text").select("text", "piece", "shift", "ranges"))
    copy = F.row_number().over(Window.partitionBy("text", "piece").orderBy("doc_id")) - 1
    own = F.element_at(F.filter("ranges", lambda r: r["begin"] <= F.col("shift") + F.col("copy")), -1)["shard"]
    wanted = rows.withColumn("copy", copy).join(places, ["text", "piece"], "left").withColumn("wanted", F.coalesce(own, F.lit(-1)))
    wanted = saved(wanted.select("doc_id", "size", "text_crc32", "piece", "wanted"))
    return _filled(wanted, shards, total)


def _filled(wanted: DataFrame, shards: int, total: int) -> DataFrame:
    """Give each row its slot; those beyond a shard's places, or without a wish, fill the others."""
    held = {r["wanted"]: r["count"] for r in wanted.groupBy("wanted").count().collect()}
    places = [total // shards + (s < total % shards) for s in range(shards)]
    kept = [min(held.get(s, 0), places[s]) for s in range(shards)]
    spilled, opened = [0], [0]
    for s in range(shards):
        spilled.append(spilled[-1] + held.get(s, 0) - kept[s])
        opened.append(opened[-1] + places[s] - kept[s])

    numbered = running_total(wanted, ["wanted"], F.lit(1), ["doc_id", "text_crc32"], "number")
    homeless = F.when(F.col("wanted") < 0, F.col("number") + spilled[-1]).when(F.col("number") >= _pick(kept, "wanted"), F.col("number") - _pick(kept, "wanted") + _pick(spilled, "wanted"))
    ends = F.array(*map(F.lit, opened[1:])).cast("array<long>")
    free = numbered.withColumn("free", homeless).withColumn("shard", F.coalesce(F.when(F.col("free").isNotNull(), F.size(F.filter(ends, lambda e: e <= F.col("free")))), F.col("wanted")).cast("int"))
    slot = F.when(F.col("free").isNull(), F.col("number")).otherwise(F.col("free") - _pick(opened, "shard") + _pick(kept, "shard"))
    return free.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
