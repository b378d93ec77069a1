"""Packing token sequences: best fit over counts of lengths, then slots by rank.

How full sequences get depends only on how many pieces there are of each
length. So the plan is made over that histogram, which has at most as many
entries as a sequence has tokens: lengths go from long to short, each into the
open sequences with the least room that still fits. The pieces then take the
planned slots by joining on their rank among the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.bpe import token_count
from marketframe.llm.corpus import stage

PLAN = "length int, first_rank bigint, end_rank bigint, first_sequence bigint, place int, per_sequence int"
# Pieces of one length that are ranked together; a frequent length is ranked in many such groups.
RANKED_TOGETHER = 1_000


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, for ``counts[length]`` pieces of each length.

    Open sequences with equal room are kept as runs of (first sequence, number),
    so the work depends on the lengths, not on the number of pieces. In each row
    of the plan, ranks ``first_rank`` to ``end_rank`` fill sequences from
    ``first_sequence`` on, ``per_sequence`` pieces in each, starting at ``place``.
    """
    plan, opened = [], 0
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            each = min(room // length, left)
            used = min(number, left // each)
            plan.append((length, rank, rank + used * each, first, capacity - room, each))
            leave(room - each * length, first, used)
            leave(room, first + used, number - used)
            rank += used * each
            left -= used * each
    return plan


def cut_pieces(docs: DataFrame, ids: str, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """Pieces of at most ``capacity`` ids of each document's packed ids.

    Only longer documents are cut, and only their first piece can be shorter. A
    document without ids has no piece.
    Returns key, piece, start, length and the CRC-32 of the piece's packed ids.
    """
    first = F.pmod(F.col("_total") - 1, F.lit(capacity)) + 1

    def piece(i):
        start = F.when(i == 0, 0).otherwise(F.col("_first") + (i - 1) * capacity)
        length = F.when(i == 0, F.col("_first")).otherwise(capacity)
        packed = F.col(ids).substr(start * 4 + 1, length * 4)
        return F.struct(
            i.alias("piece"), start.cast("bigint").alias("start"), length.alias("length"), F.crc32(packed).alias("ids_crc32")
        )

    counted = docs.select(key, ids, token_count(ids).alias("_total")).withColumn("_first", first)
    last = F.ceil((F.col("_total") - F.col("_first")) / capacity).cast("int")
    cut = F.when(F.col("_total") > 0, F.transform(F.sequence(F.lit(0), last), piece))
    return counted.select(key, F.inline(cut))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` needs a column ``length`` (1 to ``capacity``) and is read more than
    once, so it is staged first. Repeated rows are packed like any others; an
    empty table gives an empty result.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    pieces = stage(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_slots(counts, capacity), PLAN)
    groups = spark.createDataFrame(
        [(length, -(-count // RANKED_TOGETHER)) for length, count in counts.items()], "length int, groups bigint"
    )

    # Both tables have at most one entry per length or per run of equal sequences, whatever the corpus.
    group = F.pmod(F.xxhash64(*columns), F.col("groups"))
    grouped = pieces.join(F.broadcast(groups), "length").withColumn("_group", group)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = grouped.groupBy("length", "_group").count()
    bases = bases.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_group").orderBy(*columns)
    ranked = grouped.withColumn("_row", F.row_number().over(within) - 1).join(bases, ["length", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_base") + F.col("_row"))

    slot = F.col("_rank") - F.col("first_rank")
    taken = (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    placed = ranked.alias("p").join(F.broadcast(plan).alias("s"), (F.col("p.length") == F.col("s.length")) & taken)
    return placed.select(
        *[F.col(f"p.{c}") for c in columns],
        (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("place") + F.pmod(slot, F.col("per_sequence")) * F.col("p.length")).alias("offset"),
    )
