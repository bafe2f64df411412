"""Even shards that keep linked documents together.

Links are given through hubs, such as a common text: all documents of a hub are
neighbours, and documents that hubs join, directly or through others, make a
group.  Every document begins in a shard given by a hash.  In each pass, the
documents of a group move to the shard that most of them are in, as long as
that shard has places left for groups of their size; those that are refused ask
for their next shard in the next pass.  What is still refused after the last
pass takes the places that are left.

The places are set beforehand, from nothing but the sizes of all groups, largest
first.  Only a group that is larger than the room in every shard is cut, and each
cut fills a shard, so there are fewer cuts than shards.  Documents without links
fill the shards up to the row.

Where many hubs join more documents than a shard holds, label propagation
first finds neighbourhoods in them: in each pass a document takes the label that
most of its neighbours have, and no label is given to more than fit in a shard.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlens.operators.components import connected_components
from twinlens.sources.storage import stored
from twinlens.sources.tables import read_table


def numbered(rows: DataFrame, number: str, *groups: str) -> DataFrame:
    """Number rows from 0 without gaps, over all or within each of ``groups``.

    ``rows`` has a unique long ``row`` as ``monotonically_increasing_id`` gives
    it.  Its upper bits name the part of the table that a row was written in;
    rows are numbered within their part and parts are added up, so no task
    holds more than a part of any group.
    """
    part = F.shiftright("row", 33)
    rows = rows.withColumn("part", part)
    counts = rows.groupBy("part", *groups).count()
    before = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", *groups, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("part", *groups).orderBy("row"))
    return (
        rows.withColumn("within", within)
        .join(firsts, ["part", *groups])
        .withColumn(number, (F.col("first") + F.col("within") - 1).cast("long"))
        .drop("part", "within", "first")
    )


class Places(NamedTuple):
    """Where there is room for groups of one size: shards, how many groups each takes, and how many larger groups are cut."""

    size: int
    groups: dict[int, int]
    cuts: int


def planned_places(sizes: dict[int, int], room: list[int]) -> tuple[list[Places], list[tuple[int, int]], list[int]]:
    """Plan places for groups, of which ``sizes`` gives the number for each size.

    ``room`` is how many rows each shard takes.  Returns

    * for each size the places for whole groups;
    * pieces of shards (rows, shard) for the groups that fit nowhere, one after
      the other, and then for all rows without a group;
    * where the pieces of each of these groups begin, and those of the others.
    """
    room = list(room)
    places, pieces, begins, begin = [], [], [], 0
    for size in sorted(sizes, reverse=True):
        left, groups = sizes[size], dict.fromkeys(range(len(room)), 0)
        places.append(Places(size, groups, len(begins)))
        while left and (fits := [x for x in sorted(range(len(room)), key=lambda x: -room[x]) if room[x] >= size]):
            share = -(-left // len(fits))
            for shard in fits:
                taken = min(left, share, room[shard] // size)
                room[shard] -= taken * size
                left -= taken
                groups[shard] += taken
        for _ in range(left):
            begins.append(begin)
            begin += size
            rows = size
            while rows:
                shard = max(range(len(room)), key=room.__getitem__)
                taken = min(rows, room[shard])
                room[shard] -= taken
                rows -= taken
                pieces.append((taken, shard))
    return places, pieces + [(x, shard) for shard, x in enumerate(room)], [*begins, begin]


def _moved(groups: DataFrame, places: list[Places], passes: int) -> DataFrame:
    """Move groups to the first of their ``wishes`` that has a place, then the refused to any place.

    ``groups`` has row, group, size and wishes.  Returns group, shard and cut:
    a group without a place has no shard, and cut is its number among those.
    """
    spark, settled = groups.sparkSession, []
    for _ in range(passes):
        free = [(x.size, [s for s, n in x.groups.items() if n], [n for n in x.groups.values() if n]) for x in places]
        free = spark.createDataFrame(free, "size long, free array<int>, rooms array<long>")
        asking = groups.join(free, "size").withColumn("shard", F.expr("coalesce(get(filter(wishes, x -> array_contains(free, x)), 0), -1)"))
        room = F.expr("coalesce(get(rooms, cast(array_position(free, shard) as int) - 1), 0)")
        asked = numbered(asking, "number", "size", "shard").withColumn("moves", F.col("number") < room)
        asked = stored(asked.select("row", "group", "size", "wishes", "shard", "moves"), "moves")
        taken = {(x["size"], x["shard"]): x["count"] for x in asked.where("moves").groupBy("size", "shard").count().collect()}
        if not taken:
            break
        places = [x._replace(groups={s: n - taken.get((x.size, s), 0) for s, n in x.groups.items()}) for x in places]
        settled.append(asked.where("moves").select("group", "shard", F.lit(None).cast("long").alias("cut")))
        groups = asked.where("not moves").drop("shard", "moves")
    left = [(x.size, list(accumulate(x.groups.values())), list(x.groups), x.cuts) for x in places]
    left = spark.createDataFrame(left, "size long, ends array<long>, shards array<int>, cuts long")
    rest = numbered(groups, "number", "size").join(left, "size").select(
        "group",
        F.expr("get(shards, size(filter(ends, x -> x <= number)))").alias("shard"),
        F.expr("cuts + number - coalesce(array_max(ends), 0)").alias("cut"),
    )
    return reduce(DataFrame.unionAll, settled, rest)


def _neighbourhoods(links: DataFrame, labels: int, most: int, passes: int) -> DataFrame:
    """Give linked rows one of ``labels`` labels, each to ``most`` rows at most; some rows get none."""
    placed = links.select("row").distinct().withColumn("label", F.pmod(F.xxhash64("row"), F.lit(labels)).cast("int"))
    before = None
    for _ in range(passes):
        votes = links.join(placed, "row").groupBy("hub", "label").count()
        asked = (
            links.join(votes, "hub")
            .groupBy("row", "label")
            .agg(F.sum("count").alias("votes"), F.min("hub").alias("hub"))
            .groupBy("row")
            .agg(F.max_by("label", F.struct("votes", F.xxhash64("hub", "label"))).alias("label"))
        )
        placed = stored(numbered(asked, "number", "label").where(F.col("number") < most).select("row", "label"), "labels")
        after = placed.agg(F.count("*"), F.sum(F.xxhash64("row", "label").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return placed


def _grouped(links: DataFrame, shards: int, most: int, passes: int) -> DataFrame:
    """The group of every linked row: all that hubs join, or a neighbourhood where that is more than ``most``."""
    homes = stored(links.groupBy("row").agg(F.min("hub").alias("group"), F.max("hub").alias("last")), "homes")
    if homes.where("group <> last").isEmpty():
        return homes.select("row", "group")
    joined = connected_components(links.join(homes, "row").select(F.col("group").alias("a"), F.col("hub").alias("b")))
    joined = homes.join(joined.withColumnRenamed("node", "group"), "group", "left").select(
        "row", "group", F.coalesce("component", "group").alias("component"), F.col("component").isNotNull().alias("several")
    )
    joined = stored(joined, "joined")
    large = joined.where("several").groupBy("component").count().where(F.col("count") > most)
    inner = stored(joined.join(large, "component", "left_semi").select("row", "group"), "large-groups")
    whole = joined.join(large, "component", "left_anti").select("row", F.col("component").alias("group"))
    if inner.isEmpty():
        return whole
    labels = _neighbourhoods(links.join(inner, "row", "left_semi"), shards, most, passes)
    name = F.when(F.col("label").isNotNull(), F.xxhash64(F.lit("label"), "label")).otherwise(F.col("group"))
    return whole.unionAll(inner.join(labels, "row", "left").select("row", name.alias("group")))


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(x).cast("long") for x in values])


def balanced_shards(rows: DataFrame, links: DataFrame, shards: int, passes: int = 3) -> DataFrame:
    """Deal rows to ``shards`` whose sizes differ by one row at most.

    ``rows`` has a unique long ``row`` from ``monotonically_increasing_id``;
    ``links`` has ``row`` and a long ``hub``, one line for each hub that a row
    belongs to.  Returns row, shard (from 0) and slot (its number in the shard,
    from 0 without gaps).  No rows give no shards; there may be fewer rows than
    shards.
    """
    total = rows.count()
    quota = [total // shards + (x < total % shards) for x in range(shards)]
    links = stored(links.join(links.groupBy("hub").count().where("count > 1").select("hub"), "hub"), "shard-links")
    grouped = stored(_grouped(links, shards, max(quota), passes), "groups")
    votes = grouped.groupBy("group", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")).count()
    groups = stored(
        votes.groupBy("group")
        .agg(
            F.sum("count").alias("size"),
            F.sort_array(F.collect_list(F.struct("count", F.xxhash64("group", "shard"), "shard")), asc=False)["shard"].alias("wishes"),
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "sizes",
    )
    sizes = {x["size"]: x["count"] for x in groups.groupBy("size").count().collect()}
    places, pieces, begins = planned_places(sizes, quota)
    dealt = stored(grouped.join(_moved(groups, places, passes), "group").select("row", "shard", "cut"), "dealt")

    others = rows.select("row").join(dealt, "row", "left_anti").withColumn("cut", F.lit(len(begins) - 1).cast("long"))
    left = numbered(dealt.where("shard is null").select("row", "cut").unionAll(others), "number", "cut")
    place = F.element_at(_longs(begins), F.col("cut").cast("int") + 1) + F.col("number")
    piece = sum((place >= end).cast("int") for end in accumulate(x for x, _ in pieces))
    shard = F.element_at(_longs([x for _, x in pieces]), piece + 1).cast("int")
    placed = dealt.where("shard is not null").select("row", "shard")
    return numbered(stored(placed.unionAll(left.select("row", shard.alias("shard"))), "shards"), "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    documents = stored(
        read_table(spark, data_dir, "documents").select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("hub"),
        ),
        "documents",
    )
    shards = balanced_shards(documents, documents.select("row", "hub"), shards=16)
    return documents.join(shards, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
