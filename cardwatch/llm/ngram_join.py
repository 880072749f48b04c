"""Near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

Two documents link when they share at least ``percent`` % of their joint shingles.
The work goes in four steps:

1. Each text becomes a set of shingle hashes.  Texts with equal sets are one.
2. Sets that can link must agree on some parts when both are split into more parts
   than the largest number of shingles in which they can differ.  Parts are hashed;
   sets that agree on a part meet under the smallest document that has it.  Long sets
   get some parts to spare, so that a few chance agreements can be left out and every
   linking pair still meets.
3. Where sets meet, a signature tree joins them: nodes hold OR-combined bitmaps of
   their shingles and the range of set sizes, and pairs of nodes are followed only
   while they could still hold a linking pair.  Pairs that are already connected are
   skipped, so a group of thousands of copies costs a chain of links, not all pairs.
   A large meeting is cut into blocks, each a task of its own.  One set, the pivot, goes
   to all of them.  Only sets that do not lead to the pivot inside their block still have
   to meet the other blocks, so in a group of near copies each set is sent a few times,
   however large the group is.
4. Links become components by joins.

Defined cases: a text with fewer words than a shingle has its whole sequence as one
shingle; null, empty and blank texts have none and link with nothing.  Equal rows
give equal results, one for each row.  Rows that share a doc_id are one node of the
link graph.  A row without doc_id is reported without a component.  An empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.bitmap import BITMAP_BITS, hash_bitmap
from cardwatch.llm.components import connected_components
from cardwatch.llm.text import checkpointed, chunks, mix, read_documents, row_key, shingle_hashes, word_hashes

_KEY_BITS = np.uint64(48)
_KEY_MASK = np.uint64((1 << 48) - 1)
_LEVELS = 128  # size classes; a part's hash ends in its class
BLOCK_SHINGLES = 2_000_000  # shingles of one block of a tree join: 16 MB
BROADCAST_IDS = 1_000_000  # 8 MB
_FANOUT = 16


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of each text, sorted, end to end, and their offsets."""
    hashes, owner, _ = shingle_hashes(*word_hashes([t.lower() for t in texts]), width)
    keys = np.unique((owner.astype(np.uint64) << _KEY_BITS) | (hashes >> np.uint64(16)))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << _KEY_BITS)
    return keys & _KEY_MASK, offsets


def size_classes(limit: int) -> np.ndarray:
    """Lower bounds of the classes of set sizes, each about a quarter wider than the one before."""
    bounds = [1]
    while bounds[-1] <= limit:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4))
    return np.array(bounds, np.int64)


def parts_of_class(top, percent: int) -> tuple:
    """(parts, spare ones) for sets whose smaller one has up to ``top`` shingles."""
    differ = top * (100 - percent) // percent
    return differ + 1 + differ // 6, differ // 6


def part_hashes(values: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, hash) of the parts in which linking sets must agree.

    For a class of sizes up to ``top``, linking sets whose smaller one is in the class
    differ in at most ``top * (100 - percent) / percent`` shingles.  They get more parts than
    that, and so agree on one part more than the class has to spare.
    """
    sizes = np.diff(offsets)
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lows = size_classes(int(sizes.max()))
    own = np.searchsorted(lows, sizes, side="right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    for below in range(len(lows)):
        level = own - below
        top = lows[np.maximum(level, 0) + 1] - 1
        use = (sizes > 0) & (level >= 0) & ((below == 0) | (percent * sizes <= 100 * top))
        if not use.any():
            break
        parts = np.where(use, parts_of_class(top, percent)[0], 0)
        parts[parts == 1] = 0  # only equal sets could link, and those are one already
        first = np.concatenate(([0], np.cumsum(parts)))
        inside = parts[owner] > 0
        who, value = owner[inside], values[inside]
        slot = first[who] + (mix(value) % parts[who].astype(np.uint64)).astype(np.int64)
        spread = mix(value + np.uint64(77))
        low = np.bincount(slot, (spread & np.uint64(0xFFFFFFFF)).astype(float), first[-1])
        high = np.bincount(slot, (spread >> np.uint64(32)).astype(float), first[-1])
        whose = np.repeat(np.arange(len(sizes)), parts)
        place = (level[whose] * 1_000_003 + np.arange(first[-1]) - first[whose]).astype(np.uint64)
        hashes = mix(mix(low.astype(np.uint64) + place) ^ high.astype(np.uint64))
        found.append((whose, hashes & ~np.uint64(_LEVELS - 1) | level[whose].astype(np.uint64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _set_digest(values: np.ndarray, offsets: np.ndarray, salt: int) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(salt)))))
    return mix(sums[offsets[1:]] - sums[offsets[:-1]])


def _each_chunk(docs: DataFrame, width: int, columns, schema: str, extra=None, pick=None) -> DataFrame:
    """``columns(ids, values, offsets)`` of the shingle sets of ``docs``, chunk by chunk.

    ``pick`` may leave out rows of a batch first, by the column ``extra``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pick(batch) if pick else batch
            for first, texts in chunks(batch.column(1).to_pylist()):
                found = columns(batch.column(0).slice(first, len(texts)), *shingle_sets(texts, width))
                yield pa.RecordBatch.from_pydict(found)

    more = [] if extra is None else [extra.alias("extra")]
    return docs.select(F.col("doc_id").cast("long"), "text", *more).mapInArrow(run, schema)


def summarise(docs: DataFrame, width: int) -> DataFrame:
    """Size and 128-bit digest of each text's shingle set."""

    def columns(ids, values, offsets):
        digests = [pa.array(_set_digest(values, offsets, salt).view(np.int64)) for salt in (1, 2)]
        return {"doc_id": ids, "n_shingles": pa.array(np.diff(offsets)), "f1": digests[0], "f2": digests[1]}

    return _each_chunk(docs, width, columns, "doc_id long, n_shingles long, f1 long, f2 long")


def _only(wanted: DataFrame) -> tuple:
    """(column, filter of batches) that let the documents in ``wanted`` pass, and few others.

    A bitmap of fixed size picks them where they are read, so no other text is moved.
    """
    slots = wanted.select(F.xxhash64("doc_id").alias("slot"))
    passing = wanted.sparkSession.sparkContext.broadcast(hash_bitmap(slots, "slot"))

    def picked(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = batch.column(2).to_numpy()
        return batch.filter(pa.array((passing.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))

    return F.xxhash64(F.col("doc_id").cast("long")).bitwiseAND(F.lit(BITMAP_BITS - 1)), picked


def set_parts(docs: DataFrame, width: int, percent: int, wanted: DataFrame) -> DataFrame:
    """(doc_id, part): the part hashes of the shingle sets of the documents in ``wanted``, and of few others."""

    def columns(ids, values, offsets):
        whose, parts = part_hashes(values, offsets, percent)
        return {"doc_id": ids.take(pa.array(whose)), "part": pa.array(parts.view(np.int64))}

    return _each_chunk(docs, width, columns, "doc_id long, part long", *_only(wanted))


def sets_of(docs: DataFrame, width: int, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``wanted``, and of few others."""

    def columns(ids, values, offsets):
        data = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return {"doc_id": ids, "shingles": pa.array(data, pa.binary())}

    return _each_chunk(docs, width, columns, "doc_id long, shingles binary", *_only(wanted))


def meetings(parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, hub): under which documents each set has to be compared.

    A linking pair agrees on at least one part more than its class has to spare.  Each of
    the two may therefore skip the hubs of up to half the spare parts, those it shares
    least with, and one agreed part is left whose hub both keep.
    """
    tops = size_classes(10**12)[1 : _LEVELS + 1] - 1
    spare = F.array(*(F.lit(int(parts_of_class(int(top), percent)[1])) for top in tops))
    # A part has one row a document at most, and a document many parts, so even a large
    # group of copies spreads over all partitions.
    holders = Window.partitionBy("part")
    level = F.col("part").bitwiseAND(F.lit(_LEVELS - 1)).cast("int")
    agreed = (
        parts.withColumn("hub", F.min("doc_id").over(holders))
        .withColumn("other", F.max("doc_id").over(holders))
        .filter("hub < other")
        .groupBy("doc_id", level.alias("level"), "hub")
        .agg(F.count(F.lit(1)).alias("agreed"))
    )
    least_first = Window.partitionBy("doc_id", "level").orderBy("agreed", "hub")  # a set's own parts only
    met = (
        agreed.withColumn("skipped", F.sum("agreed").over(least_first))
        .filter(2 * F.col("skipped") > F.get(spare, F.col("level")))
        .select("doc_id", "hub")
        .distinct()
    )
    return met.join(sets, "doc_id")  # one document for all that have its set


class SignatureTree:
    """Sets under a hierarchy of OR-combined shingle bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        sizes = np.array([len(s) for s in sets])
        # Neighbours in size, then in their smallest hash, which similar sets mostly share.
        self.order = np.lexsort(([int(s[0]) for s in sets], sizes))
        self.sets = [sets[i] for i in self.order]
        maps = np.zeros((len(sets), bits), bool)
        for row, values in enumerate(self.sets):
            maps[row, values % np.uint64(bits)] = True
        maps = np.packbits(maps, axis=1).view(np.uint64)
        low = high = sizes[self.order]
        # Shingles beyond the first on a bit: what a bitmap's count can hide.
        hidden = high - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, low, high, hidden)]
        while len(maps) > 1:
            cuts = np.arange(0, len(maps), _FANOUT)
            maps = np.bitwise_or.reduceat(maps, cuts)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            hidden = np.maximum.reduceat(hidden, cuts)
            self.levels.append((maps, low, high, hidden))

    def children(self, level: int, node: int) -> slice:
        return slice(node * _FANOUT, min((node + 1) * _FANOUT, len(self.levels[level - 1][1])))


def _possible(left, right, percent: int) -> np.ndarray:
    """Which pairs of nodes could hold sets that link (rows: left, columns: right)."""
    (lm, ll, lh, lx), (rm, rl, rh, rx) = left, right
    overlap = np.bitwise_count(lm[:, None, :] & rm[None, :, :]).sum(axis=2, dtype=np.int64)
    overlap += np.minimum(lx[:, None], rx[None, :])
    overlap = np.minimum(overlap, np.minimum(lh[:, None], rh[None, :]))
    return overlap * (100 + percent) >= percent * (ll[:, None] + rl[None, :])


def tree_links(
    left: SignatureTree, right: SignatureTree, percent: int, group: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """A spanning set of links between sets of two trees, as positions in tree order.

    ``left`` and ``right`` may be the same tree.  ``group`` names the group of each set, those
    of ``left`` first; sets of one group count as connected.  It is brought up to date.
    """
    same = left is right
    n = len(left.sets)
    if group is None:
        group = np.arange(n if same else n + len(right.sets))
    shift = 0 if same else n
    links = []
    top = max(len(left.levels), len(right.levels)) - 1
    stack = [(min(top, len(left.levels) - 1), 0, min(top, len(right.levels) - 1), 0)]
    while stack:
        a, i, b, j = stack.pop()
        if a == 0 and b == 0:
            if (same and i >= j) or group[i] == group[j + shift]:
                continue
            x, y = left.sets[i], right.sets[j]
            both = np.concatenate((x, y))
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            if 100 * common >= percent * (len(x) + len(y) - common):
                links.append((i, j))
                old, new = group[j + shift], group[i]
                group[group == old] = new
            continue
        rows = left.children(a, i) if a else slice(i, i + 1)
        columns = right.children(b, j) if b else slice(j, j + 1)
        down_a, down_b = max(a - 1, 0), max(b - 1, 0)
        apart = True
        if down_a == 0 and down_b == 0:
            apart = group[rows][:, None] != group[columns.start + shift : columns.stop + shift][None, :]
            if not apart.any():
                continue
        fits = apart & _possible(
            [x[rows] for x in left.levels[down_a]], [x[columns] for x in right.levels[down_b]], percent
        )
        for r, c in np.argwhere(fits)[::-1].tolist():
            r, c = r + rows.start, c + columns.start
            if not same or down_a != down_b or r <= c:
                stack.append((down_a, r, down_b, c))
    return links


_LINKS = "hub long, a long, b long"


def _trees(*tables: pa.Table) -> list[SignatureTree]:
    """A tree over the sets of each table, all with bitmaps of the same width."""
    sets = [[np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()] for table in tables]
    bits = 512
    while bits < 2 * max(len(x) for part in sets for x in part) and bits < 1 << 15:
        bits *= 2
    return [SignatureTree(part, bits) for part in sets]


def _link_table(hub: int, a: np.ndarray, b: np.ndarray, pairs: list[tuple[int, int]], loose=()) -> pa.Table:
    first = [int(a[i]) for i, _ in pairs] + [int(x) for x in loose]
    second = [int(b[j]) for _, j in pairs] + [None] * len(loose)
    return pa.table(
        {"hub": pa.array([hub] * len(first), pa.int64()), "a": pa.array(first, pa.int64()), "b": pa.array(second, pa.int64())}
    )


def _join_block(percent: int):
    """Links among the sets of one block, and those that do not lead to the pivot, with a null partner.

    They are the same in whatever order rows arrive.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("shingles", "ascending")])
        (tree,) = _trees(table)
        ids = table["doc_id"].to_numpy()[tree.order]
        group = np.arange(len(ids))
        pairs = tree_links(tree, tree, percent, group)
        loose = np.unique(ids[~np.isin(group, group[ids == table["pivot"][0].as_py()])])
        return _link_table(table["hub"][0].as_py(), ids, ids, pairs, loose)

    return run


def _join_loose(percent: int):
    """Links between loose sets and the sets of a block that is not theirs."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("shingles", "ascending")])
        seeking = table["seeking"].to_numpy()
        if seeking.all() or not seeking.any():
            return _link_table(0, seeking, seeking, [])
        left, right = table.filter(pa.array(seeking)), table.filter(pa.array(~seeking))
        trees = _trees(left, right)
        a, b = (t["doc_id"].to_numpy()[tree.order] for t, tree in zip((left, right), trees, strict=True))
        group = np.arange(len(a) + len(b))
        held = np.flatnonzero(~right["loose"].to_numpy()[trees[1].order])  # these lead to the pivot already
        group[len(a) + held] = len(group)
        return _link_table(table["hub"][0].as_py(), a, b, tree_links(*trees, percent, group))

    return run


def block_places(met: DataFrame) -> DataFrame:
    """(doc_id, hub, pivot, block): the block of each meeting in which a set is compared; a pivot is in all.

    The pivot is the smallest document of its meeting.
    """
    hubs = (
        met.groupBy("hub")
        .agg(
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
            F.min("doc_id").alias("pivot"),
            F.count(F.lit(1)).alias("members"),
        )
        .filter("members > 1")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("doc_id") == F.col("pivot"), everywhere).otherwise(F.array(own))
    return met.join(hubs, "hub").select("doc_id", "hub", "pivot", F.explode(blocks).alias("block"))


def loose_places(met: DataFrame, loose: DataFrame) -> DataFrame:
    """(doc_id, hub, part, block, seeking, loose): where ``loose`` sets (doc_id, hub) meet the other blocks.

    Loose sets are cut into parts of a block's size.  Each part seeks in every block, but no set
    in its own, where it has been compared.
    """
    sizes = met.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    marked = met.join(loose.withColumn("loose", F.lit(True)), ["doc_id", "hub"], "left").fillna(False, "loose")
    parts = (
        marked.filter("loose")
        .groupBy("hub")
        .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
        .join(sizes, "hub")
        .filter("blocks > 1")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).cast("int")
    place = lambda part, block, seeking: F.struct(
        part.alias("part"), block.alias("block"), F.lit(seeking).alias("seeking")
    )
    found = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: place(p, own, False))
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)
    seeks = F.when(F.col("loose"), F.transform(others, lambda b: place(part, b, True))).otherwise(F.array())
    return (
        marked.join(parts, "hub")
        .select("doc_id", "hub", "loose", F.explode(F.concat(found, seeks)).alias("place"))
        .select("doc_id", "hub", "place.*", "loose")
    )


def _sent(texts: DataFrame, width: int, places: DataFrame) -> DataFrame:
    """``places`` with the shingles of their documents, each text read once."""
    others = [c for c in places.columns if c != "doc_id"]
    grouped = checkpointed(places.groupBy("doc_id").agg(F.collect_list(F.struct(*others)).alias("places")))
    return (
        sets_of(texts, width, grouped)
        .join(grouped, "doc_id")
        .select("doc_id", "shingles", F.explode("places").alias("place"))
        .select("doc_id", "shingles", "place.*")
    )


def links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links that connect every group of similar sets."""
    texts = docs.filter("doc_id is not null")
    met = checkpointed(meetings(set_parts(texts, width, percent, sets), sets, percent))
    sent = _sent(texts, width, block_places(met))
    found = checkpointed(sent.groupBy("hub", "block").applyInArrow(_join_block(percent), _LINKS))
    near = found.filter("b is not null").select("a", "b")
    places = loose_places(met, found.filter("b is null").select(F.col("a").alias("doc_id"), "hub").distinct())
    if places.isEmpty():  # no meeting has a second block
        return near
    sent = _sent(texts, width, places)
    far = sent.groupBy("hub", "part", "block").applyInArrow(_join_loose(percent), _LINKS)
    return near.union(far.select("a", "b"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, the own one included.
    """
    summary = checkpointed(summarise(docs, width))
    named = summary.filter("doc_id is not null and n_shingles > 0")
    first = checkpointed(
        named.groupBy("f1", "f2").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
    )
    placed = named.select("doc_id", "f1", "f2").join(first, ["f1", "f2"])
    sets = first.groupBy(F.col("first_id").alias("doc_id")).agg(F.max("n_shingles").alias("n_shingles"))
    # Different texts under one doc_id tie their sets together.
    repeated = (
        placed.groupBy("doc_id")
        .agg(F.min("first_id").alias("a"), F.max("first_id").alias("b"), F.count_distinct("f1").alias("n"))
        .filter("n > 1")
        .select(F.explode(F.array(F.struct("doc_id", F.col("a").alias("b")), F.struct("doc_id", "b"))).alias("e"))
        .select(F.col("e.doc_id").alias("a"), F.col("e.b").alias("b"))
    )
    groups = connected_components(links(docs, sets, width, percent).union(repeated))
    reached = first.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "f1", "f2", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id"))
    return summary.join(reached, ["f1", "f2"], "left").select(
        "doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller doc_id.

    Rows without doc_id are known by their text and give way to rows with one.  Of rows that
    repeat both doc_id and text, one stays.
    """
    keyed = docs.withColumn("_key", row_key())
    groups = checkpointed(similar_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), width, percent))
    copies = groups.filter("component_id < doc_id").select(F.col("doc_id").alias("_key")).distinct()
    repeated = groups.groupBy(F.col("doc_id").alias("_key")).count().filter("count > 1").select("_key")
    if copies.count() <= BROADCAST_IDS:  # saves moving every text
        copies = F.broadcast(copies)
    kept = keyed.join(copies, "_key", "left_anti")
    again = repeated.count()
    if again:
        if again <= BROADCAST_IDS:
            repeated = F.broadcast(repeated)
        once = kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key", "text"])
        kept = kept.join(repeated, "_key", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_documents(spark, folder), width=3, percent=90)
