"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components.

A signature position takes the smallest value that any shingle puts there. Each shingle visits all
positions in its own random order, and its value at the j-th visit lies between j and j + 1. So
values at different positions are negatively correlated, which lowers the variance of similarity
estimates, and once every position holds a value below j no later visit can change anything:
long texts stop after a few visits.

Texts that agree in all values of one band are candidates. Blocks of up to ``SMALL_BLOCK`` candidates
are compared on full shingle sets within one task, which gets each set once. In larger blocks every
text is compared with one of them, the leader; a group of thousands of copies thus takes one
comparison per member, not one per pair. For what is left one fact suffices. Call the shingles
by which a text differs from the leader (those it adds and those it lacks) its changes. If two
texts have no change in common, they are at most as similar as either is to the leader. So a
text that is not linked to the leader can only be linked to texts that share some of its changes:
these form the next, much smaller blocks. Texts edited independently of each other share none,
however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.components import connected_components
from reviewscope.llm.columns import whole_text
from reviewscope.llm.copies import first_copies, keyed_documents, order_id
from reviewscope.llm.fingerprints import Words, as_long, mix, prefix_sums, span_hash, text_chunks
from reviewscope.llm.storage import saved
from reviewscope.session import new_work_path, path_exists
from reviewscope.sources.tables import read_table

# At a similarity of 0.8, 32 bands of 4 values miss a pair with probability 5e-8.
BANDS = 32
ROWS = 4
_NO_ID = 1 << 62
_EARLY_VISITS = 12
# Blocks of up to so many texts are compared within one task.
SMALL_BLOCK = 1000
# Shared shingles handled at once when a block is compared; more only takes more memory.
_COLUMNS = 4096


def shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``size``-word shingles, repeats included, and where each text's begin.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    words = Words(texts, lower=True)
    counts = np.diff(words.first)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(number)])
    start = np.repeat(words.first[:-1] - begins[:-1], number) + np.arange(begins[-1])
    end = start + np.repeat(np.minimum(counts, size), number)
    return span_hash(prefix_sums(words.hashes), start, end), begins


def super_min_hash(hashes: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Signatures (one row of ``length`` values per text) of the shingles of several texts."""
    texts = len(begins) - 1
    signature = np.full(texts * length, np.iinfo(np.int64).max)
    owner = np.repeat(np.arange(texts), np.diff(begins))
    swaps: list[np.ndarray] = []
    order = None
    for visit in range(length):
        random = mix(hashes + np.uint64((visit + 1) * 0x9E3779B97F4A7C15 % 2**64))
        swap = visit + ((random >> np.uint64(32)) % np.uint64(length - visit)).astype(np.int64)
        if visit < _EARLY_VISITS:  # earlier swaps say what a shuffled order holds at a place
            place = swap
            for i in reversed(range(visit)):
                place = np.where(place == swaps[i], i, place)
            swaps.append(swap)
        else:  # the texts left are short, so whole orders fit
            each = np.arange(len(hashes))
            if order is None:
                order = np.tile(np.arange(length, dtype=np.int16), (len(hashes), 1))
                for i, s in enumerate(swaps):
                    order[each, s], order[:, i] = order[:, i].copy(), order[each, s]
                swaps = []
            place = order[each, swap].astype(np.int64)
            order[each, swap] = order[:, visit]
        value = (visit << 32) | (random & np.uint64(0xFFFFFFFF)).astype(np.int64)
        np.minimum.at(signature, owner * length + place, value)
        open_texts = signature.reshape(texts, length).max(axis=1) >= (visit + 1) << 32
        active = open_texts[owner]
        if not active.any():
            break
        if not active.all():
            hashes, owner = hashes[active], owner[active]
            swaps = [s[active] for s in swaps]
            if order is not None:
                order = order[active]
    return signature.reshape(texts, length)


def _distinct(hashes: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    sets = []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        values = np.sort(hashes[a:b])
        sets.append(values[np.concatenate([[True], values[1:] != values[:-1]])] if b > a else values)
    return sets


def _band_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch.column("text")):
                hashes, begins = shingles(texts, size)
                counts = np.array([len(s) for s in _distinct(hashes, begins)], dtype=np.int64)
                signature = super_min_hash(hashes, begins, BANDS * ROWS).astype(np.uint64).reshape(len(texts), BANDS, ROWS)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
                for i in range(ROWS):
                    bands = mix(bands * np.uint64(31) + signature[:, :, i])
                offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(as_long(bands[counts > 0]).ravel()))
                part = batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("text_key", "order_id", "node")), pa.array(counts), lists],
                                                 names=["text_key", "order_id", "node", "n_shingles", "bands"])
    return rows


def _set_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch.column("text")):
                sets = [s.tobytes() for s in _distinct(*shingles(texts, size))]
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(row, len(texts)), pa.array(sets, pa.binary())], names=["node", "shingles"])
    return rows


def _changes(leader: np.ndarray, own: np.ndarray, percent: int) -> tuple[bool, np.ndarray, int]:
    """Whether two shingle sets are linked, and the changes of ``own`` by which to look for its other links.

    Changes are ordered: added shingles, then missing ones, each by hash. Let x be unlinked to the
    leader and linked to y. The sizes say how many changes the two share at least; so the first
    common one is among the first changes of either. Returns those of ``own`` as y, followed by
    those it needs as x besides, and the number of the former.
    """
    at = np.minimum(np.searchsorted(leader, own), len(leader) - 1)
    common = leader[at] == own
    missing = np.ones(len(leader), dtype=bool)
    missing[at[common]] = False
    changes = np.concatenate([own[~common], leader[missing]])
    n_common, n_added, n_missing = int(common.sum()), int((~common).sum()), int(missing.sum())
    linked = (100 + percent) * n_common >= percent * (len(own) + len(leader))
    first = min(n_added - percent * (n_added - n_missing) // (100 + percent), len(changes))
    if linked:
        return True, changes[:first], first
    largest = min(len(leader), 100 * len(own) // percent)  # of a partner's part in the leader
    shared = max(n_missing - (100 * largest - percent * len(own)) // (100 + percent), 1)
    return False, changes[:max(first, len(changes) - shared + 1)], first


def _compared(percent: int):
    """Compare members with their leaders; ``keys`` names the next blocks of each."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, keys = [], []
            leaders = mix(batch.column("leader").to_numpy().astype(np.uint64))
            for leader, x, y in zip(leaders, batch.column("x"), batch.column("y")):
                link, changes, _ = _changes(np.frombuffer(x.as_buffer(), dtype=np.uint64), np.frombuffer(y.as_buffer(), dtype=np.uint64), percent)
                linked.append(link)
                keys.append(as_long(mix(changes ^ leader)))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *keys])))
            yield pa.RecordBatch.from_arrays([batch.column("leader"), batch.column("node"), batch.column("weight"), pa.array(linked, pa.bool_()), lists],
                                             names=["leader", "node", "weight", "linked", "keys"])
    return rows


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    same = values[1:] == values[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    column = np.cumsum(np.concatenate([[True], ~same])[shared]) - 1
    owner, common = owner[shared], np.zeros((len(sets), len(sets)))
    for at in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        low, high = np.searchsorted(column, [at, at + _COLUMNS])
        held = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        held[owner[low:high], column[low:high] - at] = 1
        common += held @ held.T
    return common


def _linked_inside(percent: int):
    """Links that join the texts of one block as all links between them would: (a, b)."""
    def rows(block: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in block.column("shingles")]
        node, sizes = block.column("node").to_numpy(), np.array([len(x) for x in sets])
        linked = (100 + percent) * common_sizes(sets) >= percent * (sizes[:, None] + sizes)
        np.fill_diagonal(linked, True)
        first, before = np.arange(len(sets)), None
        while before is None or (first != before).any():
            before, first = first, np.where(linked, first, len(sets)).min(axis=1)
        other = np.flatnonzero(first != np.arange(len(sets)))
        return pa.table([pa.array(node[first[other]]), pa.array(node[other])], names=["a", "b"])
    return rows


def _shared_bands(signed: DataFrame) -> DataFrame:
    """(node, band, n, least): the bands that several texts share, how many, and the first of these."""
    members = signed.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least")).where("n > 1")
    return saved(members.join(sizes, "band"), "bands")


def _families(bands: DataFrame) -> DataFrame:
    """Texts joined by shared bands, one block per family; no link leads out of one.

    A text's weight, the sizes of its bands added up, is largest in the middle of a family.
    """
    families = connected_components(bands.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return (bands.groupBy("node").agg(F.sum("n").alias("weight")).join(families, "node")
            .select(F.col("component").alias("block"), "node", "weight", F.lit(True).alias("open")))


def _sized(members: DataFrame) -> DataFrame:
    """Members of the blocks that need comparisons, with the leader and ``large``: over ``SMALL_BLOCK`` texts.

    Blocks without an ``open`` text, one that is not linked to an earlier leader, need none. Of
    several blocks with the same texts one is kept; texts often share more than one change.
    """
    blocks = (members.groupBy("block").agg(F.max(F.struct("weight", "node")).alias("lead"), F.count(F.lit(1)).alias("n"), F.max("open").alias("any_open"),
                                           F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("texts"))
              .where("n > 1 and any_open").groupBy("n", "texts", "lead").agg(F.min("block").alias("block"))
              .select("block", F.col("lead.node").alias("leader"), (F.col("n") > SMALL_BLOCK).alias("large")))
    return saved(members.select("block", "node", "weight", "open").join(blocks, "block"), "blocks")


def _around_few(compared: DataFrame, counts: DataFrame) -> DataFrame:
    """Blocks that settle what leaders with few unlinked texts left open.

    Those texts still have to meet each other and all texts linked to the leader. The latter are
    dealt to blocks, and the former go to every one of these, so each link is found; there are at
    most as many of them as a block has room for.
    """
    few = counts.where(F.col("unlinked") <= SMALL_BLOCK).select("leader", F.ceil(F.greatest("others", F.lit(1)) / SMALL_BLOCK).cast("int").alias("parts"))
    homes = F.when(F.col("linked"), F.array(F.pmod(F.xxhash64("node"), "parts").cast("int"))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    return (compared.join(few, "leader").select("leader", "node", "weight", (~F.col("linked")).alias("open"), F.explode(homes).alias("part"))
            .select(F.xxhash64("leader", "part").alias("block"), "node", "weight", "open", "leader", F.lit(False).alias("large")))


def _around_changes(compared: DataFrame, counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Blocks of texts that share a change from a leader who left many texts unlinked.

    Many texts may share a change, such as a common passage, and little else. So large blocks are
    split by the bands of their texts; linked texts have one in common.

    A text's weight never changes, and a leader outweighs all texts compared with it. So do the
    leaders of the blocks made from these comparisons weigh less than it, and the search ends.
    """
    many = counts.where(F.col("unlinked") > SMALL_BLOCK).select("leader")
    keys = (compared.join(many, "leader", "left_semi")
            .select("node", "weight", F.expr("not linked").alias("open"), F.explode("keys").alias("block")))
    blocks = _sized(keys)
    parts = (blocks.where("large").select("block", "node", "weight", "open").join(bands.select("node", "band"), "node")
             .withColumn("block", F.xxhash64("block", "band")))
    return blocks.where("not large").unionByName(_sized(parts))


def _next_blocks(compared: DataFrame, bands: DataFrame) -> DataFrame:
    """Blocks that hold every link still missing after the texts of large blocks met their leaders."""
    counts = saved(compared.groupBy("leader").agg(F.count_if(~F.col("linked")).alias("unlinked"), F.count_if("linked").alias("others"))
                   .where("unlinked > 0"), "leaders")
    return saved(_around_few(compared, counts).unionByName(_around_changes(compared, counts, bands)), "blocks")


def near_copy_components(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(text_key, order_id, n_shingles, first_id) per distinct text; ``texts`` is from ``first_copies``.

    ``first_id`` is the smallest order_id of the texts reachable over links.
    """
    signed = saved(texts.select("text_key", "order_id", "node", "text")
                   .mapInArrow(_band_rows(size), "text_key string, order_id long, node long, n_shingles long, bands array<long>"), "signatures")
    bands = _shared_bands(signed)
    members = _sized(_families(bands))
    sets = saved(texts.join(members.select("node").distinct(), "node", "left_semi").select("node", "text")
                 .mapInArrow(_set_rows(size), "node long, shingles binary"), "shingle-sets")
    links = new_work_path(texts.sparkSession, "near-copy-links")
    while not members.isEmpty():
        inside = members.where("not large").select("block", "node").join(sets, "node")
        inside.groupBy("block").applyInArrow(_linked_inside(percent), "a long, b long").write.mode("append").parquet(links)
        led = members.where("large and node <> leader").select("leader", "node", "weight").distinct()
        if led.isEmpty():
            break
        compared = saved(led.join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("x")), "leader")
                         .join(sets.select("node", F.col("shingles").alias("y")), "node").select("leader", "node", "weight", "x", "y")
                         .mapInArrow(_compared(percent), "leader long, node long, weight long, linked boolean, keys array<long>"), "compared")
        compared.where("linked").select(F.col("leader").alias("a"), F.col("node").alias("b")).write.mode("append").parquet(links)
        members = _next_blocks(compared, bands)
    spark = texts.sparkSession
    found = spark.read.schema("a long, b long").parquet(links) if path_exists(spark, links) else spark.createDataFrame([], "a long, b long")
    components = connected_components(found)
    named = signed.drop("bands").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(F.min("order_id").alias("first_id"))
    return named.join(first, "component").select("text_key", "order_id", "n_shingles", "first_id")


def link_near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document its group of near copies: (doc_id, n_shingles, component_id, kept).

    Documents are linked if their sets of ``size``-word shingles (A-Z lower-cased) have a Jaccard
    similarity of at least ``percent`` / 100, and grouped over links. component_id is the smallest
    doc_id of the group, kept says whether the row is that document.

    Texts with fewer words are one shingle; null texts and texts without words are linked with
    nothing. Rows without doc_id rank last; a group of only such rows has no component_id and keeps
    the one whose text comes first by fingerprint. Repeated rows get equal results.
    """
    judged = saved(near_copy_components(first_copies(documents), size, percent).drop("order_id"), "near-copy-groups")
    rows = keyed_documents(documents).select("doc_id", "order_id", "text_key").join(judged, "text_key")
    first = F.when(F.col("n_shingles") == 0, F.col("order_id")).otherwise(F.col("first_id"))
    return rows.select("doc_id", "n_shingles", F.when(first < _NO_ID, first).alias("component_id"), (F.col("order_id") == first).alias("kept"))


def keep_first_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near copies: the one with the smallest doc_id.

    Columns stay as they are. Rows without words are no copies of each other and all stay.
    """
    judged = near_copy_components(first_copies(documents), size, percent)
    winners = saved(judged.where((F.col("order_id") == F.col("first_id")) | (F.col("n_shingles") == 0))
                    .select(F.col("text_key").alias("__key"), F.when(F.col("n_shingles") > 0, F.col("first_id")).alias("__first")), "first-copies")
    rows = (documents.withColumn("__text", whole_text()).withColumn("__order", order_id(text="__text"))
            .withColumn("__key", F.md5("__text")).drop("__text").join(winners, "__key"))
    empty = rows.where("__first is null")
    first = rows.where(F.col("__order") == F.col("__first")).dropDuplicates(["__first"])
    return first.unionByName(empty).select(*documents.columns)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return link_near_copies(read_table(spark, data_dir, "documents"), size=3, percent=85)
