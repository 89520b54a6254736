"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Every distinct shingle set is posted under the values of a few signature
coordinates; sets that meet under a value are compared on a longer signature, and
pairs with enough equal coordinates are confirmed on the full shingle sets.

Two rounds keep large groups cheap. First each posting list is compared with its
smallest member only, which joins groups of copies without pairing them all. Then
lists with one component are skipped. In the others, documents with a likely partner in
another component are gathered in clusters, whose shingle sets are compared where they
meet. No step makes a row for each pair: what travels are members, and each task returns
only links that join something new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.storage import partitions, written
from tripmart.llm.textarrays import (
    LOWER, WHITE_SPACE, flat_bytes, mix, running_hash, shingle_hashes, slices, word_bounds,
)

POSTED = 10  # a pair at 0.8 shares none of so many coordinates with a chance of 1 in 10 million
SPLITTING = 10  # further coordinates, as good again, by which lists of many unlike documents are split
COORDINATES = 256  # compared per pair: the least hash in each 256th of the hash range, as one byte
DEVIATIONS = 4.8  # a pair is confirmed unless its equal share is so far too low: a chance of 1 in a million
LONG_LIST = 4096  # posting lists above it are split, and so many members meet in a task
MET_SHINGLES = 1 << 20  # of all sets that meet in a task, on either side
FILTER_WORDS = 1 << 18  # of 64 bits each: the most rows of the filter that is broadcast
_FACTORS = np.random.default_rng(5).integers(0, 2**63, POSTED + SPLITTING, dtype=np.uint64) * 2 + 1
_SLICE = 1 << 18


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of texts: (low, high, hashes, cuts); text low+i has the sorted distinct hashes[cuts[i]:cuts[i+1]]."""
    data, offsets = flat_bytes(texts)
    for low, high in slices(offsets, _SLICE):
        own, bounds = LOWER[data[offsets[low]:offsets[high]]], offsets[low:high + 1] - offsets[low]
        starts, ends, first = word_bounds(own, bounds, WHITE_SPACE)
        sums, powers = running_hash(own)
        words = mix((sums[ends] - sums[starts]) * powers[starts])
        hashes, owner = shingle_hashes(words, first, size)
        cuts = np.searchsorted(owner, np.arange(high - low + 1))
        for a, b in zip(cuts, cuts[1:], strict=False):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield low, high, hashes[new], np.searchsorted(owner[new], np.arange(high - low + 1))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document row: size and identity of its shingle set, signature and posting keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, hashes, cuts in _shingle_sets(batch.column(1), shingle_words):
                n = np.diff(cuts)
                some = np.flatnonzero(n)
                sums = np.zeros((2, high - low), np.uint64)
                least = np.zeros((high - low, len(_FACTORS)), np.uint64)
                signature = np.zeros((high - low, COORDINATES), np.uint8)  # 0: no shingle in that range
                if len(some):
                    at = cuts[some]
                    sums[0, some] = np.add.reduceat(hashes, at)
                    sums[1, some] = np.add.reduceat(mix(hashes), at)
                    for k, factor in enumerate(_FACTORS):
                        least[some, k] = np.minimum.reduceat(hashes * factor, at)
                    cell = np.repeat(np.arange(high - low), n) * COORDINATES + (hashes >> np.uint64(56)).astype(np.int64)
                    first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])  # hashes are sorted
                    signature.ravel()[cell[first]] = 1 + (mix(hashes[first]) % np.uint64(255)).astype(np.uint8)
                keys = mix(least + np.arange(len(_FACTORS), dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(n.astype(np.int64)),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.array([row.tobytes() for row in signature], pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "keys"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary, keys array<long>")


def _alike(a: np.ndarray, b: np.ndarray, shingles: np.ndarray, share: float) -> np.ndarray:
    """Whether enough coordinates are equal for sets that may have ``share`` in common.

    ``shingles`` is the size of both sets together. The coordinates are a sample of
    the union without repetition, so for small sets the estimate is nearly exact.
    """
    either = np.maximum(np.count_nonzero(a | b, axis=-1), 1)
    equal = np.count_nonzero((a == b) & (a > 0), axis=-1)
    unseen = np.maximum(1 - either * (1 + share) / shingles, 0.02)
    return equal >= either * share - DEVIATIONS * np.sqrt(either * share * (1 - share) * unseen) - 1


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _enough_matches(share: float):
    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                alike = _alike(_signature_rows(batch.column("sa")), _signature_rows(batch.column("sb")),
                               batch.column("shingles").to_numpy(), share)
                yield batch.select(["a", "b"]).filter(pa.array(alike))

    return matching


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables with the bounds of the meetings in them; rows come sorted by meeting, and none is cut."""
    def bounded(table: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
        keys = table["meeting"].to_numpy()
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]).tolist()
        return table, list(zip(cuts, cuts[1:], strict=False))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        keys = table["meeting"].to_numpy()
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if whole:
            yield bounded(table.slice(0, whole))
        held = table.slice(whole).to_batches()
    if held:
        yield bounded(pa.Table.from_batches(held).combine_chunks())


def _meetings(members: DataFrame, group: str, weight: Column, limit: int, details: DataFrame) -> DataFrame:
    """``members`` with their ``details`` dealt to meetings: any two of a group with different components meet in one.

    ``members`` has id, component and the column ``group``, ``details`` has id and what is to
    be compared. A meeting has a left and a right side, each of about ``limit`` in weight. The
    group's main component is only on the right, so it is sent once as long as what stands
    outside of it fits in one side. Details are joined to each member once, before it is dealt.
    """
    sizes = (members.groupBy(group, "component").agg(F.sum(weight).alias("own")).groupBy(group)
             .agg(F.sum("own").alias("total"), F.max("own").alias("most"), F.max_by("component", F.struct("own", "component")).alias("main")))
    lefts, rights = F.ceil((F.col("total") - F.col("most")) / limit), F.ceil(F.col("total") / limit)
    left, right = F.pmod(F.xxhash64("id"), lefts), F.pmod(F.xxhash64("id", F.lit(1)), rights)
    outside = F.col("component") != F.col("main")

    def place(x: Column, y: Column, on_left: Column, on_right: Column) -> Column:
        return F.struct(x.alias("x"), y.alias("y"), on_left.alias("on_left"), on_right.alias("on_right"))

    yes, no, zero = F.lit(True), F.lit(False), F.lit(0).cast("long")
    as_left = F.transform(F.sequence(zero, rights - 1), lambda y: place(left, y, yes, y == right))
    as_right = F.transform(F.sequence(zero, lefts - 1), lambda x: place(x, right, no, yes))
    places = F.when(outside, F.concat(as_left, F.filter(as_right, lambda p: p["x"] != left))).otherwise(as_right)
    dealt = members.join(sizes.where("most < total"), group).select(F.col(group).alias("group"), "id", "component", places.alias("places"))
    return (dealt.join(details, "id").withColumn("place", F.explode("places"))
            .withColumn("meeting", F.xxhash64("group", "place.x", "place.y"))
            .select("meeting", "id", "component", "place.on_left", "place.on_right", *[c for c in details.columns if c != "id"]))


def _likely_partners(share: float):
    """Members with a partner in another component that may be similar enough, and the cluster such partners form."""
    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, meetings in _whole_groups(batches):
            ids, part, n, on_left, on_right = (table[c].to_numpy() for c in ("id", "component", "n", "on_left", "on_right"))
            signature = _signature_rows(table["signature"])
            cluster, found = part.copy(), np.zeros(len(ids), bool)
            for a, b in meetings:
                right, own = np.flatnonzero(on_right[a:b]) + a, cluster[a:b]
                for i in np.flatnonzero(on_left[a:b]) + a:
                    sized = np.minimum(n[right], n[i]) >= share * np.maximum(n[right], n[i])
                    others = right[sized & (part[right] != part[i])]
                    others = others[_alike(signature[others], signature[i], n[others] + n[i], share)]
                    if len(others):
                        found[others] = found[i] = True
                        joined = np.unique(np.append(cluster[others], cluster[i]))
                        if len(joined) > 1:
                            own[np.isin(own, joined)] = joined[0]
            yield pa.RecordBatch.from_arrays([pa.array(v[found]) for v in (ids, part, cluster)], ["id", "component", "cluster"])

    return partners


def _links_that_join(percent: int):
    """Links between components, confirmed on full shingle sets: in each meeting only those that join something new."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, meetings in _whole_groups(batches):
            ids, part, on_left, on_right = (table[c].to_numpy() for c in ("id", "component", "on_left", "on_right"))
            found: list[tuple[int, int]] = []
            for a, b in meetings:
                sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["shingles"][a:b]]
                n = np.fromiter(map(len, sets), np.int64)
                left, right = np.flatnonzero(on_left[a:b]), np.flatnonzero(on_right[a:b])
                shared, joined = _shared(sets, n, left, right), part[a:b].copy()
                for i, own in zip(left, shared, strict=True):
                    similar = 100 * own >= percent * (n[i] + n[right] - own)
                    new, first = np.unique(joined[right[similar]], return_index=True)
                    for label, at in zip(new, first, strict=True):
                        if label != joined[i]:
                            found.append((ids[a + i], ids[a + right[similar][at]]))
                            joined[joined == label] = joined[i]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return links


def _shared(sets: list[np.ndarray], n: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many elements each set of ``left`` shares with each of ``right``: a product of membership matrices."""
    _, element, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), n)
    several = held[element] > 1  # an element of one set alone is shared with none
    order = np.argsort(element[several], kind="stable")
    element, owner = element[several][order], owner[several][order]
    column = np.cumsum(np.r_[False, element[1:] != element[:-1]]) if len(element) else element
    shared = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        low, high = np.searchsorted(column, (start, start + 2048))
        member = np.zeros((len(sets), column[high - 1] - start + 1), np.float32)
        member[owner[low:high], column[low:high] - start] = 1
        shared += member[left] @ member[right].T
    return shared


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` with an id of ``wanted``, and by chance a few others.

    A Bloom filter as a broadcast join: its size is bounded whatever the input, and it
    spares the texts that nothing asks for a shuffle.
    """
    word, bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_WORDS)), F.expr("pmod(hash(id), 64)")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, pmod(hash(id), 64))")).alias("bits"))
    return texts.join(F.broadcast(marks), (word == F.col("word")) & (F.getbit("bits", bit) == 1), "left_semi")


def _wanted_sets(ids: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, shingles): the full shingle sets of the documents in ``ids``, stored."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, hashes, cuts in _shingle_sets(batch.column(1), shingle_words):
                rows = [hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(rows, pa.binary())],
                                                 ["id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return written(_likely(texts, ids).join(ids, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(sets, "id long, shingles binary"),
                   "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)])
                total = len(both)
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (total - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    held = _wanted_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs, shingle_words)
    joined = (pairs.join(held.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
              .join(held.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    return written(joined.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"), "confirmed-links")


def _in_meetings(members: DataFrame) -> DataFrame:
    return members.repartition(partitions(members.sparkSession), "meeting").sortWithinPartitions("meeting")


def _mixed(lists: DataFrame) -> DataFrame:
    """Posting lists that still hold more than one component, with their size."""
    sizes = lists.groupBy("list").agg(F.count("*").alias("size"), F.min("component").alias("x"), F.max("component").alias("y"))
    return written(lists.join(sizes.where("x != y").drop("x", "y"), "list"), "posting-lists")


def _clusters_between_components(lists: DataFrame, details: DataFrame, least_share: float) -> DataFrame:
    """(id, component, cluster) of documents that may have a link to another component of their posting lists.

    ``lists`` has list, id and component. Two documents with a possible link share a cluster.
    A list of very many members is split by further coordinates first, which takes unlike
    documents with one common shingle apart; alike ones are as unlikely to share none of
    those as to share no list at all.
    """
    lists, long = _mixed(lists), F.col("size") > LONG_LIST
    members = lists.where(~long).select("list", "id", "component")
    if not lists.where(long).isEmpty():
        further = details.select("id", F.slice("keys", POSTED + 1, SPLITTING).alias("further"))
        keyed = written(lists.where(long).drop("size").join(further, "id"), "long-lists")
        split = _mixed(keyed.select("id", "component", "list", F.posexplode("further").alias("next", "key"))
                       .select(F.xxhash64("list", "next", "key").alias("list"), "id", "component"))
        members = members.unionByName(split.select("list", "id", "component"))
    met = _meetings(members, "list", F.lit(1), LONG_LIST, details.select("id", "n", "signature"))
    found = written(_in_meetings(met).mapInArrow(_likely_partners(least_share), "id long, component long, cluster long").distinct(), "likely-partners")
    whole = connected_components(found.select(F.col("component").alias("a"), F.col("cluster").alias("b")))
    return (found.select("id", "component").distinct()
            .join(whole.select(F.col("node").alias("component"), F.col("component").alias("cluster")), "component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Documents whose sets of ``shingle_words``-word shingles have at least ``percent``
    percent of their union in common are linked; a group is everything reachable over
    links. Words are split at ASCII white space and A-Z count as a-z. ``docs`` has
    doc_id and text; other columns are ignored.

    Returns one row per document row: doc_id, n_shingles and component_id, the
    smallest doc_id of the group. A text of fewer words is one shingle; without words,
    or without doc_id, a document is linked with nothing. Rows repeated under one
    doc_id share its group. ``percent`` should not be far below 80, for which the
    signature limits are chosen.
    """
    signed = written(signatures(docs, shingle_words), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = written(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                      .agg(F.min("doc_id").alias("id"), F.any_value("signature").alias("signature"),
                           F.any_value("keys").alias("keys")), "shingle-classes")
    posted = classes.select("id", F.explode(F.slice("keys", 1, POSTED)).alias("list"))
    details = classes.select("id", F.col("n_shingles").alias("n"), "signature", "keys")

    first = posted.groupBy("list").agg(F.min("id").alias("a"), F.count("*").alias("size")).where("size > 1")
    met = posted.join(first, "list").where("id != a").select("a", F.col("id").alias("b")).distinct()
    stars = (met.join(details.select(F.col("id").alias("a"), F.col("signature").alias("sa"), F.col("n").alias("na")), "a")
             .join(details.select(F.col("id").alias("b"), F.col("signature").alias("sb"), F.col("n").alias("nb")), "b")
             .select("a", "b", "sa", "sb", (F.col("na") + F.col("nb")).alias("shingles")))
    stars = written(stars.mapInArrow(_enough_matches(percent / 100), "a long, b long"), "star-pairs")
    links = _confirmed(stars, docs, shingle_words, percent)
    known = connected_components(links)

    labelled = (posted.join(known.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    members = written(_clusters_between_components(labelled, details, percent / 100), "clusters")
    if not members.isEmpty():
        held = _wanted_sets(members.select("id"), docs, shingle_words)
        sized = members.join(details.select("id", "n"), "id")
        met = _in_meetings(_meetings(sized, "cluster", F.col("n"), MET_SHINGLES, held))
        links = links.unionByName(written(met.mapInArrow(_links_that_join(percent), "a long, b long"), "joining-links"))
        known = connected_components(links)

    groups = (classes.select(*same_set, "id").join(known.withColumnRenamed("node", "id"), "id", "left")
              .select(*same_set, F.coalesce("component", "id").alias("component_id")))
    return (signed.select("doc_id", *same_set).join(groups, same_set, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))
