"""Group documents by exact Jaccard similarity of their word shingles.

Candidates come from a partition of the universe of shingles. Two sets of similarity t or more, the
larger of size n, differ in at most H = 2n(1-t)/(1+t) shingles. Hash the shingles into segments: with more
than H segments, one at least is equal in both (pigeonhole). A segment that also gives its one-deletion
neighbourhood, its sum without each member in turn, finds partners that differ there by one, so it counts
for two segments. Each size band takes the mix of both kinds that costs least in rows and in chance
matches. Equal segment sums make candidates. Their profiles are compared first: the numbers of shingles in some buckets,
which can't differ by more than the sets do. Each pair that still counts is then verified on whole sets.

No group is expanded into pairs of all its members. Equal sets are one node. Each node is verified against
the smallest of its group; a group needs more only where some members don't link to that one. A small group of
this kind is then compared within one task. A large one is split, if its members lie in different components, by what
sets them apart from the shingles that most of them have (``split_groups``).
All tables between steps are stored in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkwire.llm.words import byte_class, find_words, mix, runs, slices, text_bytes
from talkwire.session import work_path

INSIDE = byte_class(b" \t\n\x0b\f\r")
BAND_GROWTH = 1.5
# Share of all sets that hold a common shingle; only the choice of segments depends on it.
COMMON_SHARE = 0.05
# So many ids of candidate documents (8 bytes each) are sent to every task; more are joined by a shuffle.
MOST_SENT_IDS = 1_000_000
PROFILE_BITS = 7
MOST_PROFILES = 256
# Groups of so many sets and differing shingles (8 bytes each) are compared within one task; larger ones are split first.
MOST_TOGETHER = 256
MOST_DIFFERENCES = 2_000_000


def store(table: DataFrame, name: str) -> DataFrame:
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


@lru_cache(maxsize=4096)
def band_end(band: int) -> int:
    """The largest set size of a band; bands start after the end of the one before."""
    return band + 1 if band < 3 else int(band_end(band - 1) * BAND_GROWTH)


@lru_cache(maxsize=4096)
def allocation(band: int, percent: int, sets: int) -> tuple[int, int, int]:
    """Segments of a band, how many of them also give one-deletion neighbourhoods, and by how much two sets may differ."""
    size = band_end(band)
    most = 2 * size * (100 - percent) // (100 + percent)
    # Sets of this size and more may differ from a partner by ``most``.
    least = max(1, min(size, most * percent // max(1, 100 - percent)))

    def enough(wide: int) -> int:
        """So many segments that few sets need their empty ones (see ``segment_sums``)."""
        segments = most + 1 - wide
        while segments < size:
            empty = (1 - 1 / segments) ** least
            single = least / segments * (1 - 1 / segments) ** (least - 1)
            lost = (segments + wide) * empty + wide * single
            if segments + wide - lost - 2 * lost**0.5 > most:
                break
            segments += 1 + segments // 64
        return segments

    def cost(wide: int) -> float:
        segments = enough(wide)
        members = size / segments
        return segments + wide * members + sets * segments * COMMON_SHARE**members

    highest = (most + 1) // 2
    wide = min(sorted({highest * i // 32 for i in range(33)}), key=cost)
    return enough(wide), wide, most


def _sets(batch: pa.RecordBatch, text: str, words_in: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; fewer words than a shingle has make one shingle."""
    data, places = text_bytes(batch.column(text))
    words = find_words(data, places, INSIDE)
    full = runs(words, words_in)[0]
    short = {n: runs(words, n)[0] + np.uint64(n) for n in range(1, words_in)}
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = last - first
        yield np.unique(full[first : last - words_in + 1]) if n >= words_in else short[n][first : first + 1] if n else full[:0]


def _node(shingles: np.ndarray) -> np.int64:
    """One number for a whole set."""
    return mix(np.array([np.sum(mix(shingles + np.uint64(5))) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]


def _profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each bucket, 255 at most."""
    counts = np.bincount((shingles >> np.uint64(64 - PROFILE_BITS)).astype(np.int64), minlength=2**PROFILE_BITS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def set_sizes(docs: DataFrame, id_col: str, text_col: str, words_in: int) -> DataFrame:
    """Per document: id, n_shingles, the number of its set (null without shingles), and the set's profile."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(_sets(batch, "text", words_in))
            nodes = [int(_node(s)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), pa.array(map(_profile, sets), pa.binary())],
                                             ["id", "n_shingles", "node", "profile"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(measure, "id long, n_shingles long, node long, profile binary")


def segment_sums(docs: DataFrame, text_col: str, words_in: int, percent: int, sets: int) -> DataFrame:
    """Rows of segment sum and node, for each set's own band and all later ones that hold partners.

    A task sends the rows of a set once, however many of its texts have it. Segments without members are equal in
    many unrelated sets. A set leaves them out if the others suffice: to make all of those differ takes one shingle for
    each, two where the neighbourhood keeps a member, and that is more than any partner differs by. If neither
    of two sets can do so, both send all segments.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4096)
        def cuts(band: int) -> tuple[np.ndarray, np.ndarray, int, int]:
            segments, wide, most = allocation(band, percent, sets)
            edges = [(i << 64) // segments for i in range(1, segments)]
            salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
            return np.array(edges, np.uint64), salt, wide, most

        sent = set()
        for batch in slices(batches, "text"):
            sums, nodes = [], []
            for shingles in _sets(batch, "text", words_in):
                size, node = len(shingles), _node(shingles)
                if not size or node in sent:
                    continue
                sent.add(node)
                band = 0
                while size > band_end(band):
                    band += 1
                spread = mix(shingles)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread)])
                last = band
                while 100 * size >= percent * (band_end(last) + 1):
                    last += 1
                for b in range(band, last + 1):
                    edges, salt, wide, most = cuts(b)
                    at = np.concatenate([[0], np.searchsorted(shingles, edges), [size]])
                    members = np.diff(at)
                    own = total[at[1:]] - total[at[:-1]] + salt
                    if wide:
                        of = np.repeat(np.arange(wide), members[:wide])
                        own = np.concatenate([own, own[of] - spread[: at[wide]]])
                        salt = np.concatenate([salt, salt[of]])
                    if (members > 0).sum() + (members[:wide] > 1).sum() > min(most, size * (100 - percent) // percent):
                        own = own[own != salt]
                    sums.append(mix(own))
                    nodes.append(np.full(len(own), node))
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sums).view(np.int64)), pa.array(np.concatenate(nodes))], ["segment", "node"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(emit, "segment long, node long")


def _first_linked(near: np.ndarray) -> np.ndarray:
    """For a matrix of links, the first member that each one reaches."""
    label, new = None, np.arange(len(near))
    while label is None or (label != new).any():
        label, new = new, np.where(near, new, len(near)).min(1)
    return label


def part_by_profile(members: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Groups (key, node) of sets that may be near each other, from segments' members (segment, node, first).

    Two profiles differ by no more than their sets do. Segments with the same smallest node are one group at first,
    and up to ``MOST_PROFILES`` nodes fall apart into the components of what may link. Of larger groups, each segment
    is taken by itself. Segments that are still larger stay as they are, to be split by their sets.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes = [], []
            for members in batch.column("members"):
                node, size = (members.values.field(name).to_numpy() for name in ("node", "n_shingles"))
                profile = np.frombuffer(b"".join(members.values.field("profile").to_pylist()), np.uint8).reshape(len(node), -1).astype(np.int16)
                apart = np.stack([np.abs(profile - one).sum(1) for one in profile])
                near = (100 + percent) * apart <= (100 - percent) * (size[:, None] + size)
                label = _first_linked(near)
                together = np.bincount(label, minlength=len(node))[label] > 1
                keys.append(node[label[together]])
                nodes.append(node[together])
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], ["key", "node"])

    def parted(groups: DataFrame, large: DataFrame) -> DataFrame:
        small = groups.join(large, "key", "left_anti").join(known.select("node", "n_shingles", "profile"), "node")
        # Sorted, so that a component's first node is its smallest and names it.
        return small.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("node", "n_shingles", "profile"))).alias("members")).mapInArrow(part, "key long, node long")

    too_large = lambda groups: groups.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_PROFILES).select("key")
    merged = members.select(F.col("first").alias("key"), "node").distinct()
    large = store(too_large(merged), "large-groups")
    alone = members.join(large, members["first"] == large["key"], "left_semi").select(F.col("segment").alias("key"), "node", "first")
    larger = store(too_large(alone), "large-segments")
    rest = alone.join(larger, "key", "left_semi").select(F.col("first").alias("key"), "node")
    return parted(merged, large).unionByName(parted(alone.drop("first"), larger)).unionByName(rest).distinct()


def _candidate_sets(docs: DataFrame, id_col: str, text_col: str, words_in: int, known: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of each candidate node, read from one document that has them."""
    ids = store(known.join(nodes, "node", "left_semi").select("id").distinct(), "candidate-ids")
    ids = F.broadcast(ids) if ids.count() <= MOST_SENT_IDS else ids

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s for s in _sets(batch, "text", words_in) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([int(_node(s)) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             ["node", "shingles"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(ids, "id", "left_semi")
    return store(rows.select("text").mapInArrow(collect, "node long, shingles array<long>").dropDuplicates(["node"]), "candidate-sets")


def _apart(a: Column, b: Column) -> Column:
    """Members of one of two arrays only."""
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For pairs of nodes (hub, node): both set sizes and the shingles that only one of the two has."""
    hubs = sets.join(pairs.select(F.col("hub").alias("node")).distinct(), "node", "left_semi")
    size = lambda column: F.size(column).cast("long")
    return (
        pairs.join(sets.select("node", F.col("shingles").alias("own")), "node")
        .join(hubs.select(F.col("node").alias("hub"), F.col("shingles").alias("first")), "hub")
        .select("hub", "node", size("own").alias("size"), size("first").alias("hub_size"), _apart(F.col("own"), F.col("first")).alias("apart")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node and label. Links (a, b) go both ways."""
    links = store(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = store(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        of = labels.select(F.col("node").alias("b"), F.col("label").alias("seen"))
        lower = links.join(of, "b").groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen"))
        lower = labels.join(lower, "node").select("node", "label", F.least("label", "seen").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("further"))
        moved = store(lower.join(jump, "next", "left").select("node", "label", F.least("next", "further").alias("new")), "labels")
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.where(F.col("label") != F.col("new")).isEmpty():
            return labels


def merge_equal(groups: DataFrame) -> DataFrame:
    """Give groups (key, node) of the same members one key."""
    same = groups.groupBy("key").agg(F.bit_xor(F.xxhash64("node")).alias("same"))
    return groups.join(same, "key").select(F.col("same").alias("key"), "node").distinct()


def center_differences(groups: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """What sets members of groups (key, hub, node) apart from the center, the shingles that most members have.

    Groups whose members all link to the hub are left out: nothing is open there. ``excess`` is
    (100 + percent) |apart| - (100 - percent) |set|. By the threshold, two members x and y link if
    excess(x) + excess(y) <= 2 (100 + percent) |apart(x) & apart(y)|.
    """
    scale, slack = 100 + percent, 100 - percent
    known = groups.join(compared, ["hub", "node"])
    unsettled = known.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("near").alias("settled")).where("not settled and members > 2")
    parts = store(
        known.join(unsettled, "key").select("key", "node", "members", "size", F.greatest(F.lit(1), slack * F.col("hub_size")).alias("width"), "apart"), "group-differences")
    usual = (parts.select("key", "members", F.explode("apart").alias("shingle")).groupBy("key", "members", "shingle").agg(F.count(F.lit(1)).alias("n"))
             .where("2 * n > members").groupBy("key").agg(F.collect_list("shingle").alias("usual")))
    return store(
        parts.join(usual, "key", "left")
        .withColumn("apart", F.when(F.col("usual").isNull(), F.col("apart")).otherwise(_apart(F.col("apart"), F.col("usual"))))
        .withColumn("excess", scale * F.size("apart") - slack * F.col("size")).drop("usual", "members"), "centered-differences")


def small_groups(centered: DataFrame) -> DataFrame:
    """Keys of groups that one task can compare."""
    return centered.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.sum(F.size("apart")).alias("shingles")).where(
        (F.col("members") <= MOST_TOGETHER) & (F.col("shingles") <= MOST_DIFFERENCES)).select("key")


def links_within(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join what belongs together in small groups: each member with the first one it reaches."""
    def link(group: pa.Table) -> pa.Table:
        node, size = (group.column(name).to_numpy() for name in ("node", "size"))
        apart = group.column("apart").combine_chunks()
        count = apart.value_lengths().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(node)), count)
        _, shingle, holders = np.unique(apart.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Only shingles with several holders are shared.
        several = holders > 1
        owner, shingle = owner[several[shingle]], (np.cumsum(several) - 1)[shingle[several[shingle]]]
        order = np.argsort(shingle)
        owner, shingle = owner[order], shingle[order]
        shared = np.zeros((len(node), len(node)))
        for first in range(0, int(several.sum()), 4096):
            part = slice(*np.searchsorted(shingle, [first, first + 4096]))
            has = np.zeros((len(node), 4096), np.float32)
            has[owner[part], shingle[part] - first] = 1
            shared += has @ has.T
        near = (100 + percent) * (count[:, None] + count - 2 * shared) <= (100 - percent) * (size[:, None] + size)
        np.fill_diagonal(near, True)
        label = _first_linked(near)
        linked = label != np.arange(len(node))
        return pa.table({"a": node[label[linked]], "b": node[linked]})

    return groups.select("key", "node", "size", "apart").groupBy("key").applyInArrow(link, "a long, b long").distinct()


def center_links(centered: DataFrame) -> DataFrame:
    """Links (a, b) of each group's members to the one nearest to its center, where the excess alone proves them."""
    lowest = centered.groupBy("key").agg(F.min(F.struct("excess", "node")).alias("lowest"))
    return centered.join(lowest, "key").where("excess + lowest.excess <= 0 and node != lowest.node").select(
        F.least("node", "lowest.node").alias("a"), F.greatest("node", "lowest.node").alias("b")).distinct()


def open_groups(centered: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of groups that span several components, each with its component's label."""
    known = centered.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    spans = known.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return known.join(spans.select("key"), "key", "left_semi")


def split_groups(members: DataFrame, percent: int) -> DataFrame:
    """Split open groups into smaller ones (key, node) that still hold every link between components together.

    Links that ``center_links`` can't prove need shared members of ``apart``, and so at least one among the
    rarest of each; how many of the rarest follows from both excesses, which are dealt into classes for that.
    A shingle and a pair of classes make a new group. Shingles within one component only can't be shared by
    a link that is still sought: they count as the rarest and make no group. No shingle is in ``apart`` of more
    than half of a group, so groups at least halve.
    """
    scale, slack = 100 + percent, 100 - percent
    rare = (members.select("key", "label", "excess", "width", F.explode("apart").alias("shingle")).groupBy("key", "shingle")
            .agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"),
                 F.collect_set(F.floor(F.col("excess") / F.col("width"))).alias("classes")).where("low < high").select("key", "shingle", "n", "classes"))
    reach = F.ceil(F.lit(200 * slack) * F.col("size") / percent)
    lowest_class, highest_class = (F.floor((F.col("excess") + way * reach) / F.col("width")) for way in (-1, 1))

    def rarest(other: Column) -> Column:
        """How many of the rarest of ``apart`` can hold the first shingle shared with a partner of a class."""
        return F.col("all") - F.greatest(F.lit(1), F.ceil((F.col("excess") + other * F.col("width")) / (2 * scale))) + 1

    # Shingles of one component come first; those of several start after them.
    ranked = (
        members.select("key", "node", "label", "size", "width", "excess", F.size("apart").alias("all"), F.explode("apart").alias("shingle"))
        .join(rare, ["key", "shingle"]).groupBy("key", "node", "label", "size", "width", "excess", "all")
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle", "classes"))).alias("shared"))
        .withColumn("alone", F.col("all") - F.size("shared"))
        .withColumn("shared", F.slice("shared", F.lit(1), F.greatest(F.lit(0), rarest(lowest_class) - F.col("alone")).cast("int")))
        .select("key", "node", "label", "size", "width", "excess", "all", "alone", F.posexplode("shared").alias("place", "one"))
    )
    dealt = ranked.select("key", "node", "label", "one.shingle", F.floor(F.col("excess") / F.col("width")).alias("own"),
                          F.explode(F.filter("one.classes", lambda other: other.between(lowest_class, highest_class) & (F.col("alone") + F.col("place") < rarest(other)))).alias("other"))
    dealt = store(dealt.select(F.xxhash64("key", "shingle", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "node", "label", "own", "other"), "split-groups")
    both = dealt.groupBy("key").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.min("label").alias("first"), F.max("label").alias("last"),
                                    F.max(F.greatest("own", "other")).alias("top"), F.min(F.least("own", "other")).alias("bottom"))
    spanning = dealt.join(both.where("first < last and low = bottom and high = top").select("key"), "key", "left_semi")
    return store(merge_equal(spanning.select("key", "node")), "groups")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_in: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``, the smallest id it reaches by links.

    Two documents link if their sets of distinct ``words_in``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more. Words are runs without ASCII white space, A-Z in lower case; a text
    with fewer words is one shingle. Null and blank texts have no shingles and link with nothing, and so
    do rows with a null id. Repeated rows link with each other. Shingles and sets are told apart by 64-bit hashes.
    """
    sizes = store(set_sizes(docs, id_col, text_col, words_in), "set-sizes")
    # Every node of a group needs a stored set, and sets are read by id.
    docs = docs.where(F.col(id_col).isNotNull())
    known = store(sizes.where("id is not null and node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("profile").alias("profile")), "nodes")
    group = Window.partitionBy("segment")
    members = store(
        segment_sums(docs, text_col, words_in, percent, sizes.count())
        .withColumns({"first": F.min("node").over(group), "last": F.max("node").over(group)})
        .where(F.col("first") != F.col("last")).select("segment", "node", "first").distinct(), "segment-members")
    groups = store(merge_equal(part_by_profile(members, known, percent)), "groups")
    sets = _candidate_sets(docs, id_col, text_col, words_in, known, groups.select("node").distinct())

    links = labels = None
    while labels is None or not groups.isEmpty():
        hubs = groups.groupBy("key").agg(F.min("node").alias("hub"))
        groups = groups.join(hubs, "key")
        near = (100 + percent) * F.size("apart") <= (100 - percent) * (F.col("size") + F.col("hub_size"))
        compared = store(compare(groups.select("hub", "node").distinct(), sets).withColumn("near", near), "compared")
        found = compared.where("near and hub < node").select(F.col("hub").alias("a"), F.col("node").alias("b"))
        centered = center_differences(groups, compared, percent)
        small = store(small_groups(centered), "small-groups")
        large = centered.join(small, "key", "left_anti")
        found = found.unionByName(links_within(centered.join(small, "key", "left_semi"), percent)).unionByName(center_links(large))
        links = store(links.unionByName(found) if links else found, "links")
        labels = components(links)
        groups = store(open_groups(large, labels), "open-groups")
        if not groups.isEmpty():
            groups = split_groups(groups, percent)

    known = sizes.drop("profile").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    lowest = known.where("label is not null").groupBy("label").agg(F.min("id").alias("component_id"))
    return known.join(lowest, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Documents without near copies: of each component, the one with the smallest id stays.

    Rows with a null id stay. Of rows that repeat both id and text, one stays.
    """
    groups = similar_documents(docs, id_col, text_col, **options)
    keep = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = docs.join(keep, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return kept.select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
