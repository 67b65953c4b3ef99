"""Near-duplicate documents: an exact Jaccard join on five-word runs with adaptive multi-match prefixes.

Two documents link when at least 75 % of their distinct runs are common. Runs are hashed and sorted by hash, those
of widespread passages last, an order that is the same for all documents. Two documents that link share at least
one run among the first quarter of each, and at least ``1 + more`` if both look at ``more`` further runs. So:

1. Documents with equal sets of runs become one node.
2. Each node lists its prefix, lengthened. Runs in one node only are dropped, most of them before they are sent to
   other tasks, which leaves a small table.
3. A node whose runs lead to few candidates keeps the short prefix and needs one match. One with costly runs
   keeps the lengthened prefix and needs as many more matches. As more are needed than it has very common runs,
   these can't decide alone and are left out: a passage in a million documents makes no candidates. A node with
   little but very common runs keeps these, in the short prefix. The sizes of both sides shorten all prefixes
   further, so that a text with too many runs of its own drops out before it meets a large group.
4. Large groups of near copies are joined first: each node is checked against the few nodes that come first in
   changing random orders among those with its runs. What is linked by then needs no further comparison; all
   remaining pairs between different groups are counted, and checked on their whole sets.

Equal sets are told by a 64-bit hash. Letters A-Z count as lower case; a text with fewer than five words
is one run, one without words links with nothing, null included. Rows with equal ids or texts are kept apart and
get the smallest id of their group; null ids only count if a group has no other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.chunks import portions, spread
from outletlens.llm.shingles import mixed, runs, word_hashes
from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import discard, scratch_table

WIDTH, PERCENT = 5, 75
FEW_CANDIDATES = 40  # a node with more of them, counted by run, lengthens its prefix
COMMON = 40  # nodes that share a very common run
MOST_WIDESPREAD = 2_000_000  # runs that all tasks are told to put last
ROUNDS = 3  # at most, of checks against few nodes; what they miss is compared in full
ORDERS = 5  # nodes that come first in so many orders are checked in each round
_MET_BITS, _UNUSED_BITS = 26, 24
SAMPLED = 8  # one run in so many is used for these checks
SLICES = 4  # of all hashes, told by their first two bits: whole sets are stored and compared slice by slice
PARTS = 4  # of all runs, told by their last two bits: prefixes meet part by part, so that only one part is on its way between tasks


def sets_of_runs(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct runs of each text, as signed 64-bit hashes."""
    words, counts = word_hashes([text.lower() for text in texts])
    long, have = runs(words, counts, WIDTH)
    ends, word_ends = np.cumsum(have), np.cumsum(counts)
    out = []
    for i, n in enumerate(counts):
        if 0 < n < WIDTH:
            own = runs(words[word_ends[i] - n : word_ends[i]], np.array([n]), int(n))[0] + np.uint64(n)
        else:
            own = long[ends[i] - have[i] : ends[i]]
        out.append(np.unique(own.view(np.int64)))
    return out


_SETS = "row struct<row: long, doc_id: long>, at long, set long, n long, " + ", ".join(f"runs_{i} array<long>, left_{i} long" for i in range(SLICES))


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's set: for each slice of all possible hashes the runs that lie there, and how many come after it."""
    first = TaskContext.get().partitionId() << 33  # a number for each row, kept with it
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for some in portions(texts, 500_000):
            sets = sets_of_runs([text or b"" for text in texts[some]])
            hashes = [int(mixed(mixed(s.view(np.uint64)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) for s in sets]
            sizes = np.array([len(s) for s in sets])
            columns = [batch.column(0)[some], pa.array(first + np.arange(len(sizes))), pa.array(hashes, pa.int64()), pa.array(sizes)]
            found, left = np.concatenate(sets), sizes
            row, slice_of = np.repeat(np.arange(len(sizes)), sizes), (found >> 62) + SLICES // 2
            for i in range(SLICES):
                inside = slice_of == i
                size = np.bincount(row[inside], minlength=len(sizes))
                left = left - size
                columns += [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *size]), pa.int32()), pa.array(found[inside])), pa.array(left)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "at", "set", "n", *[f"{c}_{i}" for i in range(SLICES) for c in ("runs", "left")]])
            first += len(sizes)


def _runs() -> Column:
    """All runs of a set, sorted."""
    return F.concat(*[f"runs_{i}" for i in range(SLICES)]).alias("runs")


def _brought(df: DataFrame) -> pa.Table:
    """The few rows of ``df``. They are written first, which frees the shuffle files that led to them."""
    table = scratch_table(df, "near_duplicates_told")
    rows = table.toArrow()
    discard(table)
    return rows


def _widespread_runs(sets: DataFrame, nodes: DataFrame) -> np.ndarray:
    """Runs that many nodes have, sorted. One node in 16 is asked, as the answer only decides which runs come last."""
    asked = sets.filter(F.col("set") % 16 == 0).join(nodes, F.col("at") == F.col("node"), "left_semi")
    total = asked.agg(F.sum("n")).first()[0] or 0
    least = max(2, total // MOST_WIDESPREAD)  # fewer than total / least runs can be found more often
    often = asked.select(F.explode(_runs()).alias("run")).groupBy("run").count().filter(F.col("count") > least)
    return np.sort(_brought(often.select("run"))["run"].to_numpy())


def _prefixes(sets: DataFrame, told: Broadcast, part: int = 0) -> DataFrame:
    """node, n, place and run for the lengthened prefix of each set.

    Tasks are ``told`` the widespread runs and, or None, marks of those that are met: then only the marked runs of one part are listed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widespread, met = told.value
        last = np.append(widespread, np.iinfo(np.int64).max)
        likely = np.zeros(1 << 22, bool)  # by a run's last bits: most runs needn't be looked up
        likely[widespread & len(likely) - 1] = True
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                n, found = some.column(1).to_numpy(), some.column(2).flatten().to_numpy()
                late = likely[found & len(likely) - 1]
                unsure = found[late]
                late[late] = last[np.searchsorted(last, unsure)] == unsure
                ordered = found[np.argsort(2 * np.repeat(np.arange(len(n)), n) + late, kind="stable")]
                size = np.minimum(n + 1 + n * PERCENT // -100 + n // 12, n)
                runs, row, place = ordered[spread(np.cumsum(n) - n, size)], np.repeat(np.arange(len(n)), size), spread(np.zeros(len(n), np.int64), size)
                if met is not None:
                    kept = np.flatnonzero(runs & PARTS - 1 == part)
                    kept = kept[_marked(met, runs[kept] >> _UNUSED_BITS & (1 << _MET_BITS) - 1)]
                    runs, row, place = runs[kept], row[kept], place[kept]
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(row)), pa.array(n[row].astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(runs)], names=["node", "n", "place", "run"])

    return sets.select("at", "n", _runs()).mapInArrow(cut, "node long, n int, place int, run long")


def _marks(bits: DataFrame) -> np.ndarray:
    """A table of fixed size in which each ``bit`` of the rows is set."""
    words = _brought(bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")))
    marks = np.zeros(1 << _MET_BITS - 6, np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks


def _marked(marks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of ``bits`` are set in ``marks``."""
    return (marks[bits >> 6] >> (bits & 63) & 1).astype(bool)


def _met_runs(prefixes: DataFrame) -> np.ndarray:
    """A bit for each run that two prefixes have, and for some others: of fixed size, so that it holds back less the more runs there are."""
    often = prefixes.groupBy(F.shiftright("run", _UNUSED_BITS).alias("part")).count().filter("count > 1")
    return _marks(often.select(F.col("part").bitwiseAND((1 << _MET_BITS) - 1).alias("bit")))


def _shared_runs(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """run, node and what a match of the node needs: the runs of each chosen prefix that other nodes have too."""
    short = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1
    widespread = _widespread_runs(sets, nodes)
    tell = sets.sparkSession.sparkContext.broadcast
    told = tell((widespread, _met_runs(_prefixes(sets, tell((widespread, None))))))  # most runs are one text's own and stay where they are
    parts = []
    for part in range(PARTS):
        found = scratch_table(_prefixes(sets, told, part).join(nodes.select("node"), "node", "left_semi"), "near_duplicates_found")
        often = found.groupBy("run").agg(F.count("*").alias("nodes"), F.min("n").alias("least")).filter("nodes > 1")
        parts.append(scratch_table(found.join(often, "run").withColumn("late", F.col("place") >= short), "near_duplicates_shared"))
        discard(found)
    shared = reduce(DataFrame.union, parts)
    cost = F.sum(F.when(~F.col("late"), F.col("nodes") - 1))
    common = F.count(F.when(F.col("nodes") > COMMON, 1))
    # A partner's size is at least that of the smallest node with the run, so one match lies in a still shorter prefix.
    first = F.count(F.when(F.col("place") <= F.col("n") - _least_common("n", "least"), 1))
    costs = shared.groupBy("node").agg(F.coalesce(cost, F.lit(0)).alias("cost"), common.alias("common"), first.alias("first"), F.count("*").alias("have"), F.max("n").alias("size"))
    # With three quarters of the size at least, a partner also needs so many common runs in the lengthened prefixes.
    costs = costs.filter((F.col("first") > 0) & (F.col("have") > F.floor(F.col("size") / 16)))
    long = F.col("cost") > FEW_CANDIDATES - 1
    more = F.floor(F.col("size") / 12)
    dense = long & (2 * F.col("common") > more)
    costs = costs.select(
        "node", "first", long.alias("long"), dense.alias("dense"), F.when(long & ~dense, F.col("common")).otherwise(0).alias("common"),
        F.when(long & ~dense, 1 + more).otherwise(1).alias("need"))
    chosen = scratch_table(
        shared.join(costs, "node").filter("long or not late")
        .select("run", "node", "n", "place", "least", "first", "need", "common", "dense", (F.col("nodes") > COMMON).alias("is_common")),
        "near_duplicates_runs")
    for table in parts:
        discard(table)
    return chosen


def _least_common(a: str, b: str) -> Column:
    """How many runs two linked sets of ``a`` and ``b`` runs have in common at least."""
    smaller = F.greatest(F.col(b), F.ceil(F.col(a) * PERCENT / 100))
    return F.ceil((F.col(a) + smaller) * PERCENT / (100 + PERCENT))


def _asked(pairs: DataFrame) -> Column:
    """Whether a set, told by ``at``, is one of ``pairs`` (a, b); in large tables also true of some others, which no pair asks for.

    Tasks are told the nodes as marks of fixed size, so that whole sets needn't be sent to other tasks to find theirs.
    """
    bit = lambda node: F.xxhash64(node).bitwiseAND((1 << _MET_BITS) - 1).alias("bit")  # hashed, as nodes of different tasks are numbered alike
    marks = pairs.sparkSession.sparkContext.broadcast(_marks(pairs.select(bit("a")).union(pairs.select(bit("b")))))

    @F.pandas_udf("boolean")
    def asked(bits: pd.Series) -> pd.Series:
        return pd.Series(_marked(marks.value, bits.to_numpy()))

    return asked(bit("at"))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar enough.

    One slice of the sets at a time is picked, sent and compared, and a pair leaves once what is left of both sets can't
    make up for the runs that they lack in common: most pairs that don't link do so after the first.
    """
    pairs = scratch_table(pairs.select("a", "b", F.lit(0).alias("common")), "near_duplicates_pairs")  # frees what led to them
    is_asked = _asked(pairs)
    for i in range(SLICES):
        candidates = scratch_table(sets.select("at", "n", f"runs_{i}", f"left_{i}").filter(is_asked), "near_duplicates_candidates")
        of = lambda side: candidates.select(F.col("at").alias(side), *[F.col(c).alias(f"{name}_{side}") for c, name in (("n", "n"), (f"runs_{i}", "runs"), (f"left_{i}", "left"))])
        common = F.col("common") + F.size(F.array_intersect("runs_a", "runs_b"))
        most = F.col("so_far") + F.least("left_a", "left_b")
        compared = pairs.join(of("b"), "b").join(of("a"), "a").withColumn("so_far", common)
        near = compared.filter((100 + PERCENT) * most >= PERCENT * (F.col("n_a") + F.col("n_b")))
        before, pairs = pairs, scratch_table(near.select("a", "b", F.col("so_far").alias("common")), "near_duplicates_pairs")
        discard(before)
        discard(candidates)
    return pairs.select("a", "b")


def merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, group) after joining the groups that ``links`` (a, b) connect; the smallest name stays."""
    name = lambda side: groups.select(F.col("node").alias(side), F.col("group").alias(f"group_{side}"))
    edges = links.join(name("a"), "a").join(name("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).filter("a != b")
    edges = scratch_table(edges.union(edges.select("b", "a")).distinct(), "groups_edges")
    names = scratch_table(edges.select(F.col("a").alias("old"), F.col("a").alias("new")).distinct(), "groups_names")
    while True:
        near = edges.join(names, F.col("b") == F.col("old")).groupBy("a").agg(F.min("new").alias("near"))
        least = names.join(near, F.col("old") == F.col("a")).select("old", F.least("new", "near").alias("new"), F.col("new").alias("was"))
        # A name that has a smaller name itself leads there at once, which halves long chains.
        ahead = least.select(F.col("old").alias("via"), F.col("new").alias("ahead"))
        step = scratch_table(least.join(ahead, F.col("new") == F.col("via")).select("old", F.least("new", "ahead").alias("new"), "was"), "groups_names")
        names = step.select("old", "new")
        if step.filter("new != was").isEmpty():
            break
    return scratch_table(groups.join(names, F.col("group") == F.col("old"), "left").select("node", F.coalesce("new", "group").alias("group")), "groups")


def _first_checks(shared: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Pairs of nodes in different groups: each node with the first nodes of its runs in ``ORDERS`` random orders."""
    # A sample of the runs finds the groups; what it misses is compared in full later.
    placed = shared.filter(F.col("run") % SAMPLED == 0).select("run", F.col("node").alias("b"), "n", "first")
    draws = [F.xxhash64(F.lit(ORDERS * turn + i), "b") % 1_000_000 for i in range(ORDERS)]
    draws[0] -= F.col("first") * 1_000_000  # nodes with few runs of their own are similar to most of their group
    firsts = F.array(*[F.min_by("b", draw) for draw in draws])
    firsts = placed.groupBy("run").agg(F.array_distinct(firsts).alias("firsts")).select("run", F.explode("firsts").alias("a"))
    pairs = placed.join(firsts, "run").filter("a != b").groupBy("a", "b", "n").count()
    pairs = pairs.filter(F.col("count") * 8 * SAMPLED > F.col("n"))  # half of a short prefix
    name = lambda side: groups.select(F.col("node").alias(side), F.col("group").alias(f"group_{side}"))
    return pairs.join(name("a"), "a").join(name("b"), "b").filter("group_a != group_b").select("a", "b")


def _remaining_pairs(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of nodes in different groups with as many shared runs as they need.

    Groups meet before their nodes do, so that a run common to one large group makes no pairs within it.
    """
    placed = shared.filter(F.col("place") < F.col("n") - _least_common("n", "least") + F.col("need")).join(groups, "node")
    # Very common runs only count for nodes that have little else.
    across = placed.groupBy("run").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("dense").alias("any_dense"))
    across = across.filter("low < high").select("run", "any_dense")
    placed = scratch_table(placed.join(across, "run").filter("any_dense or not is_common"), "near_duplicates_across")
    side = lambda name: placed.select("run", "is_common", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "n", "place", "need", "common", "dense", "group")])
    met = placed.select("run", F.col("group").alias("group_b")).distinct()
    across = side("a").join(met, "run").filter("group_a < group_b")
    either = F.col("dense_a") | F.col("dense_b")
    both = F.ceil((F.col("n_a") + F.col("n_b")) * PERCENT / (100 + PERCENT))
    near = (F.col("place_a") < F.col("n_a") - both + F.col("need_a")) & (F.col("place_b") < F.col("n_b") - both + F.col("need_b"))
    a, b = across.alias("a"), side("b").drop("is_common").alias("b")
    met = (F.col("a.run") == F.col("b.run")) & (F.col("a.group_b") == F.col("b.group_b"))
    pairs = a.join(b, met & near & (either | ~F.col("is_common")))
    need = F.least("need_a", "need_b") - F.when(either, 0).otherwise(F.least("common_a", "common_b"))
    pairs = pairs.groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"), need.alias("need")).count()
    return pairs.filter("count >= need").select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """row (a hash of id and text), doc_id, n_shingles and component_id for each row of ``docs``."""
    keyed = docs.select(F.xxhash64(docs.doc_id, docs.text).alias("row"), docs.doc_id.cast("long").alias("doc_id"), docs.text.cast("binary").alias("text"))
    ids = F.struct("row", "doc_id")
    sets = scratch_table(keyed.select(ids.alias("row"), "text").mapInArrow(_read_sets, _SETS), "near_duplicates_sets")
    nodes = scratch_table(sets.filter("n > 0").groupBy("set").agg(F.min("at").alias("node")), "near_duplicates_nodes")
    shared = _shared_runs(sets, nodes)
    groups = scratch_table(shared.select("node", F.col("node").alias("group")).distinct(), "groups")
    rows = scratch_table(sets.select("row", "set", "n"), "near_duplicates_rows")
    for turn in range(ROUNDS):
        links = _links(_first_checks(shared, groups, turn), sets)
        if links.isEmpty():
            break
        groups = merge_groups(groups, links)
    groups = merge_groups(groups, _links(_remaining_pairs(shared, groups), sets))
    discard(shared)
    discard(sets)
    groups = nodes.join(groups, "node", "left").select("set", F.coalesce("group", "node").alias("group"))
    named = rows.select("row.row", "row.doc_id", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(groups, "set", "left")
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id")).filter("group is not null")
    alone = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named.join(smallest, "group", "left").select("row", "doc_id", F.col("n").alias("n_shingles"), alone.alias("component_id"), "group")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id. Rows equal in id and text stay once."""
    found = scratch_table(near_duplicates(docs), "near_duplicates")
    extra = found.filter("group is not null").groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("kept"))
    kept = extra.select(F.col("kept").alias("at")).union(found.filter("group is null").select("row")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(docs.doc_id, docs.text).alias("row"))
    return rows.join(kept, F.col("row") == F.col("at"), "left_semi").dropDuplicates(["row"]).select("doc.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest id."""
    return near_duplicates(read_table(spark, root, "documents")).drop("row", "group")
