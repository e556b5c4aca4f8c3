"""Near-duplicate texts: links between texts that share most of their five-word shingles, and the groups they form.

Candidates come from a chosen-path similarity join. Each tree branches the texts by their minwise shingles, one
level per hash function: texts with the same minwise shingle fall into the same node. A node with few texts is
compared exhaustively, a larger one is branched again. Independent trees repeat this, because similar texts part ways
at a level with a probability of one minus their similarity. Candidate links are confirmed on the full shingle sets.

Equal texts are merged before the join, and only links between different groups are confirmed, so a large group of
copies costs about one link per text.

Nodes that stay large are only linked up between neighbours, which misses texts whose one partner is far off in the
order, such as many edited copies that are like their original but not like each other. So texts of different groups
that share two minwise shingles meet once more, in crowds, and there all pairs across groups are compared on their full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.common import passing_stages, slices, staged, table
from kpiforge.llm.components import connected_components
from kpiforge.llm.hashing import WindowHasher, mix, word_hashes

SHINGLE = 5
BYTES_AT_ONCE = 1_000_000
TREES = 8
LEVELS = 6
#: Texts that a node may hold to be compared exhaustively.
NODE = 8
#: Pairs of minwise hashes that bring texts of different groups together. Texts with a similarity of 0.75 share none of
#: these pairs in about one of 500,000 cases.
PAIRS = 16
#: Shingles in one block of a crowd; larger crowds are compared block by block.
BLOCK = 100_000
#: Ids up to which the texts to compare are picked by a broadcast of these ids (8 bytes each).
MAX_BROADCAST_IDS = 1_000_000

#: Writes a table under a name and continues from it.
Stage = Callable[[DataFrame, str], DataFrame]

_SEEDS = mix(np.arange(1, TREES * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, the bounds of each text's in them, and a hash of each word sequence.

    A-Z are lower-cased. A text with fewer words than a shingle has its whole sequence as the only one; a text
    without words has none."""
    hashes, bounds = word_hashes([t.encode("utf-8", "surrogatepass").lower() for t in texts])
    lengths = np.diff(bounds)
    hasher = WindowHasher(hashes)
    start = np.arange(len(hashes))
    owner = np.repeat(np.arange(len(texts)), lengths)
    end = np.minimum(start + SHINGLE, bounds[1:][owner])
    used = (end - start == SHINGLE) | (start == bounds[:-1][owner])
    values, owner = mix(hasher.windows(start[used], end[used])), owner[used]
    values = np.concatenate([np.sort(part) for part in np.split(values, np.searchsorted(owner, np.arange(1, len(texts))))])
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    sequences = mix(hasher.windows(bounds[:-1], bounds[1:]) + lengths.astype(np.uint64))
    return values[first], np.searchsorted(owner[first], np.arange(len(texts) + 1)), sequences


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingle count, sequence hash and minwise hashes (one 32-bit value per level of each tree) of whole texts."""
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        for part in slices([len(t) for t in texts], BYTES_AT_ONCE):
            values, bounds, sequences = shingle_sets(texts[part])
            n = np.diff(bounds)
            least = np.zeros((len(n), len(_SEEDS)), ">u4")
            if len(values):
                some = np.flatnonzero(n)
                for k, seed in enumerate(_SEEDS):
                    least[some, k] = np.minimum.reduceat(values * seed, bounds[some]) >> np.uint64(32)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[part], "n_shingles": n, "sequence": sequences.view(np.int64),
                "minima": [row.tobytes() for row in least],
            })


def _candidates(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Candidate links among rows sorted by tree and path: all pairs of small nodes, neighbours in large ones."""
    tail = None
    for batch in batches:
        rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
        tail = rows.iloc[-NODE:]
        path = np.frombuffer(b"".join(rows["path"]), np.uint8).reshape(len(rows), -1)
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
        ids, size = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
        # Levels shared with the row before; the first byte of a path is its tree.
        same = np.zeros((len(rows), LEVELS), bool)
        for level in range(LEVELS):
            same[1:, level] = (path[1:, : 5 + 4 * level] == path[:-1, : 5 + 4 * level]).all(axis=1)
        left, right = [], []
        active = np.ones(len(rows), bool)
        for level in range(LEVELS):
            node = np.cumsum(~same[:, level]) - 1
            small = np.bincount(node)[node] <= NODE
            for apart in range(1, NODE):
                # Neighbours are compared in nodes of any size, which keeps large groups of copies linked.
                chosen = active[apart:] & (node[apart:] == node[:-apart]) & (small[apart:] | (apart == 1))
                at = np.flatnonzero(chosen)
                left.append(at)
                right.append(at + apart)
            active &= ~small
        left, right = np.concatenate(left), np.concatenate(right)
        fits = 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])
        left, right = left[fits], right[fits]
        # The share of equal minwise hashes estimates the similarity; four deviations below the limit are let through.
        alike = np.zeros(len(left), np.int64)
        for part in slices([1] * len(left), 200_000) if len(left) else ():
            alike[part] = (sketch[left[part]] == sketch[right[part]]).sum(axis=1)
        width, p = sketch.shape[1], percent / 100
        near = alike >= width * p - 4.5 * np.sqrt(width * p * (1 - p))
        a, b = ids[left[near]], ids[right[near]]
        yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "alike": alike[near]})


def _texts_of(ids: DataFrame, docs: DataFrame, stage: Stage) -> DataFrame:
    """The documents with these ids, so that only texts that are compared are shuffled."""
    ids = stage(ids.distinct(), "ids")
    few = ids.count() <= MAX_BROADCAST_IDS
    return stage(docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi"), "texts")


def _confirmed(links: DataFrame, docs: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """The links whose texts share at least ``percent`` of the union of their full shingle sets."""

    @F.pandas_udf("boolean")
    def similar(first: pd.Series, second: pd.Series) -> pd.Series:
        out = np.zeros(len(first), bool)
        pairs = list(zip(first.fillna(""), second.fillna("")))
        for part in slices([len(a) + len(b) for a, b in pairs], BYTES_AT_ONCE):
            values, bounds, _ = shingle_sets([text for pair in pairs[part] for text in pair])
            for k in range(part.stop - part.start):
                low, middle, high = bounds[2 * k : 2 * k + 3]
                both = np.sort(values[low:high])
                shared = int((both[1:] == both[:-1]).sum())
                out[part.start + k] = 100 * shared >= percent * (high - low - shared) > 0
        return pd.Series(out)

    texts = _texts_of(links.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, stage)
    return (
        links.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .where(similar("text_a", "text_b")).select("a", "b")
    )


def _links_across(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join up all groups of these texts between which any two texts are similar."""
    texts = rows["text"].fillna("").tolist()
    sets = [shingle_sets(texts[part])[:2] for part in slices([len(t) for t in texts], BYTES_AT_ONCE)]
    size = np.concatenate([np.diff(bounds) for _, bounds in sets])
    ids, group = rows["doc_id"].to_numpy()[size > 0], rows["group"].to_numpy()[size > 0]
    size = size[size > 0]
    ends = np.cumsum(size)
    starts = ends - size
    _, shingle, holders = np.unique(np.concatenate([v for v, _ in sets]), return_inverse=True, return_counts=True)
    # Texts made of the most widespread shingles come first: an original is like more texts than its copies are.
    central = np.argsort(-np.add.reduceat(holders[shingle], starts) / size, kind="stable") if len(size) else []
    held = np.zeros(len(holders), np.int32)
    left, right = [], []
    largest = None
    for k in central:
        # Two texts of different groups are not both in the largest one, so its own texts need no turn.
        if group[k] == largest:
            continue
        mine = shingle[starts[k] : ends[k]]
        held[mine] = 1
        shared = np.add.reduceat(held[shingle], starts)
        held[mine] = 0
        alike = (100 * shared >= percent * (size + size[k] - shared)) & (group != group[k])
        joined, first = np.unique(group[alike], return_index=True)
        left += [ids[k]] * len(first)
        right += ids[alike][first].tolist()
        to = largest if largest in joined else group[k]
        group = np.where(np.isin(group, joined) | (group == group[k]), to, group)
        if largest is None:
            names, number = np.unique(group, return_counts=True)
            largest = names[number.argmax()]
    return pd.DataFrame({"a": np.minimum(left, right), "b": np.maximum(left, right)}, dtype="int64")


def _crowd_links(classes: DataFrame, groups: DataFrame, docs: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Links between similar texts of different groups that share a pair of minwise hashes."""
    pair = F.explode(F.sequence(F.lit(0), F.lit(PAIRS - 1))).alias("pair")
    # Texts that share a small first node have been compared, so what is left to find lies between texts of large ones.
    node = F.explode(F.array(*[
        F.struct(F.lit(k).alias("tree"), F.substring("minima", 4 * LEVELS * k + 1, 4).alias("least")) for k in range(TREES)
    ])).alias("node")
    nodes = classes.select("doc_id", node)
    large = nodes.groupBy("node").count().where(F.col("count") > NODE).select("node")
    crowded = nodes.join(large, "node", "left_semi").select("doc_id").distinct()
    met = stage(
        classes.join(crowded, "doc_id", "left_semi").join(groups.toDF("doc_id", "group"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("group"), "minima", pair)
        .select("doc_id", "n_shingles", "group", F.xxhash64("pair", F.substring("minima", F.col("pair") * 8 + 1, F.lit(8))).alias("crowd")),
        "meetings",
    )
    crowds = (
        met.groupBy("crowd").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.sum("n_shingles").alias("total"))
        .where(F.col("low") < F.col("high")).select("crowd", F.ceil(F.col("total") / BLOCK).cast("int").alias("blocks"))
    )
    # Each text goes to every pair of two blocks that has its own, so any two texts of a crowd meet.
    block, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    apart = (F.col("block") != F.col("other")) | (F.col("blocks") == 1)
    members = stage(
        met.join(crowds, "crowd").select("doc_id", "group", "crowd", "blocks", block.alias("block"), other.alias("other")).where(apart)
        .select("doc_id", "group", "crowd", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column")),
        "crowds",
    )
    return (
        members.join(_texts_of(members.select("doc_id"), docs, stage), "doc_id").groupBy("crowd", "row", "column")
        .applyInPandas(lambda rows: _links_across(rows, percent), "a long, b long").distinct()
    )


def _groups(docs: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """The result of ``near_duplicate_groups``, read from tables that ``stage`` writes."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    signed = stage(
        docs.mapInPandas(_signatures, "doc_id long, n_shingles long, sequence long, minima binary"), "signatures"
    )
    worded = signed.where(F.col("n_shingles") > 0)
    classes = stage(
        worded.groupBy("sequence", "n_shingles").agg(F.min(F.struct("doc_id", "minima")).alias("first"))
        .select("sequence", "n_shingles", "first.doc_id", "first.minima"),
        "classes",
    )
    width = 4 * LEVELS
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    # The lowest byte of each minwise hash makes up the sketch that the candidates are judged by.
    sketch = F.concat(*[F.substring("minima", 4 * k + 4, 1) for k in range(TREES * LEVELS)])
    path = F.concat(F.substring(F.encode(F.chr("tree"), "utf-8"), 1, 1), F.substring("minima", F.col("tree") * width + 1, F.lit(width)))
    ordered = (
        classes.select("doc_id", "n_shingles", "minima", sketch.alias("sketch"), tree)
        .select(path.alias("path"), "doc_id", "n_shingles", "sketch")
        .repartitionByRange("path", "doc_id").sortWithinPartitions("path", "doc_id")
    )
    links = stage(
        ordered.mapInPandas(lambda rows: _candidates(rows, percent), "a long, b long, alike long").distinct(),
        "candidates",
    )
    # First each document's most similar earlier one, which joins up most groups; then what could still connect two.
    best = links.groupBy("b").agg(F.max(F.struct("alike", "a")).alias("best")).select("best.a", "b")
    sure = stage(_confirmed(best, docs, percent, stage), "links")
    groups = connected_components(sure, stage)
    a, b = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
    rest = stage(
        links.join(best, ["a", "b"], "left_anti").join(a, "a", "left").join(b, "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"),
        "rest",
    )
    if not rest.isEmpty():
        more = stage(_confirmed(rest, docs, percent, stage), "links")
        if not more.isEmpty():
            sure = sure.union(more)
            groups = connected_components(sure, stage)
    across = stage(_crowd_links(classes, groups, docs, percent, stage), "links")
    if not across.isEmpty():
        groups = connected_components(sure.union(across), stage)
    classes = classes.select("sequence", "n_shingles", F.col("doc_id").alias("id")).join(groups, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "sequence").distinct()
        .join(classes, ["sequence", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to.

    Two documents are linked if their sets of five-word shingles share at least ``percent`` of their union. Returns
    ``doc_id, n_shingles, component_id`` (the smallest id reachable over links, itself included) and ``kept`` (whether
    it is that one). Documents without words are linked with nothing. Rows without an id are left out; rows that
    repeat an id and a text are one document.
    """
    with passing_stages(docs.sparkSession, "near-duplicates") as stage:
        return staged(_groups(docs, percent, stage), "near-duplicate-groups")


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents without all but the first of each group of near-duplicates, with all their columns."""
    copies = near_duplicate_groups(docs, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates at a similarity of 0.75."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))
