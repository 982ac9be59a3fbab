"""The tree of shared beginnings of conversations, with sums over subtrees from an Euler tour.

A node stands for the conversations that start with the same turns. The tour enters and leaves every node once, so what
a subtree holds is the difference of two running sums along the tour. The tour is a linked list spread over many
tasks: each task first shortens the parts that it holds, and the short list that is left gives the sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.llm.frames import stored

#: Nodes whose part of the tour is shortened together, and parts that one task puts in order at the end.
CHUNK_NODES = 500_000
LAST_PARTS = 500_000
#: Ids that are written into one text before they are hashed.
ID_BLOCK = 1_024
_BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_WORD = 1 << 64


def _arrow(frame: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in frame.items()})


def _changes(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it, and for the first."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and hash each turn's beginning of its conversation, as far as this task has seen it.

    The hash is a sum over turns times powers of a base, so that parts of a long conversation can be put together.
    """
    part, conv, depth, sums = TaskContext.get().partitionId(), None, 0, [0, 0]
    for batch in batches:
        if not batch.num_rows:
            continue
        convs, real = batch.column("conv").to_numpy(), batch.column("size").is_valid().to_numpy(zero_copy_only=False)
        new = _changes(convs)
        goes_on = convs == conv if conv is not None else np.zeros(len(convs), bool)
        first = np.maximum.accumulate(np.where(new, np.arange(len(convs)), 0))
        count = np.cumsum(real)
        nth = count - (count - real)[first]
        out = {"conv": convs, "part": np.full(len(convs), part), "depth": nth + depth * goes_on, "size": batch.column("size").fill_null(0)}
        for k, (name, base) in enumerate(zip("xy", _BASES)):
            powers = np.cumprod(np.append(np.uint64(1), np.full(len(convs), np.uint64(base))), dtype=np.uint64)
            own = np.where(real, batch.column(name).fill_null(0).to_numpy().view(np.uint64) * powers[nth - real], np.uint64(0))
            total = np.cumsum(own, dtype=np.uint64)
            within = total - (total - own)[first]
            factor, start = np.uint64(pow(base, depth, _WORD)), np.uint64(sums[k])
            out[name] = np.where(goes_on, start + factor * within, within)
            out["p" + name] = np.where(goes_on, start + factor * (within - own), within - own)
            sums[k] = int(out[name][-1])
        conv, depth = int(convs[-1]), int(out["depth"][-1])
        # The last row of a batch may not be the last of its conversation; the caller settles that for the last of all.
        yield _arrow({k: v.view(np.int64) if isinstance(v, np.ndarray) else v for k, v in out.items()})


def _joined_up(parts: list, key) -> dict[int, tuple[int, int, int, int]]:
    """For each part that starts within a conversation: the conversation, and depth and sums reached before the part."""
    carried, state = {}, None
    for p in sorted(parts, key=key):
        conv, depth, x, y = p["last"]
        if state and state[0] == p["first"]:
            carried[p["part"]] = state
            if conv == state[0]:
                x, y = ((s + pow(b, state[1], _WORD) * v) % _WORD for s, b, v in zip(state[2:], _BASES, (x, y)))
                depth += state[1]
        state = conv, depth, x % _WORD, y % _WORD
    return carried


def _rows_of_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv, depth, size, x, y, px, py): each beginning of each conversation, its hash, and that of one turn less."""
    rows = stored(turns.union(ids), "turns")
    order = ["conv", F.col("size").isNotNull(), "turn", "x", "y"]
    local = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "size", "x", "y").mapInArrow(
        _beginnings, "conv long, part long, depth long, size long, x long, px long, y long, py long"), "beginnings")
    carried = _joined_up(local.groupBy("part").agg(
        F.min("conv").alias("first"), F.max(F.struct("conv", "depth", "x", "y")).alias("last")).collect(), lambda p: p["part"])
    if not carried:
        return local

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {n: batch.column(n).to_numpy().copy() for n in batch.schema.names}
            for part in np.unique(out["part"]).tolist():
                if part in carried:
                    conv, depth, *sums = carried[part]
                    own = (out["part"] == part) & (out["conv"] == conv)
                    out["depth"][own] += depth
                    for name, base, start in zip(("x", "y"), _BASES, sums):
                        for column in (name, "p" + name):
                            moved = out[column][own].view(np.uint64) * np.uint64(pow(base, depth, _WORD)) + np.uint64(start)
                            out[column][own] = moved.view(np.int64)
            yield _arrow(out)

    return local.mapInArrow(complete, local.schema)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined texts of each node, from rows sorted by node; memory does not grow with a node."""
    node, state = None, None
    for batch in batches:
        done = []
        for x, y, text in zip(*(batch.column(n).to_pylist() for n in ("x", "y", "text"))):
            if node == (x, y):
                state.update(b"," + text.encode())
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (x, y), hashlib.sha256(text.encode())
        yield _arrow(dict(zip(("x", "y", "ends"), [pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))])))
    if node:
        yield _arrow({"x": [node[0]], "y": [node[1]], "ends": [state.hexdigest()]})


def _siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each node its next sibling, from rows sorted by parent.

    The first and the last row of the task get its number, as its neighbours may hold more siblings.
    """
    part, held, begun = TaskContext.get().partitionId(), None, False

    def numbered(rows: pa.RecordBatch, follower: pa.Array, last: bool) -> pa.RecordBatch:
        nonlocal begun
        at = np.arange(rows.num_rows)
        starts, begun = (at == 0) & (not begun), True
        number = np.full(len(at), part)
        return _with(rows, next=follower, first_of=pa.array(number, mask=~starts), last_of=pa.array(number, mask=(at < len(at) - 1) | (not last)))

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([b for b in (held, batch) if b]).combine_chunks().to_batches()[0]
        held = rows.slice(rows.num_rows - 1)
        if rows.num_rows > 1:
            parent, depth, conv = (rows.column(n).fill_null(-1).to_numpy() for n in ("parent", "depth", "conv"))
            apart = (parent[1:] != parent[:-1]) | (depth[1:] != depth[:-1])
            yield numbered(rows.slice(0, rows.num_rows - 1), pa.array(conv[1:], mask=apart), False)
    if held:
        yield numbered(held, pa.nulls(1, pa.int64()), True)


def _with(rows: pa.RecordBatch, **more: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*rows.columns, *more.values()], [*rows.schema.names, *more])


def sums_before(after: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each element of some linked lists: the first of its list, and the sums of the weights before it.

    ``after`` holds the next element, or -1. In each round every element skips twice as far ahead as before.
    """
    first = np.arange(len(after))
    linked = np.flatnonzero(after >= 0)
    first[after[linked]] = linked
    heads = first == np.arange(len(after))
    sums = [np.where(heads, 0, w[first]) for w in weights]
    while not heads[first].all():
        sums = [s + s[first] for s in sums]
        first = first[first]
    return first, sums


def _shorten(nodes: pa.Table) -> Iterator[pa.RecordBatch]:
    """Build the arcs of some nodes and join those that follow each other.

    Yields the nodes, with the difference of the running sums between entering and leaving, and where the two lie in
    different parts of the tour, the names of these; then the parts, each with its name, the next one's, and its sums.
    """
    conv, depth, parent, after, child, convs, size = (
        nodes.column(n).combine_chunks().fill_null(-1).to_numpy() for n in ("conv", "depth", "parent", "next", "child", "n_convs", "size"))
    n = len(conv)
    own, dense = np.unique(conv, return_inverse=True)
    deep = int(depth.max()) + 2
    keys = dense * deep + depth
    order = np.argsort(keys)

    def place(of: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row of the node with this conversation and depth, or -1."""
        i = np.minimum(np.searchsorted(own, of), len(own) - 1)
        key = i * deep + at
        row = order[np.minimum(np.searchsorted(keys, key, sorter=order), n - 1)]
        return np.where((own[i] == of) & (keys[row] == key), row, -1)

    # An arc is named by its node's conversation and twice the depth, plus one for leaving the node.
    to_conv = np.concatenate((np.where(child >= 0, child, conv), np.where(after >= 0, after, parent)))
    to_arc = np.concatenate((np.where(child >= 0, 2 * depth + 2, 2 * depth + 1), np.where(after >= 0, 2 * depth, 2 * depth - 1)))
    row = place(to_conv, to_arc // 2)
    following = np.where((row >= 0) & (to_arc >= 0), row + n * (to_arc % 2), -1)
    nothing = np.zeros(n, np.int64)
    weights = [np.concatenate((w, nothing)) for w in ((child < 0).astype(np.int64), (convs - 1) * size)]
    first, sums = sums_before(following, *weights)
    name_conv, name_arc = np.tile(conv, 2), np.concatenate((2 * depth, 2 * depth + 1))
    apart = first[:n] != first[n:]
    names = ["from_conv", "from_arc", "to_conv", "to_arc"]
    ends = [c[first[half]] for half in (slice(0, n), slice(n, None)) for c in (name_conv, name_arc)]
    kept = nodes.select(["conv", "depth", "parent", "n_convs", "n_children", "ends"]).combine_chunks().to_batches()[0]
    yield _with(kept, leaves=pa.array(sums[0][n:] - sums[0][:n]), saved=pa.array(sums[1][n:] - sums[1][:n]),
                **{k: pa.array(v, mask=~apart) for k, v in zip(names, ends)})
    last = np.flatnonzero(following < 0)
    none = pa.nulls(len(last), pa.int64())
    over = to_arc[last] < 0
    yield _arrow({"conv": none, "depth": none, "parent": none, "n_convs": none, "n_children": none, "ends": none.cast(pa.string()),
                  "leaves": sums[0][last] + weights[0][last], "saved": sums[1][last] + weights[1][last],
                  "from_conv": name_conv[first[last]], "from_arc": name_arc[first[last]],
                  "to_conv": pa.array(to_conv[last], mask=over), "to_arc": pa.array(to_arc[last], mask=over)})


def _tour_parts(across: dict[int, int], chunk: int):
    """Shorten the tour by ``chunk`` nodes or a little more at a time; ``across`` has the next sibling of the last node of some tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            numbers = batch.column("last_of").to_pylist() if batch.column("last_of").null_count < batch.num_rows else []
            if any(k in across for k in numbers):
                after = [across.get(k, a) for k, a in zip(numbers, batch.column("next").to_pylist())]
                batch = batch.set_column(batch.schema.get_field_index("next"), "next", pa.array(after, pa.int64()))
            held, count = [*held, batch], count + batch.num_rows
            if count >= chunk:
                yield from _shorten(pa.Table.from_batches(held))
                held, count = [], 0
        if count:
            yield from _shorten(pa.Table.from_batches(held))

    return run


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums before each part of a tour that fits into one task."""
    rows = pa.Table.from_batches(list(batches), _RANKS_INPUT)
    if not rows.num_rows:
        return
    names = [np.stack([rows.column(f"{k}_{c}").combine_chunks().fill_null(-1).to_numpy() for c in ("conv", "arc")], axis=1) for k in ("from", "to")]
    _, known = np.unique(np.concatenate(names), axis=0, return_inverse=True)
    place = np.full(known.max() + 1, -1)
    place[known[:len(rows)]] = np.arange(len(rows))
    _, sums = sums_before(place[known[len(rows):]], *(rows.column(c).combine_chunks().to_numpy() for c in ("leaves", "saved")))
    yield _arrow({"of_conv": names[0][:, 0], "of_arc": names[0][:, 1], "leaves_before": sums[0], "saved_before": sums[1]})


_RANKS_INPUT = pa.schema([(c, pa.int64()) for c in ("from_conv", "from_arc", "to_conv", "to_arc", "leaves", "saved")])
_RANKS = "of_conv long, of_arc long, leaves_before long, saved_before long"


def tour_sums(parts: DataFrame, limit: int = LAST_PARTS, turn: int = 0) -> DataFrame:
    """The sums of ``leaves`` and ``saved`` before each part of a tour, by the part's name.

    While there are more than ``limit`` parts, each draws a coin, and parts with heads take in a next part with tails. That
    makes the list a quarter shorter; the parts taken in get their sums from those that took them.
    """
    if parts.count() <= limit:
        return parts.coalesce(1).mapInArrow(_in_order, _RANKS)
    coin = lambda end: F.pmod(F.xxhash64(F.lit(turn), f"{end}_conv", f"{end}_arc"), F.lit(2)) == 1
    takes = coin("from") & F.col("to_conv").isNotNull() & ~coin("to")
    takers = parts.where(takes).select(*[F.col(c).alias(f"t_{c}") for c in parts.columns])
    met = stored(parts.where(~coin("from")).join(
        takers, (F.col("from_conv") == F.col("t_to_conv")) & (F.col("from_arc") == F.col("t_to_arc")), "left"), "tour")
    taken = met.where("t_from_conv is not null")
    merged = taken.select(F.col("t_from_conv").alias("from_conv"), F.col("t_from_arc").alias("from_arc"), "to_conv", "to_arc",
                          (F.col("leaves") + F.col("t_leaves")).alias("leaves"), (F.col("saved") + F.col("t_saved")).alias("saved"))
    rest = parts.where(coin("from") & ~takes).union(met.where("t_from_conv is null").select(parts.columns))
    ranks = stored(tour_sums(stored(merged.union(rest.select(merged.columns)), "tour"), limit, turn + 1), "tour")
    return ranks.union(taken.join(ranks, (F.col("t_from_conv") == F.col("of_conv")) & (F.col("t_from_arc") == F.col("of_arc"))).select(
        "from_conv", "from_arc", F.col("leaves_before") + F.col("t_leaves"), F.col("saved_before") + F.col("t_saved")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, chunk_nodes: int = CHUNK_NODES, last_parts: int = LAST_PARTS,
                      id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The tree of beginnings that conversations share; one row per distinct sequence of first turns.

    Turns are ordered by their number, null first; a null role or text is an empty one. Turns with the same number have a
    fixed order. ``conversations`` lists all ids (not negative), also those without turns; rows without an id are left out.

    Returns conv_id (the smallest id of a member, which names the node together with depth), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (nodes without children in the subtree), saved_tokens (characters of last turns in the
    subtree that members share with an earlier one) and ends_sha256 (digest of the ids that end here). The root has depth
    0; without conversations there is no row.
    """
    ids = (turns if conversations is None else conversations).select(F.col(id_col).cast("long").alias("conv")).dropna().distinct()
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    hashed = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.xxhash64(role, text).alias("x"),
                          F.xxhash64(F.lit(1), text, role).alias("y"), F.length(text).cast("long").alias("size")).where("conv is not null")
    none = F.lit(None).cast("long")
    rows = _rows_of_conversations(hashed, ids.select("conv", *[none.alias(c) for c in ("turn", "x", "y", "size")]))
    nodes = stored(rows.groupBy("x", "y").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "size", "px", "py")]), "nodes")
    ending = rows.groupBy("conv").agg(F.max(F.struct("depth", "x", "y")).alias("last"))
    blocks = ending.groupBy("last.x", "last.y", F.floor(F.col("conv") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("text"))
    ends = blocks.repartition("x", "y").sortWithinPartitions("x", "y", "block").mapInArrow(_id_digests, "x long, y long, ends string")
    inner = F.col("depth") > 0
    children = nodes.where(inner).groupBy("px", "py").agg(F.count("*").alias("n_children"), F.min("conv").alias("child")).toDF(
        "x", "y", "n_children", "child")
    full = stored(nodes.join(children, ["x", "y"], "left").join(ends, ["x", "y"], "left"), "nodes")
    # Parents with very many children are few, so they are sent to all tasks; the others are joined by shuffle.
    many = max(1_000, full.count() // 100_000)
    parent = full.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv").alias("parent"), "n_children")
    crowded = F.broadcast(parent.where(F.col("n_children") > many).select("px", "py", F.col("parent").alias("crowded")))
    placed = full.join(crowded, ["px", "py"], "left")
    settled = F.col("crowded").isNotNull() | ~inner
    columns = ["conv", "depth", "n_convs", "size", "n_children", "child", "ends"]
    tree = stored(placed.where(settled).select(*columns, F.when(inner, F.col("crowded")).alias("parent")).union(
        placed.where(~settled).join(parent.where(F.col("n_children") <= many).drop("n_children"), ["px", "py"]).select(*columns, "parent")), "tree")

    order = ["parent", "depth", "conv"]
    numbers = [T.StructField(n, T.LongType()) for n in ("next", "first_of", "last_of")]
    chained = stored(tree.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _siblings, T.StructType([*tree.schema.fields, *numbers])), "siblings")
    edges = chained.where("first_of is not null or last_of is not null").select(*order, "first_of", "last_of").collect()
    firsts, lasts = ({r[c]: r for r in edges if r[c] is not None} for c in ("first_of", "last_of"))
    tasks = sorted(firsts)
    across = {a: firsts[b]["conv"] for a, b in zip(tasks, tasks[1:]) if lasts[a][:2] == firsts[b][:2]}

    named = "from_conv long, from_arc long, to_conv long, to_arc long"
    toured = stored(chained.mapInArrow(_tour_parts(across, chunk_nodes), "conv long, depth long, parent long, n_convs long, n_children long, ends string, "
                                       f"leaves long, saved long, {named}"), "tour")
    sums = tour_sums(toured.where("conv is null").select(_RANKS_INPUT.names), last_parts)
    enter, leave = (sums.toDF(*[f"{k}_{c}" for c in ("conv", "arc", "leaves", "saved")]).withColumnsRenamed(
        {f"{k}_conv": f"{k}_c", f"{k}_arc": f"{k}_a"}) for k in ("enter", "leave"))
    split = toured.where("conv is not null and from_conv is not null").join(
        enter, (F.col("from_conv") == F.col("enter_c")) & (F.col("from_arc") == F.col("enter_a"))).join(
        leave, (F.col("to_conv") == F.col("leave_c")) & (F.col("to_arc") == F.col("leave_a")))
    kept = ["conv", "depth", "parent", "n_convs", "n_children", "ends"]
    nodes = toured.where("conv is not null and from_conv is null").select(*kept, "leaves", "saved").union(split.select(
        *kept, *[F.col(c) + F.col(f"leave_{c}") - F.col(f"enter_{c}") for c in ("leaves", "saved")]))
    return nodes.select(
        F.col("conv").alias(id_col), "depth", F.col("parent").alias(f"parent_{id_col}"), "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
