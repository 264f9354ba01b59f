"""A prefix trie over conversations, for sharing work on common beginnings.

Conversations are dealt to shards by id. A shard indexes its turns vertically:
for each (position, turn) a bitset of the conversations that have it there. Going
down from the root, a node's bitset meets the postings of the next position to
give its children, their sizes and the conversations that end there. Spark then
joins equal nodes of all shards, so a beginning that very many conversations
share is one row per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.corpus import stored

#: Conversations, and about so many turns, that are indexed at a time.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 100_000

NODES = "shard long, node int, parent int, depth long, name binary, n_bytes long, n long, first long, goes_on boolean, ends array<long>"
PARTS = "name binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def local_nodes(conversations: list[tuple[int, list[bytes], list[int]]]) -> Iterator[tuple]:
    """The trie of one shard in preorder, as rows of ``NODES`` without the shard.

    ``conversations`` holds (id, turns, bytes of the turns) in ascending order of id.
    """
    postings: list[dict[bytes, int]] = []
    ending: dict[int, int] = {}
    for i, (_, turns, _) in enumerate(conversations):
        ending[len(turns)] = ending.get(len(turns), 0) | 1 << i
        for place, turn in enumerate(turns):
            if place == len(postings):
                postings.append({})
            postings[place][turn] = postings[place].get(turn, 0) | 1 << i
    node = 0
    stack = [((1 << len(conversations)) - 1, 0, -1, b"", 0)]
    while stack:
        members, depth, parent, name, n_bytes = stack.pop()
        ends = members & ending.get(depth, 0)
        rest = members ^ ends
        first = conversations[_lowest(members)][0]
        yield node, parent, depth, name, n_bytes, members.bit_count(), first, rest > 0, [conversations[i][0] for i in _places(ends)]
        while rest:
            i = _lowest(rest)
            turn = conversations[i][1][depth]
            child = rest & postings[depth][turn]
            rest ^= child
            stack.append((child, depth + 1, node, hashlib.blake2b(name + turn, digest_size=16).digest(), conversations[i][2][depth]))
        node += 1


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _places(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _rows(batches, columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _shards(batches, size: int) -> Iterator[pa.RecordBatch]:
    """Local tries of turns that arrive conversation by conversation."""
    long, binary = pa.int64(), pa.binary()
    types = [long, pa.int32(), pa.int32(), long, binary, long, long, long, pa.bool_(), pa.list_(long)]
    schema = pa.schema([(c.split()[0], t) for c, t in zip(NODES.split(", "), types)])

    def nodes(shard):
        return _batch([(shard[0][0], *row) for row in local_nodes(shard)], schema)

    shard, turns = [], 0
    for conv_id, rows in groupby(_rows(batches, ["conv_id", "turn_id", "n_bytes"]), key=lambda r: r[0]):
        said = [(turn, n) for _, turn, n in rows if turn is not None]
        shard.append((conv_id, [t for t, _ in said], [n for _, n in said]))
        turns += len(said)
        if len(shard) >= size or turns >= SHARD_TURNS:
            yield nodes(shard)
            shard, turns = [], 0
    if shard:
        yield nodes(shard)


def _ids_hash(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _subtree_sums(batches) -> Iterator[pa.RecordBatch]:
    """Each shard's part of the totals of its nodes.

    A node counts where its smallest conversation is, so it counts once; what
    lies below a node in all shards adds up to its whole subtree.
    """
    long = pa.int64()
    names = [c.split()[0] for c in PARTS.split(", ")]
    schema = pa.schema(list(zip(names, [pa.binary(), *[long] * 7, pa.string()])))
    columns = ["shard", "parent", "name", "depth", "n_bytes", "n", "first", "ends", "conv_id", "childless", "shards_ending"]
    for _, rows in groupby(_rows(batches, columns), key=lambda r: r[0]):
        rows = list(rows)
        children, leaves, saved = ([0] * len(rows) for _ in range(3))
        for node in range(len(rows) - 1, -1, -1):
            _, parent, _, _, n_bytes, n, first, _, conv_id, childless, _ = rows[node]
            here = int(first == conv_id)
            leaves[node] += here * childless
            saved[node] += (n - here) * n_bytes
            if parent >= 0:
                children[parent] += here
                leaves[parent] += leaves[node]
                saved[parent] += saved[node]
        parts = []
        for node, (_, parent, name, depth, _, n, _, ends, conv_id, _, shards_ending) in enumerate(rows):
            above = rows[parent][8] if parent >= 0 else None
            digest = _ids_hash(ends) if ends and shards_ending == 1 else None
            parts.append((name, depth, conv_id, above, n, children[node], leaves[node], saved[node], digest))
        yield _batch(parts, schema)


def _joined_ends(batches) -> Iterator[pa.RecordBatch]:
    """The hash of each node's end list, from its parts in ascending order."""
    for name, parts in groupby(_rows(batches, ["name", "ends"]), key=lambda r: r[0]):
        digest, comma = hashlib.sha256(), ""
        for _, ends in parts:
            digest.update((comma + ",".join(map(str, ends))).encode())
            comma = ","
        yield pa.record_batch([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """A row per distinct beginning of the conversations, from the empty one on.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored.
    A conversation's turns are ordered by ``turn``, null first; turns with the
    same number by role, then in a fixed order of their content, and repeated
    rows are turns of their own. A null role or text is empty. ``conversations``
    (``conv_id``) may name conversations without turns. Rows without ``conv_id``
    are left out; without any conversation there is no row.

    Returns ``conv_id`` (the smallest one that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes from here on), ``saved_tokens`` (bytes of text that need not be
    handled again where conversations share turns, from here on) and
    ``ends_sha256``, the hash of the comma-joined ids that end here. One task
    holds all turns of a conversation as hashes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn_id, n_bytes = F.unhex(F.substring(content, 1, 32)), F.octet_length(text).cast("long")
    rows = turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), turn_id.alias("turn_id"), n_bytes.alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = stored(rows.where("conv_id is not null"), "conversation_trie")
    in_order = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "turn_id")
    nodes = in_order.select("conv_id", "turn_id", "n_bytes").mapInArrow(lambda b: _shards(b, shard_conversations), NODES)

    # Every shard holds a node at most once, which bounds the rows that meet here.
    same = Window.partitionBy("name")
    everywhere = {
        "conv_id": F.min("first").over(same),
        "childless": ~F.max("goes_on").over(same),
        "shards_ending": F.count(F.when(F.size("ends") > 0, 1)).over(same),
    }
    nodes = stored(nodes.withColumns(everywhere), "conversation_trie")
    parts = nodes.repartition("shard").sortWithinPartitions("shard", "node").mapInArrow(_subtree_sums, PARTS)
    split_ends = nodes.where("shards_ending > 1 and size(ends) > 0").select("name", "ends").repartition("name")
    split_ends = split_ends.sortWithinPartitions("name", F.col("ends")[0]).mapInArrow(_joined_ends, "name binary, ends_sha256 string")
    merged = parts.unionByName(split_ends, allowMissingColumns=True).groupBy("name").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max("ends_sha256"), F.lit(_ids_hash([]))).alias("ends_sha256"),
    )
    return merged.drop("name")
