"""Prefix trie of conversations, peeled from its deepest shared turns to the root."""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.session import reliable_checkpoint

#: Conversation ids of one piece of a list that is hashed in order.
LIST_PIECE = 4_096


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, a, b, chars)``: each turn's place from 1 and the 128-bit key of the turns up to it.

    Turns follow in the order of ``turn``, null first; turns that share a number follow by role
    and text in an order that is the same in every run. A null role or text is empty.
    Only hashes and lengths of the texts are shuffled.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    narrow = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("h"),
        F.xxhash64(F.lit("turn"), text, role).alias("g"), F.char_length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "h", "g")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (narrow.withColumn("depth", F.row_number().over(order).cast("long"))
            .withColumns({"h": F.xxhash64("depth", "h"), "g": F.xxhash64("g", "depth")})
            .select("conv_id", "depth", F.bit_xor("h").over(so_far).alias("a"), F.bit_xor("g").over(so_far).alias("b"),
                    "chars", "h", "g"))


def _id_list_hashes(ended: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ``conv_id`` of each key ``(a, b)``, whatever its number of ids.

    Ids are joined in pieces of neighbours before they meet, and a task holds one piece at a time.
    """
    placed = ended.withColumn("piece", F.floor(F.col("conv_id") / LIST_PIECE))
    pieces = placed.groupBy("a", "b", "piece").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def hashed(batches):
        last, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if (a, b) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (a, b), hashlib.sha256(ids.encode())
            yield _hash_rows(done)
        if last:
            yield _hash_rows([(*last, digest.hexdigest())])

    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids")
            .mapInArrow(hashed, "a long, b long, ends_sha256 string"))


def _hash_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    kinds = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["a", "b", "ends_sha256"])


def _peel(members: DataFrame) -> DataFrame:
    """Nodes held by several conversations, from rows ``(conv_id, path, n_children, n_leaves)``.

    ``path`` lists the shared nodes of a conversation from the top. Each turn of the loop takes the
    deepest nodes: conversations whose path ends there join those that were cut back
    to it, equal paths become one row, and that row loses its last turn.
    """
    start = members.select("path", F.lit(1).cast("long").alias("n_convs"), "conv_id", "n_children", "n_leaves",
                           F.lit(0).cast("long").alias("saved"), F.size("path").alias("depth"))
    start = reliable_checkpoint(start)
    deepest = start.agg(F.max("depth")).first()[0]
    levels, alive = [], None
    for depth in range(deepest if deepest is not None else -1, -1, -1):
        arriving = start.where(F.col("depth") == depth).drop("depth")
        rows = arriving if alive is None else arriving.unionByName(alive)
        last = F.element_at("path", -1) if depth else F.lit(None).cast("struct<a:long,b:long,chars:long>")
        level = (rows.withColumn("node", last).groupBy("node.a", "node.b", "node.chars").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"), F.first("path").alias("path"))
            .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")))
            .withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0))))
        level = reliable_checkpoint(level.where("n_convs > 0"))
        levels.append(level.withColumn("depth", F.lit(depth).cast("long")))
        alive = level.select(F.expr(f"slice(path, 1, {max(depth - 1, 0)})").alias("path"), "n_convs", "conv_id",
                             F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved")
    return reduce(DataFrame.unionByName, levels) if levels else None


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns: who begins with it and what sharing it saves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may name ids that have no
    turns; they are members of the root alone. Rows with a null id belong to no conversation.
    An empty table has no nodes, not even a root.

    Returns ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256)``. ``conv_id`` is the least member. ``saved_tokens`` counts the code points of texts that
    needn't be stored again within the node's subtree, itself included. ``ends_sha256`` hashes
    the ids of the members that end at the node.

    What follows a conversation's last shared turn is a chain of its own and needs no
    peeling, so the number of passes is the depth of the deepest shared turn, not of the longest conversation.
    """
    keyed = reliable_checkpoint(numbered_turns(turns))
    shared = reliable_checkpoint(keyed.groupBy("a", "b").count().where("count > 1").select("a", "b", F.lit(True).alias("shared")))
    marked = reliable_checkpoint(keyed.join(shared, ["a", "b"], "left"))
    members = marked.groupBy("conv_id").agg(
        F.max("depth").alias("n_turns"),
        F.array_sort(F.collect_list(F.when(F.col("shared"), F.struct("depth", "a", "b", "chars")))).alias("path"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        members = ids.join(members, "conv_id", "full").select(
            "conv_id", F.coalesce("n_turns", F.lit(0)).alias("n_turns"),
            F.coalesce("path", F.expr("cast(array() as array<struct<depth:long,a:long,b:long,chars:long>>)")).alias("path"))
    goes_on = (F.col("n_turns") > F.size("path")).cast("long")
    members = reliable_checkpoint(members.select(
        "conv_id", F.transform("path", lambda n: F.struct(n["a"].alias("a"), n["b"].alias("b"), n["chars"].alias("chars"))).alias("path"),
        goes_on.alias("n_children"), goes_on.alias("n_leaves")))
    nodes = _peel(members)
    if nodes is None:
        return keyed.sparkSession.createDataFrame(
            [], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string")

    root = nodes.where("depth = 0").first()["conv_id"]
    end = F.get("path", F.size("path") - 1)
    ended = members.where("n_children = 0").select(
        F.coalesce(end["a"], F.lit(0)).alias("a"), F.coalesce(end["b"], F.lit(0)).alias("b"), "conv_id")
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = F.get("path", F.size("path") - 2)
    top = (nodes.withColumns({"a": F.coalesce("a", F.lit(0)), "b": F.coalesce("b", F.lit(0)), "saved_tokens": F.col("saved")})
           .join(_id_list_hashes(ended), ["a", "b"], "left")
           .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
           .select(*columns, above["a"].alias("up_a"), above["b"].alias("up_b")))
    last = F.col("depth") == F.max("depth").over(Window.partitionBy("conv_id"))
    own = marked.withColumn("last", last).where("shared is null").select(
        "conv_id", "depth", F.lit(1).cast("long").alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"),
        F.col("a").bitwiseXOR(F.col("h")).alias("up_a"), F.col("b").bitwiseXOR(F.col("g")).alias("up_b"))
    owners = reliable_checkpoint(nodes.where("depth > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("owner")))
    parent = F.when(F.col("depth") == 0, None).when(F.col("depth") == 1, root).otherwise(F.coalesce("owner", "conv_id"))
    return top.unionByName(own).join(owners, ["up_a", "up_b"], "left").select(
        "conv_id", "depth", parent.cast("long").alias("parent_conv_id"), *columns[2:])
