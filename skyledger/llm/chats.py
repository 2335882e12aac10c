"""Formatting logged chats, after collapsing the snapshots that a growing chat leaves behind.

A service that logs a chat after every turn stores each one many times, every
time a little longer.  Hashes of every leading part of every chat tell which
chats are the beginning of a longer one; only those that are not are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.sinks import materialize


def render_turn(role: str, text: str) -> Column:
    """A turn as ``<|role|>``, a line break, its text and a line break.

    A text that holds ``<|`` itself gets a backslash in between, one more than
    it has there already, so no text can pass for the start of a turn; a role's
    angle brackets and backslashes are written ``\\l``, ``\\g`` and ``\\\\``.
    """
    name = F.replace(role, F.lit("\\"), F.lit("\\\\"))
    name = F.replace(F.replace(name, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))
    return F.concat(F.lit("<|"), name, F.lit("|>\n"), F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|"), F.lit("\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every maximal chat: (conv_id, n_turns, n_snapshots, chat).

    ``turns`` has (conv_id, turn, role, text).  Turns are put in order by turn,
    then role, then text, and a turn logged twice counts once.  A chat is left
    out where all its turns begin a longer one; of equal chats the one with the
    smallest conv_id stays, and ``n_snapshots`` says how many were equal.  A
    null role or text counts as empty; turns without a conv_id belong to no chat
    and are left out; other columns are ignored; an empty table gives an empty
    result.
    """
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = said.withColumn("at", F.row_number().over(order))
    # Each turn's hash depends on its place, so their exclusive or identifies the turns up to here, in order.
    rolling = [F.bit_xor(F.xxhash64(F.lit(salt), "at", "role", "text")).over(
        Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for salt in (1, 2)]
    last = F.max("at").over(Window.partitionBy("conv_id"))
    prefixes = materialize(place.select("conv_id", "at", last.alias("n"), F.struct(*rolling).alias("prefix")))
    whole = prefixes.filter("at = n").groupBy("prefix", "n").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_snapshots"))
    begun = prefixes.filter("at < n").select("prefix").distinct()
    kept = materialize(whole.join(begun, "prefix", "left_anti").select("conv_id", "n", "n_snapshots"))
    turn = render_turn("role", "text")
    return place.join(kept, "conv_id").groupBy("conv_id").agg(
        F.first("n").cast("long").alias("n_turns"), F.first("n_snapshots").alias("n_snapshots"),
        F.sort_array(F.collect_list(F.struct("at", turn.alias("said")))).alias("said")
    ).select("conv_id", "n_turns", "n_snapshots", F.array_join("said.said", "").alias("chat"))
