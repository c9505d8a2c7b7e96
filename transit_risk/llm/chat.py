"""Merging logged conversation snapshots, and rendering conversations as training text.

A chat service often logs a conversation anew after each turn, so most logged conversations are
the beginning of a longer one. Each turn gets a hash of everything up to it. A conversation
whose last hash occurs inside another one is a snapshot of that one and is left out by an
anti-join; of equal conversations the one with the smallest id stays. The rest is rendered.

Everything is built-in DataFrame operations. The comparison moves hashes only; texts are moved
once, to render the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_risk.sources.tables import read_table

_PREFIX = ["position", "prefix", "prefix_check"]


def _with_tie_order(codes: DataFrame, logged: DataFrame) -> DataFrame:
    """``codes`` with the ``place`` of each among turns of the same number, by role and text; only those texts are moved."""
    tied = codes.groupBy("conv_id", "turn").agg(F.count("*").alias("n")).where("n > 1").select("conv_id", F.col("turn").alias("tied_turn"))
    several = logged.withColumnRenamed("conv_id", "conv").join(tied, (F.col("conv") == F.col("conv_id")) & F.col("turn").eqNullSafe(F.col("tied_turn")))
    order = Window.partitionBy("conv_id", "tied_turn").orderBy("role", "text")
    places = several.select("conv_id", "tied_turn", "role", "text", "code", "code_check").distinct()
    places = places.select("conv_id", "tied_turn", "code", "code_check", F.row_number().over(order).alias("place"))
    same_turn = F.col("c.turn").eqNullSafe(F.col("p.tied_turn"))
    equal = [F.col(f"c.{name}") == F.col(f"p.{name}") for name in ("conv_id", "code", "code_check")]
    return codes.alias("c").join(places.alias("p"), [same_turn, *equal], "left").select("c.*", "p.place")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's position in its conversation and two hashes of the turns up to it."""
    ordered = Window.partitionBy("conv_id").orderBy("turn", "place")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("position", F.row_number().over(ordered))
    return placed.select(
        "conv_id",
        "position",
        F.bit_xor(F.xxhash64("position", "code")).over(so_far).alias("prefix"),
        F.bit_xor(F.xxhash64("code_check", "position")).over(so_far).alias("prefix_check"),
        (F.lead("position").over(ordered).isNull()).alias("is_last"),
    )


def _logged(turns: DataFrame) -> DataFrame:
    speaker, said = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", speaker.alias("role"), said.alias("text"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that are no beginning of another one, as ``conv_id`` and ``n_copies``."""
    logged = _logged(turns).where("conv_id is not null")
    logged = logged.withColumns({"code": F.xxhash64("role", "text"), "code_check": F.xxhash64("text", F.lit(1), "role")})
    codes = logged.select("conv_id", "turn", "code", "code_check").distinct()
    prefixes = _prefixes(_with_tie_order(codes, logged))
    whole = prefixes.where("is_last").groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    return whole.join(prefixes.where("not is_last").select(*_PREFIX).distinct(), _PREFIX, "left_anti").select("conv_id", "n_copies")


def _rendered(turn: Column) -> Column:
    """A turn between start and end marks; marks written in the text itself are broken up."""
    text = F.replace(turn["text"], F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each complete conversation of a log of turns (``conv_id, turn, role, text``) as one text.

    Returns a row for each conversation that is not the beginning of another: ``conv_id``,
    ``n_turns``, ``n_copies`` (equal conversations, itself included) and ``text``. Turns are
    ordered by ``turn``, a null one first, and equal numbers by role and text. A turn logged
    twice counts once. A null role is rendered as ``unknown`` and a null text as empty; rows
    with a null ``conv_id`` belong to no conversation. Other columns are ignored.
    """
    chosen = _logged(turns).join(maximal_conversations(turns), "conv_id")
    whole = chosen.groupBy("conv_id", "n_copies").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    text = F.array_join(F.transform("turns", _rendered), "")
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), "n_copies", text.alias("text"))


def run_format_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``conversations`` table as rendered training texts."""
    return format_conversations(read_table(spark, source_dir, "conversations"))
