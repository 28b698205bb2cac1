"""Render a dialogue once from each participant's point of view.

For every participant the dialogue is written with that speaker as the assistant
and all others as named users, and a mask tells which characters to learn from:
those the speaker said.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.llm.storage import read_columns, stored
from milepost.operators.batches import number_rows

CONTEXT_ROLES = ("system",)
NO_NAME = "unknown"
TURNS_A_PIECE = 4096
_OPEN, _CLOSE, _END = "<|", "|>", "<|end|>\n"
_ASSISTANT = f"{_OPEN}assistant{_CLOSE}\n"


def _in_pieces(turns: DataFrame, size: int) -> DataFrame:
    """Add ``piece``, which is 0 except in dialogues of more than ``size`` turns.

    Those are sorted, all together and by ranges, so that no task needs a whole one, and
    cut every ``size`` turns.  Each later piece begins with the context of the first.
    """
    same = F.col("conv_id").eqNullSafe(F.col("of_conv"))
    long = stored(turns.groupBy(F.col("conv_id").alias("of_conv")).count().filter(F.col("count") > size), "long_dialogues")
    whole = turns.withColumn("piece", F.lit(0).cast("long")).withColumn("again", F.lit(False))
    if long.isEmpty():
        return whole
    # The last field lets equal rows go to different ranges.
    place = F.struct("conv_id", "turn", "name", "said", F.monotonically_increasing_id().alias("row"))
    numbered = number_rows(turns.sparkSession, turns.join(long, same, "left_semi").select(place.alias("place")), "place")
    numbered = numbered.select("place.*", "number")
    first = stored(numbered.groupBy(F.col("conv_id").alias("of_conv")).agg(
        F.min("number").alias("first"), F.max("number").alias("last")), "first_turns")
    piece = lambda number: F.floor((F.col(number) - F.col("first")) / size).cast("long")
    cut = numbered.join(first, same).select(*turns.columns, piece("number").alias("piece"), piece("last").alias("pieces"))
    context = (cut.filter((F.col("piece") == 0) & F.col("name").isin(*CONTEXT_ROLES))
               .withColumn("piece", F.explode(F.sequence(F.lit(1).cast("long"), "pieces"))).withColumn("again", F.lit(True)))
    return (whole.join(long, same, "left_anti")
            .unionByName(cut.withColumn("again", F.lit(False)).drop("pieces")).unionByName(context.drop("pieces")))


def render_perspectives(turns: DataFrame, piece_turns: int = TURNS_A_PIECE) -> DataFrame:
    """One row for each participant of each dialogue in ``turns (conv_id, turn, role, text)``.

    Columns: ``conv_id``, ``speaker``, ``piece``, ``n_turns``, ``text`` and ``mask``, the
    ``(start, end)`` character spans of ``text``, end exclusive, that the speaker said, each
    with its end marker.

    * Turns in ``CONTEXT_ROLES`` are shown to everyone and are nobody's perspective;
      a dialogue with no other turn gives no row.
    * A dialogue of more than ``piece_turns`` turns has a row for each piece of so many turns,
      numbered from 0.  The context among the first ones is repeated at the head of each.
    * Turns are in ascending order of their numbers, which may have gaps; those without one
      come first.  Turns with equal numbers are ordered by role and text; repeated rows stay.
    * A null role is the participant ``unknown``; a null text counts as empty; rows
      without a conv_id form one dialogue.
    * ``<|`` inside a text is written ``< |``, so no text can imitate a marker.
    """
    turns = turns.select(
        "conv_id", "turn",
        F.coalesce(F.replace(F.col("role"), F.lit(_OPEN), F.lit("< |")), F.lit(NO_NAME)).alias("name"),
        F.coalesce(F.replace(F.col("text"), F.lit(_OPEN), F.lit("< |")), F.lit("")).alias("said"))
    context = F.col("name").isin(*CONTEXT_ROLES)
    head = F.concat(F.when(context, F.lit(_OPEN)).otherwise(F.lit(f"{_OPEN}user name=")), "name", F.lit(f"{_CLOSE}\n"))
    written = _in_pieces(turns, piece_turns).select(
        "conv_id", "piece", (~F.col("again")).alias("own_place"), "turn", "name", "said", head.alias("head"),
        F.concat("said", F.lit(_END)).alias("body"))
    # Where each turn begins if all speakers are users; a view only differs in the heads of its own speaker.
    order = ["own_place", "turn", "name", "said"]
    before = Window.partitionBy("conv_id", "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("head") + F.length("body")).over(before), F.lit(0)).cast("int")
    pieces = written.withColumn("begin", begin).groupBy("conv_id", "piece").agg(
        F.sort_array(F.collect_list(F.struct("begin", "name", "head", "body"))).alias("turns"))
    speakers = (turns.filter(~context).select(F.col("conv_id").alias("dialogue"), F.col("name").alias("speaker")).distinct())
    views = pieces.join(speakers, F.col("conv_id").eqNullSafe(F.col("dialogue")))

    own = lambda t: t["name"] == F.col("speaker")
    text = F.transform("turns", lambda t: F.concat(F.when(own(t), F.lit(_ASSISTANT)).otherwise(t["head"]), t["body"]))

    def span(turn, earlier):
        start = turn["begin"] + len(_ASSISTANT) + earlier * (len(_ASSISTANT) - F.length(turn["head"]))
        return F.struct(start.alias("start"), (start + F.length(turn["body"])).alias("end"))

    return views.select("conv_id", "speaker", "piece", F.size("turns").alias("n_turns"), F.array_join(text, "").alias("text"),
                        F.transform(F.filter("turns", own), span).alias("mask"))


def render_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every perspective of the whole ``conversations`` table."""
    return render_perspectives(read_columns(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text"))
