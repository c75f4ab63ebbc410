"""Format conversations for training, with a loss flag per segment. Built-in functions only.

A finite-state machine over the roles checks the order of the turns while the template renders them.
A conversation is handled in parts of consecutive turn numbers, so a huge one is not gathered in one
task. Each part is first reduced to where it takes every state; chaining these small tables tells
each part the state in which it begins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyfence.llm.chat_template import REJECTED, START, ChatTemplate
from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import large_snapshot

TURNS_PER_PART = 256


def format_parts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """A row per ``conv_id`` and ``part``, with ``n_turns``, ``segments`` and ``outcomes``.

    ``outcomes`` maps each state in which the part might begin to the ``state`` in which it would
    end and the number of turns ``passed`` before any rejection. :func:`validate` chains them.
    """
    turn = struct(
        col("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    parts = turns.groupBy("conv_id", _part_index(turns_per_part).alias("part"))
    gathered = parts.agg(sort_array(collect_list(turn)).alias("turns"))

    def advance(progress: Column, role: Column) -> Column:
        state = template.step(progress.state, role)
        return _progress_struct(
            state, progress.passed + (state != REJECTED).cast("long")
        )

    def outcome(state: Column) -> Column:
        return aggregate("turns.role", _progress_struct(state, lit(0)), advance)

    states = lit(template.states)
    segments = transform("turns", lambda one: template.segments(one.role, one.text))
    return gathered.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        flatten(segments).alias("segments"),
        map_from_arrays(states, transform(states, outcome)).alias("outcomes"),
    )


def validate_turn_order(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Per conversation, from its parts but without moving any text: how its turn order fares.

    The columns are ``conv_id``, ``n_turns``, ``valid`` and ``first_error``, which is the place,
    from 0, of the first turn that the machine rejects, or null.
    """
    return _run_state_machine(_collect_parts(parts), template).drop("parts")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Per conversation: the columns of :func:`validate`, its ``segments`` and their whole ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Only conversations of several parts
    are shuffled a second time. Each becomes one row here; use :func:`format_parts` and
    :func:`validate` if one may be too long for that.

    Invalid conversations are marked but formatted all the same. Null roles and texts are empty, and
    texts of any length are kept whole. Turns with a null number come first, ties go by role and
    then text, and a repeated row is another turn. Rows with a null ``conv_id`` form one
    conversation. An empty table gives an empty result, and other columns are ignored.
    """
    turns, part = turns.select("conv_id", "turn", "role", "text"), _part_index(
        turns_per_part
    )
    is_split = (F.min(part) < F.max(part)) | count(part).between(1, count("*") - 1)
    marked = turns.groupBy("conv_id").agg(is_split.alias("is_split"))
    long = large_snapshot(marked.filter("is_split").select("conv_id"))

    def parts_of(how: str) -> DataFrame:
        return format_parts(
            join_group_summary(turns, long, ["conv_id"], how), template, turns_per_part
        )

    alone = parts_of("anti").select(
        "conv_id", "n_turns", array(_part_struct("segments"))
    )
    whole = _run_state_machine(
        _collect_parts(parts_of("semi"), "segments").union(alone), template
    )
    joined = whole.withColumn("segments", flatten("parts.segments")).drop("parts")
    return joined.withColumn("text", array_join("segments.text", ""))


def _part_index(turns_per_part: int) -> Column:
    if turns_per_part < 1:
        raise ValueError("A part holds at least one turn")
    return expr(f"turn div {turns_per_part}")


def _part_struct(*carried: str) -> Column:
    return struct("part", map_entries("outcomes").alias("outcomes"), *carried)


def _collect_parts(parts: DataFrame, *carried: str) -> DataFrame:
    in_order = sort_array(collect_list(_part_struct(*carried))).alias("parts")
    return parts.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), in_order)


def _run_state_machine(gathered: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the machine through each conversation's ``parts``."""

    def advance(progress: Column, part: Column) -> Column:
        outcome = map_from_entries(part.outcomes)[progress.state]
        return _progress_struct(outcome.state, progress.passed + outcome.passed)

    end = aggregate("parts", _progress_struct(lit(START), lit(0)), advance)
    return gathered.withColumn("end", end).select(
        "conv_id",
        "n_turns",
        col("end.state").isin(*template.accepting).alias("valid"),
        when(col("end.state") == REJECTED, col("end.passed")).alias("first_error"),
        "parts",
    )


def _progress_struct(state: Column, passed: Column) -> Column:
    return struct(state.alias("state"), passed.cast("long").alias("passed"))
