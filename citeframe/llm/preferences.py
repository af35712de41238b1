"""Format pairs of chosen and rejected conversations for preference training.

The turns that both conversations start with are rendered once, as the prompt.  What
follows becomes two completions, each a list of segments that says which ones are
trained on: the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(turn: Column) -> Column:
    """One turn as text; a null role or text is empty."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """``id, prompt, n_prompt_turns, chosen, rejected`` for each pair in ``turns``.

    ``turns`` has ``id``, ``chosen`` (boolean side), ``turn``, ``role`` and ``text``.
    Repeated rows count once; of rows that differ only in text both stay, in text order.
    A side without turns, or with nothing after the prompt, has an empty completion.  A
    pair is one training example and is gathered into one row; rows without id or side
    are left out.
    """
    def side(chosen: bool) -> Column:
        mine = F.collect_set(F.when(F.col("chosen") == chosen, F.struct("turn", "role", "text")))
        return F.transform(F.array_sort(mine), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    def completion(name: str) -> Column:
        rest = F.slice(name, F.col("n_prompt_turns") + 1, F.greatest(F.size(name), F.lit(1)))
        return F.transform(rest, lambda t: F.struct(
            render(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")))

    pairs = turns.where("id IS NOT NULL AND chosen IS NOT NULL").groupBy("id") \
        .agg(side(True).alias("_chosen"), side(False).alias("_rejected"))
    # The first place where the two differ; a missing turn differs from any other.
    same = F.zip_with("_chosen", "_rejected",
                      lambda a, b: a.isNotNull() & b.isNotNull() & a.eqNullSafe(b))
    first = F.array_position(same, F.lit(False)).cast("int")
    return pairs.withColumn("n_prompt_turns", F.when(first > 0, first - 1).otherwise(F.size("_chosen"))).select(
        "id", F.array_join(F.transform(F.slice("_chosen", F.lit(1), F.col("n_prompt_turns")), render), "").alias("prompt"),
        "n_prompt_turns", completion("_chosen").alias("chosen"), completion("_rejected").alias("rejected"))
