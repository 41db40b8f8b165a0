"""Text writers for baskets, association rules, similarities and rating matrices."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.folders import merge_part_files, replacing
from tastemill.functions.arrays import comma_joined
from tastemill.plans.scratch import scratch_path

RULE_FILE = "part-00000"


def new_run_id() -> str:
    """Return the current time in epoch milliseconds, used to name a run's output folders."""
    return str(time.time_ns() // 1_000_000)


def write_baskets(baskets_df: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with one comma-separated line per basket; see ``replacing``."""
    with replacing(baskets_df.sparkSession, path) as output_dir:
        baskets_df.select(comma_joined(F.col("items"))).write.text(output_dir)


def write_rules(rules_df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace the folder ``path`` by lines like ``(<A>,<C,B>,0.4)``; see ``replacing``.

    Antecedents ascend and consequents descend. The lines are written by many tasks. With
    ``single_file``, their parts are then joined into one file.
    """
    line = F.concat(
        F.lit("(<"),
        comma_joined(F.col("antecedent")),
        F.lit(">,<"),
        comma_joined(F.reverse("consequent")),
        F.lit(">,"),
        F.col("confidence").cast("string"),
        F.lit(")"),
    )
    spark = rules_df.sparkSession
    with replacing(spark, path) as output_dir:
        parts_dir = scratch_path(spark, "rules") if single_file else output_dir
        rules_df.select(line).write.text(parts_dir)
        if single_file:
            merge_part_files(spark, parts_dir, f"{output_dir}/{RULE_FILE}")


def write_similarity(
    similarity_df: DataFrame, base_dir: str, run_id: str | None = None
) -> str:
    """Write ``a,b,similarity`` lines to the new folder ``base_dir/run_id`` and return its path.

    Reading the files in name order preserves row order. Null similarities are left empty.
    """
    similarity_str = F.coalesce(F.col("similarity").cast("string"), F.lit(""))
    return _write_run(
        similarity_df.select(F.concat_ws(",", "id_a", "id_b", similarity_str)),
        base_dir,
        run_id,
    )


def write_rating_matrix(
    matrix_df: DataFrame, base_dir: str, run_id: str | None = None
) -> str:
    """Write ``(user,item,rating,flag)`` lines to a new ``base_dir/run_id`` and return its path."""
    fields = F.concat_ws(",", "user_id", "item_id", "rating", "is_predicted")
    return _write_run(
        matrix_df.select(F.concat(F.lit("("), fields, F.lit(")"))), base_dir, run_id
    )


def _write_run(lines_df: DataFrame, base_dir: str, run_id: str | None) -> str:
    path = f"{base_dir}/{run_id or new_run_id()}"
    lines_df.write.mode("errorifexists").text(path)
    return path
