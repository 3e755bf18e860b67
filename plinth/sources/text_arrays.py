"""Plain text array files, as numerical tools save them, loaded as matrix rows.

Such files hold nothing but numbers, one matrix row a line, so a row's number is the place of its line.
Spark reads a long file in several tasks; each counts the data lines of its part, and the parts' counts
in the order of the file give every line its number. No rows are sorted or gathered for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.session import checkpoint_base

_NUMBER = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"


class BadArrayFile(ValueError):
    """A file of a folder isn't a plain text array; nothing was loaded."""


def _fields(file: Column, line: Column) -> Column:
    """A data line's fields: cut at commas in a ``csv`` file, at white space in a ``txt`` file."""
    by_comma = F.transform(F.split(line, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.when(F.lower(file).endswith(".csv"), by_comma).otherwise(F.split(line, r"\s+"))


def import_text_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Every data line of the ``.csv`` and ``.txt`` files under ``path``: ``name``, ``i`` and ``vals``.

    ``name`` is the file's name without its suffix, and ``i`` the line's place among the file's data
    lines, from 0. Blank lines and what follows a ``#`` are ignored. A file with another suffix, with
    lines of unequal length or with a field that is no number raises :class:`BadArrayFile`, which
    names it. A file without data lines gives no rows.
    """
    checkpoint_base(spark)
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.regexp_replace(F.regexp_replace("value", "#.*$", ""), r"^\s+|\s+$", "").alias("line"))
    # Numbers rise within a task, and so within each part of a file.
    data = lines.filter("line <> ''").withColumn("at", F.monotonically_increasing_id())
    fields = _fields(F.col("file"), F.col("line"))
    parts = (data.withColumn("fields", fields).groupBy("path", "file", "part")
             .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"),
                  F.min(F.size("fields")).alias("shortest"), F.max(F.size("fields")).alias("longest"),
                  F.bool_or(F.exists("fields", lambda x: ~x.rlike(_NUMBER))).alias("odd"))
             .checkpoint())
    known = F.lower("file").rlike(r"\.(csv|txt)$")
    bad = (parts.groupBy("path", "file").agg(F.min("shortest").alias("shortest"), F.max("longest").alias("longest"),
                                             F.bool_or("odd").alias("odd"))
           .select("path", F.when(~known, "its suffix is neither csv nor txt")
                   .when(F.col("odd"), "a field is no number")
                   .when(F.col("shortest") < F.col("longest"), "its lines differ in length").alias("why"))
           .filter("why IS NOT NULL").orderBy("path").limit(5).collect())
    if bad:
        raise BadArrayFile("; ".join(f"{r['path']}: {r['why']}" for r in bad))
    before = F.sum("rows").over(Window.partitionBy("path").orderBy("part")) - F.col("rows")
    numbered = data.join(parts.select("path", "part", "first", before.alias("before")), ["path", "part"])
    return numbered.select(F.regexp_replace("file", r"\.[^.]*$", "").alias("name"),
                           (F.col("before") + F.col("at") - F.col("first")).alias("i"),
                           F.transform(fields, lambda x: x.cast("double")).alias("vals"))
