"""A stored index that finds every profile whose name or value contains a term.

The texts of all profiles are listed once each and indexed under the runs of one to three
characters they hold. A term of up to three characters is such a run itself. A longer
one is looked up under its rarest run, and only the texts found there are searched. Many terms
are so answered at once, without scanning all profiles for each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtables.functions import text as tx
from webtables.session import stage_table

def _runs(size: int) -> str:
    """SQL for hashes of the distinct runs of `size` characters in the array `characters`."""
    run = ", ".join(f"characters[i + {k}]" for k in range(size))
    places = f"sequence(0, size(characters) - {size})"
    return f"IF(size(characters) >= {size}, array_distinct(transform({places}, i -> xxhash64({run}))), array())"


def _with_characters(texts: DataFrame, column: str) -> DataFrame:
    return texts.select(column, F.regexp_extract_all(column, F.lit("(?s)."), 0).alias("characters"))


@dataclass
class SearchIndex:
    """`texts` (text, entity): the lower-cased names and values of each profile; `runs` (run: hash, text); `counts` (run, n)."""

    texts: DataFrame
    runs: DataFrame
    counts: DataFrame

    def find(self, terms: DataFrame) -> DataFrame:
        """Every profile that contains each of `terms` (a column `term`, lower case), as rows (term, entity).

        Terms count literally. An empty or null term finds nothing.
        """
        terms = terms.select("term").where("term <> ''").distinct()
        longest = f"CASE size(characters) WHEN 1 THEN {_runs(1)} WHEN 2 THEN {_runs(2)} ELSE {_runs(3)} END"
        asked = _with_characters(terms, "term").selectExpr("term", f"explode({longest}) AS run")
        rarest = asked.join(self.counts, "run").groupBy("term").agg(F.min_by("run", F.struct("n", "run")).alias("run"))
        found = rarest.join(self.runs, "run").where(F.col("text").contains(F.col("term"))).select("term", "text")
        return found.join(self.texts, "text").select("term", "entity").distinct()


def build_index(profiles: DataFrame, path: str) -> SearchIndex:
    """Write the index of `profiles` (entity, value_list) under the folder `path`; a finished one is opened again."""
    spark = profiles.sparkSession
    texts = profiles.select("entity", F.explode(F.array_append("value_list", F.col("entity"))).alias("text"))
    texts = stage_table(spark, f"{path}/texts", lambda: texts.select(F.lower("text").alias("text"), "entity").distinct())
    every = f"explode({_runs(1)} || {_runs(2)} || {_runs(3)}) AS run"
    runs = stage_table(spark, f"{path}/runs", lambda: _with_characters(texts, "text").distinct().selectExpr(every, "text"))
    counts = stage_table(spark, f"{path}/counts", lambda: runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")))
    return SearchIndex(texts, runs, counts)


def search_suggestions(profiles: DataFrame, index: SearchIndex) -> DataFrame:
    """Every word of the names, with the profiles a search for it finds and those whose name has it as a word."""
    words = F.split(F.lower("entity"), tx.WS + "+")
    named = profiles.select("entity", F.explode(F.array_distinct(words)).alias("term")).where("term <> ''")
    named = named.groupBy("term").agg(F.count(F.lit(1)).alias("n_names"))
    matches = index.find(named).groupBy("term").agg(F.count(F.lit(1)).alias("n_matches"))
    return named.join(matches, "term").select("term", "n_matches", "n_names")
