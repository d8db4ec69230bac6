"""Names one or two edits apart, found without comparing all names.

Two such names become equal once at most two characters are deleted from each. Every name
is therefore indexed under all it can become that way, and only names that meet there are
compared. Long names would have very many such forms. They are cut into three parts
instead, of which two edits leave one intact, at most two characters from its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.operators.catalog import name_of
from webtables.operators.clean import validate_pairs
from webtables.session import table_path, write_table

#: Characters of a name from which on its parts are indexed instead of its shortened forms.
LONG = 25


#: Hashes of `name` with up to two characters deleted.
SHORTENED_FORMS = """array_distinct(transform(
  array(name)
  || transform(sequence(1, length(name)), i -> overlay(name PLACING '' FROM i FOR 1))
  || flatten(transform(sequence(1, length(name)), i -> transform(
       filter(sequence(1, length(name)), j -> j < i),
       j -> overlay(overlay(name PLACING '' FROM i FOR 1) PLACING '' FROM j FOR 1)))),
  form -> xxhash64(form)))"""


def _part(length: str, shift: str) -> str:
    """SQL for a hash of one `part` (0 to 2) of `name`, as a name of `length` characters is cut, `shift` from its place."""
    start, end = f"int({length} * part DIV 3)", f"int({length} * (part + 1) DIV 3)"
    text = f"substring(name, {start} + {shift} + 1, {end} - {start})"
    return f"IF({start} + {shift} >= 0 AND {end} + {shift} <= length(name), xxhash64({length}, part, {text}), NULL)"


#: Hashes of the three parts of `name`.
PARTS = f"transform(sequence(0, 2), part -> {_part('length(name)', '0')})"
#: Where the parts of a name that is as long, or up to two characters shorter, can stand in `name`.
PLACES = f"""array_distinct(flatten(flatten(transform(sequence(0, 2), less -> transform(sequence(0, 2), part ->
  transform(sequence(-2, 2), shift -> {_part('(length(name) - less)', 'shift')}))))))"""


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs of different `name`s that one or two edits turn into each other: name_a < name_b, distance.

    An edit inserts, deletes or replaces one character. `names` are distinct and not null.
    """
    short = names.where(F.length("name") < LONG + 2).selectExpr("name", f"explode({SHORTENED_FORMS}) AS key")
    meeting = short.withColumnRenamed("name", "name_a").join(short.withColumnRenamed("name", "name_b"), "key")

    long = names.where(F.length("name") >= LONG)
    parts = long.selectExpr("name AS one", f"explode({PARTS}) AS key")
    places = long.selectExpr("name AS other", f"explode({PLACES}) AS key")
    facing = parts.join(places, "key").select(F.least("one", "other").alias("name_a"), F.greatest("one", "other").alias("name_b"))

    found = meeting.select("name_a", "name_b").unionByName(facing).where("name_a < name_b")
    return found.withColumn("distance", F.levenshtein("name_a", "name_b", 2)).where("distance > 0").distinct()


def similar_entity_names(pairs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Likely misspellings among the names of valid pairs, with how often each occurs and the values they share."""
    spark = pairs.sparkSession
    counted = validate_pairs(pairs, params).groupBy(name_of("entity").alias("name"), name_of("value").alias("value"))
    stated = write_table(counted.agg(F.count(F.lit(1)).alias("n")).where("name <> ''"), table_path(spark, "name_values"))
    names = write_table(stated.groupBy("name").agg(F.sum("n").alias("n")), table_path(spark, "entity_names"))
    similar = write_table(similar_names(names.select("name")), table_path(spark, "similar_names"))
    # Values of the first name are looked up among those of the second.
    values_a = stated.select(F.col("name").alias("name_a"), "value")
    values_b = stated.select(F.col("name").alias("name_b"), "value")
    shared = similar.join(values_a, "name_a").join(values_b, ["name_b", "value"]).groupBy("name_a", "name_b")
    shared = shared.agg(F.count(F.lit(1)).alias("n_shared_values"))
    return (
        similar.join(names.select(F.col("name").alias("name_a"), F.col("n").alias("n_a")), "name_a")
        .join(names.select(F.col("name").alias("name_b"), F.col("n").alias("n_b")), "name_b")
        .join(shared, ["name_a", "name_b"], "left")
        .select("name_a", "name_b", "distance", "n_a", "n_b", F.coalesce("n_shared_values", F.lit(0)).cast("bigint").alias("n_shared_values"))
    )
