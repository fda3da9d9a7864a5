"""Data quality audits for the manually maintained people dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import fold_case_and_accents
from ticketlake.operators.joins import lookup_join
from ticketlake.operators.pairs import find_one_edit_pairs
from ticketlake.operators.skew import get_salt_bucket_count
from ticketlake.plans.lists import distinct_supporters
from ticketlake.scratch import materialize

_ROLES = ("requester", "assignee", "supporter")


def lookup_gaps(bronze_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Return people referenced by tickets but missing from the dimension, with ticket counts per role.

    ``suggested_name`` is the person's most frequent name, with ties broken by the smallest value.
    """
    # A supporter listed under several names counts toward each name, but toward the role only once per ticket.
    references_sql = """concat(
        array(struct(solicitante_id id_pessoa, solicitante_nome name, 'requester' role),
              struct(responsavel_id id_pessoa, responsavel_nome name, 'assignee' role)),
        transform(coalesce(entries, array()), (entry, i) -> struct(
            entry.id_pessoa_apoio id_pessoa,
            entry.nome_pessoa_apoio name,
            IF(array_position(entries.id_pessoa_apoio, entry.id_pessoa_apoio) = i + 1, 'supporter', NULL) role)))"""
    name_counts_df = (
        bronze_df.withColumn("entries", F.expr(distinct_supporters()))
        .selectExpr(f"inline({references_sql})")
        .filter("id_pessoa IS NOT NULL")
        .groupBy("id_pessoa", "name")
        .agg(
            F.count("*").alias("n"),
            *[F.expr(f"count_if(role = '{role}') AS {role}") for role in _ROLES],
        )
    )
    referenced_people_df = name_counts_df.groupBy("id_pessoa").agg(
        *[F.sum(role).alias(f"as_{role}") for role in _ROLES],
        F.expr("min(IF(name != '', struct(-n, name), NULL)).name AS suggested_name"),
    )
    return referenced_people_df.join(
        people_df.select("id_pessoa").distinct(), "id_pessoa", "left_anti"
    )


def find_duplicate_people(people_df: DataFrame) -> DataFrame:
    """Return ID pairs whose names are within edit distance 1, ignoring case, accents and surrounding spaces.

    Fuzzy matching runs on distinct names. IDs are joined afterwards, so people who share a name are paired
    only to produce result rows. Repartitioning by the first ID spreads pair generation across all tasks.
    """
    normalized_df = people_df.selectExpr(
        "id_pessoa", f"trim({fold_case_and_accents('nome_oficial')}) AS name"
    )
    person_names_df = materialize(
        normalized_df.filter("id_pessoa IS NOT NULL AND name != ''").distinct()
    )
    name_counts_df = person_names_df.groupBy("name").count()
    exact_matches_df = name_counts_df.filter("count > 1").selectExpr(
        "name AS text_a", "name AS text_b", "0 AS edit_distance"
    )
    matches_df = (
        find_one_edit_pairs(name_counts_df, "name")
        .withColumn("edit_distance", F.lit(1))
        .unionByName(exact_matches_df)
    )

    left_df = lookup_join(
        person_names_df.toDF("first", "text_a"),
        materialize(matches_df),
        ["text_a"],
        ["first"],
        "inner",
    )
    left_df = left_df.repartition(
        get_salt_bucket_count(people_df.sparkSession), "first"
    )
    pairs_df = lookup_join(
        left_df,
        person_names_df.toDF("second", "text_b"),
        ["text_b"],
        ["first"],
        "inner",
    )
    return (
        pairs_df.filter("first < second OR (first > second AND edit_distance = 1)")
        .groupBy(
            F.least("first", "second").alias("id_a"),
            F.greatest("first", "second").alias("id_b"),
        )
        .agg(F.min("edit_distance").alias("edit_distance"))
    )
