"""Audits for bronze tickets that fail consistency checks or are excluded from silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.helpdesk import STATUS_LABELS, is_done
from ticketlake.plans.fact import SilverRules, build_validated_facts
from ticketlake.schemas import FACT_KEY, TICKET_KEY


def lifecycle_violations(bronze_df: DataFrame) -> DataFrame:
    """Return one row per ticket and violated rule. Comparisons with a null timestamp are not violations."""
    rules = {
        "no_opening_time": F.isnull("aberto"),
        "answered_before_opened": F.expr("primeirainteracao < aberto"),
        "resolved_before_opened": F.expr("resolvido < aberto"),
        "closed_before_resolved": F.expr("concluido < resolvido"),
        "done_without_resolution": is_done() & F.isnull("resolvido"),
        "unknown_status": F.isnull("situacao")
        | ~F.col("situacao").isin(*STATUS_LABELS),
    }
    violated_rule = F.explode(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
    return bronze_df.select(TICKET_KEY, violated_rule.alias("rule_name")).filter(
        "rule_name IS NOT NULL"
    )


def find_duplicate_fact_keys(
    bronze_df: DataFrame, people_df: DataFrame, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Return each duplicate silver key with its candidate row count, its supporter entry count, and whether
    duplicate rows in the people dimension are a cause.
    """
    return (
        build_validated_facts(bronze_df, people_df, rules)
        .filter("withheld_for = 'repeated_key'")
        .groupBy(FACT_KEY, TICKET_KEY)
        .agg(F.sum("n_candidates").alias("n_rows"), F.count("*").alias("n_pairs"))
        .withColumn("people_repeat", F.expr("n_rows > n_pairs"))
    )


def exclusion_audit(
    bronze_df: DataFrame, people_df: DataFrame, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Return each ticket that has no silver row, with the first matching exclusion reason."""
    excluded_ids = list(rules.excluded_ids)
    publish_status_df = (
        build_validated_facts(bronze_df, people_df, rules)
        .groupBy(TICKET_KEY)
        .agg(F.expr("any(withheld_for IS NULL) AS published"))
    )
    reason = (
        F.when(F.isnull("solicitante_id"), "no_requester")
        .when(F.col("solicitante_id").isin(excluded_ids), "excluded_requester")
        .when(F.isnull("responsavel_id"), "no_assignee")
        .when(F.col("responsavel_id").isin(excluded_ids), "excluded_assignee")
        .when(F.isnull("published"), "only_excluded_supporters")
        .otherwise("withheld")
    )
    unpublished_df = bronze_df.join(publish_status_df, TICKET_KEY, "left").filter(
        "published IS NOT TRUE"
    )
    return unpublished_df.select(TICKET_KEY, reason.alias("reason"))
