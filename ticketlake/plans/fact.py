"""Silver fact transformations: one row per ticket and supporter, enriched from the people dimension.

A person with duplicate dimension rows fans a fact row out into multiple *candidates*, all of which are
quarantined for sharing a key. The dimension is therefore first aggregated to one row per person with a
count, and duplicate keys are detected within each ticket's supporter list. This validates key uniqueness
without shuffling the fact and without join fan-out.
"""

import dataclasses
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake import schemas
from ticketlake.functions import labels
from ticketlake.functions.coerce import parse_strict_integer
from ticketlake.functions.columns import let, build_select_list
from ticketlake.helpdesk import STATUS_LABELS, SYSTEM_ACCOUNTS, UNKNOWN_STATUS_LABEL
from ticketlake.operators.constraints import exceeds_lengths
from ticketlake.operators.filters import exclude_ids, exclude_ids_keep_null
from ticketlake.operators.joins import bloom_semi_join, lookup_by_roles, lookup_join
from ticketlake.operators.skew import (
    fits_broadcast,
    sample_for_planning,
    get_salt_bucket_count,
)
from ticketlake.plans.lists import (
    SupporterFormat,
    distinct_supporters,
    parse_supporter_entries,
)
from ticketlake.scratch import materialize, materialize_with_metrics

# Defaults used when neither the dimension nor the ticket has a value.
UNKNOWN_DATE = date(1900, 1, 1)
UNKNOWN_DEPARTMENT = "Não Informado"
UNKNOWN_SUPPORTER_NAME = "Nome não informado"
UNKNOWN_SUPPORTER_DEPARTMENT = "Departamento não informado"

# Maximum lengths of silver's text columns, in characters. The title is unbounded.
_MAX_LABEL_LENGTH = 255
MAX_LENGTHS = {
    field.name: _MAX_LABEL_LENGTH
    for field in schemas.SILVER
    if field.dataType == schemas.TEXT and field.name != "titulo"
} | {"tipo_origem": 100}
_EXCEEDS_MAX_LENGTH = exceeds_lengths(MAX_LENGTHS)

BRONZE_COLUMNS_USED = [
    name
    for name in schemas.BRONZE.names
    if name in (*schemas.SILVER.names, "apoio", "aberto", "resolvido")
]

# With at most this many dimension rows per person, the fan-out is too small to justify repartitioning.
_LOW_FAN_OUT_THRESHOLD = 4


class RoleColumns(NamedTuple):
    """The silver columns holding the id, name and department of the person in a role."""

    key: str
    name: str
    department: str


ROLES = {
    "requester": RoleColumns(
        "solicitante_id", "solicitante_nome", "departamento_solicitante_nome"
    ),
    "assignee": RoleColumns(
        "responsavel_id", "responsavel_nome", "departamento_responsavel_nome"
    ),
    "supporter": RoleColumns(
        "id_pessoa_apoio", "nome_apoio", "departamento_apoio_nome"
    ),
}
_FLAG_COLUMNS = ["shares_key", "unreadable_list"]
_N_CANDIDATES_EXPR = (
    " * ".join(f"coalesce({name}_n_rows, 1)" for name in ROLES) + " AS n_candidates"
)


@dataclasses.dataclass(frozen=True)
class SilverRules:
    """Silver build options: the person ids to exclude and the supporter list format."""

    excluded_ids: tuple[int, ...] = SYSTEM_ACCOUNTS
    supporters: SupporterFormat = SupporterFormat()


def silver_rows(
    bronze: DataFrame, people: DataFrame, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Return the valid silver rows for the given tickets."""
    return (
        build_validated_facts(bronze, people, rules)
        .filter("withheld_for IS NULL")
        .selectExpr(*schemas.SILVER.names)
    )


def build_validated_facts(
    bronze: DataFrame, people: DataFrame, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Return the silver columns and a validation result for each non-excluded ticket and supporter entry.

    ``withheld_for`` is ``repeated_key``, ``too_long`` or null. ``n_candidates`` is the number of combinations
    of matching dimension rows. For an ambiguous person, the row keeps the ticket's own values.
    """
    enriched = _coalesce_person_columns(
        _join_people(bronze, _aggregate_per_person(people, rules), rules),
        *_FLAG_COLUMNS,
        _N_CANDIDATES_EXPR,
    )
    reason_expr = f"CASE WHEN shares_key OR n_candidates > 1 THEN 'repeated_key' WHEN {_EXCEEDS_MAX_LENGTH} THEN 'too_long' END"
    return enriched.selectExpr(
        "* EXCEPT (shares_key)", f"{reason_expr} AS withheld_for"
    )


def explode_supporters(
    bronze: DataFrame, supporter_format: SupporterFormat = SupporterFormat()
) -> DataFrame:
    """Explode each ticket into one row per distinct supporter entry, or one row with nulls if it has none.

    ``shares_key`` flags entries with a duplicate fact key: the same id with different names, or
    multiple entries whose id is 0 or null.
    """
    sorted_ids = (
        "sort_array(transform(_entries.id_pessoa_apoio, id -> coalesce(id, 0)))"
    )
    duplicate_ids = let(
        "parts", sorted_ids, "filter(parts, (part, at) -> part = get(parts, at - 1))"
    )
    is_duplicate_key = "array_contains(_repeated, coalesce(id_pessoa_apoio, 0)) IS TRUE"
    return (
        bronze.selectExpr("*", f"{distinct_supporters(supporter_format)} AS _entries")
        .selectExpr(
            "*",
            f"IF(size(_entries) > 1, {duplicate_ids}, NULL) AS _repeated",
            "(_entries IS NULL AND apoio != '') IS TRUE AS unreadable_list",
        )
        .selectExpr("* EXCEPT (_entries)", "inline_outer(_entries)")
        .selectExpr("* EXCEPT (_repeated)", f"{is_duplicate_key} AS shares_key")
    )


def get_included_entries(
    bronze: DataFrame, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Explode supporters, dropping rows with an excluded id or a null requester or assignee.

    Supporters are filtered after the explode, so a ticket supported only by excluded accounts is dropped
    entirely rather than treated as a ticket without supporters.
    """
    tickets = exclude_ids(
        bronze, ["solicitante_id", "responsavel_id"], rules.excluded_ids
    )
    entries = explode_supporters(tickets, rules.supporters)
    return exclude_ids_keep_null(entries, "id_pessoa_apoio", rules.excluded_ids)


def project_fact(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the silver columns from ticket data only, using the ticket's person names and null departments."""
    derived_columns = {
        schemas.FACT_KEY: labels.surrogate_key(schemas.TICKET_KEY, "id_pessoa_apoio"),
        "data_referencia": labels.reference_date(["resolvido", "aberto"], UNKNOWN_DATE),
        "assunto_id": parse_strict_integer("assunto_id"),
        "situacao_nome": labels.decode_status(
            "situacao", STATUS_LABELS, UNKNOWN_STATUS_LABEL
        ),
        "nome_apoio": "nome_pessoa_apoio",
        **{role.department: "STRING(NULL)" for role in ROLES.values()},
    }
    return entries.selectExpr(
        *build_select_list([*schemas.SILVER.names, *extra_columns], derived_columns)
    )


def get_person_references(
    tickets: DataFrame, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Return one ``(id_chamado, id_pessoa)`` row for each person referenced by a ticket's silver rows."""
    included = exclude_ids(
        tickets, ["solicitante_id", "responsavel_id"], rules.excluded_ids
    )
    supporter_ids = f"coalesce({parse_supporter_entries(rules.supporters)}.id_pessoa_apoio, array())"
    person_ids = f"array_compact(array_union(array(solicitante_id, responsavel_id), {supporter_ids}))"
    return included.selectExpr(
        schemas.TICKET_KEY, f"explode({person_ids}) AS id_pessoa"
    )


class AmbiguousPeople(NamedTuple):
    """Dimension ``rows`` with a duplicate person id, each with a ``row_id``; ``most`` is the maximum per person."""

    rows: DataFrame
    most: int


def find_ambiguous_people(people: DataFrame) -> AmbiguousPeople:
    """Find people with multiple dimension rows. Evaluated eagerly so it can run concurrently with the fact build."""
    duplicate_ids = (
        people.groupBy("id_pessoa")
        .agg(F.expr("count(*) AS n_rows"))
        .filter("n_rows > 1")
    )
    duplicates = lookup_join(
        people.select(*schemas.PEOPLE.names),
        duplicate_ids,
        ["id_pessoa"],
        schemas.PEOPLE.names,
        "inner",
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates.withColumn("row_id", F.monotonically_increasing_id()),
        "max(n_rows) AS most",
    )
    return AmbiguousPeople(duplicates, metrics["most"] or 1)


def build_quarantine_candidates(
    rejected: DataFrame, ambiguous: AmbiguousPeople
) -> DataFrame:
    """Expand rejected rows into one row per candidate, with all its quarantine ``reasons``.

    Each role lookup multiplies the rows, so they are repartitioned before each one when fan-out is high.
    """
    candidates = rejected.selectExpr(*schemas.SILVER.names, "withheld_for")
    id_columns = [schemas.FACT_KEY]
    for name, role in ROLES.items():
        if ambiguous.most > _LOW_FAN_OUT_THRESHOLD:
            candidates = candidates.repartition(
                get_salt_bucket_count(rejected.sparkSession), *id_columns
            )
        candidates = lookup_by_roles(
            candidates, {name: role.key}, ambiguous.rows, "id_pessoa", id_columns
        )
        id_columns = [*id_columns, f"{name}_row_id"]
    reasons_expr = f"array_compact(array(nullif(withheld_for, 'too_long'), IF({_EXCEEDS_MAX_LENGTH}, 'too_long', NULL)))"
    return _coalesce_person_columns(candidates, "withheld_for").selectExpr(
        "* EXCEPT (withheld_for)", f"{reasons_expr} AS reasons"
    )


def prefilter_people(
    tickets: DataFrame, people: DataFrame, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Return a superset of the people referenced by ``tickets``, so a small batch does not shuffle the whole dimension."""
    if fits_broadcast(people):
        return people
    return materialize(
        bloom_semi_join(
            people, get_person_references(tickets, rules), "xxhash64(id_pessoa)"
        )
    )


def _join_people(bronze: DataFrame, people: DataFrame, rules: SilverRules) -> DataFrame:
    """Join the projected facts to ``people``, adding its columns as ``<role>_<column>``.

    A dimension that is too large to broadcast is joined to just the ids, for all roles at once. The matches
    are attached to each ticket as a map before the explode, so the ticket's text is shuffled only once.
    """
    role_keys = {name: role.key for name, role in ROLES.items()}
    ticket_key = schemas.TICKET_KEY
    if fits_broadcast(people):
        return lookup_by_roles(
            project_fact(get_included_entries(bronze, rules), *_FLAG_COLUMNS),
            role_keys,
            people,
            "id_pessoa",
            [ticket_key],
        )
    sampled_refs = get_person_references(sample_for_planning(bronze), rules)
    value_columns = people.drop("id_pessoa").columns
    matched = lookup_join(
        get_person_references(bronze, rules),
        people,
        ["id_pessoa"],
        [ticket_key],
        "inner",
        key_source=sampled_refs,
    )
    people_by_id = F.map_from_entries(
        F.collect_set(F.struct("id_pessoa", F.struct(*value_columns)))
    )
    tickets = bronze.join(
        matched.groupBy(ticket_key).agg(people_by_id.alias("persons")).hint("merge"),
        ticket_key,
        "left",
    )
    lookup_exprs = [
        f"persons[{key}].{column} AS {name}_{column}"
        for name, key in role_keys.items()
        for column in value_columns
    ]
    return project_fact(
        get_included_entries(tickets, rules), *_FLAG_COLUMNS, "persons"
    ).selectExpr("*", *lookup_exprs)


def _coalesce_person_columns(facts: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the silver columns, preferring names and departments from the dimension over the row's own values."""
    overrides = {}
    for name, role in ROLES.items():
        name_expr = labels.canonical_name(f"{name}_nome_oficial", role.name)
        department_expr = labels.canonical_name(
            f"{name}_departamento_nome", role.department
        )
        if name == "supporter":
            overrides[role.name] = labels.guarded_fallback(
                role.key, name_expr, UNKNOWN_SUPPORTER_NAME
            )
            overrides[role.department] = labels.guarded_fallback(
                role.key, department_expr, UNKNOWN_SUPPORTER_DEPARTMENT
            )
        else:
            overrides[role.name] = name_expr
            overrides[role.department] = labels.default_label(
                department_expr, UNKNOWN_DEPARTMENT
            )
    return facts.selectExpr(
        *build_select_list(schemas.SILVER.names, overrides), *extra_exprs
    )


def _aggregate_per_person(people: DataFrame, rules: SilverRules) -> DataFrame:
    # Spark would push one of these filters into each role's lookup. Applying both here lets all lookups reuse one result.
    people = exclude_ids(people, ["id_pessoa"], rules.excluded_ids)
    people = exclude_ids_keep_null(people, "id_pessoa", rules.excluded_ids)
    return people.groupBy("id_pessoa").agg(
        F.expr("IF(count(*) = 1, min(nome_oficial), NULL) AS nome_oficial"),
        F.expr("IF(count(*) = 1, min(departamento_nome), NULL) AS departamento_nome"),
        F.expr("count(*) AS n_rows"),
    )
