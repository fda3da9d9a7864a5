"""Parse the supporter and tag lists that bronze stores as JSON or legacy-format text.

Bronze has one row per ticket and each list fits in a text column, so every list is processed
within its row. No shuffle is needed.
"""

import dataclasses

from pyspark.sql import DataFrame

from ticketlake import schemas
from ticketlake.functions import json_text
from ticketlake.functions.coerce import parse_strict_integer
from ticketlake.functions.columns import Sql, let, quote
from ticketlake.functions.text import fold_case_and_accents
from ticketlake.schemas import TICKET_KEY
from ticketlake.warehouse import Warehouse

_ID_NAME_SCHEMA = schemas.struct(id=schemas.TEXT, nome=schemas.TEXT)


@dataclasses.dataclass(frozen=True)
class SupporterFormat:
    """Parsing options for supporter lists. They reproduce a SQL loader's behavior so outputs can be compared.

    ``person_key`` is the element field that holds the person. ``literal_repair`` converts legacy text using
    naive string replacement. ``collated`` ignores case, accents and trailing spaces in names.
    """

    person_key: str = "pessoa"
    literal_repair: bool = False
    collated: bool = False


def parse_supporter_entries(
    supporter_format: SupporterFormat = SupporterFormat(),
) -> Sql:
    """Return SQL that parses ``apoio`` into ``(id_pessoa_apoio, nome_pessoa_apoio)`` entries, or null if malformed."""
    element_schema = schemas.struct(**{supporter_format.person_key: _ID_NAME_SCHEMA})
    if supporter_format.literal_repair:
        elements = json_text.parse_objects(
            json_text.apply_literal_replacements("apoio"), element_schema
        )
    else:
        elements = json_text.parse_legacy_objects("apoio", element_schema)
    person_field = f"element.{quote(supporter_format.person_key)}"
    entry = f"struct({parse_strict_integer(f'{person_field}.id')} AS id_pessoa_apoio, {person_field}.nome AS nome_pessoa_apoio)"
    return f"transform({elements}, element -> {entry})"


def distinct_supporters(supporter_format: SupporterFormat = SupporterFormat()) -> Sql:
    """Return SQL for the distinct entries of ``apoio``.

    With ``collated``, deduplicate by id and normalized name, keeping the lexicographically smallest
    spelling and counting the variants in ``n_spellings``.
    """
    entries = f"array_distinct({parse_supporter_entries(supporter_format)})"
    if not supporter_format.collated:
        return entries
    dedup_key = f"struct(entry.id_pessoa_apoio AS id, {fold_case_and_accents('rtrim(entry.nome_pessoa_apoio)')} AS folded)"
    spellings = f"transform({entries}, entry -> struct({dedup_key} AS person, entry.nome_pessoa_apoio AS name))"
    merged_entry = let(
        "names",
        "filter(spellings, spelling -> spelling.person = person).name",
        """struct(person.id AS id_pessoa_apoio, array_min(names) AS nome_pessoa_apoio,
                  BIGINT(size(names)) AS n_spellings)""",
    )
    return let(
        "spellings",
        spellings,
        f"transform(array_distinct(spellings.person), person -> {merged_entry})",
    )


def build_ticket_supporters(
    bronze: DataFrame, supporter_format: SupporterFormat = SupporterFormat()
) -> DataFrame:
    """Return one row per ticket and distinct supporter entry. A ticket with none gets one row with a null supporter."""
    entries = bronze.selectExpr(
        TICKET_KEY, f"inline_outer({distinct_supporters(supporter_format)})"
    )
    return entries.fillna(1, ["n_spellings"]) if supporter_format.collated else entries


def distinct_tags() -> Sql:
    """Return SQL for the first occurrence of each tag id in ``etiqueta``, as ``(tag_id, tag_name, pos)``."""
    tag = f"struct({parse_strict_integer('element.id')} AS tag_id, element.nome AS tag_name, pos AS pos)"
    tags = f"transform({json_text.parse_legacy_objects('etiqueta', _ID_NAME_SCHEMA)}, (element, pos) -> {tag})"
    return let(
        "tags",
        tags,
        "filter(tags, tag -> array_position(tags.tag_id, tag.tag_id) = tag.pos + 1)",
    )


def build_ticket_tags(bronze: DataFrame) -> DataFrame:
    """Build the ticket-to-tag bridge table. Tickets without a parseable tag produce no rows."""
    return bronze.selectExpr(TICKET_KEY, f"inline({distinct_tags()})")


def repair_supporter_text(bronze: DataFrame) -> DataFrame:
    """Return each ticket's ``list_format``, its list as valid JSON, and the result of naive string replacement."""
    return (
        bronze.selectExpr("*", f"{json_text.is_json_array('apoio')} AS is_json")
        .selectExpr(
            "*",
            f"IF(is_json, apoio, {json_text.legacy_to_json('apoio')}) AS apoio_json",
        )
        .selectExpr(
            TICKET_KEY,
            """CASE WHEN apoio IS NULL OR apoio = '' THEN 'absent'
                    WHEN is_json THEN 'json'
                    WHEN apoio_json IS NOT NULL THEN 'legacy'
                    ELSE 'unreadable' END AS list_format""",
            "apoio_json",
            f"{json_text.apply_literal_replacements('apoio')} AS literal_text",
            "IF(apoio_json IS NULL, nullif(apoio, ''), NULL) AS unreadable_text",
        )
    )


def migrate_supporter_text(bronze: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the repaired lists, and save the original text of unparseable ones to ``unreadable_lists``."""
    repaired = warehouse.store("supporter_lists", repair_supporter_text(bronze))
    unparseable = repaired.filter("unreadable_text IS NOT NULL").selectExpr(
        TICKET_KEY, "unreadable_text AS apoio"
    )
    warehouse.store("unreadable_lists", unparseable)
    return repaired.drop("unreadable_text")
