"""Generate a small synthetic dataset with nulls, ties, duplicates, skewed keys and malformed text."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, make_page
from ticketlake import schemas
from ticketlake.sources.tables import INPUT_SCHEMAS, table_path

# Midnight of 2018-11-04 did not exist in São Paulo (DST gap).
_BASE_TIMESTAMPS = [
    datetime(2018, 11, 3, 23),
    datetime(2024, 6, 28),
    *[datetime(2024, 12, 29)] * 3,
    datetime(2025, 1, 31),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=4),
    timedelta(hours=24),
    timedelta(hours=72),
    timedelta(days=7),
]
_PERSON_IDS = [7, 7, 7, 7, 7, 7, 0, 1, 41, *range(10, 19), 2**40]
_NAMES = [
    "Ana",
    "ana ",
    "ÁNA",
    "Ána",
    " Ana",
    "Ane",
    "Anna",
    "D'Avila",
    "Plantão: True, None",
    "",
    "Zé 😀",
    "x" * 256,
]
_WORDS = [
    "erro",
    "ERRO",
    "impressão",
    "impressao",
    "caixa",
    "rede",
    "loja",
    "senha",
    "nota",
]
_NUMBER_TEXTS = [
    "3",
    "3.0",
    " 4 ",
    "1e1",
    "25e-1",
    "+2",
    "",
    "NaN",
    "x",
    "99999999999999999999",
]
_TIME_TEXTS = [
    "2018-11-04T00:30:00-03:00",
    "2024-03-10 23:30:00.987Z",
    "2024-02-29",
    "2023-02-29",
    "10/03/2024",
    "",
]
_MALFORMED_LISTS = [
    "",
    "[]",
    " [ ] ",
    "null",
    '[{"id":1',
    '{"id":1,"pessoa":{"id":12}}',
    "[1] [2]",
    '[3,"a",[4]]',
]
_MALFORMED_PAGES = [
    None,
    "",
    "<html>",
    '{"data":[{"id":1}',
    '{"data":[{"id":1}]} x',
    '[{"data":[{"id":1}]}]',
]
_EMPTY_PAGES = [[], "{}", '{"data":null}', '{"data":{"id":1}}', '{"data":"[1]"}']
_JSON_NAMES = {
    name.lower(): name
    for name in """resolverPlanejado resolverEstipulado avaliacaoNota avaliacaoObservacao primeiraInteracao
                   ultimaAlteracao countInteracaoPublico countInteracaoInterno""".split()
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


class EdgeCaseTableGenerator(random.Random):
    """Generate tables from small value pools so that duplicates, ties and key collisions are common."""

    def tables(self) -> dict[str, list[dict]]:
        return {
            "bronze_tickets": [self._ticket(ticket_id) for ticket_id in range(-2, 300)],
            "people": [
                self._person(person_id)
                for person_id in [7, 0, *range(10, 17), 15, *[16] * 11, None, None]
            ],
            "ticket_pages": [
                page
                for sync_index in range(60)
                for page in self._sync(sync_index * 1000 - 5000)
            ],
            "raw_tickets": self._delivered(self._record() for _ in range(200)),
            "ticket_updates": self._delivered(
                ticket for _ in range(350) for ticket in self._repeated(self._ticket())
            ),
            "ticket_patches": self._delivered(self._patch() for _ in range(100)),
            "people_changes": self._delivered(self._change() for _ in range(80)),
        }

    def _maybe(self, *values):
        return None if self.random() < 0.12 else self.choice(values)

    def _repeated(self, row: dict) -> list[dict]:
        return [row] * self.choice([1, 1, 1, 3])

    def _ticket_id(self) -> int | None:
        return self._maybe(5, self.randrange(280, 320), self.randrange(280, 320))

    def _time(self, base_timestamp: datetime) -> datetime:
        return (
            base_timestamp
            + self.choice(_TIME_OFFSETS)
            + self.choice(_TIME_OFFSETS)
            + timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        )

    def _delivered(self, records) -> list[dict]:
        records = list(records)
        arrival_ids = self.sample(range(-50, 10 * len(records)), len(records))
        return [
            {
                **record,
                "arrival_id": arrival_id,
                "received_at": self._time(self.choice(_BASE_TIMESTAMPS)),
            }
            for record, arrival_id in zip(records, arrival_ids)
        ]

    def _person(self, person_id: int | None) -> dict:
        department = self._maybe(
            "TI", "ti", "RH", "", "y" * 256 if person_id == 16 else "RH"
        )
        return {
            "id_pessoa": person_id,
            "nome_oficial": self._maybe(*_NAMES[:-1]),
            "departamento_nome": department,
        }

    def _change(self) -> dict:
        person_id = self._maybe(7, 7, 7, 7, 1, 10, 12, 15, 17, 18)
        valid_from = self._maybe(self._time(self.choice(_BASE_TIMESTAMPS)))
        return self._person(person_id) | {
            "valid_from": valid_from,
            "removed": self._maybe(True, False, False),
        }

    def _named(self, ids: list) -> dict | None:
        return self._maybe({"id": self._maybe(*ids), "nome": self._maybe(*_NAMES)})

    def _supporters(self, ids: list) -> list:
        size = self.choice([0, 1, 2, 4, 20])
        return [
            self._maybe(
                {"pessoa": self._named(ids), "externo": self._maybe(True, False)}
            )
            for _ in range(size)
        ]

    def _tags(self, ids: list) -> list:
        return [self._named(ids) for _ in range(self.randrange(5))]

    def _list_text(self, items: list) -> str | None:
        items = items + self.choice([[], [], [], [5], ["text"], [{"pessoa": 3}], [{}]])
        return self._maybe(
            json.dumps(items),
            json.dumps(items, ensure_ascii=False),
            repr(items),
            self.choice(_MALFORMED_LISTS),
        )

    def _ticket(self, ticket_id: int | None = None) -> dict:
        base_timestamp = self.choice(_BASE_TIMESTAMPS)
        values_by_type = {
            schemas.TEXT: _NAMES,
            schemas.INT: [0, 1, 2, 2, 3, 4, 5, 6],
            schemas.LONG: _PERSON_IDS,
        }
        row = {
            field.name: self._maybe(
                *values_by_type.get(field.dataType, [self._time(base_timestamp)])
            )
            for field in schemas.BRONZE
        }
        return row | {
            "id_chamado": self._ticket_id() if ticket_id is None else ticket_id,
            "titulo": self._maybe(" - ".join(self.sample(_WORDS, self.randrange(8)))),
            "apoio": self._list_text(self._supporters([*_PERSON_IDS, "12", "x", 1.5])),
            "etiqueta": self._list_text(self._tags([1, 2, 3, "3", 4, "x"])),
            "avaliacaonota": self._maybe(
                "1", "2.0", "4", "5.0", "4.5", "5\n", "", "10"
            ),
            "unidade_id": self._maybe(1, 1, 2),
            "departamento_id": self._maybe("3", "03", "5"),
            "assunto_id": self._maybe("80", "80", "080", "81", "x"),
            "tipo_origem": self._maybe(*["HELPDESK"] * 20, "o" * 101),
        }

    def _patch(self) -> dict:
        return self._ticket() | {
            "avaliacaonota": self._maybe(4.0, 4.5, 10.0, float("nan"))
        }

    def _record(self, force_valid: bool = False) -> dict:
        record = {name: self._maybe(*_NUMBER_TEXTS) for name in schemas.TICKET.names}
        record |= {
            field.name: self._maybe(*_TIME_TEXTS)
            for field in schemas.BRONZE
            if field.dataType == schemas.TIME
        }
        record |= {
            name: self._named(_NUMBER_TEXTS) for name in schemas.TICKET.names[-5:]
        }
        record |= {
            "id": self.choice(["5", "5.0", str(self.randrange(290, 310))]),
            "titulo": self._maybe(*_NAMES, '{"looks":"like JSON"}'),
            "apoio": self._maybe(self._supporters(_PERSON_IDS)),
            "etiqueta": self._maybe(self._tags([1, 2])),
        }
        invalid_overrides = [
            {"id": None},
            {"id": "draft", "tipo": "2147483648"},
            {"avaliacaoobservacao": "é" * 32768},
        ]
        return (
            record
            if force_valid or self.random() < 0.9
            else record | self.choice(invalid_overrides)
        )

    def _sync(self, sync_id: int) -> list[dict]:
        missing_fields = self.sample(schemas.TICKET.names[1:], self.choice([0, 3, 18]))
        filters = self.choice([None, "situacao=4", "situacao=5"])
        force_valid = self.random() < 0.7

        def make_api_record() -> dict:
            record = self._record(force_valid) | self.choice(
                [
                    {},
                    {},
                    {"canal": {"a": {"b": None}, "c": {}}},
                    {"unidade": {"id": 2.0}},
                ]
            )
            return {
                _JSON_NAMES.get(name, name): value
                for name, value in record.items()
                if name not in missing_fields
            }

        n_pages = 40 if sync_id == 0 else self.randrange(1, 5)
        pages = []
        for page_no in range(n_pages):
            body = [make_api_record() for _ in range(self.randrange(1, 4))]
            status = 200
            if page_no == n_pages - 1:
                body = self.choice(_EMPTY_PAGES)
            elif self.random() < 0.8 / n_pages:
                body, status = self.choice(
                    [
                        (self.choice(_MALFORMED_PAGES), 200),
                        (body, 500),
                        (body, None),
                        ([], 200),
                    ]
                )
            pages += self._repeated(
                make_page(sync_id, page_no, body, status, filters)
            ) * (self.random() > 0.2 / n_pages)
        pages += [make_page(sync_id, -1, [make_api_record()], filters=filters)] * (
            self.random() < 0.1
        )
        return self.sample(pages, len(pages))
