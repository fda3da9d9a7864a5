"""Test the people change feed. All person records are synthetic."""

import pytest

from tests.support import NOON, create_df, rows
from tests.test_bronze import inject_write_failure
from tests.test_silver import PEOPLE, make_ticket
from ticketlake import schemas
from ticketlake.functions.clock import DAY, MICROSECOND
from ticketlake.plans.people import (
    join_departments_as_of,
    build_department_history,
    sync_people,
)
from ticketlake.plans.silver import refresh_silver


def make_person_change(
    arrival_id: int,
    person_id: int | None,
    day_offset: int | None,
    department: str | None,
    is_deleted=False,
) -> tuple:
    return (
        arrival_id,
        NOON,
        person_id,
        None if day_offset is None else NOON + day_offset * DAY,
        is_deleted,
        "Changed",
        department,
    )


def test_sync_recovers_from_partial_failure_and_ignores_stale_changes(
    spark, warehouse, monkeypatch
):
    tickets_df = create_df(
        spark,
        schemas.BRONZE,
        [make_ticket(1, (30, "carla")), make_ticket(2, (31, "davi")), make_ticket(3)],
    )
    warehouse.people().replace(create_df(spark, schemas.PEOPLE, [*PEOPLE, PEOPLE[2]]))
    refresh_silver(tickets_df, warehouse.read("people"), warehouse)
    feed = [
        make_person_change(1, 30, 2, "New"),
        make_person_change(2, 30, 1, "Older"),
        make_person_change(3, 31, 0, "x", True),
        make_person_change(4, 10, None, "x"),
    ]
    feed = create_df(spark, schemas.PEOPLE_CHANGES, feed)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "merge", "silver")
        sync_people(feed, tickets_df, warehouse)
    report, changes_df = sync_people(feed, tickets_df, warehouse)
    assert rows(changes_df, "id_fato_chamado", "change_type") == [
        ("1-30", "insert"),
        ("2-31", "update"),
    ]
    assert report.tickets_rebuilt == 2 and warehouse.read("silver_quarantine").isEmpty()

    sync_people(
        create_df(
            spark, schemas.PEOPLE_CHANGES, [make_person_change(5, 30, 1, "Late")]
        ),
        tickets_df,
        warehouse,
    )
    assert rows(warehouse.read("people"), "id_pessoa", "departamento_nome") == [
        (10, "TI"),
        (20, None),
        (30, "New"),
    ]
    assert rows(warehouse.read("silver"), "nome_apoio") == [
        (None,),
        ("Changed",),
        ("davi",),
    ]
    assert rows(warehouse.read("unusable_people_changes"), "arrival_id") == [(4,)]


def test_validity_intervals_do_not_overlap_and_are_start_inclusive(large_spark):
    feed = [
        make_person_change(1, 10, 1, "Lost"),
        make_person_change(2, 10, 1, "B"),
        make_person_change(0, 10, 2, "Gone", True),
        make_person_change(3, 10, 3, "C"),
    ]
    people_df = create_df(
        large_spark, schemas.PEOPLE, [(10, "x", "Z"), (10, "x", "A"), (10, "x", None)]
    )
    history_df = build_department_history(
        people_df, create_df(large_spark, schemas.PEOPLE_CHANGES, feed)
    )
    boundaries = [None, NOON + DAY, NOON + 2 * DAY, NOON + 3 * DAY, None]
    expected = list(zip(boundaries, boundaries[1:], ["A", "B", None, "C"]))
    assert rows(history_df, "valid_from", "valid_to", "departamento_nome") == expected

    timestamps = [None, NOON + DAY - MICROSECOND, NOON + DAY, NOON + 2 * DAY]
    tickets_df = create_df(
        large_spark,
        schemas.BRONZE,
        [
            make_ticket(ticket_id, aberto=opened_at)
            for ticket_id, opened_at in enumerate(timestamps)
        ],
    )
    joined_df = join_departments_as_of(tickets_df, history_df).filter(
        "role = 'requester'"
    )
    assert rows(joined_df, "id_chamado", "department_then", "department_now") == [
        (ticket_id, department, "C")
        for ticket_id, department in enumerate(["A", "A", "B", None])
    ]
