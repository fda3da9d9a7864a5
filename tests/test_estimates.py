"""Test the accuracy of approximate reports against exact results."""

import bisect
import random
from collections import Counter
from datetime import timedelta

from tests.support import NOON, create_df, rows
from ticketlake import schemas
from ticketlake.audits.deliveries import FEED_KEYS, find_hot_keys
from ticketlake.reports import demand, service_levels


def test_active_requester_estimates_are_within_five_percent(spark):
    rng = random.Random(1)
    events = [
        (
            rng.choice(["3", None]),
            rng.choice([0, 1, 29, 30, 31, 90]),
            rng.randrange(9000),
        )
        for _ in range(20_000)
    ]
    tickets = [
        (department, NOON + timedelta(day), requester_id)
        for department, day, requester_id in events
    ]
    df = create_df(
        spark,
        "departamento_id string, aberto timestamp_ntz, solicitante_id long",
        [*tickets, ("3", None, 1), ("3", NOON, None)],
    )

    actual = rows(demand.active_requesters(demand.daily_requester_sketches(df)))
    assert len(actual) == 12
    for department, opened_date, n_tickets, *estimates in actual:
        end_day = (opened_date - NOON.date()).days
        assert n_tickets == sum(event[:2] == (department, end_day) for event in events)
        for estimate, start_day in zip(estimates, [end_day - 29, 0]):
            exact = len(
                {
                    requester_id
                    for d, day, requester_id in events
                    if d == department and start_day <= day <= end_day
                }
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_resolution_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(2)
    durations = [
        (rng.choice([1, 1, None]), int(rng.lognormvariate(9, 2))) for _ in range(20_000)
    ] + [(2, 0)]
    tickets = [
        (unit_id, NOON, NOON + timedelta(seconds=seconds))
        for unit_id, seconds in [*durations, (3, -1)]
    ]
    df = create_df(
        spark,
        "unidade_id long, aberto timestamp_ntz, resolvido timestamp_ntz",
        [*tickets, (3, NOON, None)],
    )

    actual = rows(service_levels.resolution_quantiles(df))
    assert [row[:2] for row in actual] == [
        (False, None),
        (False, 1),
        (False, 2),
        (True, None),
    ]
    for is_total, unit_id, n_tickets, *estimates in actual:
        group = sorted(seconds for u, seconds in durations if is_total or u == unit_id)
        assert n_tickets == len(group)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            ranks = range(
                bisect.bisect_left(group, estimate) + 1,
                bisect.bisect_right(group, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * n_tickets) <= 0.01 * n_tickets + 1
                for rank in ranks
            )


def test_hot_key_detection_has_no_false_negatives_or_positives(spark):
    total_rows = 50_000
    key_counts = {1: 15_000, 2: 500, 3: 249, None: 5000}
    ticket_ids = [
        *Counter(key_counts).elements(),
        *range(10, 10 + total_rows - sum(key_counts.values())),
    ]
    random.Random(3).shuffle(ticket_ids)
    df = create_df(
        spark,
        ", ".join(f"{name} long" for name in FEED_KEYS),
        [(ticket_id, i, None, 1) for i, ticket_id in enumerate(ticket_ids)],
    )

    actual = {
        (column, key): estimate for column, key, estimate in rows(find_hot_keys(df))
    }
    expected = {
        ("id_chamado", 1): 15_000,
        ("id_chamado", 2): 500,
        ("unidade_id", 1): total_rows,
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= 0.005 * total_rows
        for key, count in expected.items()
    )
    assert find_hot_keys(create_df(spark, schemas.TICKET_UPDATES, [])).isEmpty()
