"""Small synthetic input tables with hot keys, ties and edge-case values."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtide.schema import per_denomination
from cashtide.sources.tables import EXPORT_TYPES, SCHEMAS

HOT_ATM = 7
ATMS = [-3, 0, *range(1, 30), 2**62]
NULL_AND_NON_FINITE_VALUES = [None, float("nan"), float("inf"), float("-inf")]
INVALID_DATES = [
    None,
    "",
    "2026-02-30",
    "0000-01-01",
    "2026-3-04",
    " 2026-03-04",
    "2026-03-04\n",
    "2026-03-04 10:00",
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write the tables as Parquet. Orders are skewed: a third belong to one ATM, and half of those fall on one day."""
    rng = random.Random(5)

    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    def sample_atm_id() -> int:
        return HOT_ATM if rng.random() < 1 / 3 else rng.choice(ATMS)

    def make_order(index: int) -> dict:
        # The last few ATMs have one to five orders.
        atm_id = sample_atm_id() if index < 2_400 else 100 + int((index - 2_400) ** 0.5)
        day_offset = (
            150
            if atm_id == HOT_ATM and rng.random() < 0.5
            else rng.randrange(-10, 100 if atm_id == 9 else 375)
        )
        placed_at = datetime(2026, 1, 1) + timedelta(
            days=day_offset, hours=rng.choice([0, 0, 9, 23.99])
        )
        defaults_by_type = {
            "double": 0.25 * rng.randrange(-8, 8),
            "bigint": rng.randrange(-1, 3),
            "int": rng.randrange(2),
        }
        # Depending on the ATM, a cassette is absent, stuck or in use.
        cassette_balances = [
            0.0,
            42 + rng.choice([0, 2**-22]),
            *(rng.randrange(-4, 5_000) / 2 for _ in range(4)),
        ]
        balances = {
            name: maybe_replace(
                cassette_balances[(atm_id + i) % 6], *NULL_AND_NON_FINITE_VALUES
            )
            for i, name in enumerate(per_denomination("dc_soldesdujour"))
        }
        amount = 500_000.0 if atm_id == 4 else rng.randrange(400_000) / 4
        return {
            **{
                name: maybe_replace(defaults_by_type.get(data_type), None)
                for name, data_type in EXPORT_TYPES.items()
            },
            **balances,
            "row_no": 1_000 * index - 5_000,
            "dc_commande_id": maybe_replace(
                rng.randrange(-2_000, 20_000), None, 77, 77, 77
            ),
            "dc_automate_id": maybe_replace(atm_id, atm_id, None),
            "dc_date_cmd": maybe_replace(
                placed_at, None, datetime(1996, 2, 29), datetime(2038, 12, 31)
            ),
            "dc_type_cmd": rng.choice(["standard", ' é, "x"\\ ', "a\r\nb", "", None]),
            "dc_montant_cmd": maybe_replace(
                amount, 0.0, -0.25, 500_000.5, *NULL_AND_NON_FINITE_VALUES
            ),
            "dc_livraison_prev_date": maybe_replace(
                str(placed_at.date() + timedelta(days=rng.randrange(-1, 4))),
                *INVALID_DATES,
            ),
            "dc_chargement_prev_date": maybe_replace(
                str(placed_at.date()), *INVALID_DATES
            ),
            "dc_annule": maybe_replace(0, 1, 2, None),
            "exported_at": placed_at + timedelta(days=maybe_replace(1, 2, 40)),
        }

    def sample_date_near_new_year() -> date:
        return date(2027, 1, 1) + timedelta(days=rng.randrange(-2, 4))

    orders = [make_order(index) for index in range(2_409)]
    requests = [
        {
            "request_id": index,
            "atm_id": maybe_replace(sample_atm_id(), 100, 101, 555),
            "target_date": date(2026, 1, 1)
            + timedelta(
                days=maybe_replace(rng.randrange(140, 520), -400, 157, 364, 1_500)
            ),
            "horizon": maybe_replace(None, -1, 0, 1, 14, 15, 400),
        }
        for index in range(400)
    ]
    tables = {
        "cash_orders": orders,
        "atm_settings": [
            {
                "atm_id": atm_id,
                **{
                    name: maybe_replace(rng.choice([1, 1, 2]), None, -1, 0, 2**31 - 1)
                    for name in per_denomination("nb_cassettes")
                },
                "nb_conteneurs": rng.choice([None, -1, 0, 1, 2, 2**31 - 1]),
                "insurance_amount": rng.choice(
                    [
                        *NULL_AND_NON_FINITE_VALUES,
                        -1.0,
                        0.0,
                        0.5,
                        1_500.0,
                        152_449.02,
                        100_000.0,
                        1e300,
                    ]
                ),
                "mode_livraison": rng.choice(
                    [None, "", "axytrans", " AxyTrans\xa0\n", "axytrans bis"]
                ),
                "mode_chargement": rng.choice(
                    [None, "clic-clac", "\tCLIC-CLAC ", "clic clac", "complement"]
                ),
                "agency_key": rng.choice(
                    [None, "", " ", "north", "north", "north", "North", "south"]
                ),
            }
            for atm_id in [*ATMS[3:], 555]
        ],
        "pending_orders": [
            {
                "atm_id": sample_atm_id(),
                "loading_date": maybe_replace(sample_date_near_new_year(), None),
                **{
                    name: maybe_replace(
                        rng.randrange(-50, 900) / 2, *NULL_AND_NON_FINITE_VALUES
                    )
                    for name in per_denomination("pending")
                },
            }
            for _ in range(40)
        ],
        "delivery_rounds": [
            {
                "atm_id": sample_atm_id(),
                "round_date": maybe_replace(sample_date_near_new_year(), None),
                "round_id": 1,
            }
            for _ in range(200)
        ],
        "draft_orders": [
            {
                "draft_id": 5_000 - index,
                "atm_id": sample_atm_id(),
                "delivery_date": maybe_replace(date(2027, 1, 4), date(2027, 1, 5)),
                **{
                    name: maybe_replace(rng.randrange(note_limit), None, -5, 0)
                    for name in per_denomination("notes")
                },
                "committed_eur": maybe_replace(
                    rng.randrange(1_300_000) / 4, -1.0, *NULL_AND_NON_FINITE_VALUES
                ),
            }
            for index, note_limit in enumerate(
                rng.choices([1, 3, 20, 2_500], [1, 10, 10, 1], k=700)
            )
        ],
        "forecast_requests": requests + requests[:30] * 3,
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
