"""Column names and types of the order table.

Balances and orders are measured in banknotes, and an order's value is the sum of note count times denomination.
Per-denomination quantities are stored as five columns suffixed with the denomination, written ``<c>`` in docstrings.
Business terms are French: *solde* is a balance, *DMQ* is consumption in notes, *K7 HS* is an out-of-service cassette.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cashtide.errors import SchemaError

# Euro denominations dispensed by the ATMs, in ascending order.
DENOMINATIONS = (5, 10, 20, 50, 100)


def per_denomination(prefix: str) -> list[str]:
    """Return the five column names ``<prefix>_5`` to ``<prefix>_100``."""
    return [f"{prefix}_{c}" for c in DENOMINATIONS]


class Field(NamedTuple):
    """An ingested column's standard name, source header in the ordering system, and data type after cleaning."""

    name: str
    header: str
    type: str

    @property
    def export_name(self) -> str:
        """The column name in Parquet exports: the header in lower case, without accents."""
        return self.header.lower().replace("é", "e")


# Columns loaded from the ordering system, in export order. The system's own order proposals are excluded to avoid
# target leakage.
FIELDS = (
    Field("order_id", "DC_Commande_Id", "bigint"),
    Field("atm_id", "DC_Automate_Id", "bigint"),
    Field("order_date", "DC_Date_Cmd", "date"),
    Field("order_type", "DC_Type_Cmd", "string"),
    Field("amount", "DC_Montant_Cmd", "double"),
    Field("delivery_date", "DC_Livraison_Prev_Date", "date"),
    Field("loading_date", "DC_Chargement_Prev_Date", "date"),
    *(
        Field(f"cassette_{slot}", f"DC_Cassette_{slot}", "bigint")
        for slot in range(1, 6)
    ),
    *(Field(f"ajustement_{c}", f"DC_Ajustement_{c}", "double") for c in DENOMINATIONS),
    *(Field(f"soldes_{c}", f"DC_SoldesDuJour_{c}", "double") for c in DENOMINATIONS),
    *(Field(f"k7hs_{c}", f"DC_K7HS_{c}", "int") for c in DENOMINATIONS),
    Field("volatilite_dmq", "DC_VolatiliteDmq", "double"),
    Field("dmq_forte_decroissance", "DC_DmqForteDecroissance", "int"),
    Field("dmq_forte_croissance", "DC_DmqForteCroissance", "int"),
    Field("annule", "DC_Annule", "int"),
    Field("charge", "DC_Chargé", "int"),
    Field("evenement_en_cours", "DC_EvenementEnCour", "int"),
    Field("risque_atm_vide", "DC_RisqueAutomateVide", "int"),
)

# Maps each accepted column alias to its standard name.
STANDARD_NAMES = {
    alias: field.name
    for field in FIELDS
    for alias in (field.name, field.header, field.export_name)
}

LOADED_COLUMNS = [field.name for field in FIELDS]
CLEAN_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FIELDS)
ORDER_KEYS = ["order_id", "atm_id", "order_date"]
REQUIRED_COLUMNS = [*ORDER_KEYS, "amount"]
CASSETTE_COLUMNS = [name for name in LOADED_COLUMNS if name.startswith("cassette_")]
BALANCE_COLUMNS = per_denomination("soldes")
CONSUMPTION_COLUMNS = per_denomination("dmq")
NOTE_COLUMNS = per_denomination("notes")

# Sort keys for an ATM's order history; the time of day is ignored.
HISTORY_SORT_KEYS = ["order_date", "order_id"]

# Export column that records the order in which rows arrived.
ARRIVAL_ORDER_COLUMN = "row_no"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
