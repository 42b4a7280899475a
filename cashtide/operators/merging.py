"""Join the separate header and detail exports into a single order export."""

from pyspark.sql import DataFrame

from cashtide.errors import JoinKeyError
from cashtide.schema import FIELDS, STANDARD_NAMES
from cashtide.sources.tables import EXPORT_TYPES

ORDER_KEY_WORDS = ("commande", "id")


def looks_like_order_key(column: str) -> bool:
    """Return whether a column name looks like an order identifier."""
    return all(word in column.lower() for word in ORDER_KEY_WORDS)


def resolve_join_key(
    headers: DataFrame, details: DataFrame, join_key: str | None = None
) -> str:
    """Validate and return ``join_key`` if given, otherwise infer it from the columns common to both exports."""
    common_cols = [name for name in headers.columns if name in details.columns]
    if not common_cols or (join_key is not None and join_key not in common_cols):
        raise JoinKeyError(
            f"the exports do not share {f'the column {join_key!r}' if join_key else 'any column'}"
        )
    return join_key or max(
        common_cols,
        key=lambda name: (
            STANDARD_NAMES.get(name) == "order_id",
            looks_like_order_key(name),
        ),
    )


def validate_unique_key(headers: DataFrame, join_key: str) -> None:
    """Raise :class:`JoinKeyError` on duplicate header keys, which would duplicate detail rows in the join."""
    duplicate = headers.groupBy(join_key).count().filter("count > 1").first()
    if duplicate is not None:
        raise JoinKeyError(
            f"header key {join_key} = {duplicate[0]!r} occurs {duplicate[1]} times"
        )


def merge_details(headers: DataFrame, details: DataFrame, join_key: str) -> DataFrame:
    """Left join headers to details, taking overlapping columns from the details.

    Implemented as an inner join plus an anti join, because Spark can split a skewed key in an inner join but not on
    the right side of a left join. Finding the unmatched headers requires only the distinct detail keys.
    """
    pruned_headers = headers.drop(
        *(name for name in details.columns if name != join_key)
    )
    unmatched_headers = pruned_headers.join(
        details.select(join_key).distinct(), join_key, "left_anti"
    )
    return pruned_headers.join(details, join_key).unionByName(
        unmatched_headers, allowMissingColumns=True
    )


def find_missing_columns(df: DataFrame) -> list[str]:
    """Return the export names of the schema fields that are not present in ``df`` under any alias."""
    present = {STANDARD_NAMES.get(name) for name in df.columns}
    return [field.export_name for field in FIELDS if field.name not in present]


def conform_to_export(df: DataFrame) -> DataFrame:
    """Project ``df`` to the export schema's exact column names, types and order, filling missing columns with null."""
    quoted_cols = {STANDARD_NAMES.get(name): f"`{name}`" for name in df.columns}
    source_exprs = {
        field.export_name: quoted_cols.get(field.name, "NULL") for field in FIELDS
    }
    return df.selectExpr(
        *(
            f"cast({source_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in EXPORT_TYPES.items()
        )
    )
