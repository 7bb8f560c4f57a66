"""Repairing extracts that were loaded by position into shifted columns.

When a file carries one more field than the table it was loaded into, a
positional load puts each field one column too far to the left from the
first extra field on, and the last column receives the remaining fields
joined by commas.  ``realign_columns`` undoes that: it renames the shifted
columns back and splits the overflowed last column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Sale lines: the file's field order and the 21 columns it was loaded into.
POS_FILE_COLUMNS = [
    "transaction_id", "transaction_date", "store_id", "store_county", "store_format",
    "customer_id", "line_item_id", "product_id", "product_name", "category", "subcategory",
    "brand", "unit_price_kes", "quantity", "total_price_kes", "discount_kes", "final_price_kes",
    "payment_method", "staff_id", "shift", "data_source", "extracted_timestamp"]
POS_LOAD_COLUMNS = [
    "transaction_id", "transaction_date", "store_id", "store_county", "store_format",
    "customer_id", "line_item_id", "product_id", "category", "subcategory", "product_name",
    "unit_price_kes", "quantity", "total_price_kes", "discount_kes", "final_price_kes",
    "payment_method", "staff_id", "shift", "data_source", "extracted_timestamp"]

# Rival stores: 15 file fields (chain name third) loaded into 14 columns.
COMPETITOR_STORE_FILE_COLUMNS = [
    "store_id", "competitor_id", "competitor_name", "county", "town", "store_size_sqm",
    "store_format", "opening_date", "estimated_monthly_revenue_kes", "estimated_daily_customers",
    "location_score", "parking_available", "has_delivery", "last_verified", "data_source"]
COMPETITOR_STORE_LOAD_COLUMNS = [c for c in COMPETITOR_STORE_FILE_COLUMNS if c != "competitor_name"]

PRESETS = {
    "pos": (POS_FILE_COLUMNS, POS_LOAD_COLUMNS),
    "competitor_stores": (COMPETITOR_STORE_FILE_COLUMNS, COMPETITOR_STORE_LOAD_COLUMNS),
}


def realign_columns(df: DataFrame, file_columns: Sequence[str], load_columns: Sequence[str],
                    separator: str = ",") -> DataFrame:
    """Move positionally loaded fields back under their names.

    Field i of the file sits in load column i; the last load column holds
    the remaining fields joined by ``separator`` and is split back.  Empty
    pieces of the split become null, as empty fields of the file would.
    """
    n_load, n_file = len(load_columns), len(file_columns)
    if n_file < n_load:
        raise ValueError("the file has fewer fields than the load columns")
    out = [F.col(load_columns[i]).alias(file_columns[i]) for i in range(n_load - 1)]
    tail = F.split(F.col(load_columns[-1]), separator, n_file - n_load + 1)
    for j, name in enumerate(file_columns[n_load - 1:]):
        piece = F.get(tail, j)
        out.append(F.nullif(piece, F.lit("")).alias(name))
    return df.select(*out)


def realign_preset(df: DataFrame, table: str) -> DataFrame:
    """Realign a shifted ``pos`` or ``competitor_stores`` load, returning the file's column order."""
    file_columns, load_columns = PRESETS[table]
    return realign_columns(df, file_columns, load_columns)
