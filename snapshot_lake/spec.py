"""Names and layout shared by every stage of the lake."""

from __future__ import annotations

# The sixteen declared fields of a listing record, in their published order.
DECLARED_COLUMNS: tuple[str, ...] = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
)

ID_COLUMN = "id"
DAY_COLUMN = "process_date"

# Fields that describe a listing besides its id (a "version" of the listing).
VERSION_COLUMNS: tuple[str, ...] = tuple(c for c in DECLARED_COLUMNS if c != ID_COLUMN)

# Location keys, in the order silver is partitioned below the day.
LOCATION_KEYS: tuple[str, ...] = ("country", "state", "city")
TYPE_KEYS: tuple[str, ...] = ("brewery_type",)
SILVER_PARTITIONS: tuple[str, ...] = (DAY_COLUMN, *LOCATION_KEYS)

COUNT_COLUMN = "listing_count"
SUCCESS = "success"
FAILED_STATES: tuple[str, ...] = ("failed", "upstream_failed")
