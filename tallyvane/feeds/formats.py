"""Feed definitions for the data service: payload structure, field mappings and known errors."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

# Maps the service's "no data" error messages to rejection reasons.
NO_DATA_ERRORS = {
    "specified statement was not found for company": "statement_not_found",
    "no share price data found for company": "no_price_data",
    "no share classes found for company": "no_share_classes",
}

# Balance sheet, income statement and cash flow.
STATEMENT_TYPES = ("bs", "pl", "cf")

_VALIDATION_COLUMNS = ("record", "record_pos", "reason", "raw")


class Field(NamedTuple):
    """Mapping from a payload key to an output column."""

    key: str
    column: str
    data_type: str = "string"
    required: bool = False


@dataclass(frozen=True)
class Feed:
    """Schema and validation rules for one response type.

    Attributes:
        records_key: the key holding the records array, unless the body itself is the array.
        identified_by: for single-record bodies, the keys of which at least one must be non-null.
        strict: if True, an unparseable optional field rejects its record; otherwise it is null.
        request_fault: SQL expression returning a rejection reason when the response is well formed
            but its request is invalid.
    """

    name: str
    fields: tuple[Field, ...]
    records_key: str | None = None
    identified_by: tuple[str, ...] = ()
    strict: bool = True
    request_fault: str = "null"

    @property
    def table(self) -> str:
        """The name of the feed's landing table."""
        return f"{self.name}_responses"

    @property
    def is_one_record(self) -> bool:
        """Whether the body is a single record rather than an array of records."""
        return bool(self.identified_by)

    @property
    def keys(self) -> list[str]:
        """The payload key of each field."""
        return [field.key for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The output column name of each field."""
        return [field.column for field in self.fields]

    def carrying(self, keys: Sequence[str], beside: Sequence[str]) -> "Feed":
        """Return a copy with ``keys`` added as string fields, raising on column name collisions."""
        extra_fields = [Field(key, column=re.sub(r"\W", "_", key)) for key in keys]
        reserved = {*beside, *self.columns, *_VALIDATION_COLUMNS}
        if collisions := [
            field.column for field in extra_fields if field.column.lower() in reserved
        ]:
            raise ValueError(
                f"extra fields need columns of their own, not {collisions}"
            )
        return replace(self, fields=(*self.fields, *extra_fields))


CATALOG = Feed(
    "catalog",
    fields=(
        Field("simId", "company_id", "bigint", required=True),
        Field("ticker", "ticker"),
        Field("name", "company_name"),
    ),
)

PROFILE = Feed(
    "profile",
    fields=(
        Field("ticker", "ticker"),
        Field("name", "company_name"),
        Field("sectorName", "sector_name"),
        Field("fyearEnd", "fyear_end", "int"),
        Field("employees", "employees", "bigint"),
    ),
    identified_by=("simId", "ticker", "name"),
    strict=False,
)

STATEMENT = Feed(
    "statement",
    records_key="values",
    fields=(
        Field("tid", "tid", "bigint", required=True),
        Field("standardisedName", "standardised_name"),
        Field("itemUid", "item_uid", "bigint"),
        Field("parentTid", "parent_tid", "bigint"),
        Field("displayLevel", "display_level", "int"),
        Field("checkPossible", "check_possible"),
        Field("valueAssigned", "value_assigned", "bigint"),
        Field("valueCalculated", "value_calculated", "bigint"),
        Field("valueChosen", "value_chosen", "bigint"),
    ),
    request_fault=f"if(statement_type in {STATEMENT_TYPES}, null, 'unknown_statement_type')",
)

PRICE = Feed(
    "price",
    records_key="priceData",
    fields=(
        Field("date", "price_date", "date", required=True),
        Field("closeAdj", "close_adj", "double"),
        Field("splitCoef", "split_coef", "double"),
    ),
)

FEEDS = (CATALOG, PROFILE, STATEMENT, PRICE)
