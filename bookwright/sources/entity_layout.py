"""Map the 47 tables of a table-per-entity replica to this project's raw tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DataType

from bookwright.functions.keys import COMPANY
from bookwright.functions.types import (
    BOOLEAN,
    MONEY,
    QUANTITY,
    RATE,
    TEXT,
    TIMESTAMP,
    get_column_types,
)
from bookwright.settings import DOCUMENT_TYPES, TAXABLE_TYPES, Settings
from bookwright.sources import raw_schemas
from bookwright.sources.raw_schemas import RAW_SCHEMAS, entity_column

# Replica IDs can be arbitrary strings and replica numbers are floats, so use the wider published types.
_WIDENED_TYPES = {
    raw_schemas.ID: TEXT,
    raw_schemas.RAW_MONEY: MONEY,
    raw_schemas.RAW_QUANTITY: QUANTITY,
    raw_schemas.RAW_RATE: RATE,
    raw_schemas.RAW_PERCENT: RATE,
}


@dataclass(frozen=True)
class Entity:
    """A replica table and its mapping to a raw table.

    Attributes:
        table: The target raw table, or None for a lookup-only entity.
        kind: The ``txn_type`` or ``party_type`` of its rows in the raw table.
        spelled: Maps raw column names to the entity's column names where they differ.
        links: The document types it can reference, each through a ``<type>_id`` column.
        more: Additional declared columns that are not in the raw table.
    """

    table: str | None
    kind: str | None = None
    spelled: Mapping[str, str] = field(default_factory=dict)
    links: tuple[str, ...] = ()
    more: Mapping[str, DataType] = field(default_factory=dict)

    @property
    def shared_columns(self) -> dict[str, DataType]:
        """The types of the pass-through columns, keyed by raw column name."""
        if self.table is None:
            return {}
        derived_columns = {
            COMPANY,
            entity_column(self.table),
            "billing_address",
            "linked_type",
            "linked_id",
        }
        raw_types = get_column_types(RAW_SCHEMAS[self.table])
        return {
            name: _WIDENED_TYPES.get(dtype, dtype)
            for name, dtype in raw_types.items()
            if name not in derived_columns
        }

    @property
    def columns(self) -> dict[str, DataType]:
        """The types of all declared columns, keyed by the entity's column names."""
        aliased_columns = {
            self.spelled.get(name, name): dtype
            for name, dtype in self.shared_columns.items()
        }
        link_columns = {f"{linked_type}_id": TEXT for linked_type in self.links}
        return {
            **aliased_columns,
            **link_columns,
            **self.more,
            "is_deleted": BOOLEAN,
            "synced_at": TIMESTAMP,
        }


# Columns that deviate from the naming convention of their entity family.
_HEADER_COLUMN_ALIASES = {
    "bill_payment": {"bank_account_id": "check_bank_account_id"},
    "credit_card_payment": {"total_amount": "amount"},
    "purchase_order": {"transaction_status": "status"},
    "transfer": {"total_amount": "amount"},
}
_PARTY_COLUMN_ALIASES = {
    "customer": {},
    "department": {"display_name": "name"},
    "vendor": {"website": "web_url"},
}
_KEYS = {
    "credit_card_payment_txn": "credit_card_payment_id",
    "refund_receipt": "refund_id",
}

# The document types that a document's lines can settle, and those that the document itself can link to.
_LINE_LINKS = {
    "bill_payment": ("bill", "vendor_credit", "journal_entry", "deposit"),
    "deposit": ("payment",),
    "payment": ("invoice", "credit_memo", "journal_entry", "deposit"),
}
_DOCUMENT_LINKS = {
    "bill": ("bill_payment",),
    "invoice": ("payment", "estimate"),
    "purchase_order": ("bill", "purchase", "vendor_credit"),
}
_ADDRESS_ID_COLUMNS = {
    "invoice": {"billing_address_id": TEXT},
    "vendor": {"billing_address_id": TEXT},
}


def key_name(entity: str) -> str:
    """Return the name of an entity's ``id`` column in its staged table and its line tables."""
    return _KEYS.get(entity, f"{entity}_id")


def _build_entities() -> dict[str, Entity]:
    entities = {
        "account": Entity("accounts", spelled={"account_id": "id"}),
        "address": Entity(
            None, more={"id": TEXT, **get_column_types(raw_schemas.ADDRESS)}
        ),
        "bundle": Entity(
            None, more={"id": TEXT, "fully_qualified_name": TEXT, "active": BOOLEAN}
        ),
        "bundle_item": Entity("bundle_items"),
        "invoice_line_bundle": Entity(
            "bundle_lines", spelled={"txn_id": "invoice_id", "line_index": "index"}
        ),
        "item": Entity("products", spelled={"item_id": "id", "item_type": "type"}),
        "tax_agency": Entity(None, more={"id": TEXT, "display_name": TEXT}),
        "tax_rate": Entity("tax_rates", spelled={"tax_rate_id": "id"}),
    }
    for party_type, party_aliases in _PARTY_COLUMN_ALIASES.items():
        aliases = {
            "party_id": "id",
            "parent_id": f"parent_{party_type}_id",
            **party_aliases,
        }
        entities[party_type] = Entity(
            "parties", party_type, aliases, more=_ADDRESS_ID_COLUMNS.get(party_type, {})
        )
    for txn_type in DOCUMENT_TYPES:
        header_entity = (
            "credit_card_payment_txn" if txn_type == "credit_card_payment" else txn_type
        )
        aliases = {"txn_id": "id", **_HEADER_COLUMN_ALIASES.get(txn_type, {})}
        entities[header_entity] = Entity(
            "txn_headers", txn_type, aliases, more=_ADDRESS_ID_COLUMNS.get(txn_type, {})
        )
        child_aliases = {"txn_id": f"{txn_type}_id", "line_index": "index"}
        if txn_type not in ("credit_card_payment", "transfer"):
            aliases = {**child_aliases, "txn_id": key_name(txn_type)}
            entities[f"{txn_type}_line"] = Entity(
                "txn_lines", txn_type, aliases, _LINE_LINKS.get(txn_type, ())
            )
        if txn_type in TAXABLE_TYPES:
            entities[f"{txn_type}_tax_line"] = Entity(
                "tax_lines", txn_type, child_aliases
            )
        if txn_type in _DOCUMENT_LINKS:
            entities[f"{txn_type}_linked_txn"] = Entity(
                "txn_links", txn_type, child_aliases, _DOCUMENT_LINKS[txn_type]
            )
    return dict(sorted(entities.items()))


ENTITIES = _build_entities()


def entities_in_use(settings: Settings) -> list[str]:
    """Return the names of the enabled entities."""
    enabled_by_entity = {
        "address": settings.addresses,
        "department": settings.departments,
        "tax_agency": settings.tax_agencies,
        "tax_rate": settings.tax_rates,
        **dict.fromkeys(
            ("bundle", "bundle_item", "invoice_line_bundle"), settings.bundles
        ),
        **{
            f"{txn_type}_tax_line": txn_type in settings.taxed_types
            for txn_type in TAXABLE_TYPES
        },
    }
    return [
        name
        for name, entity in ENTITIES.items()
        if enabled_by_entity.get(name, True)
        and (entity.kind not in DOCUMENT_TYPES or settings.enabled(entity.kind))
    ]
