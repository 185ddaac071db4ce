"""Snapshot model definitions: the schema, primary key and foreign keys of each typed daily table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from daybook.columns import AS_OF_DATE, DELIVERY_ORDER, INGESTED_AT, LOAD_ORDER, ORIGIN
from daybook.functions import vendor
from daybook.functions.notations import code_lookup, delimited_part
from daybook.functions.vendor import (
    ACCOUNT,
    CURRENCY,
    CUSIP,
    FLAG,
    INTEGER,
    NUMBER,
    SHORT_DATE,
    STATUS,
    TEXT,
)
from daybook.operators.casting import Field, fields
from daybook.sources.specs import ForeignKey


@dataclass(frozen=True)
class SnapshotModel:
    """Defines how a bronze table is transformed into a typed table with one row per ``key`` and day.

    ``fields`` returns the column definitions for a given current date. Daily snapshots are dated by their
    as-of date, and event tables by their own ``day_column``. Set ``reads_all_loads`` for events that may
    arrive arbitrarily late. Deduplication keeps the version of each record that sorts last by ``order``,
    along with the audit columns listed in ``stamps``.
    """

    source: str
    key: tuple[str, ...]
    fields: Callable[[date], Sequence[Field]]
    foreign_keys: tuple[ForeignKey, ...] = ()
    day_column: str = AS_OF_DATE
    reads_all_loads: bool = False
    order: tuple[str, ...] = LOAD_ORDER
    stamps: tuple[str, ...] = (INGESTED_AT, AS_OF_DATE)

    @property
    def name(self) -> str:
        return f"{self.source}_snapshot"

    @property
    def table(self) -> str:
        return f"silver.{self.name}"

    @property
    def quarantine(self) -> str:
        return f"quarantine.{self.name}"

    @property
    def out_of_period(self) -> str:
        return f"quarantine.{self.name}_out_of_period"

    @property
    def grain(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.key, self.day_column)))

    @property
    def carried(self) -> tuple[str, ...]:
        """The metadata columns retained on typed rows."""
        return tuple(dict.fromkeys((*self.stamps, *self.order)))

    def with_origin(self, df: DataFrame) -> DataFrame:
        """Prepare typed rows for storage by nesting the ``order`` columns not in ``stamps`` under ``ORIGIN``."""
        origin_columns = [name for name in self.order if name not in self.stamps]
        return df.selectExpr(
            "*", f"struct({', '.join(origin_columns)}) AS {ORIGIN}"
        ).drop(*origin_columns)


def _client_fields(today: date) -> list[Field]:
    short_date, long_date = vendor.past_date_parsers(today)
    return [
        Field("client_code", INTEGER),
        *fields(TEXT, "client_id", "status_code"),
        Field("status", STATUS, "status_code"),
        Field("ia_code"),
        Field("recipient_type_code", INTEGER),
        Field(
            "recipient_type",
            code_lookup(INTEGER, vendor.RECIPIENT_TYPES),
            "recipient_type_code",
        ),
        *fields(TEXT, "first_name", "last_name", "residence_code", "employee_code"),
        Field("is_employee", code_lookup(TEXT, vendor.EMPLOYEE_TYPES), "employee_code"),
        *fields(TEXT, "monitor_code", "citizenship"),
        Field("is_us_person", FLAG),
        *fields(long_date, "birth_date", "deceased_date"),
        *fields(
            TEXT,
            "sin",
            "ssn",
            "corporate_id_type",
            "corporate_id",
            "spouse_name",
            "spouse_sin",
        ),
        Field("spouse_birth_date", long_date),
        Field("nrt_code", INTEGER),
        Field("nrt", code_lookup(INTEGER, vendor.NON_RESIDENT_TAX), "nrt_code"),
        Field("household_id", INTEGER),
        Field("verification_id"),
        Field("consolidate", FLAG),
        Field("branch_code"),
        *fields(short_date, "open_date", "close_date"),
        Field("is_dormant", FLAG),
    ]


def _account_fields(today: date) -> list[Field]:
    short_date, long_date = vendor.past_date_parsers(today)
    portfolio_type = code_lookup(TEXT, vendor.PORTFOLIO_TYPES)
    return [
        Field("account_number", ACCOUNT),
        Field("client_code", INTEGER),
        *fields(TEXT, "ia_code", "short_name"),
        Field("status", STATUS),
        Field("account_type_code", delimited_part(1, INTEGER), "account_type"),
        Field(
            "account_type",
            code_lookup(delimited_part(1, INTEGER), vendor.ACCOUNT_TYPES),
        ),
        Field("sub_type_code", delimited_part(1), "sub_type"),
        Field("sub_type", delimited_part(2), on_null="default", default="Cash"),
        Field("portfolio_type_code"),
        Field(
            "portfolio_type",
            portfolio_type,
            "portfolio_type_code",
            on_null="default",
            default="Commission",
        ),
        Field("minimum_commission_check", FLAG),
        *fields(
            TEXT, "commission_type_code", "credit_interest_code", "debit_interest_code"
        ),
        Field("is_discretionary", FLAG),
        Field("option_approval_level_code", INTEGER, on_null="default", default=0),
        Field("consolidation_level", INTEGER),
        Field("is_allowed_to_trade", FLAG),
        Field("class_code"),
        Field("residence_code", delimited_part(1)),
        Field("residence", delimited_part(2), "residence_code"),
        Field("currency", CURRENCY),
        *fields(
            vendor.CR_IS_POSITIVE,
            "settlement_date_cash_balance",
            "trade_date_cash_balance",
        ),
        Field("market_value_amount", vendor.CR_IS_NEGATIVE),
        Field("equity_amount", vendor.LEADING_CR_IS_NEGATIVE),
        *fields(vendor.CR_IS_NEGATIVE, "loan_value_amount", "buying_power_amount"),
        *fields(short_date, "opened_date", "closed_date"),
        Field("inception_date_override", long_date),
        *fields(
            short_date,
            "crm2_inception_date",
            "last_activity_date",
            "last_interest_date",
            "last_roi_date",
        ),
        *fields(short_date, "last_statement_date", "last_seg_date", "last_trade_date"),
        Field("use_spouses_birthdate"),
        Field("open_items", FLAG),
        Field("closed_reason"),
        Field("check_credit", FLAG),
    ]


def _address_fields(today: date) -> list[Field]:
    return [
        *fields(INTEGER, "client_code", "sequence_number"),
        Field("account_number", ACCOUNT),
        *fields(FLAG, "is_structured", "is_civic"),
        *fields(
            TEXT,
            "unit_number",
            "unit_type",
            "civic_number",
            "street",
            "street_type",
            "direction",
        ),
        *fields(TEXT, "city", "province", "postal_code", "country"),
        *fields(
            TEXT,
            "mail_mode",
            "mail_box",
            "mail_id",
            "mail_station",
            "station_name",
            "station_type",
        ),
        *(Field(f"line_{number}") for number in range(1, 9)),
    ]


def _party_fields(today: date) -> list[Field]:
    short_date, long_date = vendor.past_date_parsers(today)
    return [
        *fields(INTEGER, "client_code", "sequence_number"),
        Field("title"),
        Field("address_number", INTEGER),
        *fields(
            TEXT,
            "first_name",
            "last_name",
            "citizenship",
            "residence_code",
            "recipient_code",
            "uci",
        ),
        Field("uci_percentage", NUMBER),
        Field("birth_date", long_date),
        *fields(TEXT, "sin", "ssn", "foreign_taxpayer_id", "us_taxpayer_id_type"),
        Field("has_w9_on_file", FLAG, "w9_on_file"),
        Field("w9_received_date", short_date, "w9_date_received"),
        Field("limitation_of_benefits", vendor.UPPER_TEXT),
        Field("status", STATUS, "record_status"),
    ]


def _kyc_fields(today: date) -> list[Field]:
    short_date, _ = vendor.past_date_parsers(today)
    return [
        Field("client_code", INTEGER),
        Field("date_met", short_date),
        *fields(NUMBER, "income", "net_worth", "fixed_assets"),
    ]


def _restriction_fields(today: date) -> list[Field]:
    short_date, _ = vendor.past_date_parsers(today)
    effect = code_lookup(TEXT, vendor.RESTRICTION_EFFECTS)
    activities = (
        "buy",
        "sell",
        "credit",
        "debit",
        "switch",
        "transfer_in",
        "transfer_out",
    )
    return [
        Field("client_code", INTEGER),
        Field("account_number", ACCOUNT),
        Field("security_class_code"),
        Field("last_date", short_date),
        Field("restriction_code", INTEGER),
        *(
            Field(f"{activity}_effect", effect, f"{activity}_effect_code")
            for activity in activities
        ),
    ]


def _security_fields(today: date) -> list[Field]:
    return [
        Field("cusip", CUSIP),
        Field("market_code", TEXT, "market"),
        Field("status_code", TEXT, "status"),
        *fields(TEXT, "security_class_code", "security_name", "isin"),
        Field("currency_code", CURRENCY, "currency"),
        Field("is_able_to_trade", FLAG),
        *fields(TEXT, "call_put_indicator", "primary_symbol"),
        Field("underlying_cusip", CUSIP),
        Field("underlying_symbol"),
        Field("strike_price", NUMBER),
        # Bonds can expire decades in the future, so this date is never shifted back a century.
        Field("expiry_date", vendor.LONG_DATE),
        Field("incorporation_country_code"),
        Field("is_us_eci", FLAG),
        *fields(NUMBER, "price_factor", "ask_price", "bid_price", "last_trade_price"),
        *fields(FLAG, "is_cds_eligible", "is_convertible"),
        *fields(TEXT, "price_status_code", "price_source"),
        *(
            Field(f"loan_value_{side}_{tier}", NUMBER)
            for side in ("long", "short")
            for tier in (1, 2, 3)
        ),
        *fields(FLAG, "has_manual_price", "has_reduced_margin", "trades_options"),
        Field("comment"),
    ]


def _position_fields(today: date) -> list[Field]:
    quantity_types = (
        "current",
        "safekeeping",
        "segregated",
        "pending",
        "client_name",
        "memo",
    )
    return [
        Field("account_number", ACCOUNT),
        Field("cusip", CUSIP),
        *(
            Field(f"{quantity_type}_quantity", vendor.MINUS_IS_NEGATIVE)
            for quantity_type in quantity_types
        ),
        Field("cost", vendor.CR_IS_POSITIVE),
    ]


def _trade_fields(today: date) -> list[Field]:
    return [
        Field("trade_number", INTEGER),
        *fields(ACCOUNT, "account_number", "other_side_account_number"),
        Field("cusip", CUSIP),
        Field("process_date", SHORT_DATE),
        Field("quantity", NUMBER),
    ]


def _detailed_trade_fields(today: date) -> list[Field]:
    """Return the trade fields plus unvalidated extras, which become null on a failed cast without rejecting the row."""
    return [
        *_trade_fields(today),
        *fields(TEXT, "action", "reference_number"),
        Field("cancel_number", replace(INTEGER, expects=None)),
        Field("cancel_date", replace(SHORT_DATE, expects=None)),
    ]


def _transaction_fields(today: date) -> list[Field]:
    return [
        Field("cusip", CUSIP),
        Field("account_number", ACCOUNT),
        Field("process_date", SHORT_DATE),
        *fields(INTEGER, "sequencer", "time_sequencer"),
        Field("currency", CURRENCY),
        Field("cash_amount", vendor.CR_IS_POSITIVE),
        Field("exchange_rate", NUMBER),
        *fields(TEXT, "ia_code", "description", "journal_reference_number"),
        Field("quantity", vendor.MINUS_IS_POSITIVE),
        *fields(SHORT_DATE, "settlement_date", "trade_date"),
        Field("is_cancelled", FLAG, "transaction_cancelled"),
        Field("cost", NUMBER),
        Field("transaction_code", delimited_part(1)),
        Field("transaction_code_label", delimited_part(2), "transaction_code"),
    ]


def _tax_residence_fields(today: date) -> list[Field]:
    return [
        *fields(
            INTEGER,
            "client_code",
            "associated_party_sequence_number",
            "sequence_number",
        ),
        *fields(
            TEXT,
            "certification_status",
            "citizenship",
            "tax_jurisdiction",
            "foreign_taxpayer_id",
        ),
    ]


ENTRY_KEY = (
    "process_date",
    "account_number",
    "journal_reference_number",
    "cusip",
    "sequencer",
    "time_sequencer",
)

_CLIENT_FK = ForeignKey(("client_code",), "clients")
_ACCOUNT_FK = ForeignKey(("account_number",), "accounts")
_OTHER_SIDE_FK = ForeignKey(
    ("other_side_account_number",), "accounts", ("account_number",)
)
_SECURITY_FK = ForeignKey(("cusip",), "securities")
_PARTY_FK = ForeignKey(
    ("client_code", "associated_party_sequence_number"),
    "associated_parties",
    ("client_code", "sequence_number"),
)

CLIENTS = SnapshotModel("clients", ("client_code",), _client_fields)
ACCOUNTS = SnapshotModel(
    "accounts", ("account_number",), _account_fields, (_CLIENT_FK,)
)
ADDRESSES = SnapshotModel(
    "addresses",
    ("client_code", "account_number", "sequence_number"),
    _address_fields,
    (_CLIENT_FK, _ACCOUNT_FK),
)
PARTIES = SnapshotModel(
    "associated_parties",
    ("client_code", "sequence_number"),
    _party_fields,
    (_CLIENT_FK,),
)
KYC = SnapshotModel("kyc_information", ("client_code",), _kyc_fields, (_CLIENT_FK,))
RESTRICTIONS = SnapshotModel(
    "restrictions",
    ("client_code", "account_number", "security_class_code", "restriction_code"),
    _restriction_fields,
    (_CLIENT_FK, _ACCOUNT_FK),
)
SECURITIES = SnapshotModel("securities", ("cusip",), _security_fields)
POSITIONS = SnapshotModel(
    "positions",
    ("account_number", "cusip"),
    _position_fields,
    (_ACCOUNT_FK, _SECURITY_FK),
)
TRADES = SnapshotModel(
    "trades",
    ("trade_number", "process_date"),
    _trade_fields,
    (_ACCOUNT_FK, _OTHER_SIDE_FK, _SECURITY_FK),
    day_column="process_date",
    reads_all_loads=True,
)
TRANSACTIONS = SnapshotModel(
    "transactions",
    ENTRY_KEY,
    _transaction_fields,
    (_ACCOUNT_FK, _SECURITY_FK),
    day_column="process_date",
)
TAX_RESIDENCES = SnapshotModel(
    "crs_records",
    ("client_code", "associated_party_sequence_number", "sequence_number"),
    _tax_residence_fields,
    (_CLIENT_FK, _PARTY_FK),
    order=DELIVERY_ORDER,
    stamps=(AS_OF_DATE,),
)

# Same rows as the trades snapshot, with the additional columns that some reports need.
DETAILED_TRADES = replace(TRADES, fields=_detailed_trade_fields)

DAILY_SNAPSHOT_MODELS = (
    CLIENTS,
    ACCOUNTS,
    ADDRESSES,
    PARTIES,
    KYC,
    RESTRICTIONS,
    SECURITIES,
    POSITIONS,
)
EXTRACT_MODELS = (*DAILY_SNAPSHOT_MODELS, TRADES, TRANSACTIONS)
MODELS = {model.source: model for model in (*EXTRACT_MODELS, TAX_RESIDENCES)}

# Expected bronze columns that are not part of the table's snapshot, with their parsers.
_EXTRA_FIELDS = {
    "positions": (
        Field("currency", CURRENCY),
        Field("market_value_amount", vendor.MINUS_IS_NEGATIVE),
        Field("cost_status"),
        Field("cost_status_asof_date", SHORT_DATE),
        Field("memo_only", FLAG),
    ),
    "trades": (
        *fields(TEXT, "reference_number", "action", "ia_code", "notes"),
        *fields(SHORT_DATE, "trade_date", "settlement_date", "cancel_date"),
        Field("currency", CURRENCY),
        *fields(FLAG, "principal_trade", "cancelled", "cancel"),
        *(
            Field(f"fill_{measure}_{fill}", NUMBER)
            for measure in ("quantity", "price")
            for fill in range(1, 6)
        ),
        *fields(vendor.MINUS_IS_NEGATIVE, "gross_amount", "commission"),
        Field("net_amount", vendor.CR_IS_POSITIVE),
        Field("cancel_number", INTEGER),
    ),
}


def get_all_fields(model: SnapshotModel, today: date) -> list[Field]:
    """Return field definitions for every column of the model's bronze table that any job uses."""
    return [*model.fields(today), *_EXTRA_FIELDS.get(model.source, ())]
