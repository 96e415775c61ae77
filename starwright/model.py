"""The music shop's data model: two source systems, the store's staging constraints and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from starwright.schema import Field, TableSpec, month_of

MONEY = "decimal(10,2)"
CHANNEL = "canal_vente"


@dataclass(frozen=True)
class Channel:
    """A sales channel. Channels share tracks and customers but have independent invoice ids."""

    name: str
    invoices: str
    lines: str
    records_unit_price: bool = True


WEB = Channel("web", "web_invoice", "web_invoice_line")
STORE = Channel(
    "magasin", "store_invoice", "store_invoice_line", records_unit_price=False
)
CHANNELS = (WEB, STORE)


def ids(*names: str, required: bool = False) -> list[Field]:
    """Build 64-bit natural or surrogate key fields."""
    return [Field(name, "bigint", required=required) for name in names]


def texts(*names: str, width: int | None = None) -> list[Field]:
    """Build string fields with the same declared width."""
    return [Field(name, width=width) for name in names]


def _index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


# Source tables. Column order matters: it breaks ties between rows with the same id and load.


def _build_invoice_spec(name: str, total_type: str) -> TableSpec:
    billing = texts(
        "billing_address",
        "billing_city",
        "billing_state",
        "billing_country",
        "billing_postal_code",
    )
    fields = [
        *ids("invoice_id", "customer_id"),
        Field("invoice_date", "timestamp_ntz"),
        *billing,
    ]
    return TableSpec(name, [*fields, Field("total", total_type)], key=["invoice_id"])


def _lines(name: str, required: bool = False) -> TableSpec:
    fields = [
        *ids("invoice_line_id", "invoice_id", "track_id", required=required),
        Field("unit_price", MONEY, required=required),
        Field("quantity", "int", required=required),
    ]
    return TableSpec(name, fields, key=["invoice_line_id"])


WEB_TABLES = _index_by_name(
    TableSpec("artist", [*ids("artist_id"), Field("artist_name")], key=["artist_id"]),
    TableSpec(
        "album",
        [*ids("album_id"), Field("album_title"), *ids("artist_id")],
        key=["album_id"],
    ),
    TableSpec(
        "track",
        [
            *ids("track_id"),
            Field("track_name"),
            *ids("album_id", "media_type_id", "genre_id"),
            Field("composer"),
            Field("track_milliseconds", "int"),
            Field("track_bytes", "bigint"),
            Field("unit_price", MONEY),
        ],
        key=["track_id"],
    ),
    TableSpec(
        "track_code",
        [*ids("code_id"), *texts("code_kind", "code_name")],
        key=["code_id", "code_kind"],
    ),
    TableSpec(
        "employee",
        [
            *ids("employee_id"),
            *texts("first_name", "last_name", "title"),
            *ids("reports_to"),
        ],
        key=["employee_id"],
    ),
    TableSpec(
        "web_customer",
        [
            *ids("customer_id"),
            *texts(
                "first_name",
                "last_name",
                "company",
                "address",
                "city",
                "state_prov",
                "country",
                "postal_code",
            ),
            *texts("phone", "fax", "email"),
            *ids("support_rep_id"),
            Field("signed_up"),
        ],
        key=["customer_id"],
    ),
    TableSpec(
        "playlist", [*ids("playlist_id"), Field("playlist_name")], key=["playlist_id"]
    ),
    TableSpec(
        "playlist_track",
        ids("playlist_id", "track_id"),
        key=["playlist_id", "track_id"],
    ),
    _build_invoice_spec(WEB.invoices, MONEY),
    _lines(WEB.lines),
)
STORE_TABLES = _index_by_name(
    _build_invoice_spec(STORE.invoices, "decimal(14,2)"), _lines(STORE.lines)
)
SOURCE_TABLES = WEB_TABLES | STORE_TABLES

# Constraints that a store extract must satisfy to be staged.

STORE_STAGING = _index_by_name(
    TableSpec(
        STORE.invoices,
        [
            *ids("invoice_id", "customer_id", required=True),
            Field("invoice_date", "timestamp_ntz", required=True),
            Field("billing_address", width=70),
            *texts("billing_city", "billing_state", "billing_country", width=40),
            Field("billing_postal_code", width=10),
            Field("total", MONEY, required=True),
        ],
        key=["invoice_id"],
    ),
    _lines(STORE.lines, required=True),
)

# Star schema. ``nk_`` prefixes a source's natural key and ``tk_`` a surrogate key. Strings are never truncated;
# the widths match a relational copy of the warehouse, and are audited rather than enforced.

VALIDITY_FIELDS = [
    Field("start_date", "date"),
    Field("end_date", "date"),
    Field("is_active", "int", default="1"),
]

DIM_DATE = TableSpec(
    "dim_date",
    [
        Field("invoice_date", "date"),
        *[Field(name, "int") for name in ("day", "month", "year_", "hour_")],
        Field("weekday", width=20),
    ],
    key=["invoice_date"],
)
DIM_PLAYLIST = TableSpec(
    "dim_playlist",
    [*ids("nk_playlist_id"), Field("playlist_name", width=200)],
    key=["nk_playlist_id"],
)
DIM_TRACK = TableSpec(
    "dim_track",
    [
        *ids(
            "tk_track",
            "nk_track_id",
            "nk_album_id",
            "nk_artist_id",
            "nk_mediatype_id",
            "nk_genre_id",
        ),
        *texts(
            "track_name",
            "album_title",
            "artist_name",
            "mediatype_name",
            "genre_name",
            width=200,
        ),
        Field("track_unitprice", MONEY),
        Field("track_bytes", "bigint"),
        Field("track_milliseconds", "bigint"),
        Field("composer", width=220),
        Field("album_name", width=200),
        *VALIDITY_FIELDS,
    ],
    key=["tk_track"],
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    [
        *ids("tk_customer", "nk_customer_id", "nk_employee_id"),
        *texts("first_name", "last_name", width=50),
        Field("company", width=100),
        Field("address_line", width=200),
        *texts("city", "state_prov", "country", width=50),
        Field("postal_code", width=20),
        *texts("phone", "fax", width=30),
        Field("email", width=100),
        *texts("employee_first_name", "employee_last_name", width=50),
        Field("employee_title", width=100),
    ],
    key=["tk_customer"],
)
BRIDGE = TableSpec(
    "br_playlist_track",
    ids("nk_playlist_id", "tk_track"),
    key=["nk_playlist_id", "tk_track"],
)
FACT_SALES = TableSpec(
    "fact_sales",
    [
        *ids("tk_sales", "tk_track", "tk_customer"),
        Field("date_", "date"),
        *ids("nk_invoice_id", "nk_invoice_line_id"),
        Field("billing_address", width=200),
        *texts("billing_city", "billing_country", width=50),
        Field("billing_postal_code", width=20),
        Field("amount", MONEY),
        Field("quantity", "int"),
        Field(CHANNEL, width=50),
        Field("unit_price", MONEY),
    ],
    key=["tk_sales"],
    partition_by=CHANNEL,
    slice_by=month_of("date_"),
)

# In load order: dimensions first, then the tables that reference them.
WAREHOUSE_TABLES = _index_by_name(
    DIM_DATE, DIM_PLAYLIST, DIM_TRACK, DIM_CUSTOMER, BRIDGE, FACT_SALES
)
