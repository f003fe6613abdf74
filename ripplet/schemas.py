"""Declared record schemas, as Spark DDL.

Every field is nullable: producers omit fields, send nulls and send truncated
messages, and decoding must keep such rows rather than fail.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = (
    "struct<AddressLine:string,City:string,State:string,PinCode:string,"
    "ContactNumber:string>"
)
LINE_ITEM = (
    "struct<ItemCode:string,ItemDescription:string,ItemPrice:double,"
    "ItemQty:int,TotalValue:double>"
)

# A point-of-sale invoice with its delivery address and line items.
INVOICE = (
    "InvoiceNumber string, CreatedTime bigint, StoreID string, PosID string, "
    "CashierID string, CustomerType string, CustomerCardNo string, "
    "TotalAmount double, NumberOfItems int, PaymentMethod string, CGST double, "
    "SGST double, CESS double, DeliveryType string, "
    f"DeliveryAddress {ADDRESS}, InvoiceLineItems array<{LINE_ITEM}>"
)

# Header fields copied onto every flat invoice line, in output order.
FLAT_HEADER_FIELDS = (
    "InvoiceNumber",
    "CreatedTime",
    "StoreID",
    "PosID",
    "CustomerType",
    "PaymentMethod",
    "DeliveryType",
)
FLAT_ADDRESS_FIELDS = ("City", "State", "PinCode")
FLAT_ITEM_FIELDS = ("ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue")

# Invoice fields each kind of job reads; decoding only these skips the
# conversion of everything else in the message.
FLATTEN_FIELDS = (*FLAT_HEADER_FIELDS, "DeliveryAddress", "InvoiceLineItems")
NOTIFY_FIELDS = ("InvoiceNumber", "CustomerCardNo", "TotalAmount")


def invoice_subset(fields) -> str:
    """DDL of the invoice fields named in ``fields``, in invoice order."""
    wanted = set(fields)
    unknown = wanted - {p.split()[0] for p in _split_ddl(INVOICE)}
    if unknown:
        raise ValueError(f"not invoice fields: {sorted(unknown)}")
    return ", ".join(p for p in _split_ddl(INVOICE) if p.split()[0] in wanted)


def _split_ddl(ddl: str) -> list[str]:
    """Top-level ``name type`` parts of a DDL field list."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(ddl):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i].strip())
            start = i + 1
    parts.append(ddl[start:].strip())
    return parts


# One invoice line with its header and address fields.
FLAT_LINE = (
    "InvoiceNumber string, CreatedTime bigint, StoreID string, PosID string, "
    "CustomerType string, PaymentMethod string, DeliveryType string, "
    "City string, State string, PinCode string, ItemCode string, "
    "ItemDescription string, ItemPrice double, ItemQty int, TotalValue double"
)
# The same line carrying the invoice's loyalty card, as published for rewards.
FLAT_LINE_WITH_CARD = FLAT_LINE + ", CustomerCardNo string"

# A stock trade message body.
TRADE = "CreatedTime string, Type string, Amount int, BrokerCode string"

# A temperature sensor message body.
SENSOR_READING = "CreatedTime string, Reading double"

# Login events and the keyed users table.
LOGIN = "login_time string, login_id string"
USER = "login_id string, user_name string, last_login timestamp"

# Ad impressions and clicks.
IMPRESSION = "ImpressionId string, CreatedTime string, Campaigner string"
CLICK = "ImpressionId string, CreatedTime string"

# Typed weather records and the per-station averages kept over them.
WEATHER_EVENT = (
    "stationId string, timestamp timestamp, location struct<lon:double,lat:double>, "
    "pressure double, temp double"
)
STATION_AVERAGE = (
    "stationId string, startTime timestamp, endTime timestamp, "
    "pressureAvg double, tempAvg double"
)

# Message envelope as a message-bus source delivers it.
ENVELOPE = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# Workplace survey export, as read back from CSV.
SURVEY = (
    "Timestamp timestamp, Age int, Gender string, Country string, state string, "
    "self_employed string, family_history string, treatment string, "
    "work_interfere string, no_employees string, remote_work string, "
    "tech_company string, benefits string, comments string"
)

# Text lines of the word-count job.
TEXT_LINE = "value string"


def struct_type(ddl: str) -> T.StructType:
    """Parse a DDL field list into a ``StructType`` (needs an active session)."""
    return T.StructType.fromDDL(ddl)


def field_names(ddl: str) -> list[str]:
    """Top-level field names of a DDL field list, in order."""
    return [f.name for f in struct_type(ddl).fields]
