"""Business codes of the order-to-cash data, kept in one place.

Codes are compared after trimming and upper-casing.
"""

import datetime as dt

# Operation codes of sales orders: outbound phone, inbound phone, web, wholesale.
SALES_OPS = (500, 501, 502, 503)
# Lead orders are sales orders that are never shipped.
LEAD_OP = 515
ORDER_OPS = SALES_OPS + (LEAD_OP,)
WEB_OP = 502
PICK_LIST_OP = 505
INVOICE_OP = 550
RETURN_OP = 600
SUBSCRIPTION_OP = 574
# Purchase orders and purchase receipts.
PURCHASE_ORDER_OPS = (52, 53, 55)
RECEIPT_OPS = (100, 101, 111)
REQUISITION_OP = 250
# Barter: goods given to a partner and taken from it.
BARTER_GIVEN_OP, BARTER_TAKEN_OP = 507, 57
DISCARD_OP = 351

# Payment states: E paid, P pending; NULL unknown.
PAID = "E"
PENDING = "P"
DEFAULT_PAY_STATES = ("E", "P", None)

# Line roles and the unit of a kit's own line.
SOLD_ROLE = "R"
COMPONENT_ROLE = "D"
KIT_UNIT = "KT"

# The web store seller and the seller left out of per-seller sales reports.
WEB_SELLER = 3
EXCLUDED_SELLER = 22
# The generic final consumer partner shared by many orders.
GENERIC_PARTNER = 1
# The monthly magazine sold on many orders.
MAGAZINE_PRODUCT = 1001

# Order-log event codes.
PLACED, PICK_MADE, PRINTED, INVOICED, POSTED, RETURNED, CANCELLED = "P", "E", "I", "V", "T", "D", "C"
FLOW_CLOSING = ("V", "T", "C", "N", "R", "F")
CARRIER_WAITING = "W"
CARRIER_RESOLVED = ("B", "K", "L", "R")

# Availability counted for a kit component that may go negative.
NEGATIVE_ALLOWED_CAPACITY = 1000

# Default reporting periods.
YEAR_START, YEAR_END = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
MONTH_START, MONTH_END = dt.date(2025, 12, 1), dt.date(2025, 12, 31)
