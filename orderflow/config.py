"""Business rules of the order lifecycle, held as plain configuration values.

Every job reads its rules from here so that a change of policy (a new role,
another target time, another business zone) is one edit, not a hunt through
query code.
"""

from __future__ import annotations

import datetime as _dt

# The five order statuses, in lifecycle order.
STATUSES = ("CONFIRMED", "PREPARING", "READY", "COMPLETED", "CANCELLED")

# Statuses shown as columns on the kitchen board, with the forward move of each.
ACTIVE_STATUSES = ("CONFIRMED", "PREPARING", "READY")
FORWARD_MOVE = {"CONFIRMED": "PREPARING", "PREPARING": "READY", "READY": "COMPLETED"}

# Legal moves out of each status; final statuses have none.
LEGAL_MOVES = {
    "CONFIRMED": ("PREPARING", "CANCELLED"),
    "PREPARING": ("READY", "CANCELLED"),
    "READY": ("COMPLETED", "CANCELLED"),
    "COMPLETED": (),
    "CANCELLED": (),
}

# Staff roles, and which target statuses each role may set.
ROLES = ("ADMIN", "MANAGER", "SERVICE", "KITCHEN")
ROLE_TARGETS = {
    "ADMIN": STATUSES,
    "MANAGER": STATUSES,
    "SERVICE": ("COMPLETED",),
    "KITCHEN": ("PREPARING", "READY"),
}

# Roles that may place orders, add or remove items and create customers.
ORDER_WRITERS = ("ADMIN", "MANAGER", "SERVICE")

# Target seconds an order may spend in each status before it counts as late.
TARGET_SECONDS = {"CONFIRMED": 300, "PREPARING": 1200, "READY": 600, "COMPLETED": 0, "CANCELLED": 0}

# Statuses a customer is told about, with the wording of each message.
# {order} is replaced by the order number.
MESSAGE_TEMPLATES = {
    "CONFIRMED": "Your order {order} has been received and is now with the kitchen.",
    "READY": "Your order {order} is ready for pickup.",
    "CANCELLED": "Sorry, your order {order} has been cancelled.",
}

# Error codes attached to rejected rows.
VALIDATION_FAILED = "VALIDATION_FAILED"
UNAUTHORIZED = "UNAUTHORIZED"
FORBIDDEN = "FORBIDDEN"
RESOURCE_NOT_FOUND = "RESOURCE_NOT_FOUND"
RESOURCE_ALREADY_EXISTS = "RESOURCE_ALREADY_EXISTS"
INVALID_STATUS_TRANSITION = "INVALID_STATUS_TRANSITION"
INVALID_FILTER = "INVALID_FILTER"

# What a refused order request is answered with: the HTTP status and a sentence for people.
ERROR_RESPONSES = {
    VALIDATION_FAILED: (400, "The request is not valid."),
    UNAUTHORIZED: (401, "Please sign in."),
    FORBIDDEN: (403, "Your role may not place orders."),
    RESOURCE_NOT_FOUND: (404, "This customer does not exist."),
}

# Limits of the input rules.
MAX_NAME_CHARS = 120
MAX_PHONE_CHARS = 30
MAX_EMAIL_CHARS = 160
MAX_QUANTITY = 999
MAX_LINE_TOTAL = "99999999.99"
MAX_ITEMS_PER_ORDER = 60
MAX_BODY_BYTES = 262_144
MAX_KEY_CHARS = 200
KEY_LIFETIME_SECONDS = 24 * 3600
STUCK_CLAIM_SECONDS = 60
MAX_ATTEMPTS = 3
# A message is queued within this time of its event.
QUEUE_DELAY_SECONDS = 5
ORDER_ENDPOINT = "POST /orders"

# Defaults of the reporting clock and the business zone.
DEFAULT_AS_OF = _dt.datetime(2026, 12, 31, 16, 30, 0, tzinfo=_dt.timezone.utc)
DEFAULT_TZ = "Asia/Kolkata"
