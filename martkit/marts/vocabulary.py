"""Status and category values used by the source systems. Matching is case- and whitespace-sensitive."""

ACTIVE = "active"

# Booking table statuses. The booking status topic uses different values; see MILESTONES below.
CANCELLED_BOOKING_STATUSES = (
    "canceled",
    "deleted",
    "deleted_by_customer",
    "deleted_by_daemon",
)
BOOKING_STATUSES = (ACTIVE, *CANCELLED_BOOKING_STATUSES)

# Statuses in the booking status topic, in expected lifecycle order.
MILESTONES = ("pending", "confirmed", "cancellation_requested", "cancelled")
UNKNOWN_MILESTONE = "unknown"

REVIEW_STATUSES = (ACTIVE, "inactive")
SIGNUP_SOURCES = ("organic", "paid", "referral")

SUPPLIER_ACCOUNT_TYPE = "supplier"
DEACTIVATED = "deactivated"

DEFAULT_TICKET_CATEGORY = "general_inquiry"
DEFAULT_TICKET_PRIORITY = "medium"
FINISHED_TICKET_STATUSES = ("solved", "closed")
