"""Declared schemas of the twelve raw tables. The first column of each table is its entity ID."""

from __future__ import annotations

SCHEMAS: dict[str, dict[str, str]] = {
    "bookings": {
        "booking_id": "bigint",
        "tour_id": "bigint",
        "customer_id": "bigint",
        "supplier_id": "bigint",
        "destination_id": "bigint",
        "booking_status": "string",
        "number_of_participants": "int",
        "total_price_in_cents": "bigint",
        "currency_code": "string",
        "commission_rate": "decimal(5,4)",
        "checkout_at": "timestamp",
        "travel_at": "timestamp",
        "created_at": "timestamp",
        "cancelled_at": "timestamp",
    },
    "booking_status_history": {
        "booking_id": "bigint",
        "booking_status": "string",
        "changed_at": "timestamp",
        "changed_by": "string",
        "received_at": "timestamp",
    },
    "care_tickets": {
        "ticket_id": "bigint",
        "booking_id": "bigint",
        "customer_id": "bigint",
        "ticket_category": "string",
        "ticket_priority": "string",
        "ticket_status": "string",
        "created_at": "string",
        "first_response_at": "string",
        "resolved_at": "string",
    },
    "customers": {
        "customer_id": "bigint",
        "customer_email": "string",
        "customer_country": "string",
        "signup_source": "string",
        "is_verified": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "destinations": {
        "destination_id": "bigint",
        "destination_name": "string",
        "destination_city": "string",
        "destination_country": "string",
        "destination_continent": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "tours": {
        "tour_id": "bigint",
        "tour_name": "string",
        "supplier_id": "bigint",
        "destination_id": "bigint",
        "tour_category": "string",
        "price_in_cents": "bigint",
        "currency_code": "string",
        "duration_minutes": "int",
        "is_active": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "reviews": {
        "review_id": "bigint",
        "activity_id": "bigint",
        "status": "string",
        "created_at": "timestamp",
        "review_date": "date",
    },
    "tour_history": {
        "tour_id": "bigint",
        "user_id": "bigint",
        "is_online": "boolean",
        "update_timestamp_org": "timestamp",
    },
    "tour_option_bookable_history": {
        "tour_id": "bigint",
        "tour_option_id": "bigint",
        "binlog_timestamp": "timestamp",
        "bookable_status": "boolean",
        "supplier_status": "string",
        "tour_status": "string",
        "tour_option_status": "string",
    },
    "supplier_accounts": {
        "user_id": "bigint",
        "user_type": "string",
        "company_name": "string",
        "date_of_registration": "timestamp",
        "account_status": "string",
        "company_location": "string",
    },
    "suppliers": {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "supplier_email": "string",
        "destination_id": "bigint",
        "is_verified": "boolean",
        "is_active": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "supplier_history": {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "supplier_email": "string",
        "destination_id": "bigint",
        "is_verified": "boolean",
        "is_active": "boolean",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "operation": "string",
        "account_status": "string",
        "deactivation_reason_id": "int",
    },
}


def get_schema_ddl(source: str) -> str:
    """Return a source's schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[source].items())


def get_id_column(source: str) -> str:
    return next(iter(SCHEMAS[source]))
