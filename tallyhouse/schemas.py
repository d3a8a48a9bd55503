"""Column types and input table schemas."""

WHOLE_DIGITS, CENT_DECIMALS = 16, 2
MONEY_TYPE = f"decimal({WHOLE_DIGITS + CENT_DECIMALS},{CENT_DECIMALS})"
TOTAL_TYPE = "decimal(28,2)"
MONTHS_TYPE = "decimal(28,1)"

# Exclusive upper bound on the numbers in a recurring rule, so that they fit in a journal.
RULE_NUMBER_LIMIT = 1e12

# Posting fields, in CSV column order.
POSTING_FIELDS = {
    "xtn_date": "date",
    "checknum": "string",
    "note": "string",
    "account": "string",
    "commodity": "string",
    "amount": MONEY_TYPE,
    "cleared": "string",
    "tags": "string",
}

ENTRY_LEGS_TYPE = (
    f"array<struct<account: string, commodity: string, amount: {MONEY_TYPE}>>"
)
RULE_LEGS_TYPE = f"array<struct<account: string, amount: {MONEY_TYPE}, low: double, high: double, peak: double>>"

_POSTING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POSTING_FIELDS.items()
)
_ENTRY_SCHEMA = f"txn_id bigint, book_id bigint, xtn_date date, payee string, legs {ENTRY_LEGS_TYPE}"

TABLE_SCHEMAS = {
    "postings": f"book_id bigint, {_POSTING_SCHEMA}, received_at timestamp_ntz",
    "books": (
        "book_id bigint, title string, kind string, parent_book_id bigint, opened_on date, pay_cutover date"
    ),
    "journal_files": "file_id bigint, book_id bigint, file_name string, saved_at timestamp_ntz, body string",
    "csv_exports": "export_id bigint, book_id bigint, exported_at timestamp_ntz, body string",
    "journal_entries": _ENTRY_SCHEMA,
    "entry_edits": f"edit_id bigint, edited_at timestamp_ntz, op string, {_ENTRY_SCHEMA}",
    "rule_files": "rule_file_id bigint, book_id bigint, body string",
    "schedule_rules": (
        "rule_id bigint, book_id bigint, payees array<string>, start_date date, end_date date, once boolean, "
        f"month_days array<int>, day_is_list boolean, dows array<int>, probability double, legs {RULE_LEGS_TYPE}"
    ),
    "account_rewrites": (
        "rewrite_id bigint, book_id bigint, rule_order int, "
        "match_text string, unless_text string, becomes string"
    ),
    "account_selections": (
        "selection_name string, includes array<string>, ignore_case boolean, excludes array<string>, "
        "drop_virtual boolean, commodity string"
    ),
    "report_requests": "request_id bigint, book_id bigint, month_text string, requested_at timestamp_ntz",
}
