"""Reject reasons written to the ``rejects`` table."""

FIELD_COUNT = "field_count"
DUPLICATE_KEY = "duplicate_key"
BAD_NUMBER = "bad_number"
NO_HEADER = "no_header"
SAMPLE_ID = "sample_id"
BAD_DATE = "bad_date"
